"""Individual corpus preparation steps, each applied to full tables so its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLEAN, TOXIC, recode, to_integer
from tonewatch.jobs.datasets import PREVIEW_ROWS
from tonewatch.operators import frames
from tonewatch.operators.corpus import VOTES_BY_CLASS
from tonewatch.operators.ranking import first_rows, number_rows
from tonewatch.operators.sampling import (
    DEFAULT_CAP,
    DEFAULT_HOLDOUT,
    TEXT_ORDER,
    cap_per_class,
)
from tonewatch.plans.inputs import Inputs
from tonewatch.session import materialize

RAW_LABEL_SCHEMA = "tweet_id bigint, sentiment string, tweet string"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten labeled tweets with the lowest IDs."""
    tweets = Inputs(spark, data_dir).table("labeled_tweets")
    with_null_flag = tweets.withColumn("no_id", F.col("tweet_id").isNull())
    return first_rows(with_null_flag, ["no_id", *tweets.columns], PREVIEW_ROWS).drop(
        "no_id"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the vote columns from the labeled tweets."""
    return (
        Inputs(spark, data_dir)
        .table("labeled_tweets")
        .drop("vote_count", *VOTES_BY_CLASS)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the labeled tweet columns to match the corpus schema."""
    return drop_columns(spark, data_dir).withColumnRenamed("tweet_class", "sentiment")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``sentiment`` and ``text`` columns from the sentiment source."""
    return Inputs(spark, data_dir).table("sentiment_tweets").select("sentiment", "text")


def exclude_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows with a neutral, negative or null sentiment. Unrecognized labels are kept."""
    return select_columns(spark, data_dir).filter(
        ~F.col("sentiment").isin("neutral", "negative")
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sentiment as ``label``: clean for 'positive', the integer value for a numeric code, otherwise null."""
    return select_columns(spark, data_dir).withColumn(
        "label", recode(F.col("sentiment"), {"positive": CLEAN})
    )


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sentiment to an integer ``label``. Non-integer values become null instead of failing the job."""
    return select_columns(spark, data_dir).withColumn(
        "label", to_integer(F.col("sentiment"))
    )


def collapse_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map class 2 of the labeled tweets to the toxic class, leaving other values unchanged."""
    return rename_columns(spark, data_dir).withColumn(
        "sentiment", recode(F.col("sentiment"), {2: TOXIC})
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the sentiment source with the corpus columns, adding a null ``tweet_id`` and dropping extra columns."""
    tweets = Inputs(spark, data_dir).table("sentiment_tweets")
    return frames.align_schema(
        tweets.withColumnRenamed("text", "tweet"), RAW_LABEL_SCHEMA
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources under a common schema, keeping their raw labels."""
    labeled_tweets = frames.align_schema(
        rename_columns(spark, data_dir), RAW_LABEL_SCHEMA
    )
    return frames.union_all([labeled_tweets, align_schema(spark, data_dir)])


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the corpus to toxic rows."""
    return Inputs(spark, data_dir).corpus().filter(F.col("sentiment") == TOXIC)


def sort_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``position`` column that numbers the corpus rows in binary text order."""
    corpus = Inputs(spark, data_dir).corpus()
    return number_rows(corpus, (*TEXT_ORDER, "sentiment")).select(
        F.col("row_num").alias("position"), *corpus.columns
    )


def filter_class_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the corpus at 10,000 rows per class and number the rows within each class."""
    capped_corpus = materialize(
        cap_per_class(Inputs(spark, data_dir).corpus(), DEFAULT_CAP)
    )
    return number_rows(capped_corpus, TEXT_ORDER, within=["sentiment"]).drop(
        "group_size"
    )


def top_k_of_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 3,000 toxic rows in text order, the default holdout set for that class."""
    return first_rows(filter_class(spark, data_dir), TEXT_ORDER, DEFAULT_HOLDOUT)


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct corpus rows not in the default holdout set, deduplicating before the join to avoid skew."""
    corpus = Inputs(spark, data_dir).corpus()
    return corpus.distinct().subtract(
        materialize(cap_per_class(corpus, DEFAULT_HOLDOUT))
    )
