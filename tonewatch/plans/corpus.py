"""Queries that build, validate, balance and split the corpus."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLEAN, TOXIC
from tonewatch.jobs.prepare import cap_and_split
from tonewatch.operators import corpus, sampling
from tonewatch.operators.frames import union_all
from tonewatch.operators.ranking import number_rows
from tonewatch.plans.inputs import Inputs, Workspace

POLARITIES = {"clean": [0], "toxic": [1, 2]}
SOURCE_CATEGORIES = {
    "labeled_tweets": {"0": [0], "1": [1], "2": [2], **POLARITIES},
    "sentiment_tweets": {
        "positive": ["positive"],
        "neutral": ["neutral"],
        "negative": ["negative"],
    },
}


def merge_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all annotated tweets and the positive sentiment tweets into a corpus labelled clean or toxic."""
    return Inputs(spark, data_dir).corpus()


def merge_configured_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus from both tweet sources and the labelled documents, mapping hate speech to toxic."""
    inputs = Inputs(spark, data_dir)
    documents_df = inputs.table("documents").join(inputs.table("labels"), "doc_id")
    sources = [
        (
            inputs.table("labeled_tweets"),
            replace(corpus.LABELED_TWEETS, label_map=corpus.HATE_IS_TOXIC),
        ),
        (
            inputs.table("sentiment_tweets"),
            replace(corpus.SENTIMENT_TWEETS, label_map={"positive": CLEAN}),
        ),
        (
            documents_df,
            corpus.SourceSpec(
                "documents", "doc_id", "text", "toxic", {0: CLEAN, 1: TOXIC}
            ),
        ),
    ]
    return corpus.merge_sources(
        sources, "source string, source_id string, sentiment int, tweet string"
    )


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write source rows that fail validation to a rejects directory and return them."""
    rejected_df = corpus.rejected_rows(
        corpus.label_sources(Inputs(spark, data_dir).sources())
    )
    path = Workspace(spark).path("rejects")
    rejected_df.write.parquet(path)
    return spark.read.schema(rejected_df.schema).parquet(path)


def source_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per class in both sources to show class imbalance."""
    return union_all(
        corpus.category_totals(
            source_df, spec.label_column, SOURCE_CATEGORIES[spec.name]
        )
        .select(F.lit(spec.name).alias("source"), "*")
        .unpivot("source", None, "category", "n")
        for source_df, spec in Inputs(spark, data_dir).sources()
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean and toxic rows in the corpus."""
    return corpus.class_counts(Inputs(spark, data_dir).corpus())


def polarity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the toxic and clean annotated tweets under the default label mapping."""
    totals_df = corpus.category_totals(
        Inputs(spark, data_dir).table("labeled_tweets"), "tweet_class", POLARITIES
    )
    return totals_df.select(
        F.col("toxic").alias("n_toxic"), F.col("clean").alias("n_clean")
    )


def stage_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the merged, capped, test and train datasets."""
    merged_df = Inputs(spark, data_dir).corpus()
    datasets = cap_and_split(merged_df)
    return corpus.balance_report(
        {"merged": merged_df, "capped": datasets.pop("corpus"), **datasets}
    )


def rank_within_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each class in text order, so that any per-class limit can be applied as a filter."""
    numbered_df = number_rows(
        Inputs(spark, data_dir).corpus(), sampling.TEXT_ORDER, within=["sentiment"]
    )
    return numbered_df.select("sentiment", "row_num", "tweet_id", "tweet")


def cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10,000 rows of each class in text order."""
    return sampling.cap_per_class(Inputs(spark, data_dir).corpus())


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample the majority class to the minority class size, using a fixed seed."""
    return sampling.balance_classes(Inputs(spark, data_dir).corpus())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 30% of each class in text order to test, and the deduplicated remainder to train."""
    return sampling.split_in_order(
        Inputs(spark, data_dir).corpus(), sampling.DEFAULT_HOLDOUT_SHARE
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus roughly 70/30 by text hash. Assignments stay stable as the corpus grows."""
    return sampling.split_by_hash(Inputs(spark, data_dir).corpus())


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized uniform sample with replacement, reproducible on any cluster."""
    return sampling.sample_with_replacement(Inputs(spark, data_dir).corpus())
