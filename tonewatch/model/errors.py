"""Error analysis for the classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLEAN, TOXIC
from tonewatch.model.classifier import Classifier
from tonewatch.operators.corpus import ANNOTATED_CLASSES, VOTES_BY_CLASS
from tonewatch.operators.metrics import SCORE_DECIMALS
from tonewatch.operators.ranking import top_per_group


def top_misclassifications(
    corpus: DataFrame, model: Classifier, places: int
) -> DataFrame:
    """Return the most confident false positives and false negatives, counting duplicate tweets in ``n_rows``."""
    misclassified = model.score(corpus, "tweet").filter("prediction != sentiment")
    error_type = F.when(F.col("sentiment") == CLEAN, "false_positive").otherwise(
        "false_negative"
    )
    tweets = misclassified.groupBy(error_type.alias("kind"), "tweet").agg(
        F.count("*").alias("n_rows"), F.max("margin").alias("margin")
    )
    confidence = F.round(F.abs("margin"), SCORE_DECIMALS)
    top_errors = top_per_group(tweets, ["kind"], [confidence.desc(), "tweet"], places)
    return top_errors.select("kind", "place", "tweet", "n_rows", "margin")


def false_positive_rate_by_segment(
    scored_clean: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the false positive rate on known-clean texts for each value of each dimension, treating null as ''."""
    segment_keys = (
        F.struct(
            F.lit(name).alias("dimension"),
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias("segment"),
        )
        for name in dimensions
    )
    segments = (
        scored_clean.select("prediction", F.inline(F.array(*segment_keys)))
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("prediction") == TOXIC).alias("n_flagged"),
        )
    )
    overall_rate = segments.agg(F.sum("n_flagged") / F.sum("n")).scalar()
    return segments.withColumns(
        {
            "false_alarm_rate": F.col("n_flagged") / F.col("n"),
            "overall_rate": overall_rate,
        }
    )


def flag_rate_by_class(scored: DataFrame) -> DataFrame:
    """Compute the flag rate of annotated tweets by original class and whether the vote was ``unanimous``.

    The corpus collapses three classes into two, so its binary metrics can hide low recall on one original class.
    """
    votes_for_class = F.get(F.array(*VOTES_BY_CLASS), F.col("tweet_class"))
    is_unanimous = F.coalesce(
        votes_for_class == F.col("vote_count"), F.lit(False)
    ).alias("unanimous")
    n = F.count("*")
    n_flagged = F.count_if(F.col("prediction") == TOXIC)
    groups = scored.filter(F.col("tweet_class").isin(*ANNOTATED_CLASSES)).groupBy(
        "tweet_class", is_unanimous
    )
    return groups.agg(
        n.alias("n"), n_flagged.alias("n_flagged"), (n_flagged / n).alias("flag_rate")
    )
