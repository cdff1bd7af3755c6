"""Explain a hashed-feature model by mapping its predictions and top-weighted buckets back to terms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import TOXIC
from tonewatch.model.classifier import Classifier
from tonewatch.operators.features import with_bucket, with_term_weight
from tonewatch.operators.frames import create_small_df
from tonewatch.operators.ranking import top_per_array
from tonewatch.operators.vocabulary import (
    most_frequent_term,
    distinct_terms,
    term_occurrences,
)


def explain_flagged(
    messages: DataFrame, model: Classifier, places: int, id_column: str = "msg_offset"
) -> DataFrame:
    """Return the terms that increase the margin most for each message predicted toxic, keyed by ``id_column``.

    Terms are counted and ranked in the task that scored their message, which avoids a shuffle.
    """
    flagged = model.score(messages, "text").filter(F.col("prediction") == TOXIC)
    terms = with_term_weight(
        distinct_terms(flagged, "text", model.stop_words, keep=[id_column]),
        model.weights,
    )
    contributions = terms.withColumn(
        "contribution", F.col("occurrences") * F.col("weight")
    )
    top_terms = top_per_array(
        contributions, "position", [F.desc("contribution"), "term"], places
    ).filter("contribution > 0")
    return top_terms.select(id_column, "place", "term", "occurrences", "contribution")


def top_weighted_buckets(
    corpus: DataFrame, model: Classifier, places: int
) -> DataFrame:
    """Return the buckets with the strongest toxic and clean weights, each with its most frequent corpus term."""
    bucket_rows = [
        (direction, rank, int(bucket), float(model.weights[bucket]))
        for direction, strength in (("toxic", model.weights), ("clean", -model.weights))
        for rank, bucket in enumerate(
            np.argsort(-strength, kind="stable")[:places], start=1
        )
        if strength[bucket] > 0
    ]
    buckets = create_small_df(
        corpus.sparkSession,
        bucket_rows,
        "direction string, place int, bucket_no int, weight double",
    )

    term_stats = (
        with_bucket(
            term_occurrences(corpus, "tweet", model.stop_words), model.num_features
        )
        .filter(F.col("bucket_no").isin([bucket for _, _, bucket, _ in bucket_rows]))
        .groupBy("bucket_no", "term")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("bucket_no")
        .agg(
            F.count("*").alias("n_terms"),
            most_frequent_term(F.col("term"), F.col("occurrences")).alias("top_term"),
            F.max("occurrences").alias("top_occurrences"),
        )
    )
    enriched = buckets.join(term_stats, "bucket_no", "left").fillna(
        0, ["n_terms", "top_occurrences"]
    )
    return enriched.select(*buckets.columns, "n_terms", "top_term", "top_occurrences")
