"""Dashboard queries over the corpus and predictions tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES, CLEAN, TOXIC
from tonewatch.operators.frames import count_combinations, share_within_group, union_all
from tonewatch.warehouse.catalog import Table


def summarize_class_distribution(corpus: Table, predictions: Table) -> DataFrame:
    """Return the count and share of each class in both tables, with 0 for a missing class."""
    labels_by_table = {
        "processed_data": corpus.read().select("sentiment"),
        "predictions": predictions.read().select("toxicity_prediction"),
    }
    labels_df = union_all(
        df.toDF("label").withColumn("table_name", F.lit(name))
        for name, df in labels_by_table.items()
    )
    counts_df = count_combinations(
        labels_df, {"table_name": list(labels_by_table), "label": CLASSES}
    )
    return counts_df.withColumn("share", share_within_group("table_name"))


def count_predictions_by_corpus_label(corpus: Table, predictions: Table) -> DataFrame:
    """Count streaming predictions by the corpus label of the same tweet id.

    Both tables are pre-aggregated by id before the join, so a viral tweet causes neither skew nor row fan-out.
    """
    prediction_counts_df = (
        predictions.read()
        .groupBy("id", "toxicity_prediction")
        .agg(F.count("*").alias("n"))
    )
    labels_df = (
        corpus.read()
        .groupBy(F.col("_c0").alias("id"))
        .agg(F.min("sentiment").alias("lowest"), F.max("sentiment").alias("highest"))
    )
    stored_label = (
        F.when(F.col("id") == "", "no_id")
        .when(F.col("lowest").isNull(), "unknown")
        .when(F.col("highest") == CLEAN, "clean")
        .when(F.col("lowest") == TOXIC, "toxic")
        .otherwise("conflicting")
    )
    return (
        prediction_counts_df.join(labels_df, "id", "left")
        .groupBy(stored_label.alias("stored_label"), "toxicity_prediction")
        .agg(
            F.sum("n").alias("n_messages"), F.count_if(F.col("id") != "").alias("n_ids")
        )
    )
