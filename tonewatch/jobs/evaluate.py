"""Evaluate a saved model on a labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.jobs.datasets import log_preview, read_dataset
from tonewatch.model.store import load_model
from tonewatch.operators.metrics import classification_metrics


def evaluate(
    spark: SparkSession,
    model_path: str,
    test_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Return one row with the model version, confusion matrix counts, accuracy, precision, recall and F1."""
    model = load_model(spark, model_path)
    scored_df = model.score_examples(read_dataset(spark, test_path, rejects_path))
    log_preview("predictions", scored_df)
    return classification_metrics(scored_df).select(
        F.lit(model.version).cast("bigint").alias("model_version"), "*"
    )
