"""Online training: score each batch, then train on its labels and publish the updated model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.clock import utc_now
from tonewatch.functions.numeric import log_loss, verdict
from tonewatch.model.classifier import with_margins
from tonewatch.model.online import update_classifier
from tonewatch.model.store import ModelRegistry
from tonewatch.operators.messages import valid_messages
from tonewatch.session import cached, run_in_parallel
from tonewatch.sources.topics import Topic
from tonewatch.streaming.runner import Batch, RunOptions, consume_topic
from tonewatch.streaming.scoring import decode_batch, store_predictions, store_rejects
from tonewatch.warehouse.catalog import PREDICTIONS, REJECTS, Table, TableSpec

PROGRESS = TableSpec(
    "batch_no bigint, model_version bigint, saved_version bigint, n_scored bigint, n_toxic bigint, n_labelled bigint, "
    "accuracy double, log_loss double, frozen_accuracy double, frozen_log_loss double"
)


def start_online_training(
    topic: Topic,
    registry: ModelRegistry,
    initial_version: int,
    predictions: Table,
    rejects: Table,
    progress: Table,
    options: RunOptions,
) -> StreamingQuery:
    """Score batch ``n`` with model version ``initial_version + n``, then train the next version on its labels.

    Each batch is therefore evaluated by a model that hasn't seen it, and a replayed batch is not trained on twice.
    ``progress`` gets one row per batch comparing that model with the frozen initial model. The stream must be the
    registry's only writer while it is in use. Invalid records go to ``rejects``.
    """
    spark = predictions.spark
    predictions.create(PREDICTIONS)
    rejects.create(REJECTS)
    progress.create(PROGRESS)
    frozen_model = registry.load(initial_version)

    def score_and_train(batch: Batch) -> None:
        model = registry.load(initial_version + batch.number)
        margins_df = with_margins(
            decode_batch(batch),
            "text",
            {"margin": model, "frozen_margin": frozen_model},
        )
        prediction_columns = {
            "prediction": verdict(F.col("margin")),
            "model_version": F.lit(model.version),
        }

        def train_and_publish(messages: DataFrame) -> None:
            if model.version + 1 not in registry.versions():
                updated_model = update_classifier(model, messages)
                registry.publish(
                    replace(
                        updated_model, version=model.version + 1, saved_at=utc_now()
                    )
                )

        with cached(margins_df.withColumns(prediction_columns)) as records:
            scored_df = valid_messages(records)
            run_in_parallel(
                spark,
                [
                    lambda: store_predictions(batch, scored_df, predictions),
                    lambda: store_rejects(batch, records, rejects),
                    lambda: batch.append(
                        _summarize_progress(scored_df, batch.number, model.version),
                        progress,
                        ["batch_no"],
                    ),
                    lambda: train_and_publish(scored_df),
                ],
            )

    return consume_topic(spark, topic, score_and_train, options)


def _summarize_progress(scored_df: DataFrame, batch_id: int, version: int) -> DataFrame:
    label, metrics = F.col("sentiment"), []
    for prefix in ("", "frozen_"):
        margin = F.col(f"{prefix}margin")
        metrics.append(
            F.avg((verdict(margin) == label).cast("int")).alias(f"{prefix}accuracy")
        )
        metrics.append(F.avg(log_loss(margin, label)).alias(f"{prefix}log_loss"))
    return scored_df.agg(
        F.lit(batch_id).alias("batch_no"),
        F.lit(version).alias("model_version"),
        F.lit(version + 1).alias("saved_version"),
        F.count("*").alias("n_scored"),
        F.count_if(F.col("margin") > 0).alias("n_toxic"),
        F.count(label).alias("n_labelled"),
        *metrics,
    )
