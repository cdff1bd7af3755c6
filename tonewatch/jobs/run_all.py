"""Run the full pipeline: prepare, train, evaluate, load, publish and score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession

from tonewatch.jobs.datasets import log, read_dataset
from tonewatch.jobs.evaluate import evaluate
from tonewatch.jobs.load import load
from tonewatch.jobs.prepare import prepare
from tonewatch.jobs.publish import publish_rows
from tonewatch.jobs.score import score
from tonewatch.jobs.train import train
from tonewatch.operators.corpus import CLASS_ZERO_IS_CLEAN
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.sampling import DEFAULT_CAP, DEFAULT_HOLDOUT_SHARE
from tonewatch.sources.topics import open_topic
from tonewatch.streaming.runner import RunOptions, run_until_caught_up
from tonewatch.warehouse.catalog import Table


@dataclass(frozen=True)
class RunReport:
    """Results of a pipeline run. ``verdicts`` holds each stored prediction joined to its message's label."""

    roc_auc: float | None
    metrics: Row
    verdicts: DataFrame


def run_all(
    spark: SparkSession,
    labeled_path: str,
    sentiment_path: str,
    work_path: str,
    database: str,
    topic_address: str | None = None,
    cap: int = DEFAULT_CAP,
    holdout: int | Fraction = DEFAULT_HOLDOUT_SHARE,
    stop_words: Sequence[str] | None = None,
    class_map: Mapping[int, int] = CLASS_ZERO_IS_CLEAN,
) -> RunReport:
    """Run the six jobs in order, stopping at the first failure. Every test row is published once.

    The datasets, model and checkpoint are stored under ``work_path``, as is the topic unless an address is given.
    A rerun overwrites the corpus table and appends predictions for the newly published messages.
    """
    model_path = f"{work_path}/model"
    address = topic_address or f"{work_path}/topic"
    topic = open_topic(address)
    predictions = Table(spark, f"{database}.predictions")

    paths = prepare(
        spark,
        labeled_path,
        sentiment_path,
        work_path,
        cap,
        holdout,
        class_map=class_map,
    ).paths
    training_result = train(
        spark, paths["train"], paths["test"], model_path, stop_words
    )
    metrics = evaluate(spark, model_path, paths["test"]).first()
    log.info("evaluation: %s", metrics.asDict())
    load(spark, paths["corpus"], f"{database}.processed_data", mode="overwrite")
    publish_rows(read_dataset(spark, paths["test"]), address)
    run_until_caught_up(
        score(
            spark,
            topic,
            model_path,
            predictions.name,
            RunOptions(f"{work_path}/position"),
        )
    )

    labels_df = decode_messages(topic.read(spark)).select("msg_offset", "sentiment")
    scored_df = (
        predictions.read()
        .join(labels_df, "msg_offset")
        .select("id", "text", "sentiment", "toxicity_prediction")
    )
    return RunReport(training_result.roc_auc, metrics, scored_df)
