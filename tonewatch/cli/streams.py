"""CLI commands that stream from a topic or landing directory. Each resumes from its checkpoint on restart."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewatch.jobs.score import open_scorer, get_rejects_table, get_report_table, score
from tonewatch.model.store import ModelRegistry
from tonewatch.operators.corpus import class_map
from tonewatch.sources.layouts import LABELED, SENTIMENT
from tonewatch.sources.topics import open_topic
from tonewatch.sources.uploads import small_files_conf
from tonewatch.streaming import windows
from tonewatch.streaming.ingest import start_ingest
from tonewatch.streaming.learning import start_online_training
from tonewatch.streaming.live_tables import LIVE_TABLES
from tonewatch.streaming.runner import RunOptions
from tonewatch.streaming.scoring import start_forwarding
from tonewatch.warehouse.catalog import Table


def score_topic(
    spark: SparkSession,
    topic: str,
    model: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    max_records: int | None = None,
    max_batches: int | None = None,
    refresh: bool = False,
    report: str | None = None,
) -> StreamingQuery:
    """Append predictions to the table and invalid records to TABLE_rejects, and optionally update TABLE_REPORT."""
    options = RunOptions(checkpoint, interval, max_records, max_batches)
    return score(spark, open_topic(topic), model, table, options, refresh, report)


def forward_toxic(
    spark: SparkSession,
    topic: str,
    model: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Forward the messages flagged as toxic to a second topic."""
    scorer = open_scorer(spark, model, refresh)
    return start_forwarding(
        spark,
        open_topic(topic),
        scorer,
        open_topic(target),
        RunOptions(checkpoint, interval),
    )


def keep_live_table(
    spark: SparkSession,
    report: str,
    topic: str,
    model: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Maintain a live table of hourly toxicity, daily metrics or per-tweet counts."""
    scorer = open_scorer(spark, model, refresh)
    return LIVE_TABLES[report].start(
        spark, open_topic(topic), scorer, table, RunOptions(checkpoint, interval)
    )


def raise_alerts(
    spark: SparkSession,
    topic: str,
    model: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    length: str = windows.ALERT_WINDOW_DURATION,
    step: str = windows.ALERT_SLIDE_DURATION,
    min_messages: int = windows.ALERT_MIN_MESSAGES,
    min_share: float = windows.ALERT_MIN_TOXIC_SHARE,
) -> StreamingQuery:
    """Write an alert for each sliding window that meets the message count and toxic share thresholds."""
    alerts = windows.build_toxicity_alerts(length, step, min_messages, min_share)
    return alerts.start(
        spark,
        open_topic(topic),
        open_scorer(spark, model),
        table,
        RunOptions(checkpoint, interval),
    )


def follow_producers(
    spark: SparkSession,
    topic: str,
    model: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    gap: str = windows.SESSION_GAP,
) -> StreamingQuery:
    """Write record, invalid payload and toxic message counts for each producer session."""
    sessions = windows.producer_runs(gap)
    return sessions.start(
        spark,
        open_topic(topic),
        open_scorer(spark, model),
        table,
        RunOptions(checkpoint, interval),
    )


def learn_online(
    spark: SparkSession,
    topic: str,
    registry: str,
    first_version: int,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    max_records: int | None = None,
) -> StreamingQuery:
    """Score each batch into the table, publish a model updated from its labels, and track it in TABLE_progress."""
    model_registry = ModelRegistry(spark, registry)
    options = RunOptions(checkpoint, interval, max_records)
    predictions = Table(spark, table)
    tables = (
        predictions,
        get_rejects_table(predictions),
        get_report_table(predictions, "progress"),
    )
    return start_online_training(
        open_topic(topic), model_registry, first_version, *tables, options
    )


def ingest_uploads(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    hate_is_toxic: bool = False,
) -> None:
    """Append valid records from each uploaded file to the table, and invalid records to TABLE_rejects."""
    corpus = Table(spark, table)
    layouts = (LABELED.with_label_map(class_map(hate_is_toxic)), SENTIMENT)
    with small_files_conf(spark):
        start_ingest(
            landing,
            corpus,
            get_rejects_table(corpus),
            RunOptions(checkpoint, interval),
            layouts,
        ).awaitTermination()


COMMANDS = {
    "score": score_topic,
    "forward": forward_toxic,
    "live": keep_live_table,
    "alerts": raise_alerts,
    "producer-runs": follow_producers,
    "learn": learn_online,
    "ingest": ingest_uploads,
}
