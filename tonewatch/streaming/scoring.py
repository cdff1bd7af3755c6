"""Streaming jobs that score a topic into the warehouse and route its invalid and toxic records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.labels import TOXIC
from tonewatch.functions.messages import to_payload
from tonewatch.model.classifier import Classifier, score_by_time
from tonewatch.model.store import ModelRegistry, load_model
from tonewatch.operators.frames import spread
from tonewatch.operators.messages import decode_records, invalid_records, valid_messages
from tonewatch.operators.traffic import with_day
from tonewatch.session import cached
from tonewatch.sources.topics import Topic
from tonewatch.streaming.runner import Batch, RunOptions, consume_topic
from tonewatch.warehouse.catalog import PREDICTIONS, REJECTS, Table
from tonewatch.warehouse.predictions import to_prediction_rows, score_messages

FORWARDED_SCHEMA = "msg_offset bigint, ID string, text string, probability double"
# Up to this many models are all included in the plan; beyond that, it is cheaper to look up which ones a batch needs.
MAX_MODELS_PER_PLAN = 4
# Each task writes its own files, so small batches are not split across tasks, to avoid small files.
MIN_TASK_RECORDS = 3_000
# Not stored in the predictions or rejects tables, so these are dropped unless a downstream consumer needs them.
OPTIONAL_COLUMNS = ("sentiment", "sent_at", "margin", "probability")

# Adds ``margin``, ``probability``, ``prediction`` and ``model_version`` to a batch of valid messages.
Scorer = Callable[[DataFrame], DataFrame]


def make_static_scorer(model: Classifier) -> Scorer:
    return partial(score_messages, model=model)


def already_scored(messages: DataFrame) -> DataFrame:
    """No-op scorer for messages that already have predictions."""
    return messages


def make_reloading_scorer(spark: SparkSession, model_path: str) -> Scorer:
    """Return a scorer that reloads the model before every batch, so a retrained model takes effect immediately."""
    return lambda messages: score_messages(messages, load_model(spark, model_path))


class VersionedScorer:
    """Scores each message with the model version active at its arrival, checking for new versions every batch.

    Versions are selected by ``appended_at``, not processing time, so backlogs and replays score the same as a live run.
    """

    def __init__(self, registry: ModelRegistry) -> None:
        self._registry = registry
        self._loaded: dict[int, Classifier] = {}

    def __call__(self, messages: DataFrame) -> DataFrame:
        self._loaded = {
            version: self._loaded.get(version) or self._registry.load(version)
            for version in self._needed(messages)
        }
        return score_by_time(messages, "text", "appended_at", self._loaded.values())

    def _needed(self, messages: DataFrame) -> list[int]:
        timeline = self._registry.timeline()
        if len(timeline) <= MAX_MODELS_PER_PLAN:
            return [version for _, version in timeline]
        earliest, latest = messages.agg(
            F.min("appended_at"), F.max("appended_at")
        ).first()
        if earliest is None:
            return []
        active_at_start = [
            version for saved_at, version in timeline if saved_at <= earliest
        ][-1:]
        return active_at_start + [
            version for saved_at, version in timeline if earliest < saved_at <= latest
        ]


def decode_batch(batch: Batch) -> DataFrame:
    """Decode the batch's records, keeping the raw payload only for invalid ones."""
    records_df = spread(
        batch.rows,
        keep_close="msg_offset",
        min_task_rows=MIN_TASK_RECORDS,
        n_rows=batch.size,
    )
    return decode_records(records_df).withColumn(
        "payload", F.when(F.col("text").isNull(), F.col("payload"))
    )


def store_predictions(
    batch: Batch, messages: DataFrame, table: Table, score: Scorer = already_scored
) -> None:
    """Score and append valid messages. On replay, only messages missing from the table are scored."""

    def predict(new_df: DataFrame) -> DataFrame:
        return to_prediction_rows(score(new_df)).withColumn(
            "batch_no", F.lit(batch.number)
        )

    batch.append(with_day(messages), table, ["day", "msg_offset"], predict)


def store_rejects(batch: Batch, decoded_df: DataFrame, table: Table) -> None:
    batch.append(
        invalid_records(decoded_df).withColumn("batch_no", F.lit(batch.number)),
        table,
        ["msg_offset"],
    )


def start_scoring(
    topic: Topic,
    score: Scorer,
    predictions: Table,
    rejects: Table,
    options: RunOptions,
    on_stored: Callable[[Batch, DataFrame], None] | None = None,
    required_columns: Sequence[str] = ("sentiment", "sent_at"),
) -> StreamingQuery:
    """Append valid messages to ``predictions`` and invalid records to ``rejects``, exactly once.

    The tables are created if missing and must be fed by this topic only, because their rows are keyed by offset.
    ``on_stored`` is called with each batch and its decoded records after both writes, before the checkpoint commit.
    The records include ``prediction``, ``model_version`` and any ``OPTIONAL_COLUMNS`` listed in ``required_columns``.
    """
    spark = predictions.spark
    predictions.create(PREDICTIONS)
    rejects.create(REJECTS)
    unused_columns = [
        name
        for name in OPTIONAL_COLUMNS
        if not on_stored or name not in required_columns
    ]

    def store_batch(batch: Batch) -> None:
        with cached(decode_batch(batch).drop(*unused_columns)) as decoded_df:
            # Concurrent writes would both miss the cache and decode the same records on different executors.
            store_predictions(batch, valid_messages(decoded_df), predictions, score)
            store_rejects(batch, decoded_df, rejects)

    def store_batch_with_callback(batch: Batch) -> None:
        """Store the batch and call ``on_stored``. Both use the predictions, so the records are cached after scoring."""
        with cached(score(decode_batch(batch)).drop(*unused_columns)) as scored_df:
            store_predictions(batch, valid_messages(scored_df), predictions)
            store_rejects(batch, scored_df, rejects)
            on_stored(batch, scored_df)

    return consume_topic(
        spark, topic, store_batch_with_callback if on_stored else store_batch, options
    )


def start_dead_letters(
    topic: Topic, rejects: Table, options: RunOptions
) -> StreamingQuery:
    """Start a query that only writes invalid records to the dead-letter table. No model is required."""
    rejects.create(REJECTS)
    return consume_topic(
        rejects.spark,
        topic,
        lambda batch: store_rejects(batch, decode_batch(batch), rejects),
        options,
    )


def start_forwarding(
    spark: SparkSession, topic: Topic, score: Scorer, target: Topic, options: RunOptions
) -> StreamingQuery:
    """Publish every message that is predicted toxic to ``target``, as JSON matching ``FORWARDED_SCHEMA``."""

    def forward_batch(batch: Batch) -> None:
        toxic_df = score(valid_messages(decode_batch(batch))).filter(
            F.col("prediction") == TOXIC
        )
        message = F.struct("msg_offset", F.col("id").alias("ID"), "text", "probability")
        target.publish(
            toxic_df.select(to_payload(message).alias("payload")),
            f"{batch.stream_id}-{batch.number}",
        )

    return consume_topic(spark, topic, forward_batch, options)


def read_forwarded(spark: SparkSession, target: Topic) -> DataFrame:
    """Read forwarded messages, deduplicated by source offset in case the broker received one twice."""
    message = F.from_json(F.col("payload").cast("string"), FORWARDED_SCHEMA)
    messages = target.read(spark).select(message.alias("message")).select("message.*")
    return messages.withColumnRenamed("ID", "id").dropDuplicates(["msg_offset"])
