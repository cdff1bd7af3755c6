"""Streaming jobs run against a replay of the archived topic."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.clock import timestamp_ntz_literal
from tonewatch.jobs.score import get_rejects_table, score
from tonewatch.operators.frames import partition_count
from tonewatch.operators.messages import decode_messages
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.sources.topics import Topic
from tonewatch.streaming import runner
from tonewatch.streaming.learning import start_online_training
from tonewatch.streaming.live_tables import (
    DAILY_METRICS,
    HOURLY_TOXICITY,
    TWEET_COUNTS,
    LiveTable,
)
from tonewatch.streaming.runner import RunOptions, run_until_caught_up
from tonewatch.streaming.scoring import (
    Scorer,
    VersionedScorer,
    make_static_scorer,
    read_forwarded,
    start_dead_letters,
    start_forwarding,
)
from tonewatch.streaming.windows import producer_runs, build_toxicity_alerts

SHORT_INTERVAL = "100 milliseconds"
SLOW_BATCHES = 3


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset and return all records."""
    records = _run_to_completion(Inputs(spark, data_dir).topic().stream(spark))
    return records.select(
        "msg_offset",
        "producer_id",
        "appended_at",
        F.hex("payload").alias("payload_hex"),
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score messages directly in the streaming plan, producing one row per valid message."""
    inputs = Inputs(spark, data_dir)
    records = inputs.topic().stream(spark)
    parallelism = spark.sparkContext.defaultParallelism
    if partition_count(inputs.table("topic_messages")) < parallelism:
        records = records.repartition(parallelism, "msg_offset")
    scored = inputs.current_model().score(decode_messages(records), "text")
    return _run_to_completion(
        scored.select("msg_offset", "margin", "probability", "prediction")
    )


def _run_to_completion(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    workspace = Workspace(spark)
    writer = stream.writeStream.format("parquet").option(
        "path", workspace.path("output")
    )
    run_until_caught_up(runner.start(writer, workspace.run_options()))
    return spark.read.schema(stream.schema).parquet(workspace.path("output"))


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model active at its append time, publishing the latest model mid-stream."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    records = inputs.table("topic_messages")
    models = sorted(inputs.models(), key=lambda model: model.saved_at)
    topic = workspace.topic()
    predictions = workspace.table("predictions")
    registry = workspace.registry(*models[:-1])

    query = score(
        spark,
        topic,
        registry.path,
        predictions.name,
        workspace.run_options(SHORT_INTERVAL),
        refresh=True,
    )
    try:
        if models:
            before_latest_model = F.col("appended_at") < timestamp_ntz_literal(
                models[-1].saved_at
            )
            topic.append_records(records.filter(before_latest_model))
            query.processAllAvailable()
            registry.publish(models[-1])
            records = records.filter(~before_latest_model)
        topic.append_records(records)
    finally:
        run_until_caught_up(query)
    return predictions.read().select(
        "msg_offset", "id", "model_version", "toxicity_prediction"
    )


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter table of invalid records, with their rejection reasons and raw payloads."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    rejects = workspace.table("rejects")
    _run_with_restart(
        inputs, workspace, partial(start_dead_letters, inputs.topic(), rejects)
    )
    return rejects.read().select(
        "msg_offset", "producer_id", "reason", F.hex("payload").alias("payload_hex")
    )


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process up to a fifth of the backlog per micro-batch and return each record's batch number and prediction."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    options = workspace.run_options(
        SHORT_INTERVAL, max_records=_batch_size_for(inputs, 5)
    )
    return _score_in_runs(inputs, workspace, inputs.topic(), options).select(
        "msg_offset", "batch_no", "toxicity_prediction"
    )


def stream_slow_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score three records at one per second, then restart and catch up at a fifth of the topic per micro-batch."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    workspace.topic().append_records(inputs.table("topic_messages"))
    throttled = workspace.run_options(
        "1 second", max_records=1, max_batches=SLOW_BATCHES
    )
    records = _score_in_runs(
        inputs,
        workspace,
        workspace.topic(),
        throttled,
        workspace.run_options(max_records=_batch_size_for(inputs, 5)),
    )
    run_no = F.when(F.col("batch_no") < SLOW_BATCHES, 1).otherwise(2).alias("run_no")
    return records.select("msg_offset", run_no, "batch_no", "toxicity_prediction")


def _score_in_runs(
    inputs: Inputs, workspace: Workspace, topic: Topic, *run_options: RunOptions
) -> DataFrame:
    """Run the scoring job once per set of options and return the union of predictions and rejected records."""
    model_path = workspace.save_model(inputs.current_model())
    predictions = workspace.table("predictions")
    for options in run_options:
        run_until_caught_up(
            score(inputs.spark, topic, model_path, predictions.name, options)
        )
    return predictions.read().unionByName(
        get_rejects_table(predictions).read(), allowMissingColumns=True
    )


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and then train on each micro-batch. Return one row per batch comparing the online and frozen models."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    model = inputs.current_model()
    options = workspace.run_options(max_records=_batch_size_for(inputs, 3))
    tables = [workspace.table(name) for name in ("predictions", "rejects", "progress")]
    run_until_caught_up(
        start_online_training(
            inputs.topic(), workspace.registry(model), model.version, *tables, options
        )
    )
    return tables[-1].read()


def _batch_size_for(inputs: Inputs, num_batches: int) -> int:
    """Return the batch size needed to process the whole topic in at most ``num_batches`` micro-batches."""
    return max(1, math.ceil(inputs.table("topic_messages").count() / num_batches))


def stream_forward_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward messages predicted toxic to a moderation topic and return its contents."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    scorer = make_static_scorer(inputs.current_model())
    moderation_topic = workspace.topic("moderation")
    _run_with_restart(
        inputs,
        workspace,
        partial(start_forwarding, spark, inputs.topic(), scorer, moderation_topic),
    )
    return read_forwarded(spark, moderation_topic)


def stream_hourly_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of message counts and toxic share per event-time hour, including late-arriving data."""
    return _live_table(Inputs(spark, data_dir), HOURLY_TOXICITY)


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of daily accuracy, precision, recall and F1 for each serving model."""
    inputs = Inputs(spark, data_dir)
    return _live_table(
        inputs,
        DAILY_METRICS,
        VersionedScorer(Workspace(spark).registry(*inputs.models())),
    )


def stream_tweet_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of message count, toxic count and latest prediction per tweet ID."""
    return _live_table(Inputs(spark, data_dir), TWEET_COUNTS)


def stream_toxicity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each one-hour sliding window with at least ten messages, at least 70% of them toxic."""
    return _live_table(Inputs(spark, data_dir), build_toxicity_alerts())


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records by producer, splitting on gaps over 30 minutes, and count invalid and toxic records."""
    return _live_table(Inputs(spark, data_dir), producer_runs())


def _live_table(
    inputs: Inputs, table: LiveTable, scorer: Scorer | None = None
) -> DataFrame:
    workspace = Workspace(inputs.spark)
    scorer = scorer or make_static_scorer(inputs.current_model())
    output_table = workspace.table("live")
    _run_with_restart(
        inputs,
        workspace,
        partial(table.start, inputs.spark, inputs.topic(), scorer, output_table.name),
    )
    return output_table.read()


def _run_with_restart(
    inputs: Inputs, workspace: Workspace, start: Callable[[RunOptions], StreamingQuery]
) -> None:
    """Run a job on the first half of the topic, then restart it for the rest. The archive is read in place."""
    batch_size = _batch_size_for(inputs, 2)
    for max_batches in (1, None):
        run_until_caught_up(
            start(
                workspace.run_options(max_records=batch_size, max_batches=max_batches)
            )
        )
