"""Helpers for running streaming queries: checkpoints, triggers, rate limits and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch.paths import SharedPath
from tonewatch.sources.topics import BatchSource, Topic
from tonewatch.warehouse.catalog import DataFrameTransform, Table


@dataclass(frozen=True)
class RunOptions:
    """Query options. ``checkpoint`` is the durable checkpoint directory, and ``max_records`` limits the batch size.

    With a trigger ``interval`` such as '10 seconds' the query keeps running; without one it stops once caught up.
    On a file-based topic, a run stops after ``max_batches`` and leaves the remaining backlog for the next run.
    """

    checkpoint: str
    interval: str | None = None
    max_records: int | None = None
    max_batches: int | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``is_replay`` means an earlier run started it and may have written some or all of it.

    ``size`` is the row count, if the source reports it.
    """

    rows: DataFrame
    number: int
    stream_id: str
    is_replay: bool
    size: int | None = None

    def append(
        self,
        df: DataFrame,
        table: Table,
        keys: Sequence[str],
        transform: DataFrameTransform = lambda df: df,
    ) -> None:
        """Idempotently append rows derived from this batch, skipping any that an earlier attempt wrote."""
        if self.is_replay:
            table.append_missing(df, keys, transform)
        else:
            table.write(transform(df))


def start(writer: DataStreamWriter, options: RunOptions) -> StreamingQuery:
    """Start a streaming query from its checkpoint."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def consume_topic(
    spark: SparkSession,
    topic: Topic,
    handler: Callable[[Batch], None],
    options: RunOptions,
) -> StreamingQuery:
    """Call ``handler`` for each batch of a topic. Without an interval, stop the query with ``run_until_caught_up``."""
    source = topic.intake(
        spark, options.checkpoint, options.max_records, options.max_batches
    )
    return start_micro_batch_query(source, handler, options)


def start_micro_batch_query(
    source: BatchSource, handler: Callable[[Batch], None], options: RunOptions
) -> StreamingQuery:
    """Call ``handler`` for each batch. The batch is committed to the checkpoint after the handler returns."""
    spark = source.stream.sparkSession
    started_batch_ids = (SharedPath(spark, options.checkpoint) / "offsets").names()
    if not (options.interval or source.knows_its_end):
        options = replace(options, interval="0 seconds")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        records_df = source.take(batch_df, batch_id)
        handler(
            Batch(
                records_df,
                batch_id,
                stream_id,
                is_replay=str(batch_id) in started_batch_ids,
                size=source.taken,
            )
        )

    return start(source.stream.writeStream.foreachBatch(process_batch), options)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until all available data is processed, then stop the query. Query failures are propagated."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
