"""Message topics backed by Kafka, or by a folder when no broker is available.

Both expose their records as a log with ``LOG_SCHEMA``, so jobs are independent of the transport. For topics with
multiple partitions, the high bits of ``msg_offset`` encode the partition and the low bits the offset within it.
"""

from __future__ import annotations

import itertools
import json
import uuid
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.clock import instant_to_ntz, timestamp_ntz_literal, utc_now
from tonewatch.operators.frames import align_schema
from tonewatch.operators.ranking import index_in_partition
from tonewatch.paths import SharedPath
from tonewatch.session import shared_root
from tonewatch.sources.backlog import FolderConsumer, watch_files

LOG_SCHEMA = (
    "msg_offset bigint, producer_id bigint, appended_at timestamp_ntz, payload binary"
)
DEFAULT_FILE_RECORDS = 1_000_000
STAGING_FOLDER = "_drafts"
HEAD_FILE = "_head.json"
# Scoring takes about a second per megabyte, so even a single file should be split across several tasks.
ROW_GROUP_BYTES = 4 << 20
OFFSET_BITS = 48
KAFKA_TASK_RECORDS = 500_000
# The default limits cap a batch at about a minute of work per core, regardless of backlog size.
BATCH_RECORDS_PER_CORE = 2_000_000
BATCH_BYTES_PER_CORE = 64 << 20


class BatchSource(Protocol):
    """A source of micro-batches: ``stream`` triggers each batch, and ``take`` returns its records.

    ``taken`` is the record count of the latest batch, if known without reading it.
    """

    stream: DataFrame
    knows_its_end: bool
    taken: int | None

    def take(self, batch_df: DataFrame, batch_id: int) -> DataFrame: ...


@dataclass(frozen=True)
class DirectBatchSource:
    """A batch source that passes the stream's micro-batches through unchanged."""

    stream: DataFrame
    knows_its_end: bool = True
    taken = None

    def take(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all records as a stream, for queries that don't depend on record order."""

    def intake(
        self,
        spark: SparkSession,
        checkpoint: str,
        max_records: int | None,
        max_batches: int | None,
    ) -> BatchSource:
        """Return an ordered batch source resuming from the checkpoint. ``max_records`` or a default caps each batch."""

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append the ``payload`` column as unkeyed messages. ``delivery`` identifies the write across retries."""


def open_topic(address: str) -> Topic:
    """Open a Kafka topic (``kafka://host:port[,host:port]/name``) or a folder topic (``path[?file_records=N]``)."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.lstrip("/"))
    return FolderTopic(
        address.partition("?")[0],
        **{name: int(value) for name, value in parse_qsl(parts.query)},
    )


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer log stored as Parquet files of at most ``file_records`` records each.

    Each write is committed as a subfolder by an atomic rename. A small head file tracks the latest commit and the next
    offset, so publishing cost is independent of log size and retrying the latest delivery is idempotent.
    """

    path: str
    file_records: int = DEFAULT_FILE_RECORDS

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = (
            watch_files(spark)
            .schema(LOG_SCHEMA)
            .option("maxBytesPerTrigger", default_batch_bytes(spark))
        )
        return reader.parquet(str(self._folder(spark)))

    def intake(
        self,
        spark: SparkSession,
        checkpoint: str,
        max_records: int | None,
        max_batches: int | None,
    ) -> BatchSource:
        limit = default_batch_records(spark) if max_records is None else max_records
        return FolderConsumer(
            spark, str(self._folder(spark)), LOG_SCHEMA, checkpoint, limit, max_batches
        )

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append messages with contiguous offsets. Payloads are staged first, so task retries cannot change counts."""
        spark = messages.sparkSession
        head = self._head(spark)
        if delivery is not None and delivery == head["delivery"]:
            return
        indexed_df = messages.select(
            "payload",
            F.spark_partition_id().alias("part"),
            index_in_partition().alias("place"),
        )
        with shared_root(spark).working_folder() as folder:
            indexed_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                f"{folder}/payloads"
            )
            staged_df = spark.read.schema(indexed_df.schema).parquet(
                f"{folder}/payloads"
            )
            counts = dict(staged_df.groupBy("part").count().collect())
            partition_sizes = (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0) + 1)
            )
            *start_offsets, end_offset = itertools.accumulate(
                partition_sizes, initial=head["next_offset"]
            )
            offset = F.from_json(F.lit(json.dumps(start_offsets)), "array<bigint>")[
                F.col("part")
            ] + F.col("place")
            records = staged_df.withColumns(
                {"msg_offset": offset, "appended_at": timestamp_ntz_literal(utc_now())}
            )
            self._commit(spark, self._draft(records), head, end_offset, delivery)

    def append_records(self, records: DataFrame) -> None:
        """Append records with preassigned offsets, which must be unique but may be in any order."""
        spark = records.sparkSession
        observation = Observation()
        observed_df = align_schema(records, LOG_SCHEMA).observe(
            observation, F.max("msg_offset").alias("last")
        )
        head = self._head(spark)
        staging_path = self._draft(observed_df)
        end_offset = _end_offset(observation.get["last"])
        self._commit(
            spark,
            staging_path,
            head,
            max(end_offset, head["next_offset"]),
            delivery=None,
        )

    def _draft(self, records: DataFrame) -> SharedPath:
        staging_path = (
            self._folder(records.sparkSession) / STAGING_FOLDER / uuid.uuid4().hex
        )
        write_options = {
            "maxRecordsPerFile": self.file_records,
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        align_schema(records, LOG_SCHEMA).write.options(**write_options).parquet(
            str(staging_path)
        )
        return staging_path

    def _commit(
        self,
        spark: SparkSession,
        staging_path: SharedPath,
        head: dict,
        end_offset: int,
        delivery: str | None,
    ) -> None:
        """Write both the old and new head, then rename the staged folder. The new head applies only after the rename."""
        folder = self._folder(spark)
        name = f"{end_offset - 1:020d}_{uuid.uuid4().hex}"
        commit_metadata = {
            "folder": name,
            "new": {"next_offset": end_offset, "delivery": delivery},
            "old": head,
        }
        (folder / HEAD_FILE).write_text(json.dumps(commit_metadata))
        staging_path.rename(folder / name)

    def _head(self, spark: SparkSession) -> dict:
        folder = self._folder(spark)
        if not (folder / HEAD_FILE).exists():
            last_offset = (
                self.read(spark).agg(F.max("msg_offset")).first()[0]
                if folder.names()
                else None
            )
            return {"next_offset": _end_offset(last_offset), "delivery": None}
        commit_metadata = json.loads((folder / HEAD_FILE).read_text())
        return commit_metadata[
            "new" if (folder / commit_metadata["folder"]).exists() else "old"
        ]

    def _folder(self, spark: SparkSession) -> SharedPath:
        """Return the topic folder, creating it on first use by either a publisher or a subscriber."""
        folder = SharedPath(spark, self.path)
        if not folder.exists():
            folder.make_folder()
        return folder


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default maximum size in bytes of a batch of files."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def default_batch_records(spark: SparkSession) -> int:
    """Return the default maximum number of records per batch."""
    return BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism


def encode_log_offset(partition: Column, offset: Column) -> Column:
    """Pack ``partition`` and ``offset`` into a single ``msg_offset``."""
    return F.shiftleft(partition.cast("bigint"), OFFSET_BITS) + offset


def decode_log_offset(msg_offset: Column) -> tuple[Column, Column]:
    return F.shiftright(msg_offset, OFFSET_BITS).cast("int"), msg_offset.bitwiseAND(
        (1 << OFFSET_BITS) - 1
    )


def _end_offset(last_offset: int | None) -> int:
    return 0 if last_offset is None else last_offset + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_log(
            spark.read.format("kafka").options(**self.source_options(spark)).load()
        )

    def stream(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        return kafka_records_to_log(
            spark.readStream.format("kafka")
            .options(**self.source_options(spark, max_records))
            .load()
        )

    def intake(
        self,
        spark: SparkSession,
        checkpoint: str,
        max_records: int | None,
        max_batches: int | None,
    ) -> BatchSource:
        if max_batches is not None:
            raise ValueError(
                "only a folder topic can be read for a set number of batches"
            )
        return DirectBatchSource(self.stream(spark, max_records))

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        values = messages.select(F.col("payload").cast("binary").alias("value"))
        values.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.name).save()

    def source_options(
        self, spark: SparkSession, max_records: int | None = None
    ) -> dict[str, str]:
        """Return Kafka source options. Large batches are split into tasks by offset range, even within a partition."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(KAFKA_TASK_RECORDS),
            "maxOffsetsPerTrigger": str(max_records or default_batch_records(spark)),
        }


def kafka_records_to_log(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``LOG_SCHEMA``."""
    log_df = records.select(
        encode_log_offset(F.col("partition"), F.col("offset")).alias("msg_offset"),
        instant_to_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("value").alias("payload"),
    )
    return align_schema(log_df, LOG_SCHEMA)
