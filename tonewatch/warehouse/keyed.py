"""Merge-on-read upserts into plain Parquet, whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.quoting import sql_qualified_name
from tonewatch.operators.frames import align_schema, parse_schema
from tonewatch.paths import SharedPath
from tonewatch.warehouse.catalog import Table, TableSpec

STREAM_ID_FILE = "_stream_id"


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are merged.

    ``aggregates`` maps each non-key column of ``schema`` to ``sum``, ``min`` or ``max``.
    The view selects the SQL expressions in ``shown`` from ``source``, where ``{merged}`` expands to the merged rows.
    """

    schema: str
    aggregates: Mapping[str, str]
    shown: Sequence[str]
    source: str = "{merged}"

    @property
    def keys(self) -> list[str]:
        return [
            name
            for name in parse_schema(self.schema).names
            if name not in self.aggregates
        ]

    @property
    def merged(self) -> list[str]:
        return [
            f"{agg_func}({name}) AS {name}"
            for name, agg_func in self.aggregates.items()
        ]


class KeyedTable:
    """A table with one row per key, loaded in numbered batches by a single writer and created if missing.

    Readers query the view ``name``, which merges the active partitions of ``<name>_parts``. Each partition holds a
    range of batches. The view is updated last, so a failed upsert leaves the existing rows in place.
    """

    def __init__(self, spark: SparkSession, name: str, rule: MergeRule) -> None:
        self.spark = spark
        self.name = name
        self._rule = rule
        self._parts = Table(spark, f"{name}_parts").create(
            TableSpec(f"{rule.schema}, batches string", "batches")
        )
        self._folder = self._parts.folder()
        self._current: list[range] = []
        for partition in self._stored_parts():
            self._make_current(partition)
        self._point_view()

    def read(self) -> DataFrame:
        return Table(self.spark, self.name).read()

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, stream_id: str = ""
    ) -> None:
        """Insert new keys and update existing ones. Repeating the last batch id is a no-op.

        Batch ids are scoped to a stream, so the table only accepts writes from the stream that first wrote to it.
        """
        stream_id_path = self._folder / STREAM_ID_FILE
        if not self._current:
            stream_id_path.write_text(stream_id)
        elif stream_id != (
            stream_id_path.read_text() if stream_id_path.exists() else ""
        ):
            raise ValueError(
                f"{self.name} is filled by another stream; it belongs to another checkpoint"
            )
        next_batch_id = self._current[-1].stop if self._current else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id == next_batch_id - 1:
            return
        if batch_id < next_batch_id:
            raise ValueError(
                f"{self.name} is past batch {batch_id}; it belongs to another checkpoint"
            )

        partitions_to_compact = self._parts_to_absorb()
        partition = range(
            partitions_to_compact[0].start if partitions_to_compact else next_batch_id,
            batch_id + 1,
        )
        combined_df = align_schema(df, self._rule.schema).union(
            self.spark.sql(self._select(partitions_to_compact))
        )
        staging_path = self._folder.draft()
        combined_df.groupBy(*self._rule.keys).agg(
            *map(F.expr, self._rule.merged)
        ).write.parquet(str(staging_path))
        staging_path.rename(self._folder_of(partition))
        self._make_current(partition)
        self._point_view()

    def superseded_folders(self) -> list[str]:
        """Return the partition directories superseded by compaction, which a retention policy may remove."""
        return [
            str(self._folder_of(partition))
            for partition in self._stored_parts()
            if partition not in self._current
        ]

    def _parts_to_absorb(self) -> list[range]:
        """Select the partitions to compact, keeping the partition count low.

        Compaction starts at the first partition that is no larger than all newer partitions combined.
        """
        sizes = [self._folder_of(partition).size() for partition in self._current]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return self._current[next(eligible_indices, len(sizes)) :]

    def _make_current(self, partition: range) -> None:
        self._current = [
            *(
                existing
                for existing in self._current
                if existing.stop <= partition.start
            ),
            partition,
        ]

    def _point_view(self) -> None:
        query = self._select(self._current)
        if self._current:
            partition_clause = (
                f"PARTITION (batches = '{_format_range(self._current[-1])}')"
            )
            self.spark.sql(
                f"ALTER TABLE {sql_qualified_name(self._parts.name)} ADD IF NOT EXISTS {partition_clause}"
            )
        if len(self._current) > 1:
            keys = ", ".join(self._rule.keys)
            query = f"SELECT {keys}, {', '.join(self._rule.merged)} FROM ({query}) GROUP BY {keys}"
        select_list = ", ".join(self._rule.shown)
        source = self._rule.source.format(merged=f"({query})")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_qualified_name(self.name)} AS SELECT {select_list} FROM {source}"
        )

    def _select(self, partitions: Sequence[range]) -> str:
        predicate = (
            " OR ".join(
                f"batches = '{_format_range(partition)}'" for partition in partitions
            )
            or "false"
        )
        return f"SELECT * EXCEPT (batches) FROM {sql_qualified_name(self._parts.name)} WHERE {predicate}"

    def _stored_parts(self) -> list[range]:
        """Return the batch ranges of all stored partitions, in write order."""
        partitions = (
            range(*map(int, name.removeprefix("batches=").split("-")))
            for name in self._folder.names()
        )
        return sorted(partitions, key=lambda partition: partition.stop)

    def _folder_of(self, partition: range) -> SharedPath:
        return self._folder / f"batches={_format_range(partition)}"


def _format_range(batch_range: range) -> str:
    return f"{batch_range.start}-{batch_range.stop}"
