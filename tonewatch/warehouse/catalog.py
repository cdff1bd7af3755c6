"""Parquet tables in the Spark catalog."""

from __future__ import annotations

import secrets
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewatch.functions.quoting import sql_qualified_name, sql_string
from tonewatch.operators.frames import align_schema, parse_schema, partition_count
from tonewatch.paths import SharedPath
from tonewatch.session import run_in_parallel, session_settings

REWRITES_FOLDER = "_rewrites"
VERIFIED_MARKER = "_VERIFIED"
# Attempt id that names the staging directory for inserts. With the default, which is 0 in every application, an
# insert would also commit the files that a killed insert left there.
STAGING_NUMBER = 1 + secrets.randbits(30)

# Maps input rows one-to-one to the rows that a table stores, preserving their keys.
DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and optional partition column."""

    schema: str
    partition_by: str | None = None


PROCESSED_DATA = TableSpec("_c0 string, sentiment int, tweet string")
PREDICTIONS = TableSpec(
    "id string, text string, toxicity_prediction int, msg_offset bigint, model_version bigint, "
    "previous_prediction int, batch_no bigint, day date",
    partition_by="day",
)
REJECTS = TableSpec(
    "msg_offset bigint, producer_id bigint, appended_at timestamp_ntz, reason string, payload binary, batch_no bigint"
)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_qualified_name(name)}{location_clause}"
    )


def rows_per_day(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("day").count().collect())


@dataclass(frozen=True)
class Table:
    """A catalog table, named ``table`` or ``database.table``."""

    spark: SparkSession
    name: str

    def create(self, spec: TableSpec) -> Table:
        """Create the database, table and columns if missing. Re-register existing files if the catalog was lost."""
        if self.spark.catalog.tableExists(self.name):
            self._add_missing_columns(spec.schema)
            return self

        database, _, table_name = self.name.rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        create_database(self.spark, database)
        table_path = self._location("DATABASE", database) / table_name.lower()
        path_existed = table_path.exists()
        table_path.make_folder()
        partitioning = (
            f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {sql_qualified_name(self.name)} ({spec.schema}) USING parquet "
            f"{partitioning} LOCATION {sql_string(str(table_path))}"
        )
        if path_existed and spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
            for rewrite_path in self._rewrites():
                self._switch_to(rewrite_path)
        return self

    def folder(self) -> SharedPath:
        return self._location("TABLE", self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that rows added by other sessions and running streams are included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def write(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Append to or overwrite the table. Columns are matched by name, and missing columns are filled with null."""
        with session_settings(
            rows.sparkSession,
            {"mapreduce.job.application.attempt.id": str(STAGING_NUMBER)},
        ):
            align_schema(rows, self.spark.table(self.name).schema).write.insertInto(
                self.name, overwrite
            )

    def append_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: DataFrameTransform = lambda rows: rows,
    ) -> None:
        """Append the rows whose keys are not yet in the table, scanning only the incoming key range.

        ``transform`` is applied only to the missing rows, which avoids expensive work on rows already stored.
        """
        if any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            # An insert commits its files before it registers their partitions, and may have failed in between.
            self.spark.catalog.recoverPartitions(self.name)
        bounds = rows.agg(*(F.struct(F.min(key), F.max(key)) for key in keys)).first()
        existing_df = self.read().select(*keys)
        for key, (lower, upper) in zip(keys, bounds):
            existing_df = existing_df.filter(F.col(key).between(lower, upper))
        # An insert nearly always writes all of its rows or none, and in both cases only the keys need a shuffle.
        n_keys, n_missing = _count_keys(rows.select(*keys), existing_df)
        if n_missing:
            self.write(
                transform(
                    rows
                    if n_missing == n_keys
                    else rows.join(existing_df.distinct(), list(keys), "left_anti")
                )
            )

    def replace_days(
        self,
        rows: DataFrame,
        counts_before: Mapping[date, int],
        counts_after: Mapping[date, int],
    ) -> None:
        """Replace day partitions with ``rows`` if old and new row counts match ``counts_before`` and ``counts_after``.

        The rows are written to a new directory, then each partition's location is updated in the catalog. The swap is
        atomic per partition, even on failure. Old files are retained for in-flight readers. Nothing else should
        write to these partitions; the row count check detects concurrent writes made during the rewrite.
        """
        if not counts_before:
            return
        rewrite_path = self.folder() / REWRITES_FOLDER / str(time.time_ns())
        schema = self.spark.table(self.name).schema
        align_schema(rows, schema).write.partitionBy("day").parquet(str(rewrite_path))
        old_df = self.read().filter(F.col("day").isin(*counts_before))
        new_df = self.spark.read.schema(schema).parquet(str(rewrite_path))
        actual_counts = run_in_parallel(
            self.spark, [partial(rows_per_day, old_df), partial(rows_per_day, new_df)]
        )
        if actual_counts != [counts_before, counts_after]:
            raise RuntimeError(
                f"{self.name} is unchanged: expected rows per day {[counts_before, counts_after]}, found {actual_counts}"
            )
        (rewrite_path / VERIFIED_MARKER).write_text("")
        self._switch_to(rewrite_path)

    def superseded_folders(self) -> list[str]:
        """Return the partition directories superseded by a later rewrite, which a retention policy may remove."""
        paths_by_partition = defaultdict(list)
        for base_path in (self.folder(), *self._rewrites()):
            for name in base_path.names():
                paths_by_partition[name].append(f"{base_path}/{name}")
        superseded = []
        for name, paths in paths_by_partition.items():
            if len(paths) > 1:
                superseded += paths[
                    : paths.index(
                        str(self._location("TABLE", self.name, _partition_clause(name)))
                    )
                ]
        return superseded

    def _add_missing_columns(self, schema: str) -> None:
        existing_columns = self.spark.table(self.name).columns
        missing_fields = StructType(
            [
                field
                for field in parse_schema(schema)
                if field.name not in existing_columns
            ]
        )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {sql_qualified_name(self.name)} ADD COLUMNS ({missing_fields.toDDL()})"
            )

    def _rewrites(self) -> list[SharedPath]:
        """Return the verified output directories of ``replace_days``, oldest first."""
        base_path = self.folder() / REWRITES_FOLDER
        return [
            base_path / name
            for name in base_path.names()
            if (base_path / name / VERIFIED_MARKER).exists()
        ]

    def _switch_to(self, rewrite_path: SharedPath) -> None:
        alter_sql = f"ALTER TABLE {sql_qualified_name(self.name)}"
        partition_names = rewrite_path.names()
        if partition_names:
            self.spark.sql(
                f"{alter_sql} ADD IF NOT EXISTS {' '.join(map(_partition_clause, partition_names))}"
            )
        for name in partition_names:
            self.spark.sql(
                f"{alter_sql} {_partition_clause(name)} SET LOCATION {sql_string(f'{rewrite_path}/{name}')}"
            )

    def _location(self, object_type: str, name: str, partition: str = "") -> SharedPath:
        details = self.spark.sql(
            f"DESCRIBE {object_type} EXTENDED {sql_qualified_name(name)} {partition}"
        ).collect()
        return SharedPath(
            self.spark,
            next(row[1] for row in details if row[0] == "Location" and "/" in row[1]),
        )


def _count_keys(incoming_df: DataFrame, existing_df: DataFrame) -> tuple[int, int]:
    """Return the number of distinct incoming keys, and how many of them are missing from ``existing_df``."""
    keys = incoming_df.columns
    combined_df = incoming_df.withColumn("_offered", F.lit(True)).union(
        existing_df.withColumn("_offered", F.lit(False))
    )
    # Keys compress so well that Spark would otherwise coalesce them into a few large partitions.
    by_key = combined_df.repartition(partition_count(combined_df) or 1, *keys).groupBy(
        *keys
    )
    key_flags_df = by_key.agg(
        F.some("_offered").alias("_offered"), F.every("_offered").alias("_missing")
    )
    return key_flags_df.agg(F.count_if("_offered"), F.count_if("_missing")).first()


def _partition_clause(folder_name: str) -> str:
    """Build the SQL PARTITION clause for a directory name such as ``day=2025-03-24``."""
    column, value = folder_name.split("=")
    return f"PARTITION ({column} = {sql_string(value)})"
