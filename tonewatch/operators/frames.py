"""General DataFrame helpers for schema alignment, unions, partitioning, counts and bounded collects."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tonewatch.functions.numeric import safe_divide
from tonewatch.functions.quoting import sql_name

MAX_BROADCAST_ROWS = 1_000_000
MAX_TASKS_PER_SPLIT = 64


@cache
def parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def align_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null and dropping extra ones."""
    existing_cols = set(rows.columns)

    def build_cast_expr(field: StructField) -> str:
        name = sql_name(field.name)
        return f"CAST({name if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {name}"

    return rows.selectExpr(
        *map(
            build_cast_expr, parse_schema(schema) if isinstance(schema, str) else schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    struct_type = parse_schema(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )


def collect_bounded(rows: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect a result of at most ``max_rows`` rows to the driver as an Arrow table.

    A larger result raises ``ValueError`` instead of being truncated or collected in full.
    """
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {what}")
    return table


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; otherwise return it unchanged for a shuffle join.

    Assumes fixed-width columns, since only the row count is checked.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def partition_count(rows: DataFrame) -> int:
    return rows.rdd.getNumPartitions()


def target_partition_count(spark: SparkSession, num_splits: int) -> int:
    """Return a partition count of at least one per input split, increased to use all cores.

    The increase is capped so that a small input on a large cluster does not create thousands of tasks.
    """
    return max(
        num_splits,
        min(spark.sparkContext.defaultParallelism, MAX_TASKS_PER_SPLIT * num_splits),
    )


def spread(
    rows: DataFrame,
    keep_close: str | None = None,
    min_task_rows: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition a scan that has fewer input splits than there are cores. Large scans are not shuffled.

    ``keep_close`` names a column to range-partition by. ``min_task_rows`` sets the approximate minimum rows per
    partition, which triggers a count before repartitioning unless ``n_rows`` is provided.
    """
    num_splits = partition_count(rows)
    num_partitions = target_partition_count(rows.sparkSession, num_splits)
    if min_task_rows and num_partitions > num_splits:
        num_partitions = min(
            num_partitions,
            (rows.count() if n_rows is None else n_rows) // min_task_rows,
        )
    if num_partitions <= num_splits:
        return rows
    return (
        rows.repartitionByRange(num_partitions, keep_close)
        if keep_close
        else rows.repartition(num_partitions)
    )


def evaluate_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer cannot inline it into downstream filters."""
    return rows.withColumn(col_name, F.explode(F.array(expr)))


def count_combinations(
    rows: DataFrame, dimensions: Mapping[str, Sequence]
) -> DataFrame:
    """Count rows as ``n`` for every combination of the given column values, with 0 for missing combinations."""
    keys_df = rows.select(*dimensions)
    for name, values in dimensions.items():
        keys_df = keys_df.filter(F.col(name).isin(*values))
    all_keys_df = create_small_df(
        rows.sparkSession,
        itertools.product(*dimensions.values()),
        keys_df.schema.toDDL(),
    )
    observed_df = keys_df.withColumn("n", F.lit(1))
    return (
        observed_df.unionByName(all_keys_df.withColumn("n", F.lit(0)))
        .groupBy(*dimensions)
        .agg(F.sum("n").alias("n"))
    )


def share_within_group(*group_cols: str) -> Column:
    """Return each ``count_combinations`` row's share of its group's total ``n``, or 0 if that total is 0."""
    return safe_divide("n", F.sum("n").over(Window.partitionBy(*group_cols)))
