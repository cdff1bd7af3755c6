"""Row numbering and top-k selection that avoid processing an entire group in a single task.

A corpus has two classes, so a window partitioned by class would use two tasks regardless of cluster size.
These operators range-partition the data by sort key instead. Partitions are processed independently, and
combining the results takes only one summary row per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.operators.frames import (
    broadcast_if_small,
    partition_count,
    target_partition_count,
)
from tonewatch.session import materialize

MAX_HEAP_ROWS = 100_000
MAX_MERGE_ROWS = 2_000_000
# Spark estimates range boundaries from about a million sampled rows, too few to support more partitions than this.
MAX_SLICES = 100_000


def range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort ascending, nulls first, into at least as many partitions as the input.

    The source partition ID is the last range key, so even duplicates of one row are spread across partitions.
    The partition count is explicit because duplicates compress so well that Spark would otherwise coalesce them again.
    """
    num_partitions = min(
        target_partition_count(df.sparkSession, partition_count(df)) or 1, MAX_SLICES
    )
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *keys, "_origin")
    return partitioned_df.sortWithinPartitions(*keys).drop("_origin")


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_num`` in ascending order (nulls first) and ``group_size``.

    ``within`` lists the grouping columns, such as the class label. Numbering restarts for each group.
    """
    position_cols = {"_slice": F.spark_partition_id(), "_index": index_in_partition()}
    sorted_df = materialize(
        range_partition_and_sort(df, [*within, *order_by]).withColumns(position_cols)
    )
    group_window = Window.partitionBy(*within)
    partition_stats_df = sorted_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("n"), F.min("_index").alias("first")
    )
    offsets_df = partition_stats_df.select(
        *within,
        "_slice",
        (
            F.sum("n").over(group_window.orderBy("_slice"))
            - F.col("n")
            - F.col("first")
            + 1
        ).alias("_shift"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    # Wrap the join key in a struct to make the join null-safe for the grouping columns.
    key = F.struct(*within, "_slice").alias("_key")
    joined_df = sorted_df.select("*", key).join(
        broadcast_if_small(offsets_df).select(key, "_shift", "group_size"), "_key"
    )
    return joined_df.select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias("row_num"), "group_size"
    )


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, scaling to any input size and limit.

    A plain sort and limit sends ``limit`` rows from every partition to one task. If that is too many, the
    per-partition top rows are tree-reduced first. A limit too large for a heap uses a row number filter instead.
    """
    if limit > MAX_HEAP_ROWS:
        return (
            number_rows(df, order_by)
            .filter(F.col("row_num") <= limit)
            .select(*df.columns)
        )
    num_partitions = partition_count(df)
    while num_partitions * limit > MAX_MERGE_ROWS:
        num_partitions = math.ceil(num_partitions * limit / MAX_MERGE_ROWS)
        indexed_df = df.sortWithinPartitions(*order_by).withColumn(
            "_index", index_in_partition()
        )
        df = (
            indexed_df.filter(F.col("_index") < limit)
            .drop("_index")
            .repartition(num_partitions)
        )
    return df.orderBy(*order_by).limit(limit)


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows per group, with their 1-based rank in ``place``.

    For limits up to 1,000, Spark applies the limit to each partition before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= places)


def top_per_array(
    exploded_df: DataFrame, position: str, order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` elements per exploded array, like ``top_per_group`` but without a shuffle.

    The input must be the complete output of ``posexplode`` in its original order. Each array's elements are then
    contiguous, so sorting within an array preserves its start index.
    """
    start_index = index_in_partition() - F.col(position)
    sorted_df = exploded_df.withColumn("_first", start_index).sortWithinPartitions(
        "_first", *order_by
    )
    rank = (index_in_partition() - F.col("_first") + 1).cast("int")
    return (
        sorted_df.withColumn("place", rank)
        .filter(F.col("place") <= places)
        .drop("_first")
    )


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches over consecutive ranges of a non-null column, without sorting."""
    data_type = df.schema[order_by].dataType
    fractions = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        fractions
        and df.agg(
            F.percentile_approx(order_by, fractions, 100).cast("array<string>")
        ).first()[0]
    )
    batches = []
    for boundary in boundaries or ():
        in_batch = F.col(order_by) <= F.lit(boundary).cast(data_type)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


def index_in_partition() -> Column:
    """Return the 0-based row index within a partition, from the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
