"""Shared operator utilities: temporary tables, row keys, and skew-aware joins and pairwise comparisons."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.frames import broadcast_if_small
from tonewatch.session import materialize, session_settings, shared_root

STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared storage, so that it survives executor loss.

    The tables are deleted when the context exits. Use ``keep`` to materialize any result needed afterwards.
    """
    table_ids = itertools.count()
    with shared_root(spark).working_folder() as temp_dir, session_settings(
        spark, STEP_SETTINGS
    ):

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def keep(df: DataFrame) -> DataFrame:
    """Materialize an operator's result in shared storage for the lifetime of the application."""
    with session_settings(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def content_key(*values: Column | str) -> Column:
    """Return a 128-bit content hash to use as a row key, since ids may be null or duplicated."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves)).alias("key")


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``df`` on ``key``, replacing input columns that share a name with a result column."""
    result_cols = [name for name in results.columns if name != "key"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in result_cols
    ]
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(results, "key", "left").select(*passthrough_cols, *result_cols)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per group, for joining back to a DataFrame with potentially skewed keys.

    Spark splits a skewed join only when both sides come directly from a shuffle. Grouping by a struct gives the
    summary its own small shuffle, whereas grouping by the plain keys would put the join in the aggregation's stage.
    """
    summary = df.groupBy(F.struct(*keys).alias("_group")).agg(*aggregates)
    return summary.select("_group.*", *summary.columns[1:])


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    capacity: int,
    wide: bool = False,
) -> DataFrame:
    """Add ``tile`` so that each probe-target pair with equal ``keys`` falls in exactly one tile of bounded size.

    ``is_probe`` distinguishes the two sides. Each is hashed by ``node`` into buckets with a total ``weight`` of about
    ``capacity``, and every row is replicated once per bucket of the other side. Groups missing a side are dropped.

    Set ``wide`` when rows are large enough to justify an extra job that counts the groups. If there are few enough,
    their sizes are broadcast to avoid shuffling the rows. This requires fixed-width key columns.
    """
    is_probe = F.col("is_probe")

    def n_buckets(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, weight)) / capacity)

    sizes = aggregate_for_skew_join(
        df,
        keys,
        n_buckets(is_probe).alias("_probes"),
        n_buckets(~is_probe).alias("_targets"),
    )
    sizes = sizes.dropna(subset=["_probes", "_targets"])
    n_probe = F.col("_probes")
    n_target = F.col("_targets")
    replica = F.col("_other")
    bucket = F.pmod(F.xxhash64("node"), F.when(is_probe, n_probe).otherwise(n_target))
    replicated = df.join(
        broadcast_if_small(sizes) if wide else sizes, list(keys)
    ).withColumn(
        "_other",
        F.explode(
            F.sequence(F.lit(0), F.when(is_probe, n_target).otherwise(n_probe) - 1)
        ),
    )
    tile_id = (
        F.when(is_probe, bucket * n_target + replica)
        .otherwise(replica * n_target + bucket)
        .alias("number")
    )
    # Grouping by the keys and tile number instead of this struct would leave all of a group's tiles in one task.
    return replicated.select(*df.columns, F.struct(*keys, tile_id).alias("tile"))
