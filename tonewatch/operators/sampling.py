"""Corpus capping, balancing, splitting and sampling. Results are independent of row order and partitioning."""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.hashing import digest_to_int, seeded_digest, text_hash_bucket
from tonewatch.functions.labels import CLASSES
from tonewatch.operators.frames import create_small_df, union_all
from tonewatch.operators.ranking import first_rows, number_rows

# Rows per class in the prepared corpus, and how many of them are held out for testing.
DEFAULT_CAP = 10_000
DEFAULT_HOLDOUT = 3_000
DEFAULT_HOLDOUT_SHARE = Fraction(3, 10)
DEFAULT_SEED = 42
TEXT_ORDER = ("tweet", "tweet_id")
HISTOGRAM_DIGITS = 3
DRAWS_PER_TASK = 10_000_000
DRAW_SLOTS = 1 << 18


def cap_per_class(
    corpus: DataFrame, cap: int = DEFAULT_CAP, order_by: Sequence[str] = TEXT_ORDER
) -> DataFrame:
    """Return the first ``cap`` rows of each class (clean and toxic). Smaller classes are kept in full."""
    return union_all(
        first_rows(corpus.filter(F.col("sentiment") == label), order_by, cap)
        for label in CLASSES
    )


def with_shuffle_key(corpus: DataFrame, seed: int) -> DataFrame:
    """Add ``shuffle_key``. Use it as the leading sort key for a seeded random order instead of an alphabetical one."""
    return corpus.withColumn("shuffle_key", seeded_digest(seed, "tweet_id", "tweet"))


def balance_classes(corpus: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Downsample the majority class to the minority class size, keeping its first rows in seeded random order.

    Shuffle keys are uniformly distributed, so a histogram of 4,096 key ranges locates the cutoff. Buckets below
    the cutoff only need a filter, and only the bucket containing it is sorted.
    """
    keyed_df = with_shuffle_key(corpus.filter(F.col("sentiment").isin(*CLASSES)), seed)
    key_bucket = digest_to_int(F.col("shuffle_key"), HISTOGRAM_DIGITS)
    histogram = sorted(keyed_df.groupBy("sentiment", key_bucket).count().collect())
    sizes = {
        label: sum(n for sentiment, _, n in histogram if sentiment == label)
        for label in CLASSES
    }
    minority, majority = sorted(CLASSES, key=sizes.get)
    if sizes[minority] == 0:
        return corpus.filter(F.lit(False))

    cutoff, limit = _find_cutoff(
        [(bucket, n) for label, bucket, n in histogram if label == majority],
        sizes[minority],
    )
    retained_df = keyed_df.filter(
        (F.col("sentiment") == minority) | (key_bucket < cutoff)
    )
    cutoff_df = keyed_df.filter(
        (F.col("sentiment") == majority) & (key_bucket == cutoff)
    )
    return retained_df.unionByName(
        first_rows(cutoff_df, ("shuffle_key", *TEXT_ORDER), limit)
    ).drop("shuffle_key")


def _find_cutoff(histogram: Sequence[tuple[int, int]], quota: int) -> tuple[int, int]:
    """Return the bucket where the cumulative count reaches ``quota``, and the number of rows to take from it."""
    for bucket, n in histogram:
        if quota <= n:
            return bucket, quota
        quota -= n
    raise ValueError("the quota exceeds the number of rows")


def split_in_order(
    corpus: DataFrame, holdout: int | Fraction, order_by: Sequence[str] = TEXT_ORDER
) -> DataFrame:
    """Add ``split``: 'test' for the first rows of each class and 'train' for the deduplicated remainder.

    ``holdout`` is a row count per class, or a fraction of each class, rounded down. The test set keeps its
    duplicates. Duplicates of a test row past the cutoff are dropped to prevent train/test leakage.
    """
    columns = corpus.columns
    tie_breakers = [name for name in columns if name not in (*order_by, "sentiment")]
    numbered_df = number_rows(corpus, [*order_by, *tie_breakers], within=["sentiment"])
    if isinstance(holdout, Fraction):
        test_size = F.expr(
            f"group_size * {holdout.numerator} DIV {holdout.denominator}"
        )
    else:
        test_size = F.lit(holdout)
    offset_df = numbered_df.withColumn("_past_cut", F.col("row_num") - test_size)

    test_df = offset_df.filter("_past_cut <= 0")
    # Duplicates are adjacent after sorting, so only the last test row can have duplicates past the cutoff.
    train_candidates = offset_df.filter("_past_cut >= 0").groupBy(*columns)
    train_df = train_candidates.agg(F.min("_past_cut").alias("_past_cut")).filter(
        "_past_cut > 0"
    )
    splits = {"test": test_df, "train": train_df}
    return union_all(
        df.select(F.lit(split_name).alias("split"), *columns)
        for split_name, df in splits.items()
    )


def hash_split_label(
    text_col: str = "tweet", test_size: Fraction = DEFAULT_HOLDOUT_SHARE
) -> Column:
    """Assign 'test' or 'train' by text hash. Identical texts share a split, and new rows never reassign old ones."""
    return F.when(
        text_hash_bucket(text_col, test_size.denominator) < test_size.numerator, "test"
    ).otherwise("train")


def split_by_hash(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add a ``split`` column using ``hash_split_label``, without a shuffle."""
    return df.select(hash_split_label(text_col).alias("split"), "*")


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames, without the ``split`` column."""
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'test'"
    ).drop("split")


def sample_with_replacement(
    corpus: DataFrame, draws: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``draws`` rows uniformly with replacement. The sample size defaults to the corpus size.

    Each ``draw_id`` is hashed to a row number, which avoids join skew regardless of the data.
    """
    numbered_df = number_rows(corpus, (*TEXT_ORDER, "sentiment"))
    row_count = sum(row.group_size for row in numbered_df.select("group_size").head(1))
    if draws is None or row_count == 0:
        draws = row_count
    sampled_row_num = (
        F.pmod(digest_to_int(seeded_digest(seed, "draw_id"), 15), F.lit(row_count)) + 1
    )
    spark = corpus.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, draws // DRAWS_PER_TASK)
    draws_df = (
        spark.range(draws, numPartitions=num_partitions)
        .toDF("draw_id")
        .withColumn("row_num", sampled_row_num)
    )
    return draws_df.join(numbered_df, "row_num").select("draw_id", *corpus.columns)


def draw_few(corpus: DataFrame, draws: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample up to ``DRAW_SLOTS`` rows uniformly with replacement, without sorting the full corpus.

    Rows are hashed into ``DRAW_SLOTS`` buckets. Each draw selects a bucket weighted by size, then a row within it,
    so only sampled buckets need row numbers: under 0.5% of a large corpus for 1,000 draws.
    """
    if draws > DRAW_SLOTS:
        raise ValueError(
            f"use sample_with_replacement for more than {DRAW_SLOTS:,} draws"
        )
    bucketed_df = corpus.withColumn(
        "_slot", F.pmod(F.xxhash64(*corpus.columns), F.lit(DRAW_SLOTS))
    )
    histogram = sorted(bucketed_df.groupBy("_slot").count().collect())
    rng = random.Random(seed)
    sampled_buckets = (
        rng.choices(histogram, [size for _, size in histogram], k=draws)
        if histogram
        else []
    )
    rows = [
        (draw_id, bucket, rng.randint(1, size))
        for draw_id, (bucket, size) in enumerate(sampled_buckets)
    ]
    draws_df = F.broadcast(
        create_small_df(
            corpus.sparkSession, rows, "draw_id bigint, _slot bigint, row_num bigint"
        )
    )
    numbered_df = number_rows(
        bucketed_df.join(draws_df, "_slot", "left_semi"),
        corpus.columns,
        within=["_slot"],
    )
    return numbered_df.join(draws_df, ["_slot", "row_num"]).select(
        "draw_id", *corpus.columns
    )
