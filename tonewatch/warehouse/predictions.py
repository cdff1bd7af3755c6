"""Row builders and maintenance jobs for the predictions table: rescoring, repair and compaction.

Each job rewrites only the affected day partitions and is safe to rerun after an interruption. While a stream is
running, pass a date range that ends before the day the stream is writing to.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.model.classifier import Classifier
from tonewatch.operators.frames import broadcast_if_small, create_small_df
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.traffic import with_day
from tonewatch.session import materialize
from tonewatch.warehouse.catalog import Table, rows_per_day

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def select(self, df: DataFrame) -> DataFrame:
        df = df.filter(F.col("day") >= self.first) if self.first else df
        return df.filter(F.col("day") <= self.last) if self.last else df


ALL_DAYS = DateRange()


def score_messages(messages: DataFrame, model: Classifier) -> DataFrame:
    """Score the ``text`` column, adding the model's scores and its ``model_version``."""
    return model.score(messages, "text").withColumn(
        "model_version", F.lit(model.version).cast("bigint")
    )


def to_prediction_rows(scored_df: DataFrame) -> DataFrame:
    """Convert scored messages to rows of the predictions table. Null ids become empty strings."""
    return with_day(scored_df).select(
        F.coalesce("id", F.lit("")).alias("id"),
        "text",
        F.col("prediction").alias("toxicity_prediction"),
        "msg_offset",
        "model_version",
        "day",
    )


def rescore(
    table: Table, model: Classifier, date_range: DateRange = ALL_DAYS
) -> list[date]:
    """Rescore rows scored by another model version, recording ``previous_prediction``; return the days changed."""
    existing_df = date_range.select(table.read())
    is_current = F.col("model_version").eqNullSafe(model.version)
    daily_stats_df = existing_df.groupBy("day").agg(
        F.count("*").alias("n"), F.every(is_current).alias("current")
    )
    stale_day_counts = dict(
        daily_stats_df.filter("NOT current").select("day", "n").collect()
    )

    affected_df = existing_df.filter(F.col("day").isin(*stale_day_counts))
    rescored_df = score_messages(affected_df.filter(~is_current), model).withColumns(
        {
            "previous_prediction": F.col("toxicity_prediction"),
            "toxicity_prediction": F.col("prediction"),
        }
    )
    table.replace_days(
        rescored_df.select(*affected_df.columns).union(affected_df.filter(is_current)),
        stale_day_counts,
        stale_day_counts,
    )
    return sorted(stale_day_counts)


def repair(
    table: Table, log_df: DataFrame, model: Classifier, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Deduplicate the table and backfill missing valid messages from the log; return the ``action`` per fixed offset.

    The table and log are reconciled by offset only, and only missing records are decoded and scored.
    Stored rows that have aged out of the log are retained.
    """
    existing_df = date_range.select(table.read())
    log_df = date_range.select(with_day(log_df))
    offsets_df = existing_df.select("msg_offset", "day").unionByName(
        log_df.select("msg_offset"), allowMissingColumns=True
    )
    offset_counts_df = offsets_df.groupBy("msg_offset").agg(
        F.count("day").alias("copies"), F.max("day").alias("day")
    )
    mismatches_df = materialize(offset_counts_df.filter("copies != 1"))
    duplicates_df = mismatches_df.filter("copies > 1")

    duplicate_counts = dict(
        duplicates_df.groupBy("day").agg(F.sum(F.col("copies") - 1)).collect()
    )
    affected_df = existing_df.filter(F.col("day").isin(*duplicate_counts))
    counts_before = rows_per_day(affected_df)
    counts_after = {day: n - duplicate_counts[day] for day, n in counts_before.items()}
    table.replace_days(
        affected_df.dropDuplicates(["msg_offset"]).hint("rebalance", "day"),
        counts_before,
        counts_after,
    )

    missing_df = log_df.join(
        mismatches_df.filter("copies = 0"), "msg_offset", "left_semi"
    )
    inserted_df = materialize(
        to_prediction_rows(score_messages(decode_messages(missing_df), model))
    )
    table.write(inserted_df.hint("rebalance", "day"))
    return inserted_df.select("msg_offset", F.lit("inserted").alias("action")).union(
        duplicates_df.select("msg_offset", F.lit("deduplicated"))
    )


def get_daily_file_stats(table: Table, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Return the row count, data file count and size in bytes of each day partition."""
    files_df = (
        date_range.select(table.read())
        .groupBy("day", "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files_df.groupBy("day").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
    )


def compact(
    table: Table, date_range: DateRange = ALL_DAYS, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact day partitions with more files than their size requires; return daily file counts before and after."""
    stats_before = get_daily_file_stats(table, date_range).collect()
    fragmented = [
        row for row in stats_before if math.ceil(row.n_bytes / file_bytes) < row.n_files
    ]
    if fragmented:
        compacted_df = _repartition_by_file_count(
            table.read(),
            {row.day: math.ceil(row.n_bytes / file_bytes) for row in fragmented},
        )
        row_counts = {row.day: row.n_rows for row in fragmented}
        table.replace_days(compacted_df, row_counts, row_counts)

    files_after = dict(
        get_daily_file_stats(table, date_range).select("day", "n_files").collect()
    )
    file_counts = ((row.day, row.n_files, files_after[row.day]) for row in stats_before)
    return create_small_df(
        table.spark, file_counts, "day date, files_before bigint, files_after bigint"
    )


def _repartition_by_file_count(df: DataFrame, n_files: Mapping[date, int]) -> DataFrame:
    """Filter stored rows to the given days and repartition them into one partition per target output file."""
    start_ids = itertools.accumulate(n_files.values(), initial=0)
    partition_ranges_df = create_small_df(
        df.sparkSession,
        zip(n_files, start_ids, n_files.values()),
        "day date, first int, n int",
    )
    # Hash the source file and row index rather than the values, so that identical rows do not cause skew.
    hashed_df = df.withColumn(
        "position", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    joined_df = hashed_df.filter(F.col("day").isin(*n_files)).join(
        broadcast_if_small(partition_ranges_df), "day"
    )
    return joined_df.repartitionById(
        sum(n_files.values()), F.col("first") + F.pmod("position", "n").cast("int")
    )
