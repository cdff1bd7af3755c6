"""Shared batch job helpers for reading and previewing labelled CSV datasets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.corpus import (
    LABELLED_SCHEMA,
    REJECT_COLUMNS,
    label_rows,
    valid_rows,
)
from tonewatch.operators.frames import align_schema, spread
from tonewatch.session import run_in_parallel, materialize
from tonewatch.sources.csv import scan_layout
from tonewatch.sources.layouts import DATASET, Layout

PREVIEW_ROWS = 10

log = logging.getLogger("tonewatch")


def read_labelled(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read all source records into the corpus schema, setting ``reason`` on invalid records and header mismatches."""
    spec = layout.source
    id_type = next(
        field.type for field in layout.fields if field.column == spec.id_column
    )
    # Read the label as a string so that non-numeric values are reported verbatim.
    column_types = {
        spec.id_column: id_type,
        spec.text_column: "string",
        spec.label_column: "string",
    }
    labelled_df = label_rows(scan_layout(spark, path, layout, column_types), spec)
    with_reason_df = labelled_df.withColumn("reason", F.coalesce("fault", "reason"))
    return align_schema(
        with_reason_df, f"{LABELLED_SCHEMA}, source_file string, record string"
    )


def rejected_records(labelled_df: DataFrame) -> DataFrame:
    """Return the rejected records from ``read_labelled``, with their rejection reason and source file."""
    return labelled_df.filter("reason IS NOT NULL").select(
        *REJECT_COLUMNS, "source_file", "record"
    )


def read_dataset(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> DataFrame:
    """Read a corpus, train or test directory in one pass, returning rows that have text and a label of 0 or 1.

    Rejected rows are counted in the log and appended to the Parquet directory ``rejects_path``, if provided.
    """
    return read_datasets(spark, [path], rejects_path)[0]


def read_datasets(
    spark: SparkSession, paths: Sequence[str], rejects_path: str | None = None
) -> list[DataFrame]:
    """Read several dataset directories in parallel. See ``read_dataset``."""

    def parse_dataset(path: str) -> tuple[DataFrame, int]:
        observation = Observation()
        df = materialize(
            read_labelled(spark, path, DATASET).observe(
                observation, F.count("reason").alias("rejected")
            )
        )
        return df, observation.get["rejected"]

    results = run_in_parallel(spark, (partial(parse_dataset, path) for path in paths))
    for path, (df, rejected_count) in zip(paths, results):
        if rejected_count:
            log.warning("%d records of %s are set aside", rejected_count, path)
        if rejected_count and rejects_path:
            rejected_records(df).write.parquet(rejects_path, mode="append")
    return [spread(valid_rows(df)) for df, _ in results]


def log_preview(title: str, df: DataFrame) -> None:
    """Log the first few rows. No Spark action runs unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s",
            title,
            "\n".join(f"  {row.asDict()}" for row in df.take(PREVIEW_ROWS)),
        )
