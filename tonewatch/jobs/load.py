"""Load the corpus into its warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonewatch.jobs.datasets import log
from tonewatch.jobs.score import get_rejects_table
from tonewatch.sources.csv import scan_layout
from tonewatch.sources.layouts import DATASET
from tonewatch.warehouse.catalog import PROCESSED_DATA, Table, TableSpec

MODES = ("append", "overwrite")
REJECTS_TABLE_SPEC = TableSpec("source_file string, fault string, record string")


def store_corpus(corpus_df: DataFrame, table_name: str, mode: str = "append") -> Table:
    """Write corpus rows to the table in one distributed insert, creating the database and table if missing."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}")
    table = Table(corpus_df.sparkSession, table_name).create(PROCESSED_DATA)
    table.write(
        corpus_df.withColumnRenamed("tweet_id", "_c0"), overwrite=mode == "overwrite"
    )
    return table


def load(
    spark: SparkSession, corpus_path: str, table_name: str, mode: str = "append"
) -> Table:
    """Load a corpus CSV directory. Append mode is not idempotent: loading twice duplicates the rows.

    IDs are stored verbatim as strings. Malformed records are appended to the ``<table>_rejects`` table.
    """
    column_types = {"tweet_id": "string", "sentiment": "int", "tweet": "string"}
    observation = Observation()
    records_df = scan_layout(spark, corpus_path, DATASET, column_types)
    observed_df = records_df.observe(observation, F.count("fault").alias("misfits"))
    table = store_corpus(observed_df.filter("fault IS NULL"), table_name, mode)
    if rejected_count := observation.get["misfits"]:
        log.warning("%d records of %s are set aside", rejected_count, corpus_path)
        get_rejects_table(table).create(REJECTS_TABLE_SPEC).write(
            records_df.filter("fault IS NOT NULL")
        )
    return table
