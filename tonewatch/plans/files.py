"""CSV ingestion queries for dataset directories and archived uploads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.corpus import CORPUS_SCHEMA
from tonewatch.operators.frames import spread, union_all
from tonewatch.operators.ranking import split_into_batches
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.session import run_in_parallel
from tonewatch.sources.csv import read_csv, write_csv
from tonewatch.sources.layouts import LABELED, SENTIMENT, UPLOAD_LAYOUTS
from tonewatch.sources.uploads import (
    audit_uploads,
    infer_columns,
    load_and_quarantine_uploads,
    small_files_conf,
)
from tonewatch.streaming.ingest import start_ingest
from tonewatch.streaming.runner import run_until_caught_up


def csv_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a directory of tab-separated files with headers and read it back."""
    path = Workspace(spark).path("corpus")
    write_csv(spread(Inputs(spark, data_dir).corpus()), path, sep="\t")
    return read_csv(spark, path, CORPUS_SCHEMA, sep="\t")


def csv_scan_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the three-class labeled uploads and quarantine invalid records."""
    workspace = Workspace(spark)
    landing_dir = workspace.landing_folder(
        Inputs(spark, data_dir).table("csv_uploads"), LABELED
    )
    return load_and_quarantine_uploads(
        spark, landing_dir, LABELED, workspace.path("quarantine")
    )


def csv_scan_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text and sentiment from the sentiment uploads and quarantine invalid records."""
    workspace = Workspace(spark)
    landing_dir = workspace.landing_folder(
        Inputs(spark, data_dir).table("csv_uploads"), SENTIMENT
    )
    unused_cols = set(SENTIMENT.headers) - {"text", "sentiment"}
    return load_and_quarantine_uploads(
        spark,
        landing_dir,
        SENTIMENT,
        workspace.path("quarantine"),
        drop=unused_cols,
        rename={"text": "tweet"},
    )


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the uploaded files for each layout."""
    landing_dir = Workspace(spark).landing_folder(
        Inputs(spark, data_dir).table("csv_uploads")
    )

    def infer_schema(layout: str) -> DataFrame:
        return infer_columns(spark, f"{landing_dir}/{layout}").select(
            F.lit(layout).alias("layout"), "*"
        )

    with small_files_conf(spark):
        return union_all(
            run_in_parallel(
                spark, (partial(infer_schema, layout.name) for layout in UPLOAD_LAYOUTS)
            )
        )


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid, invalid and corpus-eligible records for each uploaded file."""
    uploads = Inputs(spark, data_dir).table("csv_uploads")
    files = uploads.filter(
        F.col("layout").isin([layout.name for layout in UPLOAD_LAYOUTS])
    )
    return audit_uploads(
        files.select("file_id", "file_name", "layout"),
        Workspace(spark).landing_folder(uploads),
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as a stream, restarting halfway through, and return the corpus table."""
    workspace = Workspace(spark)
    corpus = workspace.table("uploaded_corpus")
    quarantine = workspace.table("quarantine")
    for uploads in split_into_batches(
        Inputs(spark, data_dir).table("csv_uploads"), "uploaded_at", 2
    ):
        landing_dir = workspace.landing_folder(uploads)
        with small_files_conf(spark):
            run_until_caught_up(
                start_ingest(landing_dir, corpus, quarantine, workspace.run_options())
            )
    return corpus.read().drop("source_file")
