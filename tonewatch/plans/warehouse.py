"""Warehouse table loading and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.load import store_corpus
from tonewatch.operators.corpus import class_counts
from tonewatch.operators.frames import spread
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.ranking import split_into_batches
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.session import run_in_parallel
from tonewatch.sources.layouts import LABELED
from tonewatch.sources.uploads import load_and_quarantine_uploads
from tonewatch.warehouse.catalog import PREDICTIONS, Table, TableSpec
from tonewatch.warehouse.judgements import open_judgement_table, upsert_judgements
from tonewatch.warehouse.predictions import to_prediction_rows, score_messages
from tonewatch.warehouse.reports import (
    summarize_class_distribution,
    count_predictions_by_corpus_label,
)


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse database, load the corpus and count rows per class using the qualified table name."""
    table_name = f"{Workspace(spark).database()}.processed_data"
    store_corpus(Inputs(spark, data_dir).corpus(), table_name)
    return class_counts(spark.table(table_name))


def create_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw labeled tweets to a typed Parquet table. Table creation is idempotent and keeps existing rows."""
    table = Workspace(spark).table("labeled_tweets").create(TableSpec(LABELED.schema))
    table.write(Inputs(spark, data_dir).table("labeled_tweets"))
    return table.create(TableSpec(LABELED.schema)).read()


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the corpus and predictions tables and report the count and share of each class in both."""
    return summarize_class_distribution(*_populate_tables(Inputs(spark, data_dir)))


def predictions_against_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the corpus and predictions tables and compare predictions with corpus labels by tweet ID."""
    return count_predictions_by_corpus_label(*_populate_tables(Inputs(spark, data_dir)))


def _populate_tables(inputs: Inputs) -> tuple[Table, Table]:
    workspace = Workspace(inputs.spark)
    corpus = workspace.table("processed_data")
    predictions = workspace.table("predictions").create(PREDICTIONS)
    messages = decode_messages(
        spread(inputs.table("topic_messages"), keep_close="msg_offset")
    )
    run_in_parallel(
        inputs.spark,
        [
            lambda: store_corpus(inputs.corpus(), corpus.name),
            lambda: predictions.write(
                to_prediction_rows(score_messages(messages, inputs.current_model()))
            ),
        ],
    )
    return corpus, predictions


def warehouse_upsert_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled tweets, then upsert the uploaded files in two batches, keeping the latest label per tweet ID."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    table = open_judgement_table(spark, workspace.table("judgements").name)
    upsert_judgements(table, inputs.table("labeled_tweets"))

    uploads = inputs.table("csv_uploads")
    records = load_and_quarantine_uploads(
        spark,
        workspace.landing_folder(uploads, LABELED),
        LABELED,
        workspace.path("quarantine"),
    )
    for file_batch in split_into_batches(
        uploads.select("file_id", "uploaded_at"), "uploaded_at", 2
    ):
        upsert_judgements(table, records.join(file_batch, "file_id"))
    return table.read().select("tweet_id", "sentiment", "tweet", "file_id")
