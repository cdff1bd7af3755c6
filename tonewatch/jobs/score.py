"""Score a topic's messages as they arrive and append the results to the predictions table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewatch.model.store import ModelRegistry, is_single_model_path, load_model
from tonewatch.sources.topics import Topic
from tonewatch.streaming.live_tables import LIVE_TABLES
from tonewatch.streaming.runner import RunOptions
from tonewatch.streaming.scoring import (
    Scorer,
    VersionedScorer,
    already_scored,
    make_static_scorer,
    make_reloading_scorer,
    start_scoring,
)
from tonewatch.warehouse.catalog import Table


def open_scorer(spark: SparkSession, model_path: str, refresh: bool = False) -> Scorer:
    """Return a scorer for the saved model. With ``refresh``, it picks up new models in that directory or registry."""
    if not refresh:
        return make_static_scorer(load_model(spark, model_path))
    if is_single_model_path(spark, model_path):
        return make_reloading_scorer(spark, model_path)
    return VersionedScorer(ModelRegistry(spark, model_path))


def get_rejects_table(table: Table) -> Table:
    """Return the ``<table>_rejects`` table, which stores the records rejected from ``table``."""
    return Table(table.spark, f"{table.name}_rejects")


def get_report_table(table: Table, report: str) -> Table:
    """Return the ``<table>_<report>`` summary table for a stream's output table."""
    return Table(table.spark, f"{table.name}_{report}")


def score(
    spark: SparkSession,
    source: Topic,
    model_path: str,
    table_name: str,
    options: RunOptions,
    refresh: bool = False,
    report: str | None = None,
) -> StreamingQuery:
    """Start scoring from the checkpoint, or from the earliest offset if there is none.

    ``report`` names one of the ``LIVE_TABLES`` to update in the same streaming query.
    """
    predictions = Table(spark, table_name)
    scorer = open_scorer(spark, model_path, refresh)
    if not report:
        return start_scoring(
            source, scorer, predictions, get_rejects_table(predictions), options
        )
    live_table = LIVE_TABLES[report]
    updater = live_table.updater(
        spark, already_scored, get_report_table(predictions, report).name
    )
    return start_scoring(
        source,
        scorer,
        predictions,
        get_rejects_table(predictions),
        options,
        updater,
        live_table.needs,
    )
