"""A corpus with one row per tweet id, in which later uploads replace earlier judgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.corpus import LABELED_TWEETS, SourceSpec, merge_sources
from tonewatch.warehouse.keyed import KeyedTable, MergeRule

# Fields are in order of precedence and the max struct is kept. Original rows have a null upload time and rank lowest.
JUDGEMENT_FIELDS = (
    "uploaded_at timestamp_ntz, file_id bigint, sentiment int, tweet string"
)
LATEST_JUDGEMENT = MergeRule(
    f"tweet_id bigint, judgement struct<{JUDGEMENT_FIELDS}>",
    {"judgement": "max"},
    ["tweet_id", "judgement.*"],
)


def open_judgement_table(spark: SparkSession, name: str) -> KeyedTable:
    """Open the table of the latest judgement per tweet id. Upserts are idempotent and order-independent."""
    return KeyedTable(spark, name, LATEST_JUDGEMENT)


def upsert_judgements(
    table: KeyedTable, source_df: DataFrame, spec: SourceSpec = LABELED_TWEETS
) -> None:
    """Upsert source rows that have an id, text and a known class. Uploads include ``uploaded_at`` and ``file_id``."""
    valid_df = merge_sources(
        [(source_df, spec)], f"tweet_id bigint, {JUDGEMENT_FIELDS}"
    ).filter("tweet_id IS NOT NULL")
    table.upsert(
        valid_df.select("tweet_id", F.struct(*valid_df.columns[1:]).alias("judgement"))
    )
