"""Live tables over event-time windows: toxicity spike alerts and producer sessions.

Both store only mergeable aggregates (counts, min and max) and derive the rest in the table's view. So there is no
watermark: a record counts in its windows however late it arrives, and may merge two sessions or clear an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.streaming.live_tables import LiveTable
from tonewatch.warehouse.keyed import MergeRule

ALERT_WINDOW_DURATION = "60 minutes"
ALERT_SLIDE_DURATION = "15 minutes"
ALERT_MIN_MESSAGES = 10
ALERT_MIN_TOXIC_SHARE = 0.7
SESSION_GAP = "30 minutes"


def build_toxicity_alerts(
    window_duration: str = ALERT_WINDOW_DURATION,
    slide_duration: str = ALERT_SLIDE_DURATION,
    min_messages: int = ALERT_MIN_MESSAGES,
    min_share: float = ALERT_MIN_TOXIC_SHARE,
) -> LiveTable:
    """Build a table with one row per sliding window that meets the valid message count and toxic share thresholds."""

    def to_window_rows(scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            F.window("appended_at", window_duration, slide_duration), "prediction"
        ).selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "1 AS n",
            "prediction AS n_toxic",
        )

    rule = MergeRule(
        schema="window_start timestamp_ntz, window_end timestamp_ntz, n bigint, n_toxic bigint",
        aggregates={"n": "sum", "n_toxic": "sum"},
        shown=["*", "n_toxic / n AS toxic_share"],
        source=f"{{merged}} WHERE n >= {min_messages:d} AND n_toxic / n >= {float(min_share)!r}D",
    )
    return LiveTable(to_window_rows, rule)


def producer_runs(gap_duration: str = SESSION_GAP) -> LiveTable:
    """Build a table with one row per producer session; inactivity longer than ``gap_duration`` ends a session.

    Records are bucketed into tumbling windows as long as the gap, so a window never spans two sessions. Each producer
    has one stored row per active window regardless of volume, and the view only has to merge adjacent windows.
    """

    def to_window_rows(records_df: DataFrame) -> DataFrame:
        return (
            records_df.filter("producer_id IS NOT NULL")
            .withColumn("slot", F.window("appended_at", gap_duration))
            .selectExpr(
                "producer_id",
                "slot",
                "appended_at AS first_at",
                "appended_at AS last_at",
                "1 AS n_records",
                "reason IS NOT NULL AS n_invalid",
                "coalesce(prediction, 0) AS n_toxic",
            )
        )

    over_clause = "OVER (PARTITION BY producer_id ORDER BY first_at)"
    rule = MergeRule(
        schema="producer_id bigint, slot struct<start: timestamp_ntz, end: timestamp_ntz>, first_at timestamp_ntz, "
        "last_at timestamp_ntz, n_records bigint, n_invalid bigint, n_toxic bigint",
        aggregates={
            "first_at": "min",
            "last_at": "max",
            "n_records": "sum",
            "n_invalid": "sum",
            "n_toxic": "sum",
        },
        shown=[
            "producer_id",
            "min(first_at) AS run_start",
            "max(last_at) AS run_end",
            *(
                f"sum({name}) AS {name}"
                for name in ("n_records", "n_invalid", "n_toxic")
            ),
        ],
        source=f"""(
            SELECT *, count_if(pause > slot.end - slot.start) {over_clause} AS run
            FROM (SELECT *, first_at - lag(last_at) {over_clause} AS pause FROM {{merged}})
        ) GROUP BY producer_id, run""",
    )
    return LiveTable(to_window_rows, rule, counts_invalid=True)
