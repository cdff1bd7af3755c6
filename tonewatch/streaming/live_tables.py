"""Aggregate tables over a topic, updated incrementally by each micro-batch.

Their keys never expire and any record may still change any row, so there is no watermark to bound stream state.
Instead, each batch is aggregated independently and upserted into the stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators.messages import valid_messages
from tonewatch.operators.metrics import MEASURES, OUTCOMES, outcome_counts
from tonewatch.operators.traffic import with_day
from tonewatch.sources.topics import Topic, decode_log_offset
from tonewatch.streaming.runner import Batch, RunOptions, consume_topic
from tonewatch.streaming.scoring import OPTIONAL_COLUMNS, Scorer, decode_batch
from tonewatch.warehouse.keyed import KeyedTable, MergeRule

LATENESS_THRESHOLD = "INTERVAL 10 MINUTES"


@dataclass(frozen=True)
class LiveTable:
    """An incrementally updated table. ``contribute`` maps scored messages to rows in the merge rule's schema.

    If ``counts_invalid`` is set, it also receives invalid records, which have a ``reason`` and no prediction.
    ``needs`` lists the ``OPTIONAL_COLUMNS`` that it reads.
    """

    contribute: Callable[[DataFrame], DataFrame]
    rule: MergeRule
    counts_invalid: bool = False
    needs: Sequence[str] = OPTIONAL_COLUMNS

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        scorer: Scorer,
        table_name: str,
        options: RunOptions,
    ) -> StreamingQuery:
        """Start a dedicated streaming query that keeps ``table_name`` up to date."""
        upsert_batch = self.updater(spark, scorer, table_name)
        return consume_topic(
            spark,
            topic,
            lambda batch: upsert_batch(batch, decode_batch(batch)),
            options,
        )

    def updater(
        self, spark: SparkSession, scorer: Scorer, table_name: str
    ) -> Callable[[Batch, DataFrame], None]:
        """Return a function that upserts a batch's decoded records into the table. Replaying a batch is a no-op."""
        table = KeyedTable(spark, table_name, self.rule)

        def upsert_batch(batch: Batch, decoded_df: DataFrame) -> None:
            records = decoded_df if self.counts_invalid else valid_messages(decoded_df)
            table.upsert(
                self.contribute(scorer(records)), batch.number, batch.stream_id
            )

        return upsert_batch


def _to_hourly_toxicity_rows(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "hour", F.window(F.coalesce("sent_at", "appended_at"), "1 hour")
    ).selectExpr(
        "hour.start AS hour_start",
        "1 AS n",
        "prediction AS n_toxic",
        f"appended_at > hour.end + {LATENESS_THRESHOLD} AS n_late",
    )


def _to_daily_metrics_rows(scored: DataFrame) -> DataFrame:
    labeled_df = scored.filter(
        "sentiment IS NOT NULL AND model_version IS NOT NULL"
    ).withColumnRenamed("sentiment", "label")
    return outcome_counts(with_day(labeled_df), ["day", "model_version"])


def _to_tweet_count_rows(scored: DataFrame) -> DataFrame:
    return scored.filter("id != ''").selectExpr(
        "id",
        "1 AS n_messages",
        "prediction AS n_toxic",
        "appended_at AS first_seen",
        "appended_at AS last_seen",
        "struct(msg_offset, text, prediction) AS latest",
    )


def _to_partition_progress_rows(records: DataFrame) -> DataFrame:
    partition, offset = decode_log_offset(F.col("msg_offset"))
    return records.select(
        partition.alias("partition_no"),
        F.window("appended_at", "1 hour")["start"].alias("hour_start"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.lit(1).alias("n_records"),
        F.col("reason").isNotNull().alias("n_invalid"),
        F.coalesce("prediction", F.lit(0)).alias("n_toxic"),
    )


# Message count and toxic share per event-time hour. Falls back to arrival time if the send time is missing or invalid.
HOURLY_TOXICITY = LiveTable(
    _to_hourly_toxicity_rows,
    MergeRule(
        schema="hour_start timestamp_ntz, n bigint, n_toxic bigint, n_late bigint",
        aggregates={"n": "sum", "n_toxic": "sum", "n_late": "sum"},
        shown=["hour_start", "n", "n_toxic", "n_toxic / n AS toxic_share", "n_late"],
    ),
    needs=["sent_at"],
)

# Accuracy, precision, recall and F1 per day and model version, computed from labeled messages.
DAILY_METRICS = LiveTable(
    _to_daily_metrics_rows,
    MergeRule(
        schema="day date, model_version bigint, tp bigint, fp bigint, fn bigint, tn bigint",
        aggregates=dict.fromkeys(OUTCOMES, "sum"),
        shown=["*", *(f"{formula} AS {name}" for name, formula in MEASURES.items())],
    ),
    needs=["sentiment"],
)

# Per tweet id: total and toxic message counts, and the latest message by offset.
TWEET_COUNTS = LiveTable(
    _to_tweet_count_rows,
    MergeRule(
        schema="id string, n_messages bigint, n_toxic bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "latest struct<last_offset: bigint, last_text: string, last_prediction: int>",
        aggregates={
            "n_messages": "sum",
            "n_toxic": "sum",
            "first_seen": "min",
            "last_seen": "max",
            "latest": "max",
        },
        shown=["* EXCEPT (latest)", "latest.*"],
    ),
    needs=[],
)

# Per partition and arrival hour: the consumed offset range, and total, invalid and toxic record counts.
PARTITION_PROGRESS = LiveTable(
    _to_partition_progress_rows,
    MergeRule(
        schema="partition_no int, hour_start timestamp_ntz, first_offset bigint, last_offset bigint, "
        "n_records bigint, n_invalid bigint, n_toxic bigint",
        aggregates={"first_offset": "min", "last_offset": "max"}
        | dict.fromkeys(("n_records", "n_invalid", "n_toxic"), "sum"),
        shown=["*"],
    ),
    counts_invalid=True,
    needs=[],
)

LIVE_TABLES = {
    "hourly": HOURLY_TOXICITY,
    "metrics": DAILY_METRICS,
    "tally": TWEET_COUNTS,
    "partitions": PARTITION_PROGRESS,
}
