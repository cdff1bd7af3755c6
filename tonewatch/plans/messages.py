"""Message encoding and decoding queries, and dashboard reports on topic traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.clock import timestamp_ntz_literal, format_timestamp
from tonewatch.functions.labels import TOXIC
from tonewatch.jobs.publish import publish_rows
from tonewatch.operators import messages, traffic
from tonewatch.operators.frames import spread
from tonewatch.operators.vocabulary import frequent_terms
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.sources.topics import open_topic
from tonewatch.warehouse.predictions import to_prediction_rows, score_messages

SEND_TIME = datetime(2025, 4, 7, 15, 5, 3, 750_000)


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four message envelope fields for each corpus row."""
    return messages.with_envelope(
        Inputs(spark, data_dir).corpus(), timestamp_ntz_literal(SEND_TIME)
    ).select("message.*")


def stamp_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's arrival time using the wire format for send timestamps."""
    records = Inputs(spark, data_dir).table("topic_messages")
    return records.select(
        "msg_offset", format_timestamp(F.col("appended_at")).alias("stamp")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the full corpus as JSON payloads with a fixed send timestamp."""
    return messages.encode_messages(
        Inputs(spark, data_dir).corpus(), timestamp_ntz_literal(SEND_TIME)
    )


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full corpus to a topic and read back the decoded messages."""
    topic_path = Workspace(spark).path("topic")
    publish_rows(spread(Inputs(spark, data_dir).corpus()), topic_path)
    return messages.decode_messages(open_topic(topic_path).read(spark)).select(
        "id", "text", "sentiment"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's messages into typed columns, excluding invalid records."""
    return Inputs(spark, data_dir).messages()


def message_to_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the classifier input for each valid message: offset, ID and text renamed to ``tweet``."""
    return (
        Inputs(spark, data_dir)
        .messages()
        .select("msg_offset", "id", F.col("text").alias("tweet"))
    )


def prediction_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid messages in batch mode and format them as predictions table rows."""
    inputs = Inputs(spark, data_dir)
    return to_prediction_rows(score_messages(inputs.messages(), inputs.current_model()))


def toxicity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message counts and toxicity rate by day and producer, with subtotals and a grand total."""
    return traffic.toxicity_rollup(Inputs(spark, data_dir).scored_messages())


def top_toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequently sent toxic texts per day."""
    return traffic.top_toxic_texts(Inputs(spark, data_dir).scored_messages(), places=10)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current model's daily score drift on live traffic against the corpus baseline."""
    inputs = Inputs(spark, data_dir)
    model = inputs.current_model()
    return traffic.score_drift(
        model.score(inputs.messages(), "text"),
        model.score(spread(inputs.corpus()), "tweet"),
    )


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clean and toxic message texts, per day and overall."""
    return traffic.distinct_texts(Inputs(spark, data_dir).scored_messages())


def approx_frequent_toxic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with a frequency of at least 0.5% in flagged messages, with a 0.1% error bound."""
    inputs = Inputs(spark, data_dir)
    model = inputs.current_model()
    flagged_df = model.score(inputs.messages(), "text").filter(
        F.col("prediction") == TOXIC
    )
    return frequent_terms(
        flagged_df, "text", model.stop_words, share=0.005, error=0.001
    )


def approx_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between message send time and topic arrival time."""
    return traffic.message_lag(
        Inputs(spark, data_dir).messages(), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
