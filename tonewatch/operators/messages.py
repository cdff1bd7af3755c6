"""Serialize corpus rows to topic payloads, and deserialize topic records to typed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions import messages as wire
from tonewatch.operators.frames import align_schema, evaluate_once


def with_envelope(corpus_df: DataFrame, send_time: Column) -> DataFrame:
    """Add a ``message`` struct column built from each corpus row."""
    return corpus_df.withColumn(
        "message",
        wire.build_message_struct(
            F.col("tweet_id"), F.col("tweet"), F.col("sentiment"), send_time
        ),
    )


def encode_messages(corpus_df: DataFrame, send_time: Column) -> DataFrame:
    """Add ``sent_at`` and the JSON ``payload`` to each corpus row."""
    return with_envelope(corpus_df, send_time).select(
        *corpus_df.columns,
        F.col("message.timestamp").alias("sent_at"),
        wire.to_payload(F.col("message")).alias("payload"),
    )


def decode_records(records_df: DataFrame) -> DataFrame:
    """Parse ``payload`` once into ``id``, ``text``, ``sentiment`` and ``sent_at``. Malformed payloads never raise.

    ``reason`` is null for valid messages (those with non-null text) and otherwise holds the validation error.
    """
    reader = wire.PayloadReader("payload", "_parsed")
    parsed_df = evaluate_once(
        evaluate_once(records_df, "_parsed", reader.parse()), "text", reader.text()
    )
    is_valid = F.isnotnull("text")
    fields = {
        "id": reader.id(),
        "sentiment": reader.sentiment(),
        "sent_at": reader.sent_at(),
    }
    columns = {name: F.when(is_valid, field) for name, field in fields.items()}
    decoded_df = parsed_df.withColumns(
        {**columns, "reason": F.when(F.isnull("text"), reader.fault())}
    )
    return align_schema(
        decoded_df, f"{records_df.schema.toDDL()}, {wire.MESSAGE_SCHEMA}, reason string"
    )


def valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records with non-null text, ready for scoring."""
    return decoded_df.filter("text IS NOT NULL").drop("payload", "reason")


def invalid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw payload and rejection reason."""
    return decoded_df.filter("text IS NULL").drop("id", "text", "sentiment", "sent_at")


def decode_messages(records_df: DataFrame) -> DataFrame:
    """Decode a batch or stream of topic records and return the valid messages."""
    return valid_messages(decode_records(records_df))
