"""The wire format of the topic: one UTF-8 JSON object with the keys ID, text, sentiment and timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewatch.functions.clock import format_timestamp

MESSAGE_SCHEMA = "id string, text string, sentiment int, sent_at timestamp_ntz"
SEND_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def build_message_struct(
    message_id: Column, text: Column, sentiment: Column, send_time: Column
) -> Column:
    """Build a message struct with its fields in wire format order."""
    return F.struct(
        message_id.alias("ID"),
        text.alias("text"),
        sentiment.alias("sentiment"),
        format_timestamp(send_time).alias("timestamp"),
    )


def to_payload(message: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return F.to_json(message, {"ignoreNullFields": "false"})


class PayloadReader:
    """Extracts ``MESSAGE_SCHEMA`` fields from ``payload_col``. Populate ``parsed_col`` with ``parse`` first.

    Payloads are parsed as variants to preserve JSON types: ``from_json`` would coerce the number 46 to a string.
    """

    def __init__(self, payload_col: str, parsed_col: str) -> None:
        self._payload = payload_col
        self._parsed = parsed_col
        self._is_utf8 = f"is_valid_utf8(string({payload_col}))"
        self._is_one_value = (
            f"try_variant_get({parsed_col}, '$[1]', 'bigint') = xxhash64({payload_col})"
        )

    def parse(self) -> Column:
        """Parse the payload into the variant that the other expressions read.

        Spark's parsers ignore content after the first value. To detect it, the payload is wrapped in the array
        ``[payload, hash]``: with trailing content, the hash is no longer the second element.
        """
        wrapped_sql = f"concat('[', string({self._payload}), ',', string(xxhash64({self._payload})), ']')"
        return F.expr(f"if({self._is_utf8}, try_parse_json({wrapped_sql}), NULL)")

    def text(self) -> Column:
        """Return the text, or null unless the payload is exactly one JSON object whose ``text`` is a string."""
        return F.expr(f"if({self._is_one_value}, {self._string('text')}, NULL)")

    def id(self) -> Column:
        """Return the ID as a string if it is a JSON string or an integer of any length, otherwise null."""
        value = self._value("ID", "string")
        long_integer = rf"regexp_substr(get_json_object(string({self._payload}), '$.ID'), r'\A-?\d+\z')"
        return F.expr(
            f"if({self._kind('.ID')} NOT IN ('BIGINT', 'STRING', 'VOID'), {long_integer}, {value})"
        )

    def sentiment(self) -> Column:
        """Return the label if it is the JSON integer 0 or 1, otherwise null."""
        value = self._value("sentiment", "int")
        return F.expr(
            f"if({self._kind('.sentiment')} = 'BIGINT', get(array(0, 1), {value}), NULL)"
        )

    def sent_at(self) -> Column:
        """Return the send time if it is a valid ``yyyy-MM-dd HH:mm:ss`` timestamp string, otherwise null."""
        timestamp_sql = f"regexp_extract({self._value('timestamp', 'string')}, r'{SEND_TIME_PATTERN}', 0)"
        return F.expr(f"try_cast({timestamp_sql} AS timestamp_ntz)")

    def fault(self) -> Column:
        """Return the rejection reason for a payload whose ``text`` is null."""
        return F.expr(
            f"""CASE WHEN coalesce(length({self._payload}), 0) = 0 THEN 'empty'
                     WHEN NOT {self._is_utf8} THEN 'bad_encoding'
                     WHEN {self._is_one_value} AND startswith({self._kind("")}, 'OBJECT') THEN 'no_text'
                     ELSE 'bad_json' END"""
        )

    def _value(self, key: str, data_type: str) -> str:
        return f"try_variant_get({self._parsed}, '$[0].{key}', '{data_type}')"

    def _string(self, key: str) -> str:
        """Build SQL to extract a string field. Only JSON strings cast to binary, so other types yield null."""
        return f"string({self._value(key, 'binary')})"

    def _kind(self, path: str) -> str:
        return f"schema_of_variant(try_variant_get({self._parsed}, '$[0]{path}'))"
