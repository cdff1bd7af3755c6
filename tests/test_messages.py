"""Tests for message serialization and topics. All payloads, including the corrupt ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameReader

from tests.support import brute_force
from tests.support.compare import assert_same_rows, physical_plan
from tests.support.tables import EDGE_CASE_TEXTS, START_TIME, make_topic_log, payload
from tonewatch.functions.clock import timestamp_ntz_literal
from tonewatch.operators.corpus import CORPUS_SCHEMA
from tonewatch.operators.frames import create_small_df
from tonewatch.operators.messages import (
    decode_messages,
    decode_records,
    encode_messages,
)
from tonewatch.paths import SharedPath
from tonewatch.plans.inputs import Inputs
from tonewatch.sources.topics import (
    KAFKA_TASK_RECORDS,
    FolderTopic,
    KafkaTopic,
    kafka_records_to_log,
    open_topic,
)

JSON_VALUES = [
    "0",
    "1",
    "-0",
    "-1",
    "2",
    "1.0",
    "1e0",
    "1.5",
    "1e999",
    "9" * 19,
    "9" * 50,
    "true",
    "null",
    "[1]",
    "{}",
]
NOT_JSON_VALUES = [
    "01",
    "+1",
    ".5",
    "1.",
    "NaN",
    "Infinity",
    "'a'",
    "nul",
    '"\\x"',
    '"raw\nbreak"',
    "/**/1",
]
TIMESTAMP_CASES = [
    *(
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
    *(
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-01-01",
    ),
    *(
        "2025-1-1 0:0:0",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-01-01 00:00:00Z",
        "",
    ),
    *(" 2025-01-01 00:00:00", "2025-01-01 00:00:00\n", "２０２５-01-01 00:00:00"),
]
PAYLOAD_WRAPPERS = [
    *(
        (" \n", "\t\r"),
        ("[", "]"),
        ("\ufeff", ""),
        ("x", ""),
        ("", "x"),
        ("", "]"),
        ("", ","),
        ("", ",1"),
        ("", ",1]"),
    ),
    *(
        ("", "}"),
        ("", "\0"),
        ("", '{"text": "b"}'),
        ("", '\n{"text": "b"}'),
        ("", '],["'),
    ),
]


def make_edge_case_payloads():
    texts = [f'{prefix}{{"text": "a"}}{suffix}' for prefix, suffix in PAYLOAD_WRAPPERS]
    for value in [*JSON_VALUES, *NOT_JSON_VALUES, '""', '"1"']:
        texts += [
            value,
            f'{{"text": {value}}}',
            f'{{"ID": {value}, "sentiment": {value}, "text": "a"}}',
        ]
    texts += [
        " ",
        '{"text": "a",}',
        "{text: 1}",
        '{"TEXT": "a"}',
        '{"a": {"text": "b"}}',
        '{"\\u0074ext": "\\/"}',
    ]
    texts += ['{"id": 1, "Text": 2, "extra": {"ID": 3, "text": 4},\n"text": "a"}']
    texts += [
        json.dumps({"text": text}, ensure_ascii=escaped)
        for text in EDGE_CASE_TEXTS
        for escaped in (True, False)
    ]
    valid_payload = '{"ID": 7, "text": "é😀"}'.encode()
    corrupt = [
        None,
        b'{"text": "\xe9"}',
        b'{"text": "\xed\xa0\x80"}',
        b'{"text": "\xc0\xaf"}',
        "{}".encode("utf-16"),
    ]
    truncated = [valid_payload[:length] for length in range(len(valid_payload))]
    return [
        *map(str.encode, texts),
        *(payload("a", timestamp=ts) for ts in TIMESTAMP_CASES),
        *corrupt,
        *truncated,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decoding_matches_strict_json_parser(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    for row in (
        decode_records(
            create_small_df(session, zip(make_edge_case_payloads()), "payload binary")
        )
        .toArrow()
        .to_pylist()
    ):
        fields = row["id"], row["text"], row["sentiment"], row["sent_at"]
        assert (row["reason"] or fields) == brute_force.decode(row["payload"]), row[
            "payload"
        ]


def test_payload_is_parsed_once(spark, sample_dir):
    messages_df = decode_messages(
        Inputs(spark, sample_dir).table("topic_messages")
    ).filter("sentiment = 1 AND id != ''")
    assert physical_plan(messages_df).count("parseJson") == 1


def test_encoded_messages_round_trip(spark):
    corpus_df = create_small_df(
        spark,
        [(key, 1, text) for text in EDGE_CASE_TEXTS for key in (None, 1 << 62)],
        CORPUS_SCHEMA,
    )
    for row in encode_messages(
        corpus_df, timestamp_ntz_literal(START_TIME.replace(microsecond=999_999))
    ).collect():
        fields = [
            ("ID", row.tweet_id),
            ("text", row.tweet),
            ("sentiment", 1),
            ("timestamp", "2025-04-05 15:00:00"),
        ]
        assert list(json.loads(row.payload).items()) == fields
        assert "\n" not in row.payload


def test_publish_assigns_contiguous_offsets_and_deduplicates_retries(spark, work):
    topic = work.topic()
    for delivery_id, texts in [
        ("a", "123"),
        ("a", "123"),
        ("empty", ""),
        ("b", "45"),
        (None, "6"),
    ]:
        topic.publish(
            create_small_df(spark, zip(texts), "payload string").repartition(2),
            delivery_id,
        )
    records = topic.read(spark).orderBy("msg_offset").collect()
    assert [record.msg_offset for record in records] == list(range(6))
    assert [
        sorted(int(record.payload) for record in batch)
        for batch in (records[:3], records[3:5], records[5:])
    ] == [
        [1, 2, 3],
        [4, 5],
        [6],
    ]


@pytest.mark.parametrize(
    ("deliveries", "next_offset"),
    [([[]], 0), ([[None]], 0), ([[7, 9, 9, None, 2], [], [4]], 10)],
)
def test_append_tracks_next_offset_without_rereading_records(
    spark, work, monkeypatch, deliveries, next_offset
):
    topic = work.topic()
    with monkeypatch.context() as patch:
        patch.delattr(DataFrameReader, "parquet")
        for offsets in deliveries:
            topic.append_records(
                make_topic_log(spark, *((offset, 0, None) for offset in offsets))
            )
    topic.publish(create_small_df(spark, [("a",)], "payload string"))
    assert_same_rows(
        topic.read(spark).filter("payload IS NOT NULL").select("msg_offset"),
        [(next_offset,)],
    )
    assert topic.read(spark).count() == sum(map(len, deliveries)) + 1


def test_failed_append_commits_no_records(spark, work):
    topic = work.topic()
    failing_df = make_topic_log(spark, (1, 0, b"a"), (2, 0, b"b")).filter(
        "assert_true(msg_offset < 2, 'disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        topic.append_records(failing_df)
    assert topic.read(spark).count() == 0


def test_failed_commit_can_be_retried_without_listing_topic(spark, work, monkeypatch):
    def fail_rename(self, target):
        raise OSError("power cut")

    topic = work.topic()
    messages_df = create_small_df(spark, zip("ab"), "payload string")
    topic.publish(messages_df, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "rename", fail_rename)
        topic.publish(messages_df, "second")
    monkeypatch.delattr(SharedPath, "names")
    topic.publish(messages_df, "second")
    assert_same_rows(topic.read(spark).select("msg_offset"), zip(range(4)))


def test_open_topic_selects_transport_from_uri():
    assert open_topic("kafka://one:9092,two:9092/tweets") == KafkaTopic(
        "one:9092,two:9092", "tweets"
    )
    assert open_topic("hdfs://cluster/topics/tweets") == FolderTopic(
        "hdfs://cluster/topics/tweets"
    )
    assert open_topic("/topics/tweets?file_records=50") == FolderTopic(
        "/topics/tweets", 50
    )


def test_kafka_reads_from_earliest_offset_with_batch_and_partition_limits(spark):
    options = KafkaTopic("one:9092", "tweets").source_options(spark, max_records=500)
    assert (
        options["startingOffsets"] == "earliest"
        and options["maxOffsetsPerTrigger"] == "500"
    )
    assert options["maxRecordsPerPartition"] == str(KAFKA_TASK_RECORDS)


def test_kafka_offsets_stay_unique_across_partitions(spark):
    appended_at = datetime(2025, 4, 5, 15, tzinfo=UTC)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    log_df = kafka_records_to_log(
        create_small_df(
            spark, [(0, 7, appended_at, b"a"), (1, 7, appended_at, None)], schema
        )
    )
    assert_same_rows(
        log_df, [(7, None, START_TIME, b"a"), ((1 << 48) + 7, None, START_TIME, None)]
    )
