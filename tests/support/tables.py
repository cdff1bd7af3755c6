"""Small edge-case tables for tests. All texts, files and payloads, including the corrupt ones, are synthetic."""

import itertools
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import brute_force
from tonewatch.operators.frames import create_small_df
from tonewatch.sources.layouts import LABELED, SENTIMENT
from tonewatch.sources.tables import TABLE_SCHEMAS, table_path
from tonewatch.sources.topics import LOG_SCHEMA

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
START_TIME = datetime(2025, 4, 5, 15)
LABELED_HEADER = ",".join(LABELED.headers)
SENTIMENT_HEADER = ",".join(SENTIMENT.headers)
HOT_TEXT = "nasty nasty thing"
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " \t\n",
        "NULL",
        "null",
        "NA",
        "\\N",
        '"',
        '""',
        ",",
        ";",
        "\\",
        "#tag",
        "007",
        "1e5",
        "the",
    ),
    *(
        " padded  twice ",
        "line\nbreak",
        "line\r\nbreak\r\n",
        "lone\rreturn",
        "ends in return\r",
        "tab\tand\vfeed\f",
    ),
    *(
        'say "hi", ok',
        'back\\"slash\\',
        "no\u00a0break",
        "Éclair ÉCLAIR",
        "привет 世界",
        "😀 ～",
        "～ 😀",
    ),
    *(
        "nul\0byte",
        "\ufeffmarked",
        "${user.name} a\\b",
        "nice nice day",
        "NASTY, nasty",
        "_c0,sentiment,tweet",
    ),
    *("The it's", 'quoted "\0" nul\n\0'),
    "long " * 3_000 + "nasty " * 2_000,
]


def write_tables(data_dir, rows_by_table) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(", "))
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), table_path(data_dir, name)
        )
    return str(data_dir)


def payload(text, **fields) -> bytes:
    return json.dumps({"text": text, **fields}).encode()


def make_topic_log(spark, *records):
    """Build a topic log from (offset, minutes after START_TIME, payload) tuples, all with producer ID 1."""
    rows = [
        (offset, 1, START_TIME + timedelta(minutes=minutes), data)
        for offset, minutes, data in records
    ]
    return create_small_df(spark, rows, LOG_SCHEMA)


def make_model_rows():
    """Build rows for the model and stop word tables.

    Versions have gaps and are not in chronological order, two share a timestamp, and about 10% of weights are missing.
    """
    rng = random.Random(1)
    save_delays = {
        2: timedelta(minutes=20),
        3: timedelta(hours=9),
        7: timedelta(hours=9),
        1 << 40: timedelta(hours=2),
    }
    nasty_bucket = brute_force.bucket("nasty")
    return {
        "stop_words": [("the",), ("it's",), ("a\\b",), ("${user.name}",), ("OK",)],
        "saved_models": [
            (version, START_TIME + delay, rng.uniform(-1, 1))
            for version, delay in save_delays.items()
        ],
        "model_weights": [
            (
                version,
                bucket,
                rng.uniform(1, 3),
                2.0 if bucket == nasty_bucket else rng.uniform(-1, 1),
            )
            for version, bucket in itertools.product([*save_delays, 99], range(10_000))
            if bucket == nasty_bucket or rng.random() < 0.9
        ],
    }


def make_edge_case_rows():
    """Build edge-case rows by table. About a third of the labeled tweets and of the messages duplicate a single row."""
    rng = random.Random(2)
    ids = [None, -5, 0, 7, 8, 9, 10, 42, 1 << 62]
    classes = [0, 0, 1, 1, 2, 2, None, -1, 3]
    sentiment_labels = [
        *["positive"] * 5,
        "neutral",
        "negative",
        "Positive",
        " positive",
        "",
        "0",
        "1",
        "2",
        "7",
        None,
    ]
    labeled = [
        (rng.choice(ids), 3, 0, None, 9, rng.choice(classes), text)
        for text in [*EDGE_CASE_TEXTS, None] * 3
    ]
    sentiment = [
        (
            rng.choice(["00e1234567", "", None]),
            text,
            text,
            rng.choice(sentiment_labels),
            "noon",
            None,
        )
        + (
            rng.choice(["Peru", " peru", "", None]),
            1 << 40,
            rng.choice([0.1, 1e-300, -2.5e18, None]),
            -1,
        )
        for text in [*EDGE_CASE_TEXTS, None] * 3
    ]
    return {
        "labeled_tweets": labeled
        + [(42, 3, 0, 3, 0, 1, HOT_TEXT)] * 60
        + [(None,) * 7] * 2,
        "sentiment_tweets": sentiment + sentiment[:9] + [(None,) * 10] * 2,
        "csv_uploads": _make_upload_rows(),
        "topic_messages": _make_topic_records(rng),
        "documents": [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate([None, *EDGE_CASE_TEXTS])
        ],
        "labels": [
            (doc_id, 0, rng.choice([0, 0, 1, 1, 2, None])) for doc_id in range(-3, 30)
        ],
    }


def _make_upload_rows():
    quoted = ['"' + text.replace('"', '""') + '"' for text in EDGE_CASE_TEXTS]
    labeled = [
        f"{7 + index % 5},3,0,3,0,{index % 4},{text}"
        for index, text in enumerate(quoted)
    ]
    labeled += [
        ",,,,,,",
        '"","","","","",1,x',
        "1,3,0,3,0,1",
        "1,3,0,3,0,1,a,b",
        "1,3,0,3,0,1,a,",
        "",
        "word",
        " ",
    ]
    labeled += [
        "1,n/a,0,3,0,1,x",
        "1,3000000000,0,3,0,1,x",
        "3000000000,3,0,3,0,2, x ",
        "1, 3,0,3,0,1,x",
    ]
    sentiment = [f"0123,{text},x,positive,noon,0-20,Peru,1,1.5,2" for text in quoted]
    sentiment += [
        ",,,,,,,,,",
        "a,b,c,2,,,,9000000000,1e3,",
        "a,b,c,1,,,,1.5,1,1",
        "a,b,c,0,,,,1,?,1",
        "a,b",
    ]
    files = [
        ("labeled", ""),
        ("labeled", "\n".join([LABELED_HEADER, *labeled, ""])),
        ("labeled", "\r\n".join([LABELED_HEADER, *labeled[::-1]])),
        ("labeled", "\r\n".join([LABELED_HEADER, *labeled[::-1]])),
        ("labeled", LABELED_HEADER),
        ("labeled", f"{LABELED_HEADER}\r\n8,3,0,3,0,0,a\n9,3,0,3,0,0,b\r\n\r\n"),
        ("sentiment", "\r\n".join([SENTIMENT_HEADER, *sentiment, "", ""])),
        ("sentiment", "\n".join([SENTIMENT_HEADER, SENTIMENT_HEADER, *sentiment])),
        ("Labeled", f"{LABELED_HEADER}\n1,3,0,3,0,1,unknown layout\n"),
    ]
    return [
        (
            index * 9 - 10,
            "same name.csv",
            layout,
            START_TIME - timedelta(hours=index // 2),
            text,
        )
        for index, (layout, text) in enumerate(files)
    ]


def _make_topic_records(rng):
    timestamps = [
        "2025-04-05 13:59:59",
        "2000-01-01 00:00:00",
        "2025-04-06 02:30:00",
        "2025-02-30 00:00:00",
        "5 April",
        5,
    ]
    payloads = [
        payload(
            text,
            ID=rng.choice([None, "", 7, "7", "07", -5, 11, 1.5, True, [7]]),
            sentiment=rng.choice([0, 0, 1, 1, 7, "1", None]),
            timestamp=rng.choice(timestamps),
        )
        for text in EDGE_CASE_TEXTS * 3
    ]
    payloads += [
        None,
        b"",
        b"\xff{}",
        b"[]",
        b'{"text": "cut',
        b'{"text": 5}',
        b'{"Text": "x"}',
        b'{"text": "a"} x',
    ]
    payloads += [payload(HOT_TEXT, ID=42, sentiment=1)] * 60
    rng.shuffle(payloads)
    half_hour = timedelta(minutes=30)
    gaps = [timedelta(0)] * 8 + [
        timedelta(minutes=10),
        half_hour,
        half_hour + timedelta(microseconds=1),
    ]
    append_times = itertools.accumulate(
        (rng.choice(gaps) for _ in payloads), initial=START_TIME
    )
    offsets = rng.sample(
        [*range(-20, 200), *range(1 << 60, (1 << 60) + 20)], len(payloads)
    )
    producers = rng.choices([1, 1, 1, 2, None], k=len(payloads))
    return list(zip(offsets, producers, append_times, payloads))
