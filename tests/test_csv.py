"""Tests for lossless CSV reads and writes, using synthetic text."""

import itertools

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import EDGE_CASE_TEXTS
from tonewatch.jobs.datasets import read_dataset
from tonewatch.jobs.load import load
from tonewatch.operators.frames import create_small_df
from tonewatch.sources.csv import read_csv, read_layout, scan_layout, write_csv
from tonewatch.sources.layouts import LABELED

# All strings of up to four characters drawn from "a" and the characters a CSV parser treats specially.
SHORT_TEXTS = [
    "".join(text)
    for size in range(5)
    for text in itertools.product('a ,;"\\\n\r\t#\0', repeat=size)
]


@pytest.mark.parametrize("sep", [",", ";", "\t"])
def test_round_trip_preserves_text_in_every_column(spark, tmp_path, sep):
    schema = "first string, middle string, last string"
    rows = [(text,) * 3 for text in [None, *EDGE_CASE_TEXTS, *SHORT_TEXTS]] + [
        ("first", "middle", "last")
    ]
    write_csv(create_small_df(spark, rows, schema).repartition(3), str(tmp_path), sep)
    assert_same_rows(read_csv(spark, str(tmp_path), schema, sep), rows)


def test_round_trip_preserves_numeric_precision(spark, tmp_path):
    rows = [
        (-(1 << 63), 0.1 + 0.2),
        ((1 << 63) - 1, 5e-324),
        (None, float("inf")),
        (0, None),
        (None, None),
    ]
    write_csv(create_small_df(spark, rows, "whole bigint, real double"), str(tmp_path))
    assert set(
        map(
            tuple, read_csv(spark, str(tmp_path), "whole bigint, real double").collect()
        )
    ) == set(rows)


def test_write_overwrites_existing_output(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    write_csv(create_small_df(spark, [("a", "b")], "x string, y string"), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), "x string, y string"), [("a", "b")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_blank_first_header_and_multiline_fields(spark, tmp_path, line_end):
    lines = [
        ",".join(LABELED.headers),
        '0,3,0,0,3,2,"say ""hi"",\nok"',
        "1,3,0,3,0,, padded ",
        "",
    ]
    (tmp_path / "source.csv").write_bytes(line_end.join(lines).encode())
    df = read_layout(spark, str(tmp_path / "source.csv"), LABELED).select(
        "tweet_id", "tweet_class", "tweet"
    )
    assert_same_rows(df, [(0, 2, 'say "hi",\nok'), (1, None, " padded ")])


def test_infers_schema_when_not_provided(spark, tmp_path):
    (tmp_path / "source.csv").write_text(
        ',Land Area (Km),tweet\n0,1.5,"two\nlines"\n3000000000,,NULL\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("_c0", "bigint"),
        ("Land Area (Km)", "double"),
        ("tweet", "string"),
    ]
    assert_same_rows(df, [(0, 1.5, "two\nlines"), (3_000_000_000, None, "NULL")])


def test_invalid_dataset_rows_are_rejected_with_reason(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        '_c0,sentiment,tweet\n1,0,""\n,1,b\n3,2,c\n4,word,d\n5,,e\n6,1,\n'
    )
    valid_df = read_dataset(
        spark, str(tmp_path / "rows.csv"), str(tmp_path / "rejects")
    )
    assert_same_rows(valid_df, [(1, 0, ""), (None, 1, "b")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select(
            "source_id", "raw_label", "reason"
        ),
        [
            ("3", "2", "unknown_label"),
            ("4", "word", "unknown_label"),
            ("5", None, "null_label"),
            ("6", "1", "null_text"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_quoted_line_breaks_with_any_line_ending(spark, tmp_path, line_end):
    texts = ["a\r\nb", "a\nb", "a\r", "\r", "\n", ""]
    lines = [
        "_c0,sentiment,tweet",
        *(f'{n},1,"{text}"' for n, text in enumerate(texts)),
        "9,0,plain",
        "",
    ]
    (tmp_path / "rows.csv").write_bytes(line_end.join(lines).encode())
    expected = [*((n, 1, text) for n, text in enumerate(texts)), (9, 0, "plain")]
    assert_same_rows(read_dataset(spark, str(tmp_path)), expected)


def test_resolves_headers_per_file_and_rejects_malformed_records_intact(
    spark, tmp_path
):
    input_dir = tmp_path / "rows of May"
    input_dir.mkdir()
    files = {
        "usual.csv": "_c0,sentiment,tweet\n1,0,a\n2,1,hello, world\nx7,1,b\n3,1\n",
        "turned [2].csv": '\ufeffTweet,note,sentiment,\r\n"c\r\nd",x,1,4\r\n',
        "short.csv": "_c0,tweet\n5,e\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())
    assert_same_rows(
        read_dataset(spark, str(input_dir), str(tmp_path / "rejects")),
        [(1, 0, "a"), (4, 1, "c\r\nd")],
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_same_rows(
        rejects_df.selectExpr(
            "substring_index(source_file, '/', -1)", "reason", "record"
        ),
        [
            ("usual.csv", "field_count", "2,1,hello, world"),
            ("usual.csv", "bad_number:tweet_id", "x7,1,b"),
            ("usual.csv", "field_count", "3,1"),
            ("short.csv", "missing_column", "5,e"),
        ],
    )


def test_invalid_number_is_flagged_or_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "source.csv").write_text(
        ",".join(LABELED.headers) + "\n1,3,0,3,0,n/a,text"
    )
    assert (
        scan_layout(spark, str(tmp_path), LABELED).first().fault
        == "bad_number:tweet_class"
    )
    with pytest.raises(Exception, match="bad_number:tweet_class in .*source.csv"):
        read_layout(spark, str(tmp_path), LABELED).collect()


def test_load_keeps_ids_as_strings_and_rejects_malformed_records(spark, tmp_path, work):
    (tmp_path / "rows.csv").write_text("_c0,sentiment,tweet\nabc12,1,x\n3,1,p,q\n")
    assert_same_rows(
        load(spark, str(tmp_path), work.table("corpus").name).read(),
        [("abc12", 1, "x")],
    )
    assert_same_rows(
        work.table("corpus_rejects").read().select("fault", "record"),
        [("field_count", "3,1,p,q")],
    )
