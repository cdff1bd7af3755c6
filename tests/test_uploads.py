"""Tests for upload validation, schema inference and ingestion. All files, including malformed ones, are synthetic."""

import os

import pytest

from tests.support.compare import assert_same_rows
from tests.support.streams import remove_last_commit
from tests.support.tables import LABELED_HEADER
from tonewatch.operators.frames import create_small_df
from tonewatch.sources.layouts import LABELED
from tonewatch.sources.uploads import (
    infer_columns,
    load_and_quarantine_uploads,
    unpack_uploads,
)
from tonewatch.streaming.ingest import start_ingest
from tonewatch.streaming.runner import RunOptions, run_until_caught_up


def write_upload_csv(upload_dir, file_id, *records, header=LABELED_HEADER):
    (upload_dir / "labeled").mkdir(exist_ok=True)
    (upload_dir / "labeled" / f"{file_id}.csv").write_bytes(
        "\n".join([header, *records]).encode()
    )


def test_invalid_records_are_quarantined_with_file_id_and_reason(spark, tmp_path, work):
    write_upload_csv(
        tmp_path,
        5,
        "1,3,0,3,0,1,good",
        "2,3,0,3,0,1",
        "3,3,0,3,0,1,too,many",
        "4,n/a,0,3,0,1,word",
    )
    valid_df = load_and_quarantine_uploads(
        spark, str(tmp_path), LABELED, work.path("quarantine")
    )
    assert_same_rows(valid_df, [(5, 1, 3, 0, 3, 0, 1, "good")])
    assert_same_rows(
        spark.read.parquet(work.path("quarantine")).drop("source_file"),
        [
            (5, "field_count", "2,3,0,3,0,1"),
            (5, "field_count", "3,3,0,3,0,1,too,many"),
            (5, "bad_number:vote_count", "4,n/a,0,3,0,1,word"),
        ],
    )


def test_columns_are_dropped_and_renamed_by_header_and_unknown_names_are_ignored(
    spark, tmp_path, work
):
    write_upload_csv(
        tmp_path, 1, "1,3,0,3,0,1,good", "2,?,0,3,0,1,bad in a dropped column"
    )
    drop_cols = [
        "count",
        "hate_speech",
        "offensive_language",
        "neither",
        "Land Area (Km)",
    ]
    valid_df = load_and_quarantine_uploads(
        spark,
        str(tmp_path),
        LABELED,
        work.path("quarantine"),
        drop_cols,
        {"class": "label", "x": "y"},
    )
    assert [row.asDict() for row in valid_df.collect()] == [
        {"file_id": 1, "tweet_id": 1, "label": 1, "tweet": "good"}
    ]


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path, work):
    write_upload_csv(tmp_path, 1, '1,3,0,3,0,1,"never closed', "2,3,0,3,0,1,swallowed")
    write_upload_csv(tmp_path, 2, "3,3,0,3,0,1,whole")
    valid_df = load_and_quarantine_uploads(
        spark, str(tmp_path), LABELED, work.path("quarantine")
    )
    assert_same_rows(valid_df.filter("file_id = 2").select("tweet"), [("whole",)])


def test_quoted_last_field_preserves_trailing_carriage_return(spark, tmp_path, work):
    write_upload_csv(tmp_path, 1, '1,3,0,3,0,1,"text\r"')
    assert (
        load_and_quarantine_uploads(
            spark, str(tmp_path), LABELED, work.path("quarantine")
        )
        .first()
        .tweet
        == "text\r"
    )


def test_schema_inference_uses_all_records_and_header_of_lowest_file_id(
    spark, tmp_path
):
    write_upload_csv(tmp_path, 10, "3,3000000000,1e3,word", header="other,names")
    write_upload_csv(
        tmp_path, 9, "1,1,1,1,,surplus", "-2", header=",big,real,stray,bare"
    )
    assert_same_rows(
        infer_columns(spark, str(tmp_path / "labeled")).drop("position"),
        [
            ("_c0", "int", 3),
            ("big", "bigint", 2),
            ("real", "double", 2),
            ("stray", "string", 2),
            ("bare", "string", 0),
        ],
    )


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path, work):
    corpus = work.table("corpus")
    quarantine = work.table("quarantine")
    options = RunOptions(str(tmp_path / "position"))
    for file_id in (1, 2):
        write_upload_csv(
            tmp_path, file_id, "1,3,0,3,0,2,same", "1,3,0,3,0,2,same", "bad"
        )
        run_until_caught_up(start_ingest(str(tmp_path), corpus, quarantine, options))
        remove_last_commit(options)
    assert_same_rows(
        corpus.read().drop("source_file"), [(1, 1, 1, "same"), (2, 1, 1, "same")] * 2
    )
    assert_same_rows(
        quarantine.read().select("file_id", "record"), [(1, "bad"), (2, "bad")]
    )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, work):
    corpus = work.table("corpus")
    quarantine = work.table("quarantine")
    for file_id, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        write_upload_csv(tmp_path, file_id, "1,3,0,3,0,2,text")
        os.utime(tmp_path / "labeled" / f"{file_id}.csv", (mtime, mtime))
        run_until_caught_up(
            start_ingest(str(tmp_path), corpus, quarantine, work.run_options())
        )
    assert_same_rows(corpus.read().select("file_id"), [(1,), (2,)])


def test_blank_lines_and_bom_before_header_are_ignored(spark, tmp_path, work):
    write_upload_csv(
        tmp_path, 1, '1,3,0,3,0,1,"\r"\r', "", header=f"\ufeff\r\n\n{LABELED_HEADER}\r"
    )
    assert_same_rows(
        load_and_quarantine_uploads(
            spark, str(tmp_path), LABELED, work.path("quarantine")
        ).select("tweet"),
        [("\r",)],
    )
    assert spark.read.parquet(work.path("quarantine")).isEmpty()


def test_ingestion_continues_after_record_with_too_many_fields(tmp_path, work):
    corpus = work.table("corpus")
    quarantine = work.table("quarantine")
    wide_record = "," * 21_000
    long_text = 'a"\n' * 100_000
    write_upload_csv(
        tmp_path,
        1,
        wide_record,
        "1,3,0,3,0,2,after",
        '2,3,0,3,0,2,"' + long_text.replace('"', '""') + '"',
    )
    run_until_caught_up(
        start_ingest(str(tmp_path), corpus, quarantine, work.run_options())
    )
    assert_same_rows(corpus.read().select("tweet"), [("after",), (long_text,)])
    assert_same_rows(
        quarantine.read().select("fault", "record"), [("field_count", wide_record)]
    )
    with pytest.raises(ValueError, match="ingested whole"):
        start_ingest(str(tmp_path), corpus, quarantine, work.run_options(max_records=5))


def test_unpacked_files_are_sharded_into_directories_of_bounded_size(
    spark, tmp_path, work
):
    file_ids = [-1_500, 7, 1_007, 1_234_567]
    files = [
        (file_id, "labeled", f"{LABELED_HEADER}\n1,3,0,3,0,2,text")
        for file_id in file_ids
    ]
    unpack_uploads(
        create_small_df(spark, files, "file_id bigint, layout string, csv_text string"),
        str(tmp_path),
    )
    relative_paths = {
        str(path.relative_to(tmp_path / "labeled")) for path in tmp_path.rglob("*.csv")
    }
    assert relative_paths == {
        "-1/-1500.csv",
        "7.csv",
        "1/1007.csv",
        "1/234/1234567.csv",
    }
    assert_same_rows(
        load_and_quarantine_uploads(
            spark, str(tmp_path), LABELED, work.path("quarantine")
        ).select("file_id"),
        zip(file_ids),
    )
