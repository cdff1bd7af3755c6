"""Tests for warehouse tables and their maintenance, including partial failures. The messages are synthetic."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import make_topic_log, payload
from tonewatch.jobs.load import store_corpus
from tonewatch.operators.corpus import CORPUS_SCHEMA
from tonewatch.operators.frames import create_small_df
from tonewatch.operators.messages import decode_messages
from tonewatch.warehouse.catalog import PREDICTIONS, Table, TableSpec
from tonewatch.warehouse.keyed import KeyedTable, MergeRule
from tonewatch.warehouse.predictions import (
    DateRange,
    compact,
    get_daily_file_stats,
    to_prediction_rows,
    repair,
    rescore,
    score_messages,
)

FIRST_DAY = date(2025, 4, 5)
SECOND_DAY = date(2025, 4, 6)
ROW_COUNTS = {FIRST_DAY: 2, SECOND_DAY: 1}
TOTALS_MERGE_RULE = MergeRule("name string, total bigint", {"total": "sum"}, ["*"])


@pytest.fixture
def log(spark):
    """Return a topic log with two identical messages on day one, and a valid and an invalid record on day two."""
    return make_topic_log(
        spark,
        (1, 0, payload("nasty")),
        (2, 0, payload("nasty")),
        (3, 600, payload("nice")),
        (4, 600, b""),
    )


@pytest.fixture
def rows(log, model):
    return to_prediction_rows(score_messages(decode_messages(log), model))


@pytest.fixture
def table(work):
    return work.table("predictions").create(PREDICTIONS)


def offsets(table):
    return sorted(row.msg_offset for row in table.read().collect())


def test_store_corpus_appends_unless_mode_is_overwrite(spark, work):
    corpus_df = create_small_df(
        spark, [(1 << 60, 1, "a"), (None, 0, "")], CORPUS_SCHEMA
    )
    table_name = f"{work.database()}_new.processed_data"
    expected = [(str(1 << 60), 1, "a"), (None, 0, "")]
    assert_same_rows(store_corpus(corpus_df, table_name).read(), expected)
    assert_same_rows(store_corpus(corpus_df, table_name).read(), expected * 2)
    assert_same_rows(store_corpus(corpus_df, table_name, "overwrite").read(), expected)
    with pytest.raises(ValueError, match="mode"):
        store_corpus(corpus_df, table_name, "replace")


def test_schema_evolution_adds_columns_and_preserves_existing_rows(spark, work, rows):
    legacy_schema = "id string, text string, toxicity_prediction int"
    table = work.table("predictions").create(TableSpec(legacy_schema))
    table.write(create_small_df(spark, [("", "old", 0)], legacy_schema))
    table.create(PREDICTIONS).append_missing(
        rows.filter("msg_offset = 3"), ["day", "msg_offset"]
    )
    assert_same_rows(
        table.read().select("text", "msg_offset"), [("old", None), ("nice", 3)]
    )


def test_replay_detects_rows_in_unregistered_partitions(table, rows):
    rows.filter("msg_offset != 2").write.partitionBy("day").parquet(
        str(table.folder()), mode="append"
    )
    table.append_missing(rows, ["day", "msg_offset"])
    assert offsets(table) == [1, 2, 3]


def test_write_does_not_commit_staged_files_from_aborted_insert(table, rows):
    rows.write.partitionBy("day").parquet(
        f"{table.folder()}/_temporary/0/task_202504051500_0001_m_000000"
    )
    table.write(rows)
    assert offsets(table) == [1, 2, 3]


def test_rescore_rewrites_only_selected_days_and_is_idempotent(table, rows, model):
    table.write(rows)
    inverted_model = replace(model, version=2, coefficients=-model.coefficients)
    first_day_files = {
        path for path in table.read().inputFiles() if str(FIRST_DAY) in path
    }

    assert rescore(table, inverted_model, DateRange(first=SECOND_DAY)) == [SECOND_DAY]
    assert first_day_files < set(table.read().inputFiles())
    assert rescore(table, inverted_model) == [FIRST_DAY]
    assert rescore(table, inverted_model) == []
    predictions_df = table.read().select(
        "msg_offset", "model_version", "previous_prediction", "toxicity_prediction"
    )
    assert_same_rows(predictions_df, [(1, 2, 1, 0), (2, 2, 1, 0), (3, 2, 0, 1)])


def test_repair_inserts_missing_rows_and_removes_duplicates(table, rows, log, model):
    for _ in range(3):
        table.write(rows.filter("msg_offset = 1"))
    assert_same_rows(
        repair(table, log, model),
        [(1, "deduplicated"), (2, "inserted"), (3, "inserted")],
    )
    assert_same_rows(table.read().select(*rows.columns), rows)
    assert repair(table, log.filter("msg_offset > 1"), model).count() == 0
    assert offsets(table) == [1, 2, 3]


def test_compaction_preserves_duplicates_and_survives_table_recreation(
    spark, table, rows
):
    for _ in range(2):
        table.write(rows.coalesce(1))
    original_rows = to_sorted_rows(table.read())
    assert_same_rows(compact(table), [(FIRST_DAY, 2, 1), (SECOND_DAY, 2, 1)])
    assert_same_rows(table.read(), original_rows)
    assert table.superseded_folders() == [
        f"{table.folder()}/day={day}" for day in (FIRST_DAY, SECOND_DAY)
    ]

    table.write(rows.filter("msg_offset = 3"))
    spark.sql(f"DROP TABLE {table.name}")
    assert offsets(table.create(PREDICTIONS)) == [1, 1, 2, 2, 3, 3, 3]


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, table):
    table.write(
        spark.range(12_000, numPartitions=12).withColumns(
            {"text": F.lit("same"), "day": F.lit(FIRST_DAY)}
        )
    )
    target_file_bytes = get_daily_file_stats(table).first().n_bytes // 3 + 1
    assert_same_rows(compact(table, file_bytes=target_file_bytes), [(FIRST_DAY, 12, 3)])
    assert all(
        3_600 < row["count"] < 4_400
        for row in table.read().groupBy("_metadata.file_path").count().collect()
    )


def test_failed_or_incomplete_rewrite_leaves_table_unchanged(spark, table, rows):
    table.write(rows)
    with pytest.raises(Exception, match="disk full"):
        table.replace_days(
            table.read().withColumn("text", F.raise_error("disk full")),
            ROW_COUNTS,
            ROW_COUNTS,
        )
    with pytest.raises(RuntimeError, match="unchanged"):
        table.replace_days(
            table.read().filter("msg_offset != 1"), ROW_COUNTS, ROW_COUNTS
        )
    assert offsets(table) == [1, 2, 3]
    spark.sql(f"DROP TABLE {table.name}")
    assert offsets(table.create(PREDICTIONS)) == [1, 2, 3]


def test_rewrite_aborted_before_partition_swap_supersedes_nothing_and_can_be_retried(
    table, rows, monkeypatch
):
    table.write(rows)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_switch_to", lambda self, rewrite: None)
        table.replace_days(rows, ROW_COUNTS, ROW_COUNTS)
    assert table.superseded_folders() == []
    table.replace_days(rows, ROW_COUNTS, ROW_COUNTS)
    assert len(table.superseded_folders()) == 4 and offsets(table) == [1, 2, 3]


def test_rows_appended_during_rewrite_are_not_lost(table, rows):
    table.write(rows)
    table.write(rows.filter("msg_offset = 3").withColumn("msg_offset", F.lit(9)))
    with pytest.raises(RuntimeError, match="unchanged"):
        table.replace_days(rows, ROW_COUNTS, ROW_COUNTS)
    assert offsets(table) == [1, 2, 3, 9]


def test_repair_and_compaction_respect_date_range(table, rows, log, model):
    for _ in range(2):
        table.write(rows.filter("msg_offset = 3"))
    assert_same_rows(
        repair(table, log, model, DateRange(last=FIRST_DAY)),
        [(1, "inserted"), (2, "inserted")],
    )
    assert_same_rows(compact(table, DateRange(last=FIRST_DAY)), [(FIRST_DAY, 1, 1)])
    assert_same_rows(
        get_daily_file_stats(table).drop("n_bytes"),
        [(FIRST_DAY, 2, 1), (SECOND_DAY, 2, 2)],
    )


def test_upserts_accumulate_across_batches_and_ignore_replays(spark, work):
    table_name = work.table("totals").name
    for batch_id in (0, 1, 1, 2, 4, 5, 6, 6):
        updates_df = create_small_df(
            spark,
            [("every", 1), (None, 2), (f"only {batch_id}", 3)],
            TOTALS_MERGE_RULE.schema,
        )
        KeyedTable(spark, table_name, TOTALS_MERGE_RULE).upsert(updates_df, batch_id)
    per_batch_rows = [(f"only {batch_id}", 3) for batch_id in (0, 1, 2, 4, 5, 6)]
    assert_same_rows(
        spark.table(table_name), [("every", 6), (None, 12), *per_batch_rows]
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        KeyedTable(spark, table_name, TOTALS_MERGE_RULE).upsert(updates_df, 0)


def test_failed_upsert_preserves_existing_rows_and_can_be_retried(spark, work):
    totals = KeyedTable(spark, work.table("totals").name, TOTALS_MERGE_RULE)
    updates_df = create_small_df(spark, [("a", 1)], TOTALS_MERGE_RULE.schema)
    totals.upsert(updates_df)
    with pytest.raises(Exception, match="disk full"):
        totals.upsert(
            updates_df.repartition(2).withColumn("name", F.raise_error("disk full"))
        )
    assert_same_rows(totals.read(), [("a", 1)])
    totals.upsert(updates_df)
    assert_same_rows(totals.read(), [("a", 2)])


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, work):
    totals = KeyedTable(spark, work.table("totals").name, TOTALS_MERGE_RULE)
    totals.upsert(spark.range(20_000).selectExpr("string(id) AS name", "1 AS total"))
    initial_files = set(totals.read().inputFiles())
    for _ in range(7):
        totals.upsert(create_small_df(spark, [("7", 1)], TOTALS_MERGE_RULE.schema))

    superseded = [
        Path(folder.removeprefix("file:")) for folder in totals.superseded_folders()
    ]
    assert len(superseded) == 6 and not [
        path for path in initial_files for folder in superseded if str(folder) in path
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(totals.read().groupBy("total").count(), [(1, 19_999), (8, 1)])


@pytest.mark.parametrize(
    ("offered", "added"),
    [
        ([], []),
        ([1, 1], []),
        ([2, 2], [2, 2]),
        ([None], [None]),
        ([1, 2, 2, None], [2, 2, None]),
    ],
)
def test_append_missing_preserves_duplicates_and_null_keys(spark, work, offered, added):
    table = work.table("keys").create(TableSpec("key bigint"))
    table.write(create_small_df(spark, [(1,), (None,)], "key bigint"))
    table.append_missing(create_small_df(spark, zip(offered), "key bigint"), ["key"])
    assert_same_rows(table.read(), zip([1, None, *added]))
