"""Tests for scratch directories and temporary session config overrides."""

from types import SimpleNamespace

import pytest

from tonewatch.session import materialize, create_scratch_dir, session_settings
from tonewatch.warehouse.catalog import TableSpec


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(stub_session, "rows")


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.openCostInBytes": "1k",
    }
    original_values = [spark.conf.get(key) for key in overrides]
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key) for key in overrides] == original_values


def test_overlapping_contexts_keep_override_until_last_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original, (first_ctx, second_ctx) = spark.conf.get(key), (
        session_settings(spark, {key: "99"}) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(key) == "99"
    assert spark.conf.get(key) == original


def test_table_write_does_not_leak_session_config(spark, work):
    work.table("numbers").create(TableSpec("id bigint")).write(spark.range(1))
    assert not [key for key in spark.conf.getAll if key.startswith("mapreduce")]
