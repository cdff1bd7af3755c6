"""Tests for k-d tree sharding: balance, locality and slot assignment. The test documents are synthetic."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tonewatch.llm.queries import document_shards
from tonewatch.llm.sharding import assign_shards, add_sharding_columns, write_shards
from tonewatch.operators.frames import create_small_df

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, shard string, group int"
)


def validate_and_group_shards(rows, num_shards):
    """Assert that slots are contiguous and shard sizes are near the mean, then return the rows grouped by shard."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert sorted(shards) == list(range(num_shards))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max(
            max_row_size, mean_shard_size / 100
        )
    return shards


def test_shards_are_balanced_despite_source_skew_text_skew_and_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(n, rng.randint(1, 30)), rng.choice("ab"), rng.choice("xxxyz"))
        for n in range(600)
    ]
    rows += [(1_000 + n, prose(0, 20), "a", "x") for n in range(300)] + [
        (None, prose(1, 20), None, None)
    ] * 300
    rows += [(5, text, None, "") for text in EDGE_CASE_TEXTS]
    sharded = assign_shards(
        add_sharding_columns(
            create_small_df(spark, [(*row, "mine", 1) for row in rows], SCHEMA)
        ),
        7,
    )
    assert_same_rows(sharded.select("doc_id", "text", "lang", "source"), rows)
    validate_and_group_shards(sharded.collect(), 7)


def test_splits_on_widest_dimension_until_leaves_reach_target_size(spark, tmp_path):
    grid = spark.range(256).selectExpr(
        "id AS doc_id", "id % 16 AS x", "double(id DIV 16) AS y", "10 AS size"
    )
    sharded = assign_shards(
        grid, target_bytes=640, dimensions=["x", "y"], group="doc_id"
    )
    for shard_rows in validate_and_group_shards(sharded.collect(), 4).values():
        assert len({(row.x // 8, row.y // 8) for row in shard_rows}) == 1
    write_shards(sharded, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4
    assert [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    ] == list(range(64))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None, "", 0), (2, "long " * 200_000, None, None, "", 0)]],
)
def test_fewer_rows_than_shards(spark, rows):
    sharded = assign_shards(
        add_sharding_columns(create_small_df(spark, rows, SCHEMA)), 3
    ).collect()
    assert len({(row.shard, row.slot) for row in sharded if 0 <= row.shard < 3}) == len(
        rows
    )


def test_query_balances_sample_and_colocates_small_duplicate_groups(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in brute_force.table(sample_dir, "documents")
    }
    rows = document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    validate_and_group_shards(rows, 40)
    counts = Counter(texts.values())
    max_row_size = max(row.size for row in rows)
    assignments = {
        (texts[row.doc_id], row.shard)
        for row in rows
        if row.size * counts[texts[row.doc_id]] <= max_row_size
    }
    assert len(assignments) == len({text for text, _ in assignments}) < len(rows)
