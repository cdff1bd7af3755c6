"""Tests for ranking, class capping, splitting and sampling with skewed data and varied partitioning."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, physical_plan, to_sorted_rows
from tonewatch.jobs.prepare import cap_and_split
from tonewatch.operators import ranking
from tonewatch.operators.corpus import CORPUS_SCHEMA
from tonewatch.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    partition_count,
    create_small_df,
    spread,
)
from tonewatch.operators.sampling import (
    balance_classes,
    cap_per_class,
    draw_few,
    sample_with_replacement,
    split_in_order,
)
from tonewatch.plans.inputs import Inputs


def make_corpus_df(spark, rows):
    return create_small_df(spark, rows, CORPUS_SCHEMA)


def make_skewed_rows():
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 2, 10]), rng.randrange(2), rng.choice("abcXYZé") * 2)
        for _ in range(200)
    ]
    return rows + [(None, 1, "b")] * 100


def sort_by_text(rows):
    return sorted(rows, key=lambda row: (row[2].encode(), row[0] or 0, row[1]))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: cap_per_class(df, 70),
        lambda df: split_in_order(df, Fraction(1, 2)),
        lambda df: cap_and_split(df, 70, 20, seed=5)["train"],
        balance_classes,
        sample_with_replacement,
        lambda df: draw_few(df, 50),
    ],
)
def test_results_do_not_depend_on_order_or_partitioning(spark, operator):
    original_df = make_corpus_df(spark, make_skewed_rows())
    reversed_df = make_corpus_df(spark, make_skewed_rows()[::-1])
    assert_same_rows(
        operator(original_df.coalesce(1)), operator(reversed_df.repartition(7))
    )


def test_number_rows_distributes_duplicates_across_tasks(spark):
    duplicates_df = spark.range(8_000, numPartitions=16).select(
        F.lit("same").alias("tweet")
    )
    numbered_df = ranking.number_rows(duplicates_df, ["tweet"])
    assert to_sorted_rows(numbered_df.select("row_num")) == [
        (row_num,) for row_num in range(1, 8_001)
    ]
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        <= 2_000
    )


def test_number_rows_handles_null_group_key(spark):
    corpus_df = make_corpus_df(spark, [(1, None, "b"), (2, None, None), (3, 0, "a")])
    numbered_df = ranking.number_rows(corpus_df, ["tweet"], ["sentiment"])
    assert_same_rows(
        numbered_df.select("tweet_id", "row_num", "group_size"),
        [(1, 2, 2), (2, 1, 2), (3, 1, 1)],
    )


@pytest.mark.parametrize("limit", ["MAX_HEAP_ROWS", "MAX_MERGE_ROWS"])
def test_first_rows_large_input_strategies_match_full_sort(spark, monkeypatch, limit):
    monkeypatch.setattr(ranking, limit, 10 if limit == "MAX_HEAP_ROWS" else 60)
    rows = make_skewed_rows()
    top_df = ranking.first_rows(
        make_corpus_df(spark, rows).repartition(12),
        ["tweet", "tweet_id", "sentiment"],
        20,
    )
    assert_same_rows(top_df, sort_by_text(rows)[:20])


def test_cap_per_class_preserves_small_class_and_drops_invalid_labels(spark):
    rows = [(None, 0, text) for text in "edcba"] + [
        (1, 1, "z"),
        (2, 1, "y"),
        (3, 7, "a"),
        (4, None, "a"),
    ]
    assert [
        row.tweet
        for row in cap_per_class(make_corpus_df(spark, rows), 3)
        .orderBy("tweet")
        .collect()
    ] == list("abcyz")


def test_split_removes_duplicates_of_test_rows_but_keeps_distinct_ids(spark):
    without_ids_df = split_in_order(
        make_corpus_df(spark, [(None, 0, text) for text in "aabb"]), 1
    )
    assert_same_rows(
        without_ids_df.select("split", "tweet"), [("test", "a"), ("train", "b")]
    )
    with_ids_df = split_in_order(
        make_corpus_df(spark, [(key, 0, text) for key, text in enumerate("aabb")]), 1
    )
    assert_same_rows(
        with_ids_df.select("split", "tweet_id"),
        [("test", 0), ("train", 1), ("train", 2), ("train", 3)],
    )


@pytest.mark.parametrize("holdout", [0, 1, 120, 1_000])
def test_split_matches_brute_force(spark, holdout):
    rows = sort_by_text(make_skewed_rows())
    test_rows = [
        row
        for label in (0, 1)
        for row in [row for row in rows if row[1] == label][:holdout]
    ]
    expected = [("test", *row) for row in test_rows] + [
        ("train", *row) for row in set(rows) - set(test_rows)
    ]
    assert_same_rows(split_in_order(make_corpus_df(spark, rows), holdout), expected)


def test_balance_classes_returns_no_rows_for_single_class(spark):
    assert (
        balance_classes(make_corpus_df(spark, [(1, 1, "a"), (2, 1, "b")])).count() == 0
    )


@pytest.mark.parametrize("draw", [sample_with_replacement, draw_few])
def test_sampling_is_uniform_and_varies_with_seed(spark, draw):
    corpus_df = make_corpus_df(spark, [(key, 0, "a") for key in range(10)])
    first_sample, second_sample = (
        draw(corpus_df, 10_000, seed).orderBy("draw_id").collect() for seed in (1, 2)
    )
    assert [row.draw_id for row in first_sample] == list(range(10_000))
    assert all(
        850 < n < 1_150 for n in Counter(row.tweet_id for row in first_sample).values()
    )
    assert first_sample != second_sample


def test_small_sample_counts_duplicates_and_numbers_only_candidate_rows(spark):
    corpus_df = spark.range(30_000).selectExpr(
        "id AS tweet_id", "0 AS sentiment", "'a' AS tweet"
    )
    sampled_df = draw_few(corpus_df, 100)
    assert (
        sampled_df.count() == 100
        and spark.read.parquet(*sampled_df.inputFiles()).count() < 200
    )
    assert (
        900
        < draw_few(make_corpus_df(spark, make_skewed_rows()), 3_000)
        .filter("tweet = 'b'")
        .count()
        < 1_100
    )
    assert (
        draw_few(make_corpus_df(spark, []), 5).isEmpty()
        and draw_few(corpus_df, 0).isEmpty()
    )


def test_corpus_union_pushes_down_filters_and_prunes_columns_without_shuffle(
    spark, sample_dir
):
    plan = physical_plan(Inputs(spark, sample_dir).corpus())
    assert "Exchange" not in plan
    assert (
        "In(tweet_class, [0,1,2])" in plan and "In(sentiment, [0,1,2,positive])" in plan
    )
    assert "vote_count" not in plan and "country" not in plan


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows, expect_broadcast in ((5, True), (6, False)):
        joined_df = session.range(100).join(
            broadcast_if_small(session.range(n_rows), max_rows=5), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == n_rows


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert partition_count(spread(spark.range(100, numPartitions=1))) == parallelism
    assert (
        partition_count(spread(spark.range(100, numPartitions=1), min_task_rows=50))
        == 2
    )
