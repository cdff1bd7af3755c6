"""Tests for embedding grouping against brute-force pairwise cosine similarity, using synthetic vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import min_reachable_ids
from tests.support.compare import assert_same_rows, physical_plan
from tonewatch.llm.dataflow import assign_tiles
from tonewatch.llm.embedding_duplicates import IndexConfig, group_similar_vectors
from tonewatch.llm.kernels.quantisation import Quantiser, normalize_rows
from tonewatch.llm.queries import similar_vector_groups
from tonewatch.operators.frames import create_small_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def turned(vectors, cosines, rng):
    """Rotate unit vectors in random directions to the given cosine similarities with the originals."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def expected_adjacency_matrix(vectors, labels):
    normalized = normalize_rows(vectors.astype(np.float32).astype(np.float64))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_quantiser_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1_000, 32)))
    queries = turned(vectors, np.full(1_000, 0.93), rng)
    quantiser = Quantiser.fit(vectors, lists=1)
    codes, errors = quantiser.encode(vectors, np.zeros(1_000, int))
    candidate_mask = quantiser.may_be_within(
        math.sqrt(2 - 2 * 0.93), queries, 0, codes, errors
    )
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.01


def test_recall_against_brute_force_for_pairs_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((2_000, 64)))
    vectors = np.concatenate(
        [originals, turned(originals, rng.uniform(0.925, 0.94, 2_000), rng)]
    )
    labels = np.arange(4_000) % 2
    rows = zip(range(4_000), vectors.tolist(), labels.tolist())
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(similar_vector_groups(spark, str(tmp_path)).collect())
        ]
    )
    expected_degrees = expected_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum()


def test_grouping_handles_dense_cluster_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    background = normalize_rows(rng.standard_normal((200, 30)))
    cluster = turned(np.tile(background[0], (150, 1)), rng.uniform(0.94, 1, 150), rng)
    vectors = np.concatenate(
        [
            background,
            cluster,
            np.tile(cluster[0], (40, 1)),
            1e30 * background[1:3],
            1e-30 * background[3:5],
        ]
    )
    labels = np.where(np.arange(len(vectors)) == 2, 1, 0)
    ids = [None, 7, *range(2, len(vectors))]
    adjacency = expected_adjacency_matrix(vectors, labels)
    expected = list(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            min_reachable_ids(ids, np.argwhere(adjacency)),
        )
    )

    invalid_vectors = [
        None,
        [],
        [0.0] * 30,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    edge_cases = [
        *((vector, 0) for vector in invalid_vectors * 2),
        *[(background[0].tolist(), None)] * 2,
        ([*background[0], 0.0], 0),
    ]
    expected += [(-1 - n, 0, -1 - n) for n in range(len(edge_cases))]
    rows = [
        *zip(ids, vectors.tolist(), labels.tolist()),
        *((-1 - n, *row) for n, row in enumerate(edge_cases)),
    ]
    df = create_small_df(
        spark,
        [(*row, "mine", "mine") for row in rows],
        f"{SCHEMA}, n_links string, key string",
    )
    grouped_df = group_similar_vectors(
        df, plan=IndexConfig(sample_rows=300, recall=1.0, tile_rows=40)
    )
    assert_same_rows(
        grouped_df.filter("key = 'mine'").select("vec_id", "n_links", "component_id"),
        expected,
    )


def test_wide_rows_get_same_tiles_without_shuffle(spark):
    df = spark.range(300).selectExpr(
        "id AS node", "least(id div 11, 9) AS cell", "id % 3 = 0 OR id < 11 AS is_probe"
    )
    narrow_df, wide_df = (
        assign_tiles(df, ["cell"], F.lit(1), 20, wide=is_wide)
        for is_wide in (False, True)
    )
    assert sorted(wide_df.collect()) == sorted(narrow_df.collect())
    assert "hashpartitioning" not in physical_plan(wide_df)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_small_df(spark, [], SCHEMA)).isEmpty()
