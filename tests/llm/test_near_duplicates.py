"""Tests for near-duplicate grouping and connected components against brute force, using synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tonewatch.llm.components import connected_components
from tonewatch.llm.dataflow import working_tables
from tonewatch.llm.kernels.minhash import MinHash
from tonewatch.llm.near_duplicates import group_near_duplicates
from tonewatch.llm.queries import near_duplicate_groups
from tonewatch.operators.frames import create_small_df


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAéÉ\0 \n\v\x85", max_size=60), min_size=2, max_size=4
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed_sets = [
        set(hashes)
        for hashes in MinHash().shingle_sets(pa.array(texts, pa.string())).per_text()
    ]
    exact_sets = [support.shingles(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(bands=256)
    original = prose(1, 500)
    texts = [original, replace_random_words(original, 2, 15)]
    signature_a, signature_b = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    set_a, set_b = map(support.shingles, texts)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(set_a & set_b) / len(set_a | set_b), abs=0.05
    )


def test_connected_components_handles_chain_star_self_loop_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (45, 45),
        (46, 47),
        (47, 46),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(support.reference_components(100, edges))
        if node != min(component)
    ]
    with working_tables(spark) as store:
        assert_same_rows(
            connected_components(
                create_small_df(spark, edges, "node long, root long"), store
            ),
            expected,
        )


def test_groups_match_brute_force_when_large_cluster_spans_tiles(spark):
    base_text = prose(1, 80)
    long_text = prose(2, 30_000)
    boilerplate = prose(3, 60)
    chain_words = prose(4, 200).split()
    numbered_words = [f"w{n}" for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, n, n % 5) for n in range(90)),
        *(f"{boilerplate} {prose(100 + n // 2, 14)} end{n}" for n in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 12)),
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            base_text.upper().replace("É", "é").replace("Ñ", "ñ").replace(" ", "\t\n"),
        ),
        *(" ".join(numbered_words[:n_words]) for n_words in (8, 7, 6, 12)),
    ]
    ids = random.Random(2).sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[20], texts[20]),
        (ids[21], prose(5, 9)),
        (None, base_text),
        (None, prose(6, 9)),
    ]
    docs_df = create_small_df(
        spark,
        [(*row, "mine", 1) for row in rows],
        f"{DOCUMENT_SCHEMA}, node string, kept int",
    )
    grouped_df = group_near_duplicates(docs_df.repartition(3), tile_shingles=5_000)
    assert grouped_df.columns == [
        "doc_id",
        "text",
        "node",
        "kept",
        "n_shingles",
        "component_id",
    ]
    expected = support.reference_near_duplicate_groups(rows)
    assert_same_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in brute_force.table(sample_dir, "documents")
    ]
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        support.reference_near_duplicate_groups(rows),
    )
