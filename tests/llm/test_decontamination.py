"""Tests for contamination detection, using synthetic benchmark items injected into synthetic documents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import brute_force
from tests.support.compare import assert_same_rows, measure_shuffle_bytes
from tonewatch.llm import dataflow, decontamination
from tonewatch.llm.decontamination import find_contamination
from tonewatch.llm.kernels.alignment import GAP, MATCH, MISMATCH, align
from tonewatch.llm.queries import benchmark_leaks
from tonewatch.operators.frames import create_small_df
from tonewatch.session import materialize, session_settings

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(st.integers(0, 3), max_size=14)


def best_local_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None)
@given(WORD_LISTS, WORD_LISTS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == best_local_score(item, passage)
        == best_local_score(item, passage[start:end])
    )


def test_flags_exact_and_fuzzy_matches_but_not_clean_documents(spark):
    item = prose(1, 40)
    frequent_item = prose(2, 20)
    common_phrase = "one of the most"
    words = item.split()
    reworded = " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words))
    gapped = " ".join(
        [
            *words[:8],
            "some",
            "more",
            *words[8:17],
            *words[19:28],
            "again",
            *words[28:36],
        ]
    )
    variants = [
        item,
        f"{prose(3, 40_000)} {item}",
        "“" + item.upper().replace(" ", ",\n") + "”",
        reworded,
        gapped,
    ]
    expected = {f"{prose(4, 30)} {text} {prose(5, 30)}": [1] for text in variants}
    expected |= {f"{prose(n, 9)} {frequent_item}": [2] for n in range(100, 160)}
    expected |= {
        f"{prose(n, 9)} {common_phrase} {prose(-n - 1, 9)}": [] for n in range(200, 240)
    }
    expected |= {
        f"{reworded} and {frequent_item}": [2, 1],
        " ".join(words[:6]): [],
        " ".join(reversed(words)): [],
    }
    expected |= dict.fromkeys(EDGE_CASE_TEXTS, [])

    rows = [(i % 100 or None, text, 5, "mine") for i, text in enumerate(expected)]
    docs_df = create_small_df(
        spark, rows + rows[:1], f"{DOCUMENT_SCHEMA}, matches int, item string"
    ).repartition(3)
    items = [
        (9, item),
        (1, item),
        (2, frequent_item),
        (3, f"{common_phrase} {prose(6, 20)}"),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    actual = find_contamination(
        docs_df, create_small_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert len(actual) == len(rows) + 1 and all(
        row.contaminated == bool(row.matches) for row in actual
    )
    assert {
        row.text: [match.item_id for match in row.matches] for row in actual
    } == expected
    assert [row.matches for row in actual if row.text == rows[0][1]] == [
        [(1.0, 1, 30, 70)]
    ] * 2


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"] for item in brute_force.table(sample_dir, "benchmark")]
    documents = brute_force.table(sample_dir, "documents")
    exact_match_ids = {
        row["doc_id"] for row in documents if any(item in row["text"] for item in items)
    }
    actual = benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert (
        len(actual) == len(documents)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    assert all(row.score >= 0.5 for row in actual if row.contaminated)


def test_clean_texts_are_not_shuffled_when_candidates_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    item = " ".join(f"word{i}" for i in range(30))
    shuffle_bytes = []
    texts = [f"{prose(n, 600)} {'' if n % 50 else item}" for n in range(400)]
    create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [(1, item)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def measure_and_materialize(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(dataflow, "materialize", measure_and_materialize)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with session_settings(spark, large_input_conf):
        flagged_df = measure_and_materialize(benchmark_leaks(spark, str(tmp_path)))
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(n, n % 50 == 0) for n in range(400)],
    )
    assert all(shuffle_bytes) and sum(shuffle_bytes) < sum(map(len, texts)) / 10


def test_false_positives_from_saturated_filter_are_not_flagged(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SUSPECT_FILTER_CELLS", 1)
    item = prose(1, 20)
    docs_df = create_small_df(
        spark,
        [(n, item if n % 2 else "nothing to see here") for n in range(400)],
        DOCUMENT_SCHEMA,
    )
    flagged_df = find_contamination(
        docs_df, create_small_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(n, n % 2 == 1) for n in range(400)],
    )
