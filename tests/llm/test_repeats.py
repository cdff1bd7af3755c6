"""Tests for substring deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    bytes_outside_spans,
    prose,
    reference_repeated_spans,
)
from tests.support.compare import assert_same_rows
from tonewatch.llm import repeats
from tonewatch.llm.kernels.arrays import flatten_bytes
from tonewatch.llm.kernels.bwt import MergedTransforms, transform
from tonewatch.llm.kernels.passages import split_passages
from tonewatch.llm.queries import repeated_span_digests
from tonewatch.llm.repeats import remove_repeats
from tonewatch.operators.frames import create_small_df

STRINGS = st.text("ab\0", min_size=1, max_size=30).map(str.encode)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=3), min_size=1, max_size=4)


def build_transforms(shards):
    data, lengths = flatten_bytes(
        pa.array([string for shard in shards for string in shard])
    )
    return transform(
        data,
        lengths,
        np.repeat(np.arange(len(shards)), [len(shard) for shard in shards]),
    )


@settings(deadline=None)
@given(SHARDS)
def test_bwt_returns_bytes_preceding_sorted_suffixes(shards):
    expected = []
    for shard in shards:
        suffixes = sorted(
            (text[pos:], index, pos)
            for index, text in enumerate(shard)
            for pos in range(len(text) + 1)
        )
        expected += [
            shard[index][pos - 1] + 1 if pos else 0 for _, index, pos in suffixes
        ]
    assert build_transforms(shards).tolist() == expected


@settings(deadline=None)
@given(SHARDS, st.integers(1, 13), st.booleans())
def test_merge_finds_repeated_windows_and_preserves_order_within_shards(
    shards, depth, first_is_duplicated
):
    sizes = np.array([sum(len(string) + 1 for string in shard) for shard in shards])
    merged = MergedTransforms(
        build_transforms(shards),
        sizes,
        first_is_duplicated & (np.arange(len(shards)) == 0),
    )
    intervals = merged.repeated_intervals(depth)

    strings = [string for shard in shards for string in shard]
    all_strings = strings + (shards[0] if first_is_duplicated else [])
    window_counts = Counter(
        text[pos : pos + depth]
        for text in all_strings
        for pos in range(len(text) - depth + 1)
    )
    repeated = {
        (index, len(text) - pos)
        for index, text in enumerate(strings)
        for pos in range(len(text) - depth + 1)
        if window_counts[text[pos : pos + depth]] > 1
    }
    assert set(zip(*merged.locate(intervals.rows))) == repeated
    assert len(set(intervals.numbers)) == sum(
        count > 1 for count in window_counts.values()
    )
    shard_ids = np.searchsorted(np.cumsum(sizes), intervals.rows, "right")
    assert all(
        (np.diff(intervals.rows[shard_ids == shard]) > 0).all()
        for shard in range(len(shards))
    )


def test_full_bucket_merge_reaches_400_bytes_within_five_passes():
    texts = [prose(seed, 150) for seed in range(100)]
    shards = [
        [text.encode() for text in texts],
        [
            replace_random_words(text, seed, 2).encode()
            for seed, text in enumerate(texts)
        ],
    ]
    sizes = np.array([sum(len(string) + 1 for string in shard) for shard in shards])
    merged = MergedTransforms(build_transforms(shards), sizes, np.zeros(2, bool))
    with mock.patch.object(merged, "_refine", wraps=merged._refine) as refine_spy:
        intervals = merged.repeated_intervals(400)

    strings = enumerate(shards[0] + shards[1])
    windows = {
        (n, len(text) - pos): text[pos : pos + 400]
        for n, text in strings
        for pos in range(len(text) - 399)
    }
    counts = Counter(windows.values())
    assert set(zip(*merged.locate(intervals.rows))) == {
        loc for loc, data in windows.items() if counts[data] > 1
    }
    assert refine_spy.call_count <= 5


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    passages = split_passages(pa.array(texts), 6, anchor_bytes)
    anchors = {}
    covered = []
    for index, start, size, anchor in zip(
        passages.string, passages.start, passages.size, passages.anchor
    ):
        for pos in range(start, start + size - 5):
            assert anchors.setdefault(texts[index][pos : pos + 6], anchor) == anchor
            covered.append((index, pos))
    assert covered == [
        (index, pos) for index, text in enumerate(texts) for pos in range(len(text) - 5)
    ]


def test_periodic_substrings_share_inner_passages_regardless_of_length_and_context():
    texts = [
        f"{prose(n, 3)} {'to and fro ' * (300 + n)}{prose(-n, 3)}"
        for n in range(1, 300)
    ]
    passages = split_passages(pa.array(texts), 100, 75)
    assert (
        sum(dict(zip(passages.fingerprint, passages.size)).values())
        < sum(map(len, texts)) / 5
    )


@pytest.mark.parametrize(
    "bucket_bytes", [1 << 18, 300], ids=["one level", "crowded anchors split again"]
)
def test_spans_and_remaining_text_match_brute_force(spark, bucket_bytes):
    shared, long_text = prose(1, 20), prose(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, 9)} {shared} {prose(-n - 100, 9)}" for n in range(10, 40)),
        *(
            "x" * 9_000,
            "y" * 40,
            "z" * 41,
            "ab" * 50,
            long_text,
            long_text[500:700],
            replace_random_words(shared, 1, 1),
        ),
        *(
            f"{first}{'0123456789' * 3}ABCDEFGHIJ{last}"
            for first, last in ("é世", "©丁")
        ),
        *(long_text[900:920], long_text[920:950]),
    ]
    rows = [
        (index % 50 or None, text, "mine", index) for index, text in enumerate(texts)
    ]
    rows += [(7, prose(3, 30), "mine", -1)] * 2
    documents = create_small_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, spans string, key int"
    ).repartition(3)

    actual = remove_repeats(documents, window=40, bucket_bytes=bucket_bytes).collect()
    expected = {
        row[3]: spans
        for row, spans in zip(
            rows, reference_repeated_spans([row[1] for row in rows], 40)
        )
    }
    assert len(actual) == len(rows)
    for row in actual:
        segments = bytes_outside_spans(row.text, expected[row.key])
        assert [tuple(span) for span in row.spans] == expected[row.key]
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == (
            row.text
            and "".join(segment.decode(errors="ignore") for segment in segments)
        )


def test_overlaps_within_long_repeat_are_merged_once(spark, monkeypatch):
    original_merge = repeats._merge_shards
    merged_symbols = spark.sparkContext.accumulator(0)

    def counting_merge(shards, window):
        merged_symbols.add(sum(map(len, shards["symbols"].to_pylist())))
        return original_merge(shards, window)

    monkeypatch.setattr(repeats, "_merge_shards", counting_merge)
    shared = prose(6, 5_000)
    texts = [
        f"{prose(7, 80)} {shared}",
        f"{replace_random_words(shared, 1, 2)} {prose(8, 80)}",
        shared[9_000:9_500],
    ]
    result_df = remove_repeats(
        create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA), bucket_bytes=1 << 14
    ).sort("doc_id")
    assert [
        [tuple(span) for span in row.spans] for row in result_df.collect()
    ] == reference_repeated_spans(texts, 400)
    assert 1 < merged_symbols.value / len(shared.encode()) < 1.6


@pytest.mark.parametrize("window", [1, 2, 7])
def test_short_windows_with_coincidental_passage_overlaps_match_brute_force(
    spark, window
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed % 9, 6) for seed in range(12))]
    result_df = remove_repeats(
        create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA), window
    ).sort("doc_id")
    assert [
        [tuple(span) for span in row.spans] for row in result_df.collect()
    ] == reference_repeated_spans(texts, window)


def test_query_reports_sizes_and_digests_for_400_byte_window(spark, tmp_path):
    original = prose(4, 600)
    texts = [
        None,
        original,
        replace_random_words(original, 1, 4),
        prose(5, 100),
        "q" * 400,
        "r" * 401,
    ]
    create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, (text, spans) in enumerate(
        zip(texts, reference_repeated_spans(texts, 400))
    ):
        size = len((text or "").encode())
        kept_bytes = b"".join(bytes_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_span_digests(spark, str(tmp_path)), expected)


def test_removal_threshold_is_400_bytes_regardless_of_word_count(spark, tmp_path):
    short_text, long_text = (
        prose(seed, 200, ("ka", "lo", "mi"))[:size]
        for seed, size in ((1, 399), (2, 400))
    )
    assert min(len(short_text.split()), len(long_text.split())) > 50
    unique_text = prose(3, 300)
    texts = [
        f"<{short_text}>",
        f"[{short_text}]",
        f"<{long_text}>",
        f"[{long_text}]",
        unique_text,
    ]
    create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "<>"),
        (3, 402, 400, 1, "[]"),
        (4, len(unique_text.encode()), 0, 0, unique_text),
    ]
    expected_digests = [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    ]
    assert_same_rows(repeated_span_digests(spark, str(tmp_path)), expected_digests)
