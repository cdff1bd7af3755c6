"""Detect benchmark contamination in training documents: join on rare n-grams, then score pairs by local alignment.

A bounded-size bit filter (a single-hash Bloom filter) keeps only the n-grams that may occur in the benchmark. The
remaining steps are regular joins, so the benchmark can be any size, and texts are aligned only around their seeds.
A second bit filter drops texts without seeds before the shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import (
    join_results,
    content_key,
    keep,
    aggregate_for_skew_join,
    working_tables,
)
from tonewatch.llm.kernels.alignment import GAP, MATCH, align
from tonewatch.llm.kernels.arrays import iter_chunks, list_array, concat_ranges
from tonewatch.llm.kernels.words import HashedWords, byte_classes

WORDS_ONLY = byte_classes(separators=string.whitespace + string.punctuation)
# No-break space, guillemets, inverted marks, and the general and CJK punctuation blocks.
WIDE_SEPARATORS = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"
FILTER_BYTES_PER_NGRAM = 256
MAX_FILTER_BYTES = 1 << 25
# The false positive rate is about 1.5% per million candidate documents.
SUSPECT_FILTER_CELLS = 1 << 20
MATCH_TYPE = pa.struct(
    {
        "item": pa.binary(),
        "score": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item, ignoring case and punctuation.

    A matching word scores 2; a substitution, insertion or deletion scores -1. The required score is that of an exact
    match on ``min_share`` of the item, clamped to between ``least_words`` and ``enough_words`` words. Shorter items
    must match in full. The most frequent ``common_share`` of an item's n-grams are not used as seeds unless they
    occur at most ``rare_count`` times, so a copy that retains more than that fraction is always aligned.
    """

    seed_words: int = 3
    common_share: float = 0.2
    rare_count: int = 20
    min_share: float = 0.5
    least_words: int = 9
    enough_words: int = 13

    def needed_score(self, item_words: int) -> float:
        return MATCH * min(
            max(self.min_share * item_words, self.least_words),
            self.enough_words,
            item_words,
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` to the documents, given a benchmark with ``item_id`` and ``text`` columns.

    ``matches`` holds the best passage per matched item, by descending score: ``item_id``, ``score`` (1 for a full,
    exact copy), ``start_word`` and the exclusive ``end_word``. Items are deduplicated by text, keeping the smallest
    id. On either side, null texts and texts shorter than a seed never match. Every row is kept and evaluated on its
    own text, regardless of its id. Existing ``contaminated`` and ``matches`` columns are replaced.
    """
    key = content_key(id_column, text)
    texts = documents.select(key, F.make_valid_utf8(text).alias("text"))
    with working_tables(documents.sparkSession) as checkpoint:
        items = checkpoint(_hash_benchmark_items(benchmark, matching))
        item_ngrams = items.select(
            "item", F.explode(F.array_distinct("grams")).alias("gram")
        )
        hits = checkpoint(
            _filtered_ngrams(texts, _build_bit_filter(item_ngrams), matching)
        )
        seed_hits = hits.join(_select_rare_seeds(item_ngrams, hits, matching), "gram")
        pairs = seed_hits.groupBy("key", "item").agg(
            F.sort_array(F.collect_set("position")).alias("seeds")
        )
        candidates = F.collect_list(F.struct("item", "words", "seeds")).alias(
            "candidates"
        )
        candidate_docs = checkpoint(
            pairs.join(items.select("item", "words"), "item")
            .groupBy("key")
            .agg(candidates)
        )
        candidate_texts = _prefilter_candidate_texts(texts, candidate_docs).join(
            candidate_docs, "key"
        )
        aligned = candidate_texts.mapInArrow(
            partial(_align_candidates, matching),
            "key binary, matches array<struct<item binary, score double, start_word long, end_word long>>",
        )
        item_matches = aligned.select("key", F.inline("matches")).join(
            items.select("item", "item_id"), "item"
        )
        sorted_matches = F.sort_array(
            F.collect_set(F.struct("score", "item_id", "start_word", "end_word")),
            asc=False,
        )
        doc_matches = keep(
            item_matches.groupBy("key").agg(sorted_matches.alias("matches"))
        )
    annotated = join_results(documents, key, doc_matches).withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    return annotated.withColumn("contaminated", F.size("matches") > 0)


def _split_words(texts: pa.Array) -> HashedWords:
    return HashedWords.split(
        pc.utf8_lower(pc.replace_substring_regex(texts, WIDE_SEPARATORS, " ")),
        WORDS_ONLY,
    )


def _hash_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate benchmark items and return their hashed ``words`` and ``grams``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = _split_words(chunk["text"])
            ngrams = words.ngrams(matching.seed_words)
            hashes = [
                list_array(tokens.hashes.view(np.int64), tokens.counts)
                for tokens in (words, ngrams)
            ]
            yield pa.record_batch(
                [chunk["item"], chunk["item_id"], *hashes],
                ["item", "item_id", "words", "grams"],
            )

    unique_items = benchmark.groupBy(F.make_valid_utf8("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    schema = f"item binary, item_id {dict(unique_items.dtypes)['item_id']}, words array<long>, grams array<long>"
    return unique_items.withColumn("item", content_key("text")).mapInArrow(
        tokenize, schema
    )


def _build_bit_filter(item_ngrams: DataFrame) -> np.ndarray:
    """Build a filter with a power-of-two number of 64-bit cells, indexed by the low bits of each n-gram hash."""
    target_bytes = min(
        max(item_ngrams.count(), 1) * FILTER_BYTES_PER_NGRAM, MAX_FILTER_BYTES
    )
    cells = np.zeros(1 << (target_bytes // 8 - 1).bit_length(), np.int64)
    cell, mask = _filter_address(F.col("gram"), len(cells))
    bitmap = (
        item_ngrams.groupBy(cell.alias("cell"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    cells[bitmap["cell"].to_numpy()] = bitmap["bits"].to_numpy()
    return cells


def _filter_address(hash_value: Column, n_cells: int) -> tuple[Column, Column]:
    """Return the cell index and bit mask of a hash in a bit filter."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
    return F.shiftright(hash_value, 6).bitwiseAND(n_cells - 1), mask


def _filtered_ngrams(
    texts: DataFrame, bit_filter: np.ndarray, matching: MatchConfig
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(bit_filter)

    def filter_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = filter_bc.value
        for chunk in iter_chunks(batches, "text"):
            ngrams = _split_words(chunk["text"]).ngrams(matching.seed_words)
            hashes = ngrams.hashes.view(np.int64)
            hits = np.flatnonzero(
                cells[hashes >> 6 & len(cells) - 1] >> (hashes & 63) & 1
            )
            keys = chunk["key"].take(ngrams.owners[hits])
            positions = concat_ranges(0, ngrams.counts)[hits]
            yield pa.record_batch(
                {"key": keys, "gram": hashes[hits], "position": positions}
            )

    return texts.mapInArrow(filter_ngrams, "key binary, gram long, position long")


def _select_rare_seeds(
    item_ngrams: DataFrame, hits: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select seed n-grams with a per-item frequency cutoff, so that widely copied items still have seeds."""
    counts = aggregate_for_skew_join(hits, ["gram"], F.count("*").alias("seen"))
    with_counts = item_ngrams.join(counts, "gram", "left").fillna(0, "seen")
    cutoff = F.percentile("seen", 1 - matching.common_share).over(
        Window.partitionBy("item")
    )
    with_limit = with_counts.withColumn(
        "limit", F.greatest(cutoff, F.lit(matching.rare_count))
    )
    return with_limit.filter(F.col("seen").between(1, F.col("limit"))).select(
        "item", "gram"
    )


def _prefilter_candidate_texts(
    texts: DataFrame, candidate_docs: DataFrame
) -> DataFrame:
    """Select candidate texts with a bounded-size bit filter, without shuffling them. May return false positives."""
    cell, mask = _filter_address(F.xxhash64("key"), SUSPECT_FILTER_CELLS)
    bitmap = candidate_docs.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    return texts.join(
        F.broadcast(bitmap),
        (cell == F.col("cell")) & (mask.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _align_candidates(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        documents = zip(_split_words(chunk["text"]).per_text(), chunk["candidates"])
        matches = [
            list(_find_matches(words.view(np.int64), candidates, matching))
            for words, candidates in documents
        ]
        yield pa.record_batch(
            {"key": chunk["key"], "matches": pa.array(matches, pa.list_(MATCH_TYPE))}
        )


def _find_matches(
    words: np.ndarray, candidates: pa.ListScalar, matching: MatchConfig
) -> Iterator[tuple]:
    for candidate in candidates:
        item = candidate["words"].values.to_numpy()
        seeds = candidate["seeds"].values.to_numpy()
        # Upper bound on how far a positive-scoring alignment can extend from any of its words.
        max_span = len(item) * (1 + MATCH // -GAP)
        best = (0, 0, 0)
        for seed_cluster in np.split(
            seeds, np.flatnonzero(np.diff(seeds) > 2 * max_span) + 1
        ):
            offset = max(int(seed_cluster[0]) - max_span, 0)
            score, start, end = align(item, words[offset : seed_cluster[-1] + max_span])
            if score > best[0]:
                best = (score, offset + start, offset + end)
        if best[0] >= matching.needed_score(len(item)):
            yield candidate["item"].as_py(), best[0] / (MATCH * len(item)), *best[1:]
