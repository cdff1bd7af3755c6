"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single corpus-wide index would shuffle every byte on every merge pass. Instead, texts are split into passages such
that identical windows share an anchor, which partitions the suffixes into independent buckets:

1. Passages whose anchor occurs once in the corpus cannot contain a repeat. Only their hashes are shuffled.
2. Identical passages are deduplicated and indexed once with a copy count. A passage that does not share its anchor
   can go to any bucket, so it is co-located with its neighbours and their overlap is also indexed only once.
3. Each task builds one BWT shard per bucket. A bucket's shards are then merged by interleave refinement,
   and the intervals with a long enough common prefix are the repeated windows.
4. A skewed anchor, with too many distinct passages for one task, is split recursively using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import (
    Store,
    join_results,
    content_key,
    keep,
    aggregate_for_skew_join,
    working_tables,
)
from tonewatch.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    iter_chunks,
    list_array,
    parent_indices,
    reuse_freed_memory,
    run_start_mask,
    start_offsets,
)
from tonewatch.llm.kernels.bwt import MergedTransforms, transform
from tonewatch.llm.kernels.passages import split_passages, merge_overlapping_passages

BUCKET_BYTES = 1 << 18
# Each longer anchor splits a skewed passage into about this many passages, of which only one or two remain skewed.
SPLIT_FACTOR = 7
# Splitting keeps several 8-byte values in memory per byte of text.
CUT_CHUNK_BYTES = 1 << 16
# Maximum number of adjacent passages to co-locate, so that a long text is still distributed across buckets.
CHAIN_PASSAGES = 16

PLACE_SCHEMA = "key binary, start int, size int, anchor long, anchor_count long, fingerprint binary, copies long"
PASSAGE_SCHEMA = "start int, key binary, size int, copies long, anchor long, anchor_load long, data binary, home long"
SHARD_SCHEMA = (
    "bucket long, copied boolean, symbols binary, keys array<binary>, sizes array<int>"
)
RUN_SCHEMA = "key binary, start int, end int"


def remove_repeats(
    documents: DataFrame,
    window: int = 400,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that is repeated within or across documents.

    All occurrences are removed, including overlapping ones. Matches never span document boundaries. Adds three
    columns, replacing any with the same names:

    - ``spans``: the maximal removed UTF-8 byte ranges, as ``start`` and exclusive ``end``.
    - ``kept_bytes``: the remaining bytes.
    - ``kept_text``: the remaining bytes as valid text, dropping partial characters at span boundaries.

    A null text yields no spans, no bytes and a null ``kept_text``. IDs may be null or duplicated: each row is a
    separate document, so duplicate rows count as repeats of each other. Passages are compared by a 128-bit hash.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    key = content_key(id_column, text)
    data = F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")
    strings = documents.select(
        key, data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    with working_tables(documents.sparkSession) as store:
        spans = keep(
            _find_repeated_spans(
                strings, window, math.ceil(window / 4), bucket_bytes, store
            )
        )

    with_spans = join_results(documents, key, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.withColumns(
        {
            "kept_bytes": F.coalesce(_remove_spans(data, as_text=False), data),
            "kept_text": F.coalesce(_remove_spans(data, as_text=True), text),
        }
    )


def _find_repeated_spans(
    strings: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int, store: Store
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each ``key``, given its ``data`` and ``copies`` count."""
    locations = store(
        strings.mapInArrow(
            partial(_split_passage_batches, window, anchor_bytes), PLACE_SCHEMA
        )
    )
    anchor_counts = aggregate_for_skew_join(
        locations, ["anchor"], F.sum("anchor_count").alias("seen")
    )
    locations = store(
        locations.drop("anchor_count").join(
            anchor_counts.filter(F.col("seen") > 1), "anchor", "left_semi"
        )
    )
    passages = store(_deduplicate_passages(strings, locations))

    is_skewed = (F.col("anchor_load") > bucket_bytes) & F.lit(anchor_bytes < window)
    n_bytes, n_skewed = passages.agg(
        F.sum(F.when(~is_skewed, F.col("size"))), F.count_if(is_skewed)
    ).first()
    runs = _find_repeated_runs(
        passages.filter(~is_skewed), window, math.ceil((n_bytes or 1) / bucket_bytes)
    )
    if n_skewed:
        skewed_passages = passages.filter(is_skewed).select("key", "data", "copies")
        next_anchor_bytes = window - (window - anchor_bytes) // SPLIT_FACTOR
        skewed_spans = _find_repeated_spans(
            skewed_passages, window, next_anchor_bytes, bucket_bytes, store
        )
        runs = runs.unionByName(skewed_spans.select("key", F.inline("spans")))

    located_runs = locations.join(
        store(runs).toDF("fingerprint", "first", "last"), "fingerprint"
    )
    return _merge_runs(
        located_runs.selectExpr("key", "start + first", "start + last").toDF(
            "key", "start", "end"
        )
    )


def _split_passage_batches(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reuse_freed_memory()
    for batch in batches:
        eligible = batch.filter(
            pc.greater_equal(pc.binary_length(batch["data"]), window)
        )
        parts = [
            _locate_passages(chunk, window, anchor_bytes)
            for chunk in iter_chunks([eligible], "data", CUT_CHUNK_BYTES)
        ]
        if parts:
            yield pa.concat_batches(parts)


def _locate_passages(
    strings: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    passages = split_passages(strings["data"], window, anchor_bytes)
    copies = strings["copies"].to_numpy()[passages.string]
    return pa.record_batch(
        {
            "key": strings["key"].take(passages.string),
            "start": passages.start.astype(np.int32),
            "size": passages.size.astype(np.int32),
            "anchor": passages.anchor,
            "anchor_count": passages.anchor_count * copies,
            "fingerprint": pa.array(passages.fingerprint, pa.binary()),
            "copies": copies,
        }
    )


def _deduplicate_passages(strings: DataFrame, places: DataFrame) -> DataFrame:
    """Return distinct passages keyed by fingerprint, with their total size per anchor as ``anchor_load``."""
    distinct = places.groupBy("anchor", "fingerprint", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    with_load = distinct.join(
        aggregate_for_skew_join(
            distinct, ["anchor"], F.sum("size").alias("anchor_load")
        ),
        "anchor",
    )
    metadata = F.struct(
        "place.start",
        F.col("fingerprint").alias("key"),
        "size",
        "copies",
        "anchor",
        "anchor_load",
    )
    passages_by_key = with_load.groupBy("place.key").agg(
        F.sort_array(F.collect_list(metadata)).alias("passages")
    )
    sources = (
        strings.select("key", "data")
        .dropDuplicates(["key"])
        .join(passages_by_key, "key")
    )
    return sources.mapInArrow(_extract_passage_bytes, PASSAGE_SCHEMA)


def _extract_passage_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages, strings = (
            pa.RecordBatch.from_struct_array(batch["passages"].flatten()),
            batch["data"].to_pylist(),
        )
        locations = (
            pc.list_parent_indices(batch["passages"]),
            passages["start"],
            passages["size"],
        )
        data = [
            strings[i][start : start + size]
            for i, start, size in zip(*(array.to_pylist() for array in locations))
        ]
        yield passages.append_column("data", pa.array(data, pa.binary())).append_column(
            "home", _choose_bucket_anchors(batch, passages)
        )


def _choose_bucket_anchors(
    sources: pa.RecordBatch, passages: pa.RecordBatch
) -> pa.Array:
    """Return each passage's bucketing anchor: its own if shared, otherwise the first anchor in its chain."""
    bucket_anchors = np.array(passages["anchor"])
    unshared = np.flatnonzero(
        np.asarray(passages["anchor_load"]) == np.asarray(passages["size"])
    )
    is_chain_start = run_start_mask(
        np.asarray(pc.list_parent_indices(sources["passages"]))[unshared],
        unshared // CHAIN_PASSAGES,
    )
    bucket_anchors[unshared] = bucket_anchors[unshared[is_chain_start]][
        np.cumsum(is_chain_start) - 1
    ]
    return pa.array(bucket_anchors)


def _find_repeated_runs(passages: DataFrame, window: int, buckets: int) -> DataFrame:
    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _merge_shards(shards, window)

    bucket = F.pmod("home", F.lit(buckets)).alias("bucket")
    has_duplicates = (F.col("copies") > 1).alias("copied")
    bucketed = passages.select(bucket, has_duplicates, "home", "start", "key", "data")
    sorted_passages = bucketed.sortWithinPartitions("bucket", "copied", "home", "start")
    shards = sorted_passages.mapInArrow(partial(_build_shards, window), SHARD_SCHEMA)
    return shards.groupBy("bucket").applyInArrow(merge_bucket, RUN_SCHEMA)


def _build_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reuse_freed_memory()
    for chunk in iter_chunks(batches, "data"):
        is_shard_start = run_start_mask(
            np.asarray(chunk["bucket"]), np.asarray(chunk["copied"])
        )
        shard_ids = np.cumsum(is_shard_start) - 1
        shard_starts = np.flatnonzero(is_shard_start)
        data, sizes, string_shard_ids = merge_overlapping_passages(
            chunk["data"].to_pylist(), shard_ids, window
        )
        shard_sizes = np.add.reduceat(
            sizes + 1, np.flatnonzero(run_start_mask(string_shard_ids))
        )
        yield pa.record_batch(
            {
                "bucket": chunk["bucket"].take(shard_starts),
                "copied": chunk["copied"].take(shard_starts),
                "symbols": binary_array(
                    transform(data, sizes, string_shard_ids), shard_sizes
                ),
                "keys": list_array(chunk["key"], np.bincount(shard_ids)),
                "sizes": list_array(
                    pc.binary_length(chunk["data"]).cast(pa.int32()),
                    np.bincount(shard_ids),
                ),
            }
        )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    reuse_freed_memory()
    merged = MergedTransforms(
        *flatten_bytes(shards["symbols"].combine_chunks()), np.asarray(shards["copied"])
    )
    string_ids, suffix_bytes = merged.locate(merged.repeated_intervals(window).rows)
    # Merged strings contain the same windows in the same order as their passages, so one window index serves both.
    window_ids = np.sort(
        np.cumsum(merged.string_sizes - window + 1)[string_ids]
        - (suffix_bytes - window + 1)
    )
    window_counts = np.asarray(pc.list_flatten(shards["sizes"])) - window + 1
    passage_ids = parent_indices(window_counts)[window_ids]
    offsets = window_ids - start_offsets(window_counts)[passage_ids]
    run_starts = np.flatnonzero(
        run_start_mask(passage_ids, offsets - np.arange(len(offsets)))
    )
    return pa.table(
        {
            "key": pc.list_flatten(shards["keys"]).take(passage_ids[run_starts]),
            "start": offsets[run_starts].astype(np.int32),
            "end": (
                offsets[run_starts]
                + np.diff(run_starts, append=len(offsets))
                + window
                - 1
            ).astype(np.int32),
        }
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each string's overlapping or adjacent runs. Runs are never nested, so sorting by start also sorts by end."""
    sorted_runs = F.col("runs")

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(sorted_runs, index - 1)["end"] < F.get(sorted_runs, index)["start"],
            F.lit(True),
        )

    first_runs = F.filter(sorted_runs, lambda _, i: has_gap_before(i))
    last_runs = F.filter(sorted_runs, lambda _, i: has_gap_before(i + 1))
    spans = F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )
    runs_by_key = runs.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
    )
    return runs_by_key.select("key", spans.alias("spans"))


def _remove_spans(data: Column, as_text: bool) -> Column:
    """Return ``data`` with ``spans`` removed, or null if there are no spans.

    Uses a UDF because Spark's built-in slicing would copy the text once per span.
    """

    @F.arrow_udf("string" if as_text else "binary")
    def strip_spans(strings: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(strings.to_pylist(), spans.to_pylist())
        stripped = [
            string and _slice_outside_spans(string, row_spans, as_text)
            for string, row_spans in rows
        ]
        return pa.array(stripped, pa.string() if as_text else pa.binary())

    # Mark the UDF nondeterministic, or a filter on its result would evaluate it again in a second worker.
    return strip_spans.asNondeterministic()(F.when(F.size("spans") > 0, data), "spans")


def _slice_outside_spans(data: bytes, spans: list[dict], as_text: bool) -> bytes | str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    segments = (data[start:end] for start, end in zip(starts, ends))
    return (
        "".join(segment.decode(errors="ignore") for segment in segments)
        if as_text
        else b"".join(segments)
    )
