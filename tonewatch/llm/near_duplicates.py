"""Near-duplicate detection with MinHash LSH: banding, signature checks, exact verification, connected components.

A skewed LSH bucket may hold a third of the corpus, so its candidate pairs are never materialized. Identical shingle
sets are collapsed into one node, and sets with too many unique shingles to match anything in a bucket are pruned
from it. The remaining sets are compared with the bucket's pivot, its most representative member. Only those still
disconnected afterwards are compared with the rest of the bucket, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.components import connected_components, with_roots, with_smallest_id
from tonewatch.llm.dataflow import (
    Store,
    join_results,
    content_key,
    assign_tiles,
    keep,
    aggregate_for_skew_join,
    working_tables,
)
from tonewatch.llm.kernels.arrays import binary_array, iter_chunks, list_array
from tonewatch.llm.kernels.minhash import MinHash

# Approximate number of shingles on each side of a tile. Each set counts as at least SET_OVERHEAD shingles.
TILE_SHINGLES = 1 << 19
SET_OVERHEAD = 1 << 9


def group_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the
    row's id equals ``component_id``). All rows are preserved, and existing columns with these names are overwritten.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are compared as 64-bit hashes. A text
    shorter than the shingle size yields one shingle. Null, empty and blank texts have no shingles and never match.

    Rows with the same id are each matched on their own text. Null ids sort last, so a group containing only null
    ids has a null ``component_id``.
    """
    groups = _find_duplicate_groups(
        documents, method, id_column, text_column, tile_shingles
    ).drop("is_first")
    grouped = join_results(documents, content_key(id_column, text_column), groups)
    return grouped.withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Returns exactly one row per group, even if the input has duplicate rows or ids.
    """
    representatives = _find_duplicate_groups(
        documents, method, id_column, text_column, TILE_SHINGLES
    ).filter("is_first")
    keyed_rows = documents.select(
        content_key(id_column, text_column), F.struct("*").alias("row")
    )
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def _find_duplicate_groups(
    documents: DataFrame,
    method: MinHash,
    id_column: str,
    text_column: str,
    tile_shingles: int,
) -> DataFrame:
    texts = documents.select(
        content_key(id_column, text_column),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
    )
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, size long, fingerprint binary, signature binary"
    with working_tables(documents.sparkSession) as store:
        sketches = texts.mapInArrow(partial(_compute_sketches, method), schema)
        sketches = store(sketches.withColumn("row", F.monotonically_increasing_id()))
        fingerprint_nodes = aggregate_for_skew_join(
            sketches, ["fingerprint"], F.min("row").alias("node")
        )
        rows = store(
            sketches.join(fingerprint_nodes, "fingerprint").drop("fingerprint")
        )
        nodes = rows.filter((F.col("row") == F.col("node")) & (F.col("size") > 0))

        members = store(_find_bucket_collisions(nodes, method))
        shingle_sets = store(
            _build_shingle_sets(nodes.join(members, "node", "left_semi"), texts, method)
        )
        components = _build_components(
            members, shingle_sets, method, tile_shingles, store
        )

        labelled = with_smallest_id(
            rows.select("key", "id", "size", "node").distinct(), components
        )
        return keep(
            labelled.select(
                "key",
                F.col("size").alias("n_shingles"),
                F.col("smallest.id").alias("component_id"),
                (F.col("smallest.key") == F.col("key")).alias("is_first"),
            )
        )


def _compute_sketches(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, fingerprint and MinHash signature of each text's shingle set.

    Empty sets must not match each other, so they are fingerprinted by content key instead.
    """
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = method.shingle_sets(chunk["text"])
        hash_inputs = (
            shingles if len(shingles) else key
            for key, shingles in zip(chunk["key"].to_pylist(), shingle_sets.per_text())
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "id": chunk["id"],
                "size": shingle_sets.counts,
                "fingerprint": list(map(xxhash.xxh3_128_digest, hash_inputs)),
                "signature": binary_array(
                    method.signatures(shingle_sets).ravel(),
                    np.full(len(chunk), method.hashes),
                ),
            }
        )


def _find_bucket_collisions(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the (``bucket``, ``node``) pairs of LSH buckets with more than one member."""
    band_bytes = 4 * method.band_rows
    band = F.explode(F.sequence(F.lit(0), F.lit(method.bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    members = nodes.select("node", "signature", band).select(bucket, "node")
    bucket_sizes = aggregate_for_skew_join(
        members, ["bucket"], F.count("*").alias("members")
    )
    return members.join(
        bucket_sizes.filter(F.col("members") > 1), "bucket", "left_semi"
    )


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingle_sets = method.shingle_sets(chunk["text"])
            shingles = list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.counts
            )
            yield chunk.drop_columns("text").append_column("shingles", shingles)

    node_texts = nodes.join(texts.select("key", "text").dropDuplicates(["key"]), "key")
    return node_texts.select("node", "size", "signature", "text").mapInArrow(
        compute_shingles, "node long, size long, signature binary, shingles array<long>"
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the number of its shingles that also occur in another set (``shared``).

    ``shared`` is an upper bound on the set's overlap with any other set.
    """
    by_shingle = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter(F.col("holders") == 1)
    counts = shingle_sets.select("node", "size").join(
        singletons.groupBy("node").agg(F.count("*").alias("own")), "node", "left"
    )
    return counts.select(
        "node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared")
    )


def _build_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    method: MinHash,
    tile_shingles: int,
    store: Store,
) -> DataFrame:
    """Compute the same connected components as an all-pairs comparison within each bucket."""
    shared_counts = store(_count_shared_shingles(shingle_sets))
    shingle_sets = shingle_sets.join(shared_counts.drop("size"), "node")

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            return method.link_tile(tile)

        tiles = assign_tiles(
            candidates, ["cell"], F.col("size") + SET_OVERHEAD, tile_shingles
        ).drop("size")
        return (
            tiles.join(shingle_sets, "node")
            .groupBy("tile")
            .applyInArrow(find_edges, "node long, root long")
        )

    members = store(_prune_bucket_members(members.join(shared_counts, "node"), method))
    components = connected_components(
        verify_candidates(store(_build_pivot_cells(members))), store
    )
    cross_component_cells = store(_build_cross_component_cells(members, components))
    if cross_component_cells.isEmpty():
        return components
    return connected_components(
        components.unionByName(verify_candidates(cross_component_cells)), store
    )


def _prune_bucket_members(members: DataFrame, method: MinHash) -> DataFrame:
    """Drop members that cannot meet the similarity threshold in their bucket, and add the bucket's ``pivot``.

    The pivot is the set with the highest fraction of shared shingles.
    """
    pivot = F.max(
        F.struct((F.col("shared") / F.col("size")).alias("share"), "node", "size")
    )
    bucket_stats = aggregate_for_skew_join(
        members, ["bucket"], F.min("size").alias("least_size"), pivot.alias("pivot")
    )
    can_match = method.is_similar(
        F.col("shared"), F.col("size"), F.greatest("least_size", "shared")
    )
    return (
        members.join(bucket_stats, "bucket")
        .filter(can_match)
        .select("bucket", "node", "size", "pivot")
    )


def _build_pivot_cells(members: DataFrame) -> DataFrame:
    """Build one comparison cell per pivot, with the pivot as probe and the other members of its buckets as targets."""
    probe = F.struct("pivot.node", "pivot.size", F.lit(True).alias("is_probe"))
    target = F.struct("node", "size", F.lit(False).alias("is_probe"))
    non_pivots = members.filter(F.col("node") != F.col("pivot.node"))
    entries = non_pivots.select(
        F.col("pivot.node").alias("cell"), F.inline(F.array(probe, target))
    ).distinct()
    return entries.withColumn("root", F.col("node"))


def _build_cross_component_cells(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build one comparison cell per bucket that spans multiple components.

    All members are targets, and those outside the bucket's largest component are also probes.
    """
    members_with_roots = with_roots(members.drop("pivot"), components)
    component_sizes = members_with_roots.groupBy("bucket", "root").agg(
        F.count("*").alias("members")
    )
    largest_component = F.max(F.struct("members", "root"))["root"].alias("largest")
    mixed_buckets = aggregate_for_skew_join(
        component_sizes, ["bucket"], F.count("*").alias("roots"), largest_component
    ).filter(F.col("roots") > 1)
    probe_flags = F.array_distinct(
        F.array(F.lit(False), F.col("root") != F.col("largest"))
    )
    return members_with_roots.join(mixed_buckets, "bucket").select(
        F.col("bucket").alias("cell"),
        "node",
        "size",
        "root",
        F.explode(probe_flags).alias("is_probe"),
    )
