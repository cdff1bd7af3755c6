"""Group near-duplicate embeddings using a product-quantised inverted file (IVF-PQ) and exact cosine verification.

Identical vectors are deduplicated into one node. Each node is assigned to its nearest inverted list and probes nearby
lists. A list's entries and probes are compared in tiles of bounded size, where table lookups on the PQ codes select
candidate pairs for the exact cosine check. A tile emits only one count and one edge per node, however many pairs match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.components import connected_components, with_smallest_id
from tonewatch.llm.dataflow import (
    Store,
    join_results,
    content_key,
    assign_tiles,
    keep,
    working_tables,
)
from tonewatch.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
)
from tonewatch.llm.kernels.quantisation import SUBSPACE_WIDTH, Quantiser, normalize_rows
from tonewatch.operators.frames import create_small_df
from tonewatch.operators.ranking import first_rows

LINK_SCHEMA = "node long, root long, n_links long"
ENCODED_ROWS = 2048
SAMPLE_ROWS_PER_LIST = 16


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. Training uses a hash sample of at most ``sample_rows`` distinct vectors; all vectors are indexed.

    The number of inverted lists is about the square root of the largest label's size, limited by the sample size.
    Enough lists are probed to reach the target ``recall`` for pairs right at the similarity threshold.
    """

    sample_rows: int = 16_384
    recall: float = 0.999
    tile_rows: int = 1024


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    plan: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Link rows with the same ``label`` whose double-precision cosine similarity is at least ``min_cosine``.

    Adds or replaces ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the row has that id). A row has no links if its label is null, or its
    vector is null, empty, zero or has a null or non-finite element. Vectors of different dimensions never link.
    Each row counts as a separate vector, so duplicate rows link to each other. Null ids sort last.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    is_valid = _is_valid_embedding(F.col(embedding), F.col(label))
    key = content_key(label, embedding, is_valid, F.when(~is_valid, F.col(id_column)))
    keyed = vectors.select(
        key,
        F.col(id_column).alias("id"),
        content_key(label, F.size(embedding)).alias("family"),
        F.when(is_valid, F.col(embedding)).alias("vector"),
    )
    first_values = (F.first(name).alias(name) for name in ("family", "vector"))
    nodes = keyed.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
    )
    with working_tables(vectors.sparkSession) as checkpoint:
        nodes = checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))
        links = checkpoint(
            _find_similarity_links(
                nodes.filter(F.col("vector").isNotNull()), min_cosine, plan, checkpoint
            )
        )
        labelled = with_smallest_id(nodes, connected_components(links, checkpoint))
        with_counts = labelled.join(
            links.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left"
        )
        n_duplicates = F.when(
            F.col("vector").isNotNull(), F.col("copies") - 1
        ).otherwise(0)
        n_links = F.coalesce("found", F.lit(0)) + n_duplicates
        groups = keep(
            with_counts.select(
                "key",
                n_links.alias("n_links"),
                F.col("smallest.id").alias("component_id"),
            )
        )
    return join_results(vectors, key, groups).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def _is_valid_embedding(vector: Column, label: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    ).eqNullSafe(True)


def _find_similarity_links(
    nodes: DataFrame, min_cosine: float, plan: IndexConfig, checkpoint: Store
) -> DataFrame:
    group_sizes = nodes.groupBy("family", F.size("vector").alias("width")).count()
    max_size, dim = group_sizes.agg(F.max("count"), F.max("width")).first()
    if not max_size:
        return create_small_df(nodes.sparkSession, [], LINK_SCHEMA)
    sample_table = (
        first_rows(nodes.select("key", "vector"), ["key"], plan.sample_rows)
        .toArrow()
        .sort_by("key")
    )
    sample = _to_normalized_matrix(
        sample_table["vector"], math.ceil(dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    )
    quantiser = Quantiser.fit(
        sample,
        lists=min(math.isqrt(max_size), math.ceil(len(sample) / SAMPLE_ROWS_PER_LIST)),
    )
    n_probes = quantiser.sufficient_probes(sample, min_cosine, plan.recall)
    quantiser_bc = nodes.sparkSession.sparkContext.broadcast(vars(quantiser))

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, Quantiser(**quantiser_bc.value), min_cosine)

    encoded = checkpoint(_quantise_vectors(nodes, quantiser_bc, n_probes))
    tiles = assign_tiles(
        _build_entries_and_probes(encoded),
        ["family", "list"],
        F.lit(1),
        plan.tile_rows,
        wide=True,
    )
    return tiles.drop("family").groupBy("tile").applyInArrow(find_links, LINK_SCHEMA)


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as an L2-normalized float64 matrix, zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dim))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = np.asarray(
        pc.list_flatten(vectors)
    )
    return normalize_rows(matrix)


def _quantise_vectors(
    nodes: DataFrame, quantiser_bc: Broadcast, n_probes: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = Quantiser(**quantiser_bc.value)
        for chunk in (
            batch[i : i + ENCODED_ROWS]
            for batch in batches
            for i in range(0, len(batch), ENCODED_ROWS)
        ):
            normalized = _to_normalized_matrix(
                chunk["vector"], quantiser.centroids.shape[1]
            )
            list_ids = quantiser.nearest_lists(normalized, n_probes)
            codes, errors = quantiser.encode(normalized, list_ids[:, 0])
            chunk = chunk.append_column(
                "lists",
                list_array(list_ids.ravel(), np.full(len(chunk), list_ids.shape[1])),
            )
            chunk = chunk.append_column(
                "code", binary_array(codes.ravel(), np.full(len(chunk), codes.shape[1]))
            )
            yield chunk.append_column("error", pa.array(errors))

    df = nodes.select("node", "family", "copies", "vector")
    return df.mapInArrow(
        encode,
        f"{df.schema.toNullable().toDDL()}, lists array<int>, code binary, error double",
    )


def _build_entries_and_probes(encoded: DataFrame) -> DataFrame:
    """Emit an index entry for each node's assigned list and a probe for each nearby list.

    Nodes only probe lists numbered no higher than their own, so that no pair is compared twice.
    """
    assigned = encoded.withColumn("home", F.col("lists")[0])
    entries = assigned.withColumns({"list": F.col("home"), "is_probe": F.lit(False)})
    probed_lists = assigned.withColumn("list", F.explode("lists")).filter(
        F.col("list") <= F.col("home")
    )
    probes = probed_lists.drop("code", "error").withColumn("is_probe", F.lit(True))
    return entries.unionByName(probes, allowMissingColumns=True).drop("lists")


def _find_tile_links(
    tile: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    entries = tile.filter(pc.invert(tile["is_probe"]))
    probes = tile.filter(tile["is_probe"])
    if not len(entries) or not len(probes):
        return pa.table(
            {name: np.empty(0, np.int64) for name in ("node", "root", "n_links")}
        )
    list_id = tile["list"][0].as_py()
    dim = quantiser.centroids.shape[1]
    queries = _to_normalized_matrix(probes["vector"], dim)
    codes = flatten_bytes(entries["code"].combine_chunks())[0].reshape(len(entries), -1)
    mask = quantiser.may_be_within(
        math.sqrt(2 - 2 * min_cosine),
        queries,
        list_id,
        codes,
        np.asarray(entries["error"]),
    )
    entry_nodes = np.asarray(entries["node"])
    probe_nodes = np.asarray(probes["node"])
    mask &= (np.asarray(probes["home"]) != list_id) | (
        entry_nodes[:, None] < probe_nodes
    )

    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    cosines = (
        _to_normalized_matrix(entries["vector"].take(rows), dim) @ queries[columns].T
    )
    adjacency = mask[np.ix_(rows, columns)] & (cosines >= min_cosine)
    counts = (
        adjacency @ np.asarray(probes["copies"])[columns],
        np.asarray(entries["copies"])[rows] @ adjacency,
    )
    nodes = entry_nodes[rows], probe_nodes[columns]
    output_cols = {
        "node": nodes,
        "root": _min_reachable_nodes(adjacency, *nodes),
        "n_links": counts,
    }
    links = pa.table(
        {name: np.concatenate(sides) for name, sides in output_cols.items()}
    )
    return links.filter(pc.greater(links["n_links"], 0))


def _min_reachable_nodes(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable node for each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(
            columns,
            np.where(adjacency, rows[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
