"""Best-fit packing of documents into training sequences, using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size. Each pool is a representative sample of the corpus and is
packed independently, with several islands evolving its packings in separate tasks. Between epochs, a shuffle migrates
each island's best packing to the next island in a ring topology. The search uses only piece lengths; token ids are
joined back at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import keep, working_tables
from tonewatch.llm.kernels.arrays import (
    binary_array,
    iter_chunks,
    lists_to_matrix,
    parent_indices,
    concat_ranges,
    run_start_mask,
    start_offsets,
)
from tonewatch.llm.kernels.genetic import Island
from tonewatch.llm.kernels.tokens import BulkEncoder

# Bytes of text per encoder batch. The encoder deduplicates words within each batch.
ENCODER_BATCH_BYTES = 1 << 25
PACKING_SCHEMA = "pool long, island int, lengths array<int>, packing array<int>, rank int, bins long, spread long"
PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Packing pools independently wastes less than one sequence per pool."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split only documents longer than ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32). Other
    columns are dropped. A null or empty text yields only ``eos_token_id``. Each row is treated as a separate
    document, regardless of its id. The tokenizer file only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least one token")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunks in _buffer_chunks(iter_chunks(batches, "text")):
            encoder = encoder or BulkEncoder(tokenizer_broadcast.value)
            for chunk, token_ids in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                yield _build_piece_batch(chunk["id"], token_ids, capacity, eos_token_id)
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of up to ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Pieces are contiguous within a sequence, and no pool uses more sequences than best-fit decreasing would.
    Duplicate rows are packed separately, and existing columns with the two output names are overwritten. Raises an
    error if a length is null or not between 1 and ``capacity``.
    """
    length = F.col("length")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    indexed_pieces = pieces.drop(*PLACEMENT_COLUMNS).select(
        F.struct("*").alias("piece"),
        validated_length.cast("int").alias("length"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed_pieces = keep(indexed_pieces)
    n_pools = max(math.ceil(indexed_pieces.count() / config.pool_pieces), 1)
    members = F.sort_array(F.collect_list(F.struct("row", "length"))).alias("members")
    pools = indexed_pieces.groupBy(
        F.pmod(F.xxhash64("row"), F.lit(n_pools)).alias("pool")
    ).agg(members)
    with working_tables(pieces.sparkSession) as store:
        pools = store(
            pools.selectExpr("pool", "members.row AS rows", "members.length AS lengths")
        )
        best_packings = _find_best_packings(pools, capacity, config)
        placements = keep(
            pools.join(best_packings, "pool").mapInArrow(
                _assign_sequence_offsets, "row long, sequence_id long, offset long"
            )
        )
    return indexed_pieces.join(placements, "row").select("piece.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``offsets`` where attention must reset."""
    parts = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return parts.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _buffer_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= ENCODER_BATCH_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _build_piece_batch(
    document_ids: pa.Array, token_lists: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_lists.values.to_numpy(), offsets[1:], eos_token_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    document_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        token_counts[document_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "id": document_ids.take(document_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": binary_array(tokens.astype("<u4", copy=False), lengths),
        }
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best packing found for each pool.

    The population has one row per packing, so migration only needs to update the ``island`` column.
    """

    def run_epoch(epoch: int, population: DataFrame) -> DataFrame:
        def evolve(island_population: pa.Table) -> pa.Table:
            return _evolve_island(island_population, capacity, config, epoch)

        return population.groupBy("pool", "island").applyInArrow(evolve, PACKING_SCHEMA)

    island = F.col("island")
    islands = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island")
    target_islands = F.when(
        F.col("rank") == 0, F.array(island, (island + 1) % config.islands)
    ).otherwise(F.array(island))
    population = run_epoch(0, pools.select("pool", islands, "lengths"))
    for epoch in range(1, config.epochs):
        population = run_epoch(
            epoch, population.withColumn("island", F.explode(target_islands))
        )
    best_packing = F.min(F.struct("bins", "spread", "packing"))["packing"]
    return (
        population.filter(F.col("rank") == 0)
        .groupBy("pool")
        .agg(best_packing.alias("packing"))
    )


def _evolve_island(
    population: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve an island for one epoch. The seed and parent order are fixed, so task retries are deterministic."""
    pool_id = population["pool"][0].as_py()
    island_id = population["island"][0].as_py()
    lengths = lists_to_matrix(population["lengths"])[0]
    island = Island(lengths, capacity, seed=(config.seed, pool_id, island_id, epoch))
    parents = (
        sorted(lists_to_matrix(population["packing"]), key=np.ndarray.tobytes)
        if epoch
        else island.founders()
    )
    survivors = island.evolve(parents, config.children_per_epoch)
    bins, spread = zip(*map(island.cost, survivors))
    return pa.table(
        {
            "pool": [pool_id] * len(survivors),
            "island": np.full(len(survivors), island_id, np.int32),
            "lengths": [lengths] * len(survivors),
            "packing": survivors,
            "rank": np.arange(len(survivors), dtype=np.int32),
            "bins": bins,
            "spread": spread,
        }
    )


def _assign_sequence_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign contiguous offsets to the pieces in each bin, using the first piece's row id as the sequence id."""
    for batch in batches:
        for pool in zip(batch["rows"], batch["lengths"], batch["packing"]):
            row_ids, lengths, packing = (
                list_scalar.values.to_numpy() for list_scalar in pool
            )
            order = np.argsort(packing, kind="stable")
            row_ids = row_ids[order]
            packing = packing[order]
            starts = start_offsets(lengths[order])
            first_in_bin = np.flatnonzero(run_start_mask(packing))[packing]
            yield pa.record_batch(
                {
                    "row": row_ids,
                    "sequence_id": row_ids[first_in_bin],
                    "offset": starts - starts[first_in_bin],
                }
            )
