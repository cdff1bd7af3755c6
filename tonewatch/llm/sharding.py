"""Size-balanced sharding with a k-d tree over metadata, using only DataFrame functions.

Each row maps to a point on a grid. A node is split along its widest dimension at the weighted median, or at the
corresponding quantile if it must produce an odd number of shards. All nodes at a level are split together. Medians
are found by iterative histogram refinement, so building the tree scans the rows without sorting or shuffling them,
and only the splits, one per shard, are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tonewatch.llm.dataflow import keep, aggregate_for_skew_join, working_tables
from tonewatch.operators.frames import evaluate_once

MAX_SHARDS = 1 << 18
# A position along a dimension packs the grid coordinate and then a tiebreaker into 62 bits.
GRID_BITS = 16
TIEBREAK_BITS = 46
COPY_BITS = 20
HISTOGRAM_BINS = 4096
# A group stays in one shard if it is no larger than the largest row, or than this fraction of a shard.
MAX_GROUP_FRACTION = 0.01
SLOT_BLOCK_ROWS = 1 << 16
MIN_SLOT_BLOCKS = 16
DOCUMENT_DIMENSIONS = ("lang", "source", "magnitude")


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for a weighted median between ``low`` and ``high``, ``wanted`` cumulative bytes from ``low``."""

    axis: int
    low: int
    high: int
    wanted: int


def add_sharding_columns(documents: DataFrame, row_overhead: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 bytes, 0 for null, plus ``row_overhead``), its logarithm ``magnitude``, and ``text_hash``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    return documents.withColumns(
        {"size": size, "magnitude": F.log1p(size), "text_hash": F.xxhash64("text")}
    )


def assign_shards(
    df: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DOCUMENT_DIMENSIONS,
    size_column: str = "size",
    group: str = "text_hash",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and a contiguous zero-based ``slot``, given either a shard count or ``target_bytes`` per shard.

    Numeric dimensions are ordered by value and others by hash; null and non-finite numbers sort first. Rows in the
    same ``group`` are co-located at one member's position, unless the group is large enough to skew shard sizes.
    Such groups, and duplicate rows, are split like any other tie. Shard sizes deviate from the mean by at most about
    the largest row or 1%, and some shards are empty if there are fewer rows than shards. A null size counts as 0.
    No rows are dropped, and existing ``shard`` and ``slot`` columns are replaced.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    with working_tables(df.sparkSession) as store:
        features = store(
            _extract_sharding_features(
                df.drop("shard", "slot"), dimensions, size_column, group, id_column
            )
        )
        values = [F.col("values")[axis] for axis in range(len(dimensions))]
        n_rows, total_bytes, max_row_bytes, mins, maxs = features.agg(
            F.count("*"),
            F.sum("size"),
            F.max("size"),
            F.array(*map(F.min, values)),
            F.array(*map(F.max, values)),
        ).first()
        if shards is None:
            shards = max(math.ceil((total_bytes or 0) / target_bytes), 1)
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"expected 1 to {MAX_SHARDS:,} shards")

        max_group_bytes = max(
            max_row_bytes or 0, MAX_GROUP_FRACTION * (total_bytes or 0) / shards
        )
        points = store(
            _with_grid_positions(
                features,
                F.array(*map(_grid_coordinate, values, mins, maxs)),
                max_group_bytes,
            )
        )
        sharded = _with_shard(
            points,
            _build_partition_tree(points.drop("row"), shards, len(dimensions)),
            shards,
        )
        n_blocks = max(math.ceil(n_rows / shards / SLOT_BLOCK_ROWS), MIN_SLOT_BLOCKS)
        return keep(_with_slots(sharded, n_blocks).select("row.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, under ``path``, which must not already exist."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _extract_sharding_features(
    df: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    group: str,
    id_column: str,
) -> DataFrame:
    def encode_dimension(name: str) -> Column:
        if not isinstance(df.schema[name].dataType, NumericType):
            return F.xxhash64(name).cast("double")
        number = F.col(name).cast("double")
        return F.when(F.abs(number) < math.inf, number)

    row_salt = _hash_bits(COPY_BITS, F.monotonically_increasing_id())
    return df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(size_column).cast("long"), F.lit(0)).alias("size"),
        F.array(*map(encode_dimension, dimensions)).alias("values"),
        F.xxhash64(group).alias("group"),
        (
            F.shiftleft(
                _hash_bits(TIEBREAK_BITS - COPY_BITS, group, id_column), COPY_BITS
            )
            + row_salt
        ).alias("tie"),
    )


def _hash_bits(bits: int, *values: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - bits)


def _grid_coordinate(value: Column, low: float | None, high: float | None) -> Column:
    normalized = (
        F.lit(0.0)
        if low == high
        else F.coalesce((value / 2 - low / 2) / (high / 2 - low / 2), F.lit(0.0))
    )
    return F.floor(normalized * ((1 << GRID_BITS) - 1))


def _with_grid_positions(
    features: DataFrame, coordinates: Column, max_group_bytes: float
) -> DataFrame:
    """Add ``positions``, one per dimension. Rows in a small group share positions, so the group is never split."""
    points = features.withColumn("at", coordinates)
    groups = aggregate_for_skew_join(
        points,
        ["group"],
        F.sum("size").alias("group_size"),
        F.min("at").alias("group_at"),
    )
    is_small_group = F.col("group_size") <= max_group_bytes
    grid_point = F.when(is_small_group, F.col("group_at")).otherwise(F.col("at"))
    tiebreaker = F.when(is_small_group, _hash_bits(TIEBREAK_BITS, "group")).otherwise(
        F.col("tie")
    )
    positions = F.transform(
        grid_point,
        lambda coordinate: F.shiftleft(coordinate, TIEBREAK_BITS) + tiebreaker,
    )
    return points.join(groups, "group").select(
        "row", "size", "tie", positions.alias("positions")
    )


def _build_partition_tree(
    points: DataFrame, shards: int, n_dimensions: int
) -> dict[int, dict]:
    """Return the k-d tree splits, keyed by the first shard of the upper child. Each split halves a shard range."""
    splits: dict[int, dict] = {}
    nodes = {0: shards}
    while nodes := {first: end for first, end in nodes.items() if end - first > 1}:
        sharded = _with_shard(points, splits, shards)
        midpoints = {first: (first + end) // 2 for first, end in nodes.items()}
        quantiles = {
            first: (midpoints[first] - first) / (end - first)
            for first, end in nodes.items()
        }
        searches = _init_median_searches(sharded, quantiles, n_dimensions)
        while pending := {
            node: search
            for node, search in searches.items()
            if search.low < search.high
        }:
            searches |= _narrow_searches(sharded, pending, shards)
        splits |= {
            midpoints[node]: {"axis": search.axis, "position": search.low}
            for node, search in searches.items()
        }
        nodes = {node: midpoints[node] for node in searches} | {
            midpoints[node]: nodes[node] for node in searches
        }
    return splits


def _with_shard(
    points: DataFrame, splits: Mapping[int, dict], shards: int
) -> DataFrame:
    """Traverse the tree built so far and set each point's ``shard`` to the first shard of its leaf node."""

    def descend(node: Column, _: Column) -> Column:
        midpoint = F.shiftright(node["first"] + node["end"], 1)
        split = _build_lookup_array(splits, shards, "axis int, position long")[midpoint]
        is_lower = F.col("positions")[split["axis"]] <= split["position"]
        child = F.when(is_lower, node.withField("end", midpoint)).when(
            ~is_lower, node.withField("first", midpoint)
        )
        return F.coalesce(F.when(midpoint > node["first"], child), node)

    root = F.struct(F.lit(0).alias("first"), F.lit(shards).alias("end"))
    levels = F.array_repeat(F.lit(0), (shards - 1).bit_length())
    return evaluate_once(points, "shard", F.aggregate(levels, root, descend)["first"])


def _build_lookup_array(
    entries: Mapping[int, dict], length: int, fields: str
) -> Column:
    """Build a constant array of structs, with null at indices that have no entry."""
    return F.from_json(
        F.lit(json.dumps([entries.get(i) for i in range(length)])),
        f"array<struct<{fields}>>",
    )


def _init_median_searches(
    sharded: DataFrame, quantiles: Mapping[int, float], n_dimensions: int
) -> dict[int, _MedianSearch]:
    """For each non-empty node in ``quantiles``, find its widest dimension and the target bytes below the split."""
    positions = [F.col("positions")[axis] for axis in range(n_dimensions)]
    aggregates = (
        F.sum("size"),
        F.array(*map(F.min, positions)),
        F.array(*map(F.max, positions)),
    )
    searches = {}
    for node, total_bytes, mins, maxs in (
        sharded.groupBy("shard").agg(*aggregates).collect()
    ):
        if node in quantiles:
            axis = max(
                range(n_dimensions),
                key=lambda i: (maxs[i] >> TIEBREAK_BITS) - (mins[i] >> TIEBREAK_BITS),
            )
            searches[node] = _MedianSearch(
                axis, mins[axis], maxs[axis], round(total_bytes * quantiles[node])
            )
    return searches


def _narrow_searches(
    sharded: DataFrame, searches: Mapping[int, _MedianSearch], shards: int
) -> dict[int, _MedianSearch]:
    """Narrow each search to the first histogram bin where the cumulative size reaches its target."""
    fields = "axis int, low long, high long, wanted long"
    search = _build_lookup_array(
        {node: vars(search) for node, search in searches.items()}, shards, fields
    )[F.col("shard")]
    points = evaluate_once(sharded, "search", search).select(
        "shard", "size", "positions", "search.*"
    )
    in_range = points.withColumn("position", F.col("positions")[F.col("axis")]).filter(
        "position BETWEEN low AND high"
    )
    bin_index = F.expr(
        f"(position - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)"
    ).alias("bin")
    bins = in_range.groupBy("shard", "wanted", bin_index).agg(
        F.sum("size").alias("size"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("size")
    candidates = bins.withColumn("wanted", F.col("wanted") - preceding_bytes).filter(
        F.col("wanted") <= F.col("size")
    )
    median_bins = candidates.groupBy("shard").agg(
        F.min(F.struct("low", "high", "wanted", "size"))
    )

    narrowed = {}
    for node, (low, high, remaining_bytes, bin_bytes) in median_bins.collect():
        if low == high and 2 * remaining_bytes < bin_bytes:
            low = high = low - 1
        narrowed[node] = _MedianSearch(searches[node].axis, low, high, remaining_bytes)
    return narrowed


def _with_slots(sharded: DataFrame, n_blocks: int) -> DataFrame:
    """Number each shard's rows in pseudo-random order, ranking within blocks so that no task holds a whole shard."""
    with_block = sharded.withColumn(
        "block", F.pmod(F.xxhash64(F.shiftright("tie", COPY_BITS)), F.lit(n_blocks))
    )
    counts = aggregate_for_skew_join(
        with_block, ["shard", "block"], F.count("*").alias("rows")
    )
    block_offset = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("rows")
    ranked = with_block.withColumn(
        "rank", F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie"))
    )
    with_offset = ranked.join(
        counts.withColumn("earlier", block_offset), ["shard", "block"]
    )
    return with_offset.withColumn("slot", F.col("earlier") + F.col("rank") - 1)
