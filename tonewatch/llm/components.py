"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import Store, aggregate_for_skew_join


def connected_components(links: DataFrame, checkpoint: Store) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's minimum node as ``root``.

    Root nodes have no row of their own. Edges always point from the larger node to the smaller, and neighbourhoods
    are only aggregated to their minimum, so a high-degree node's edges are never collected in one task. Every
    iteration is checkpointed.
    """
    edges = links.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_smallest_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root`` and ``smallest``, which holds the component's minimum ``id`` and its ``key``. Null ids sort last."""
    labelled = with_roots(nodes, components)
    min_row = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("smallest")
    return labelled.join(aggregate_for_skew_join(labelled, ["root"], min_row), "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
