"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import shared_dir


def _star(edges: DataFrame) -> DataFrame:
    """Every edge (high, low) with the lowest neighbour of its high end."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    return edges.join(lowest, "high")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the lowest node id reachable, the node itself included.
    Direction, repetition and self-loops of edges do not matter.  Each pass
    moves every node's links to the lowest neighbour known; the edges stay
    distributed and are checkpointed between passes.  A node without an edge to
    another node gets no row.
    """
    shared_dir(edges.sparkSession)
    state = (
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low")
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                state.select("low", "low").distinct()
            )
        seen = mark
        turned = state.select(F.col("low").alias("high"), F.col("high").alias("low"))
        large = (
            _star(state.union(turned))
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("root", "high").alias("low"))
            .distinct()
        )
        stars = _star(large)
        state = (
            stars.select("high", F.col("root").alias("low"))
            .union(stars.where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low")))
            .distinct()
            .checkpoint()
        )
