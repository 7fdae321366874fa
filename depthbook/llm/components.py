"""Connected components of large, uneven graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage
from depthbook.session import ship_by_value

ship_by_value(__name__)


def linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its component."""
    first = np.arange(len(near))
    while True:
        lower = np.minimum(first, np.where(near, first, len(near)).min(axis=1))
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): node, component.

    A component is named by its smallest node. Each round joins every node to
    one neighbour and keeps only the edges between what remains, so the graph
    shrinks by a constant factor whatever its shape. The first rounds prefer
    the smallest neighbour, which settles stars at once; later ones prefer a
    random order, which halves long chains. All grouping is a minimum, combined
    before the shuffle, so nodes with very many neighbours are no hot spot.
    """
    def between(a, b):
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    left = cut_lineage(edges.where("a <> b").select(*between(F.col("a"), F.col("b"))).distinct())
    moves: list[DataFrame] = []
    while not left.isEmpty():
        rank = (lambda c: c) if len(moves) < 2 else (lambda c, k=len(moves): F.xxhash64(c, F.lit(k)))
        both = left.select("a", "b").union(left.select("b", "a")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min(F.struct(rank(F.col("other")).alias("rank"), F.col("other").alias("to"))).alias("best"))
        own = F.struct(rank(F.col("node")).alias("rank"), F.col("node").alias("to"))
        move = cut_lineage(nearest.select("node", F.least(own, F.col("best"))["to"].alias("to")))
        moves.append(move)
        left = cut_lineage(
            left.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(*between(F.col("to_a"), F.col("to_b"))).distinct())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("to", "next"), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    if len(moves) <= 2:
        return found.select("node", F.col("to").alias("component"))
    found = cut_lineage(found)
    return found.join(found.groupBy("to").agg(F.min("node").alias("component")), "to").select("node", "component")
