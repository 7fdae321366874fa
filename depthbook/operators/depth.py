"""Depth-chart points of stored ticks.

Each side is sorted for display (bids highest first, asks lowest first) and its
volume accumulated outward from the best price. Everything happens inside one
row with array functions, then one explode; there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.functions import book as B
from depthbook.functions import levels as L


def sort_levels(ticks: DataFrame) -> DataFrame:
    """Both level arrays in display order; null sides stay null."""
    return ticks.withColumn("bids", L.sort_bids("bids")).withColumn("asks", L.sort_asks("asks"))


def depth_profile(ticks: DataFrame) -> DataFrame:
    """One row per tick, side and level with the cumulative volume.

    ``ticks`` carries ``id``, ``symbol`` and level arrays. A tick with a null or
    empty side gives no rows at all.
    """
    points = F.concat(
        F.transform(L.cumulative_points(L.sort_bids("bids")), lambda p: p.withField("side", F.lit("bid"))),
        F.transform(L.cumulative_points(L.sort_asks("asks")), lambda p: p.withField("side", F.lit("ask"))),
    )
    # A filter on the sides, also the one that Spark derives from a plain inline,
    # would decode them a second time.
    two_sided = F.when(B.is_present("bids") & B.is_present("asks"), points)
    return ticks.select("id", "symbol", F.inline_outer(two_sided)).filter("side is not null").select(
        "id", "symbol", "side", "level", "price", "volume", "cum_volume"
    )
