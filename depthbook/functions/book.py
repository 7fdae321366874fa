"""Column expressions for one market-depth snapshot.

A side is an array of levels; a level is ``[price, volume, ...]``, best first by
intent but taken exactly as given. Every expression here is built-in Spark SQL,
so it runs inside whole-stage code generation and works the same on batch and
streaming DataFrames. Arithmetic is double precision, in the operand order the
metrics are defined with, so that results round the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of levels per side that the metrics and the stored ticks keep.
DEPTH_LEVELS = 10


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(side: Column | str) -> Column:
    """True when a side is non-null and holds at least one level (null levels count)."""
    side = col(side)
    return side.isNotNull() & (F.size(side) > 0)


def keep_levels(side: Column | str, levels: int = DEPTH_LEVELS) -> Column:
    """The first ``levels`` levels in feed order, never sorted; null stays null."""
    return F.slice(col(side), 1, levels)


def level_price(side: Column | str, index: int = 0) -> Column:
    """Price of the level at ``index``; null when the level or its price is missing."""
    return F.get(F.get(col(side), index), 0)


def level_volume(side: Column | str, index: int = 0) -> Column:
    """Volume of the level at ``index``; null when the level or its volume is missing."""
    return F.get(F.get(col(side), index), 1)


def side_volume(side: Column | str, levels: int = DEPTH_LEVELS) -> Column:
    """Sum of the volumes of the first ``levels`` levels, left to right.

    A kept level that is null or lacks its volume makes the sum null.
    """
    return F.aggregate(keep_levels(side, levels), F.lit(0.0), lambda acc, level: acc + F.get(level, 1))


def spread(bid_price: Column, ask_price: Column) -> Column:
    """Ask minus bid; negative on a crossed book, zero on a locked one."""
    return ask_price - bid_price


def mid_price(bid_price: Column, ask_price: Column) -> Column:
    """Mean of the two top prices."""
    return (ask_price + bid_price) / 2.0


def micro_price(bid_price: Column, bid_volume: Column, ask_price: Column, ask_volume: Column) -> Column:
    """Top prices weighted by the opposite side's top volume; the mid-price when
    the two top volumes do not sum to a positive number; null on a missing input."""
    top_volume = bid_volume + ask_volume
    return (
        F.when(bid_price.isNull() | bid_volume.isNull() | ask_price.isNull() | ask_volume.isNull(), F.lit(None))
        .when(top_volume > 0, (bid_volume * ask_price + ask_volume * bid_price) / top_volume)
        .otherwise(mid_price(bid_price, ask_price))
        .cast("double")
    )


def imbalance(bid_depth: Column, ask_depth: Column) -> Column:
    """(bid depth - ask depth) / total depth; 0 unless the total is positive;
    null when either depth is null."""
    total = bid_depth + ask_depth
    return (
        F.when(bid_depth.isNull() | ask_depth.isNull(), F.lit(None))
        .when(total > 0, (bid_depth - ask_depth) / total)
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def pressure_side(value: Column | str) -> Column:
    """'buy' when the imbalance is zero or positive, else 'sell'; null stays null."""
    value = col(value)
    return F.when(value >= 0, F.lit("buy")).when(value < 0, F.lit("sell"))
