"""Studies of how prices move, and how well two feeds agree on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.functions import book as B
from depthbook.operators.matching import as_of_join

#: How long a price stays comparable, and how far a study looks ahead.
MINUTE = dt.timedelta(minutes=1)
CHANGE_TYPE = "decimal(20,8)"


def cross_check_feeds(snapshot_ticks: DataFrame, message_ticks: DataFrame, tolerance: dt.timedelta = MINUTE) -> DataFrame:
    """Per symbol, the ticks of both feeds and how far their mid-prices lie apart.

    Each message tick meets the snapshot tick in force at its time. Both inputs
    carry ``id``, ``symbol``, ``timestamp`` and ``mid_price``. A symbol that one
    feed lacks has a count of 0 there; without a match, the gaps are null.
    """
    matched = as_of_join(message_ticks, snapshot_ticks.select("id", "symbol", "timestamp", "mid_price"), tolerance)
    gaps = matched.select("symbol", F.lit(0).alias("snapshot"), F.abs(F.col("mid_price") - F.col("in_force.mid_price")).alias("gap"))
    rows = gaps.union(snapshot_ticks.select("symbol", F.lit(1), F.lit(None).cast("double")))
    return rows.groupBy("symbol").agg(
        F.count_if(F.col("snapshot") == 1).alias("snapshot_ticks"),
        F.count_if(F.col("snapshot") == 0).alias("message_ticks"),
        F.count("gap").alias("matched"),
        F.avg("gap").alias("avg_gap"),
        F.max("gap").alias("max_gap"),
    )


def exact_mean(total: Column, count: Column) -> Column:
    """A decimal sum with 8 places over a count, rounded once, half away from zero; null without a count."""
    units = (F.abs(total) * 100_000_000).cast("decimal(38,0)")
    rounded = F.call_function("div", units * 2 + count, count * 2).cast("decimal(28,0)")
    return F.when(count > 0, (F.when(total < 0, -rounded).otherwise(rounded) * F.lit("0.00000001").cast("decimal(8,8)")).cast(CHANGE_TYPE))


def pressure_outcomes(ticks: DataFrame, horizon: dt.timedelta = MINUTE) -> DataFrame:
    """Per symbol and pressure side, how the mid-price moved within ``horizon``.

    The outcome of a tick is the newest tick of its symbol that is later than it
    and inside the horizon; ticks of one instant are never each other's outcome.
    """
    own = ticks.select("symbol", "timestamp", "mid_price", B.pressure_side("imbalance").alias("side"))
    ahead = as_of_join(own, ticks.select("id", "symbol", "timestamp", "mid_price"), horizon, at=F.col("timestamp") + F.lit(horizon))
    later = F.col("in_force.timestamp") > F.col("timestamp")
    change = F.when(later, F.col("in_force.mid_price") - F.col("mid_price"))
    counted = ahead.select("symbol", "side", change.alias("change")).groupBy("symbol", "side").agg(
        F.count("*").alias("ticks"),
        F.count_if(F.col("change") > 0).alias("rose"),
        F.count_if(F.col("change") < 0).alias("fell"),
        F.count_if(F.col("change") == 0).alias("unchanged"),
        F.sum("change").alias("total"),
    )
    outcomes = F.col("rose") + F.col("fell") + F.col("unchanged")
    return counted.select("symbol", "side", "ticks", "rose", "fell", "unchanged", exact_mean(F.col("total"), outcomes).alias("avg_change"))
