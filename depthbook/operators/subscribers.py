"""Subscriptions of live-feed clients: who watches what, and fan-out of ticks.

Symbols match exactly as stored. The subscription table is joined with a plain
equi-join on symbol; Spark broadcasts a side only when its measured size is
under the broadcast threshold, and adaptive execution re-plans at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def open_at(at: Column) -> Column:
    """True when a subscription is open at ``at``; one that closes before it
    opens is never open."""
    return (F.col("opened_at") <= at) & (F.col("closed_at").isNull() | (at < F.col("closed_at")))


def watched_symbols(subscriptions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Symbols with an open subscription at ``as_of`` and their distinct watchers."""
    return (
        subscriptions.filter(open_at(F.lit(as_of)))
        .groupBy("symbol")
        .agg(F.count_distinct("subscriber_id").alias("watchers"))
    )


def route_to_subscribers(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per tick and distinct subscriber watching its symbol at its time."""
    t = ticks.select("symbol", "id", F.col("timestamp").alias("_at"))
    s = subscriptions.select("symbol", "subscriber_id", "opened_at", "closed_at")
    return t.join(s, on="symbol", how="inner").filter(open_at(F.col("_at"))).select(
        "symbol", "id", "subscriber_id"
    ).distinct()
