"""What trading conditions a feed shows over time, and how prices answer to orders.

Both studies compare each tick with the next one of its symbol. Time is cut into
slices that are compared by themselves, so that a busy symbol is spread over many
tasks; each slice also sees the first tick of the one after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.book import col
from depthbook.operators.matching import micros
from depthbook.operators.studies import exact_mean

#: How long a tick counts without a newer one; a feed is unhealthy beyond it.
LONGEST = dt.timedelta(seconds=5)
#: Ticks of one symbol and slice of time are compared in one task.
SLICE = dt.timedelta(minutes=10)
HOUR = dt.timedelta(hours=1)
#: Minutes from which a slope says something.
LEAST_MINUTES = 3


def with_next(ticks: DataFrame, span: dt.timedelta = SLICE) -> DataFrame:
    """``symbol`` and two structs of all other columns: ``tick``, and ``after``, the
    next tick of the same symbol by (timestamp, id), null for the newest.

    ``ticks`` is read twice.
    """
    tick = F.struct("timestamp", "id", *[c for c in ticks.columns if c not in ("symbol", "timestamp", "id")])
    rows = ticks.select("symbol", F.floor(F.unix_micros("timestamp") / micros(span)).alias("slice"), tick.alias("tick"))
    firsts = rows.groupBy("symbol", "slice").agg(F.min("tick").alias("tick"))
    earlier = F.lag("slice").over(Window.partitionBy("symbol").orderBy("slice"))
    carried = firsts.select("symbol", earlier.alias("slice"), "tick").where("slice is not null")
    order = Window.partitionBy("symbol", "slice").orderBy("tick")
    both = rows.withColumn("own", F.lit(True)).union(carried.withColumn("own", F.lit(False)))
    return both.withColumn("after", F.lead("tick").over(order)).where("own").select("symbol", "tick", "after")


def liquidity_report(ticks: DataFrame, longest: dt.timedelta = LONGEST) -> DataFrame:
    """Per symbol and UTC hour, how long ticks were in force, and the spread and
    depth over that time.

    A tick is in force until the next later one, ``longest`` at most; of ticks at
    one instant only the last counts. ``ticks`` carry ``id``, ``symbol``,
    ``timestamp``, ``spread`` and ``depth``.
    """
    begin, hour = F.unix_micros("tick.timestamp"), micros(HOUR)
    spans = with_next(ticks).select(
        "symbol", "tick.spread", "tick.depth", begin.alias("begin"),
        F.least(begin + micros(longest), F.unix_micros("after.timestamp")).alias("end"),
    ).where("end > begin")
    hours = F.explode(F.sequence(F.floor(F.col("begin") / hour) * hour, F.col("end") - 1, F.lit(hour)))
    parts = spans.withColumn("hour", hours).withColumn("us", F.least("end", F.col("hour") + hour) - F.greatest("begin", "hour"))
    per_hour = parts.groupBy("symbol", "hour").agg(
        F.sum("us").alias("live_us"),
        F.sum(F.when(F.col("spread") < 0, F.col("us")).otherwise(0)).alias("crossed_us"),
        F.sum(F.col("spread") * F.col("us").cast("decimal(19,0)")).alias("spread"),
        F.sum(F.col("depth") * F.col("us")).alias("depth"),
    )
    return per_hour.select(
        "symbol", F.timestamp_micros("hour").alias("hour"), "live_us", "crossed_us",
        exact_mean(F.col("spread"), F.col("live_us")).cast("decimal(18,8)").alias("avg_spread"),
        (F.col("depth") / F.col("live_us")).alias("avg_depth"),
    )


def order_flow(before: Column | str, after: Column | str) -> Column:
    """Net buying interest that arrived at the best quotes between two ticks.

    Volume at a better price is new interest, volume at a worse one has gone, and
    at an equal price the difference counts; asks count against bids.
    """
    old, new = col(before), col(after)
    present = lambda holds, volume: F.when(holds, volume).otherwise(0.0)
    bid = present(new["best_bid"] >= old["best_bid"], new["bid_volume"]) - present(new["best_bid"] <= old["best_bid"], old["bid_volume"])
    ask = present(new["best_ask"] <= old["best_ask"], new["ask_volume"]) - present(new["best_ask"] >= old["best_ask"], old["ask_volume"])
    return bid - ask


def flow_impact(ticks: DataFrame) -> DataFrame:
    """Per symbol, how far the mid-price moves in a minute per unit of order flow.

    ``impact`` is the least-squares slope over the symbol's minutes and ``r2`` its
    squared correlation; both are null with fewer than three minutes, or where
    all flows or all moves are equal. ``ticks`` carry ``id``, ``symbol``,
    ``timestamp``, ``best_bid``, ``best_ask``, ``bid_volume`` and ``ask_volume``.
    """
    quotes = lambda tick: F.col(f"{tick}.best_bid") + F.col(f"{tick}.best_ask")
    minutes = with_next(ticks).where("after is not null").groupBy("symbol", F.date_trunc("minute", "after.timestamp").alias("minute")).agg(
        F.sum(order_flow("tick", "after")).alias("flow"), (F.sum(quotes("after") - quotes("tick")).cast("double") / 2).alias("move"))
    varied = (F.min("flow") < F.max("flow")) & (F.min("move") < F.max("move")) & (F.count("*") >= LEAST_MINUTES)
    return minutes.groupBy("symbol").agg(
        F.count("*").alias("minutes"),
        F.when(varied, F.regr_slope("move", "flow")).alias("impact"),
        F.when(varied, F.regr_r2("move", "flow")).alias("r2"),
    )
