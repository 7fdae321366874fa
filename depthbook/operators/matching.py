"""As-of matching: the row of one table that was in force at the time of another's.

A match is never older than a tolerance, so time is cut into slices of that
length and each symbol and slice is matched by itself; a busy symbol is spread
over as many tasks as it has slices. The one row that can reach into the next
slice, the newest of each symbol and slice, is carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros(delta: dt.timedelta) -> int:
    """A time span in whole microseconds."""
    return delta // dt.timedelta(microseconds=1)


def as_of_join(events: DataFrame, states: DataFrame, tolerance: dt.timedelta, at: Column | None = None) -> DataFrame:
    """``events`` with a struct column ``in_force``: the newest row of ``states``
    with the same symbol, by (timestamp, id), that is not later than the event
    and at most ``tolerance`` earlier; null when there is none.

    Both tables carry ``symbol``; ``states`` also ``timestamp`` and ``id``. The
    time of an event is ``at``, by default its own ``timestamp``.
    """
    span = micros(tolerance)
    time = lambda c: F.unix_micros(c)
    kept = F.struct(time(F.col("timestamp")).alias("_us"), "id", *[c for c in states.columns if c != "id"])
    seen = states.select("symbol", F.floor(time(F.col("timestamp")) / span).alias("_slice"), kept.alias("_state"))
    carried = seen.groupBy("symbol", "_slice").agg(F.max("_state").alias("_state")).withColumn("_slice", F.col("_slice") + 1)
    asked = events.select("symbol", time(F.col("timestamp") if at is None else at).alias("_at"), F.struct(*events.columns).alias("_event"))
    rows = (
        seen.union(carried.select(*seen.columns)).withColumn("_at", F.col("_state._us"))
        .unionByName(asked.withColumn("_slice", F.floor(F.col("_at") / span)), allowMissingColumns=True)
    )
    # At equal times states come before events, in the order of their ids.
    order = Window.partitionBy("symbol", "_slice").orderBy("_at", F.col("_event").isNotNull(), "_state.id")
    newest = F.last("_state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_newest", newest).where("_event is not null")
    in_time = F.col("_newest._us") >= F.col("_at") - span
    return found.select("_event.*", F.when(in_time, F.col("_newest").dropFields("_us")).alias("in_force"))
