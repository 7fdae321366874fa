"""Arrival order: late ticks, bucket repair, and replay of the refresh loop.

``late_arrivals`` needs, for every tick, the largest feed time among all ticks
landed before it: a running maximum over one global order. It is computed as a
distributed prefix scan instead of a single-partition window:

1. range-partition the narrow rows by (received_at, id), sort each partition and
   save it with its partition number to the checkpoint folder (this pins the
   partition boundaries, and cuts lineage);
2. aggregate one maximum per partition and turn those into the maximum of all
   earlier partitions (one row per partition, so the small side of the next
   step is bounded by the partition count);
3. in each partition, continue the running maximum from that starting value
   with a vectorised pandas scan over Arrow batches.

Range partitioning on a key that ends in the unique id keeps partitions even
however the landing times cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.operators.rollups import minute_rollups
from depthbook.session import cut_lineage, ship_by_value

# The executor-side functions below run in Python workers.
ship_by_value(__name__)

# How far behind the newest feed time a tick may land before a watermark may drop it.
LATENESS = dt.timedelta(minutes=1)

_SCAN_SCHEMA = "id long, symbol string, ts_us long, rec_us long, lag_us long"
_MIN_US = np.iinfo(np.int64).min


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _late_in_partition(lateness_us: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        high = None
        for batch in batches:
            if batch.empty:
                continue
            if high is None:
                start = batch["before_us"].iloc[0]
                high = _MIN_US if pd.isna(start) else int(start)
            ts = batch["ts_us"].to_numpy(dtype=np.int64)
            running = np.maximum.accumulate(np.concatenate(([high], ts)))
            before = running[:-1]
            high = int(running[-1])
            has_before = before != _MIN_US
            threshold = before - lateness_us
            late = has_before & (ts <= threshold)
            if late.any():
                out = batch.loc[late, ["id", "symbol", "ts_us", "rec_us"]].copy()
                out["lag_us"] = threshold[late] - ts[late]
                yield out

    return scan


def late_arrivals(
    ticks: DataFrame,
    lateness: dt.timedelta = LATENESS,
    partitions: int | None = None,
) -> DataFrame:
    """Ticks landing at least ``lateness`` behind the newest earlier feed time.

    ``ticks`` carries ``id``, ``symbol``, ``timestamp`` and ``received_at``;
    ``id`` is unique. Landing order is (received_at, id). Returns ``id``,
    ``symbol``, ``timestamp``, ``received_at`` and ``lag_us``, the distance from
    the tick back to the newest earlier feed time minus ``lateness``.
    The checkpoint is written eagerly when this function is called.
    """
    spark = ticks.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        ticks.select(
            "id",
            "symbol",
            F.unix_micros("timestamp").alias("ts_us"),
            F.unix_micros("received_at").alias("rec_us"),
        )
        .repartitionByRange(n, "rec_us", "id")
        .sortWithinPartitions("rec_us", "id")
        .withColumn("part", F.spark_partition_id())
        .transform(cut_lineage)
    )
    part_high = ordered.groupBy("part").agg(F.max("ts_us").alias("high_us"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = part_high.select("part", F.max("high_us").over(earlier).alias("before_us"))
    with_start = ordered.join(F.broadcast(before), on="part", how="left")
    late = with_start.mapInPandas(_late_in_partition(_micros(lateness)), _SCAN_SCHEMA)
    return late.select(
        "id",
        "symbol",
        F.timestamp_micros("ts_us").alias("timestamp"),
        F.timestamp_micros("rec_us").alias("received_at"),
        "lag_us",
    )


def repair_late_buckets(ticks: DataFrame, late: DataFrame) -> DataFrame:
    """Rollups, over all their ticks, of the buckets that hold a late tick.

    The ticks are rolled up first (partial aggregation, one small row per task
    and bucket crosses the network) and only then matched with the late keys,
    so raw ticks are never shuffled for the join.
    """
    bucket = F.date_trunc("minute", "timestamp").alias("minute_bucket")
    keys = late.select(bucket, "symbol").distinct()
    return minute_rollups(ticks).join(keys, on=["minute_bucket", "symbol"], how="left_semi")


def last_covering_cycle(
    bucket: Column,
    start: dt.datetime,
    period: dt.timedelta,
    cycles: int,
    backfill: dt.timedelta,
    lookback: dt.timedelta,
) -> Column:
    """Clock time of the last cycle of the refresh loop that recomputes ``bucket``.

    Cycle 0 runs at ``start`` as a backfill over ``backfill``; cycle k (1 to
    ``cycles``) runs at start + k*period and recomputes buckets from its own
    minute minus ``lookback`` onward. Lookbacks are whole minutes, so a cycle
    covers a bucket wholly or not at all. Null when no cycle covers it.
    """
    minute = _micros(dt.timedelta(minutes=1))
    for span in (backfill, lookback):
        if _micros(span) % minute:
            raise ValueError("lookbacks must be whole minutes")
    start_us = _micros(start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    period_us = _micros(period)
    b_us = F.unix_micros(bucket)
    # cycle k covers the bucket iff start + k*period < bucket + lookback + 1 minute
    room = b_us + F.lit(_micros(lookback) + minute - start_us)
    k = F.least(F.floor((room - 1) / F.lit(period_us)), F.lit(cycles)).cast("long")
    first_minute_us = start_us - start_us % minute
    covered_by_backfill = b_us >= F.lit(first_minute_us - _micros(backfill))
    when_us = (
        F.when((room > 0) & (k >= 1), F.lit(start_us) + k * F.lit(period_us))
        .when(covered_by_backfill, F.lit(start_us))
    )
    return F.timestamp_micros(when_us)


def rollup_refresh_replay(
    ticks: DataFrame,
    start: dt.datetime,
    period: dt.timedelta = dt.timedelta(seconds=5),
    cycles: int = 4320,
    backfill: dt.timedelta = dt.timedelta(hours=1),
    lookback: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """The rollup table a backfill plus ``cycles`` refreshes leave behind, when
    each cycle sees only the ticks landed by its clock time.

    Visibility only grows, so each bucket ends up as the rollup of the ticks
    visible at the last cycle that covered it. That closed form is one filter
    and one aggregation instead of thousands of sequential upserts.
    """
    bucket = F.date_trunc("minute", "timestamp")
    cutoff = last_covering_cycle(bucket, start, period, cycles, backfill, lookback)
    visible = ticks.filter(cutoff.isNotNull() & (F.col("received_at") <= cutoff))
    return minute_rollups(visible)
