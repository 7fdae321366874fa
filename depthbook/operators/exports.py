"""JSON payloads and display text of stored ticks and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook import schemas
from depthbook.functions import formatting as X
from depthbook.functions import levels as L
from depthbook.operators.lookups import recent_rollups

_KEEP_NULLS = {"ignoreNullFields": "false"}
METRICS = ["best_bid", "best_ask", "spread", "mid_price", "micro_price", "imbalance"]


def encode_levels(ticks: DataFrame) -> DataFrame:
    """Both level arrays of each tick as JSON text."""
    return ticks.select("id", L.encode("bids").alias("bids_json"), L.encode("asks").alias("asks_json"))


def decode_levels(ticks: DataFrame) -> DataFrame:
    """Both stored JSON level lists of each tick as nested arrays."""
    return ticks.select("id", L.decode("bids").alias("bids"), L.decode("asks").alias("asks"))


def encode_payloads(ticks: DataFrame, *keep: str) -> DataFrame:
    """One live-feed message per tick, keyed by symbol outside the body, with the columns to ``keep``.

    The body holds the ISO time, the six metrics as numbers and both sides,
    which may be level arrays or their JSON text; a side that does not decode is
    sent as null.
    """
    text = {f.name for f in ticks.schema.fields if isinstance(f.dataType, T.StringType)}
    body = F.struct(
        X.iso_micros("timestamp").alias("timestamp"),
        *[X.nearest_double(m).alias(m) for m in METRICS],
        *[(L.decode(side) if side in text else F.col(side)).alias(side) for side in ("bids", "asks")],
    )
    return ticks.select("id", "symbol", *keep, F.to_json(body, _KEEP_NULLS).alias("payload"))


def tick_report(ticks: DataFrame) -> DataFrame:
    """Display text of each tick as the live table shows it."""
    return ticks.select(
        "id",
        X.clock_millis("timestamp").alias("time_text"),
        X.dollars("best_bid", 2).alias("bid_text"),
        X.dollars("best_ask", 2).alias("ask_text"),
        X.dollars("spread", 4).alias("spread_text"),
        X.signed("imbalance", 3).alias("imbalance_text"),
    )


def rollup_report(rollups: DataFrame, n: int = 60) -> DataFrame:
    """Per-minute breakdown text of each symbol's ``n`` newest rollups, pos 1 the newest."""
    recent = recent_rollups(rollups, n)
    newest_first = (F.count(F.lit(1)).over(Window.partitionBy("symbol")) - F.col("pos") + 1).cast("int")
    return recent.select(
        "symbol",
        "minute_bucket",
        newest_first.alias("pos"),
        X.clock_seconds("minute_bucket").alias("time_text"),
        X.dollars("avg_micro_price", 2).alias("price_text"),
        X.fixed("price_volatility", 4).alias("volatility_text"),
        X.fixed("max_spread", 4).alias("spread_text"),
        X.fixed("max_imbalance", 4).alias("max_imbalance_text"),
        X.fixed("min_imbalance", 4).alias("min_imbalance_text"),
    )


def rollup_history_payloads(rollups: DataFrame, n: int = 60) -> DataFrame:
    """One JSON array per symbol: its ``n`` newest rollups, oldest first.

    Each symbol's list is bounded by ``n`` before it is gathered into one row.
    """
    recent = recent_rollups(rollups, n)
    item = F.struct(
        F.col("pos"),
        F.struct(
            X.iso_seconds("minute_bucket").alias("minute_bucket"),
            *[X.nearest_double(m).alias(m) for m in schemas.MEASURE_COLUMNS],
        ).alias("row"),
    )
    return recent.groupBy("symbol").agg(F.array_sort(F.collect_list(item)).alias("_items")).select(
        "symbol", F.to_json(F.transform("_items", lambda i: i["row"]), _KEEP_NULLS).alias("payload")
    )
