"""Feed latency and health, pressure labels, and landing-lag percentiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.functions import book as B
from depthbook.operators.lookups import latest_per_symbol

# A symbol whose newest tick is further than this from the clock is unhealthy.
MAX_LATENCY_MS = 5000
# Quantiles of landing lag reported per symbol, and the sketch accuracy
# (relative rank error 1/accuracy).
LAG_QUANTILES = (0.5, 0.9, 0.99)
LAG_ACCURACY = 10000


def epoch_millis(instant: dt.datetime) -> int:
    """Whole milliseconds since the epoch, the fraction dropped."""
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def latency_ms(as_of: dt.datetime, ts: str = "timestamp") -> F.Column:
    """Absolute distance in whole milliseconds between the clock and ``ts``."""
    return F.abs(F.lit(epoch_millis(as_of)) - F.unix_millis(F.col(ts)))


def pressure_side(ticks: DataFrame) -> DataFrame:
    """``id``, ``imbalance`` and 'buy' (zero or positive) or 'sell'."""
    return ticks.select("id", "imbalance", B.pressure_side("imbalance").alias("side"))


def feed_latency(ticks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Absolute age of every tick against ``as_of`` in whole milliseconds."""
    return ticks.select("id", "symbol", latency_ms(as_of).alias("latency_ms"))


def health_status(latency: F.Column, max_ms: int = MAX_LATENCY_MS) -> F.Column:
    """'ERR' when the latency is unknown or above ``max_ms``, else 'OK'."""
    return F.when(latency.isNull() | (latency > max_ms), F.lit("ERR")).otherwise(F.lit("OK"))


def feed_health(ticks: DataFrame, as_of: dt.datetime, max_ms: int = MAX_LATENCY_MS) -> DataFrame:
    """Per symbol: its newest tick, that tick's latency and the health status."""
    latest = latest_per_symbol(ticks.select("id", "timestamp", "symbol"))
    latency = latency_ms(as_of)
    return latest.select("symbol", "id", latency.alias("latency_ms"), health_status(latency, max_ms).alias("status"))


def health_board(ticks: DataFrame, as_of: dt.datetime, max_ms: int = MAX_LATENCY_MS) -> DataFrame:
    """Live stat cards: the newest tick's prices with pressure side and health."""
    latest = latest_per_symbol(
        ticks.select("id", "timestamp", "symbol", "mid_price", "micro_price", "spread", "imbalance")
    )
    latency = latency_ms(as_of)
    return latest.select(
        "symbol",
        "id",
        "timestamp",
        "mid_price",
        "micro_price",
        "spread",
        "imbalance",
        B.pressure_side("imbalance").alias("side"),
        latency.alias("latency_ms"),
        health_status(latency, max_ms).alias("status"),
    )


def latency_percentiles(snapshots: DataFrame, accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Per symbol: exact count and approximate quantiles of the landing lag.

    The lag is |received_at - event_time| in milliseconds, microseconds kept.
    Quantiles come from a mergeable sketch, so a hot symbol is summarised per
    task before anything is shuffled.
    """
    lags = (
        snapshots.select("snapshot_id", "symbol", "event_time", "received_at")
        .filter(F.col("event_time").isNotNull())
        .distinct()
        .select(
            "symbol",
            (F.abs(F.unix_micros("received_at") - F.unix_micros("event_time")) / 1000.0).alias("lag_ms"),
        )
    )
    q = F.percentile_approx("lag_ms", list(LAG_QUANTILES), accuracy)
    return lags.groupBy("symbol").agg(F.count("lag_ms").alias("n"), q.alias("_q")).select(
        "symbol", "n", *[F.col("_q")[i].alias(f"p{round(p * 100)}_ms") for i, p in enumerate(LAG_QUANTILES)]
    )
