"""Newest-first reads of the stored tick and rollup tables.

All "newest" orders are total: ticks rank by (timestamp, id), rollups by
minute_bucket, which is unique within a symbol. Per-symbol top-k uses a ranking
window with a row cap, which Spark plans as a group limit on both sides of the
shuffle, so at most k rows per symbol and task cross the network however many
ticks a hot symbol has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook import schemas
from depthbook.functions import book as B

# Bounds of a latest-ticks read, and the default sizes of the live reads.
MIN_LIMIT = 1
MAX_LIMIT = 100
DEFAULT_TICKS = 15
DEFAULT_ROLLUPS = 60


def check_limit(limit: object) -> int:
    """The limit as an int; ``ValueError`` unless it is an integer from 1 to 100."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer from {MIN_LIMIT} to {MAX_LIMIT}, got {limit!r}")
    if not MIN_LIMIT <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from {MIN_LIMIT} to {MAX_LIMIT}, got {limit}")
    return limit


def for_symbols(df: DataFrame, symbols: str | list[str]) -> DataFrame:
    """Rows whose symbol equals one of ``symbols`` exactly (case and spaces kept)."""
    wanted = [symbols] if isinstance(symbols, str) else list(dict.fromkeys(symbols))
    if not wanted:
        return df.limit(0)
    return df.filter(F.col("symbol").isin(wanted))


def newest_first_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1 for each symbol's newest row by ``order`` (all descending)."""
    w = Window.partitionBy("symbol").orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def latest_per_symbol(ticks: DataFrame) -> DataFrame:
    """The newest whole tick of every symbol, by (timestamp, id)."""
    columns = ticks.columns
    return newest_first_rank(ticks, ["timestamp", "id"], "_rank").filter(F.col("_rank") == 1).select(*columns)


def latest_ticks_all_symbols(ticks: DataFrame, limit: int = DEFAULT_TICKS) -> DataFrame:
    """Each symbol's ``limit`` newest ticks, rank 1 the newest."""
    limit = check_limit(limit)
    ranked = newest_first_rank(ticks, ["timestamp", "id"]).filter(F.col("rank") <= limit)
    return ranked.select(F.col("rank").cast("int"), *ticks.columns)


def latest_ticks(ticks: DataFrame, symbol: str, limit: int = DEFAULT_TICKS) -> DataFrame:
    """One symbol's ``limit`` newest ticks, newest first, rank 1 the newest."""
    limit = check_limit(limit)
    return latest_ticks_all_symbols(for_symbols(ticks, symbol), limit).orderBy("rank")


def recent_rollups(rollups: DataFrame, n: int = DEFAULT_ROLLUPS) -> DataFrame:
    """Each symbol's ``n`` newest rollup rows; ``pos`` 1 is the oldest of them."""
    ranked = newest_first_rank(rollups.select(*schemas.ROLLUP_COLUMNS), ["minute_bucket"], "_age").filter(
        F.col("_age") <= n
    )
    w = Window.partitionBy("symbol")
    pos = (F.count(F.lit(1)).over(w) - F.col("_age") + 1).cast("int")
    return ranked.withColumn("pos", pos).drop("_age")


def rollup_extremes(rollups: DataFrame, n: int = DEFAULT_ROLLUPS) -> DataFrame:
    """Summary cards over each symbol's ``n`` newest rollups; nulls count as 0,
    and nothing is clamped."""
    recent = recent_rollups(rollups, n)

    def zero(c: str, t) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    return recent.groupBy("symbol").agg(
        F.max(zero("price_volatility", schemas.PRICE)).alias("max_volatility"),
        F.max(zero("max_spread", schemas.PRICE)).alias("max_spread"),
        F.max(zero("max_imbalance", schemas.RATIO)).alias("max_buy"),
        F.min(zero("min_imbalance", schemas.RATIO)).alias("max_sell"),
    )


def price_imbalance_series(rollups: DataFrame, n: int = DEFAULT_ROLLUPS) -> DataFrame:
    """Chronological micro-price and imbalance per symbol with the pressure side."""
    return recent_rollups(rollups, n).select(
        "symbol",
        "minute_bucket",
        "avg_micro_price",
        "avg_imbalance",
        B.pressure_side("avg_imbalance").alias("side"),
        "pos",
    )
