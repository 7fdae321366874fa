"""What a market order pays beyond the best price when it eats through a book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.functions.book import col, is_finite

#: Value of the order, in the quote currency.
ORDER_VALUE = 50_000.0


def fill_ratio(side: Column | str, value: float, buy: bool) -> Column:
    """Average price over best price of an order of ``value`` that eats ``side``
    from its best price on; null when the side is worth less.

    Levels without a finite price and volume above zero are skipped. The last
    level is taken in part, so that exactly ``value`` is traded.
    """
    def sound(level: Column) -> Column:
        parts = [F.get(level, 0), F.get(level, 1)]
        return F.coalesce(*[(parts[0] > 0) & (parts[1] > 0) & is_finite(parts[0]) & is_finite(parts[1])], F.lit(False))

    # Levels begin with their price, so they sort by it.
    levels = F.sort_array(F.filter(col(side), sound), asc=buy)

    def eat(taken: Column, level: Column) -> Column:
        price, volume = level[0], level[1]
        whole = taken["value"] + price * volume <= value
        return F.struct(
            F.when(whole, taken["value"] + price * volume).otherwise(F.lit(value)).alias("value"),
            (taken["volume"] + F.when(whole, volume).otherwise((F.lit(value) - taken["value"]) / price)).alias("volume"),
            F.coalesce(taken["best"], price).alias("best"),
        )

    start = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("volume"), F.lit(None).cast("double").alias("best"))
    return F.aggregate(levels, start, eat, lambda taken: F.when(taken["value"] >= value, F.lit(value) / taken["volume"] / taken["best"]))


def market_order_cost(snapshots: DataFrame, value: float = ORDER_VALUE) -> DataFrame:
    """Per symbol, what buying and selling for ``value`` costs over all its books.

    Each book is reduced to its two ratios before replays collapse, so whole
    books are never shuffled. Books too thin for the order count in ``books`` only.
    """
    ratios = snapshots.select(
        "snapshot_id", "symbol", fill_ratio("asks", value, buy=True).alias("buy"), fill_ratio("bids", value, buy=False).alias("sell")
    ).distinct()
    per_symbol = ratios.groupBy("symbol").agg(
        F.count("*").alias("books"),
        *[f(side).alias(f"{side}_{name}") for side, worst in (("buy", F.max), ("sell", F.min)) for name, f in (("filled", F.count), ("avg", F.avg), ("worst", worst))],
    )
    sides = F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col("books"), F.col(f"{side}_filled").alias("filled"), F.col(f"{side}_avg").alias("avg_ratio"), F.col(f"{side}_worst").alias("worst_ratio"))
        for side in ("buy", "sell")
    ]))
    return per_symbol.select("symbol", sides)
