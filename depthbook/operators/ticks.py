"""From books to stored ticks.

A *book* here is any DataFrame with ``id``, ``symbol``, ``timestamp``, ``bids``
and ``asks``; landed snapshots and parsed feed messages both map onto it. The
whole path is narrow (filter and project) except for one shuffle on ``id`` that
collapses replays, placed after the sides are cut to ten levels so that it moves
small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook import schemas
from depthbook.functions import book as B

# Largest number of characters a stored symbol may have.
MAX_SYMBOL_LENGTH = 20

PRICE_METRICS = ["best_bid", "best_ask", "spread", "mid_price", "micro_price"]
METRICS = PRICE_METRICS + ["imbalance"]


def books_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Map landed snapshots onto books: id from ``snapshot_id``, the feed time as
    tick time with the landing time as fallback."""
    return snapshots.select(
        F.col("snapshot_id").alias("id"),
        "symbol",
        F.coalesce("event_time", "received_at").alias("timestamp"),
        "received_at",
        "bids",
        "asks",
    )


def book_metrics(books: DataFrame, levels: int = B.DEPTH_LEVELS) -> DataFrame:
    """Two-sided books with their levels cut to ``levels`` and every metric as an
    unrounded double. Columns beyond the book columns are carried along.

    Top-of-book values and side depths are projected once, then the metrics
    reference them, so each level array is summed a single time per row.
    """
    kept = (
        books.filter(B.is_present("bids") & B.is_present("asks"))
        .withColumn("bids", B.keep_levels("bids", levels))
        .withColumn("asks", B.keep_levels("asks", levels))
    )
    parts = kept.withColumns(
        {
            "_bp": B.level_price("bids"),
            "_bq": B.level_volume("bids"),
            "_ap": B.level_price("asks"),
            "_aq": B.level_volume("asks"),
            "_bd": B.side_volume("bids", levels),
            "_ad": B.side_volume("asks", levels),
        }
    )
    bp, bq, ap, aq = F.col("_bp"), F.col("_bq"), F.col("_ap"), F.col("_aq")
    metrics = parts.withColumns(
        {
            "best_bid": bp,
            "best_ask": ap,
            "spread": B.spread(bp, ap),
            "mid_price": B.mid_price(bp, ap),
            "micro_price": B.micro_price(bp, bq, ap, aq),
            "imbalance": B.imbalance(F.col("_bd"), F.col("_ad")),
        }
    )
    return metrics.drop("_bp", "_bq", "_ap", "_aq", "_bd", "_ad")


def conform(metrics: DataFrame) -> DataFrame:
    """Round the double metrics to their stored decimal types and add
    ``reject_reason``: the first of 'symbol_too_long', 'missing_value' and
    'out_of_range' that applies, or null for a row the tick table accepts.

    Rounding is half away from zero from the shortest decimal form of the
    double; a value that does not fit the stored type counts as out of range.
    """
    stored = {name: F.col(name).try_cast(schemas.PRICE) for name in PRICE_METRICS}
    stored["imbalance"] = F.col("imbalance").try_cast(schemas.RATIO)
    missing = F.lit(False)
    out_of_range = F.lit(False)
    for name in METRICS:
        missing = missing | F.col(name).isNull()
        out_of_range = out_of_range | ~B.is_finite(F.col(name)) | stored[name].isNull()
    reason = (
        F.when(F.char_length("symbol") > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
        .when(missing, F.lit("missing_value"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    return metrics.withColumn("reject_reason", reason).withColumns(stored)


def evaluate_books(
    books: DataFrame,
    levels: int = B.DEPTH_LEVELS,
    extra: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Every distinct two-sided book with its stored metrics and reject reason.

    ``extra`` names input columns to carry along, such as ``received_at``.
    With ``dedupe``, replays (rows equal in id) collapse to one row; pass False
    when the input is already distinct or a streaming operator dedupes it.
    """
    keep = ["id", "timestamp", "symbol", "bids", "asks"] + list(extra or [])
    metrics = book_metrics(books.select(*keep), levels)
    if dedupe:
        # Replays are exact copies, so grouping on the id with its scalar
        # companions equals grouping on the id alone; it keeps those columns out
        # of the aggregation buffer, which then hashes when the levels are pruned.
        metrics = metrics.dropDuplicates(["id", "timestamp", "symbol"] + list(extra or []))
    return conform(metrics)


def accepted_ticks(evaluated: DataFrame) -> DataFrame:
    """The rows of :func:`evaluate_books` the tick table accepts, as ticks."""
    return evaluated.filter(F.col("reject_reason").isNull()).select(*schemas.TICK_COLUMNS)


def compute_ticks(books: DataFrame, levels: int = B.DEPTH_LEVELS) -> DataFrame:
    """Stored ticks of the accepted two-sided books, one per id."""
    return accepted_ticks(evaluate_books(books, levels))


def conform_ticks(books: DataFrame, levels: int = B.DEPTH_LEVELS) -> DataFrame:
    """``id``, ``symbol`` and ``reject_reason`` of every distinct two-sided book."""
    return evaluate_books(books, levels).select("id", "symbol", "reject_reason")
