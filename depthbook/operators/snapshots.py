"""Per-snapshot operators over landed book snapshots.

Landed snapshots may hold replays: rows equal in ``snapshot_id`` are exact
copies landed again. Operators that promise one row per snapshot collapse them
with a shuffle on ``snapshot_id`` only; they first project down to the columns
they need, so the shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.functions import book as B


def dedupe_snapshot_replays(snapshots: DataFrame) -> DataFrame:
    """One row per distinct ``snapshot_id``, every column unchanged."""
    return snapshots.dropDuplicates(["snapshot_id"])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse replays of a projection of scalar columns.

    Replays are exact copies, so deduplicating on every projected column equals
    deduplicating on the id, and plans as a hash aggregate with no buffers.
    """
    return df.distinct()


def drop_one_sided(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose bid and ask sides are both non-null and non-empty.

    Crossed, locked and zero-volume books pass; only the side test applies.
    """
    return snapshots.filter(B.is_present("bids") & B.is_present("asks"))


def truncate_depth(snapshots: DataFrame, levels: int = B.DEPTH_LEVELS) -> DataFrame:
    """Keep the first ``levels`` levels of each side in feed order, unsorted."""
    return snapshots.withColumn("bids", B.keep_levels("bids", levels)).withColumn(
        "asks", B.keep_levels("asks", levels)
    )


def stamp_ticks(snapshots: DataFrame) -> DataFrame:
    """Tick time of each snapshot: the feed time, else the landing time.

    ``stamped`` is true exactly when the feed sent no time.
    """
    return snapshots.withColumn("timestamp", F.coalesce("event_time", "received_at")).withColumn(
        "stamped", F.col("event_time").isNull()
    )


def top_of_book(snapshots: DataFrame) -> DataFrame:
    """First-level price and volume of each side, as the feed ordered them."""
    return snapshots.select(
        "snapshot_id",
        B.level_price("bids").alias("bid_price"),
        B.level_volume("bids").alias("bid_volume"),
        B.level_price("asks").alias("ask_price"),
        B.level_volume("asks").alias("ask_volume"),
    )


def book_spread(top: DataFrame) -> DataFrame:
    """Quoted spread from the output of :func:`top_of_book`."""
    return top.select("snapshot_id", B.spread(F.col("bid_price"), F.col("ask_price")).alias("spread"))


def book_mid_price(top: DataFrame) -> DataFrame:
    """Mid-price from the output of :func:`top_of_book`."""
    return top.select("snapshot_id", B.mid_price(F.col("bid_price"), F.col("ask_price")).alias("mid_price"))


def book_micro_price(top: DataFrame) -> DataFrame:
    """Micro-price from the output of :func:`top_of_book`."""
    return top.select(
        "snapshot_id",
        B.micro_price(F.col("bid_price"), F.col("bid_volume"), F.col("ask_price"), F.col("ask_volume")).alias(
            "micro_price"
        ),
    )


def depth_volume(snapshots: DataFrame, levels: int = B.DEPTH_LEVELS) -> DataFrame:
    """Bid, ask and total resting volume over the first ``levels`` levels."""
    return snapshots.select(
        "snapshot_id",
        B.side_volume("bids", levels).alias("bid_depth"),
        B.side_volume("asks", levels).alias("ask_depth"),
    ).withColumn("total_depth", F.col("bid_depth") + F.col("ask_depth"))


def dedupe_by_id(df: DataFrame) -> DataFrame:
    """Collapse replays of a per-snapshot projection on ``snapshot_id``.

    Projections of fixed-width columns aggregate in a hash table; values are
    passed through untouched.
    """
    return df.dropDuplicates(["snapshot_id"])


def book_imbalance(depth: DataFrame) -> DataFrame:
    """Depth imbalance from the output of :func:`depth_volume`."""
    return depth.select("snapshot_id", B.imbalance(F.col("bid_depth"), F.col("ask_depth")).alias("imbalance"))
