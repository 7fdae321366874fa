"""Streaming one-minute rollups with a one-minute watermark.

Ticks are computed from the snapshot stream without state; replays are dropped
by a deduplication keyed on id that lives as long as the watermark allows, and
tumbling one-minute windows aggregate the rest. In update mode every
micro-batch emits the buckets it revised, and the sink upserts them into the
rollup table, so a minute keeps being revised while it is open and a replayed
micro-batch rewrites the same rows. Ticks behind the watermark may be dropped;
:func:`depthbook.operators.arrivals.repair_late_buckets` recomputes their
buckets afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthbook import schemas
from depthbook.operators import ticks as K
from depthbook.operators.rollups import rollup_measures
from depthbook.plans import tables as TB
from depthbook.streaming.local import first_per_key_in_partition
from depthbook.streaming.triggers import start

LATENESS = "1 minute"


_NARROW = ["id", "timestamp", "symbol", "spread", "micro_price", "imbalance"]


def _windowed_rollups(ticks: DataFrame, lateness: str) -> DataFrame:
    windowed = (
        ticks.withWatermark("timestamp", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("timestamp", "1 minute"), F.col("symbol"))
        .agg(*rollup_measures())
    )
    return windowed.select(F.col("window.start").alias("minute_bucket"), *schemas.ROLLUP_COLUMNS[1:])


def rollup_stream(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming minute rollups of a tick stream that may hold replays.

    Replays are first collapsed inside each input partition (the streaming
    deduplication has no map-side combine), then across partitions and
    micro-batches by the watermarked deduplication; the window aggregation
    combines partially before its shuffle.
    """
    return _windowed_rollups(first_per_key_in_partition(ticks.select(*_NARROW), "id"), lateness)


def snapshot_rollup_stream(snapshots: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming minute rollups of the accepted ticks of a snapshot stream.

    The accept test runs after the per-partition deduplication: that step is
    an Arrow operator Spark does not push filters through, so each book's
    metrics are computed once instead of once for the test and once for the
    output.
    """
    evaluated = K.evaluate_books(K.books_from_snapshots(snapshots), dedupe=False)
    reduced = first_per_key_in_partition(evaluated.select(*_NARROW, "reject_reason"), "id")
    accepted = reduced.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return _windowed_rollups(accepted, lateness)


def snapshot_tick_stream(snapshots: DataFrame) -> DataFrame:
    """Accepted ticks of a snapshot stream, replays not yet removed."""
    evaluated = K.evaluate_books(K.books_from_snapshots(snapshots), dedupe=False)
    return K.accepted_ticks(evaluated)


def stream_rollups(
    snapshots: DataFrame,
    rollups_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Start the rollup stream, upserting each micro-batch into the rollup table."""
    rollups = snapshot_rollup_stream(snapshots, lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        TB.upsert_rollup_table(batch, rollups_path)

    return start(rollups.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)
