"""Streaming ingest: landed snapshot files to the stored tick table.

Each micro-batch is turned into ticks exactly as the batch job does and landed
with a label made of the stream's own id and the batch id. A re-executed micro-batch (after a
failure or a restart from the checkpoint) rewrites just its own partitions, and
ticks already stored under earlier labels are skipped, so a replay arriving in a
later batch adds nothing. Per snapshot the work is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depthbook.plans import jobs as J
from depthbook.streaming.triggers import start, stream_id


def batch_label(name: str, stream: str, batch_id: int) -> str:
    return f"{name}-{stream}-{batch_id:012d}"


def stream_ticks(
    snapshots: DataFrame,
    ticks_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "ticks",
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of landed snapshots."""

    def land(batch: DataFrame, batch_id: int) -> None:
        J.land_snapshots(batch, ticks_path, quarantine_path, batch_label(name, stream_id(batch), batch_id))

    return start(snapshots.writeStream.foreachBatch(land), checkpoint, trigger)
