"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The live system publishes rollups and ticks every five seconds.
LIVE_TRIGGER = {"processingTime": "5 seconds"}
# Drain everything available now, in as many micro-batches as the source
# limits ask for, then stop: for replays and catch-up runs.
CATCH_UP = {"availableNow": True}


def stream_id(batch: DataFrame) -> str:
    """Id of the running stream: it survives restarts and differs for each checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and trigger."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()
