"""The conflated change feed of newest ticks, and what the live page builds on it.

Per micro-batch and symbol, the feed emits the symbol's newest tick by
(timestamp, id) only when it is newer than the last one it sent; ticks in
between are skipped. The last (timestamp, id) sent per symbol is the only state,
kept by ``applyInPandasWithState`` in the query's checkpoint, so a restart
re-emits nothing already sent. The state function reduces each symbol's rows
chunk by chunk, so a busy symbol never has to fit in memory at once.

On top of the feed:

* :func:`stream_latest_changes` appends the emissions to a Parquet table;
* :func:`live_tick_broadcast` sends each emission, as a JSON payload, to every
  subscriber watching the symbol at the tick's time;
* :func:`stream_tick_tape` keeps the newest 15 emitted ticks per symbol, seeded
  from the stored ticks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from depthbook.operators import exports as E
from depthbook.operators import lookups as LK
from depthbook.operators import subscribers as SB
from depthbook.sources.tables import read_parquet
from depthbook.streaming.local import newest_per_key_in_partition, with_order_key
from depthbook.streaming.triggers import start, stream_id
from depthbook.session import cut_lineage, ship_by_value

# The executor-side functions below run in Python workers.
ship_by_value(__name__)

_STATE_SCHEMA = "ts_us long, id long"


def _emit_newer(columns: list[str]):
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        best_key = None
        for chunk in chunks:
            if chunk.empty:
                continue
            order = chunk.sort_values(["_ts_us", "id"], kind="stable")
            top = order.iloc[[-1]]
            top_key = (int(top["_ts_us"].iloc[0]), int(top["id"].iloc[0]))
            if best_key is None or top_key > best_key:
                best, best_key = top, top_key
        if best is None:
            return
        if state.exists and best_key <= tuple(state.get):
            return
        state.update(best_key)
        yield best[columns]

    return step


def latest_change_stream(ticks: DataFrame) -> DataFrame:
    """Emissions of the change feed over a tick stream; every input column is
    kept. Append mode: each emitted row is final.

    Each input partition is first cut to its newest row per symbol, so the
    shuffle into the state function moves at most one row per symbol and
    partition, however busy a symbol is.
    """
    columns = ticks.columns
    keyed = newest_per_key_in_partition(with_order_key(ticks), "symbol", ["_ts_us", "id"])
    return keyed.groupBy("symbol").applyInPandasWithState(
        _emit_newer(columns), ticks.schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_latest_changes(
    ticks: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the change feed's (symbol, id, timestamp) emissions to Parquet at
    ``out_path``; the file sink and checkpoint make the output exactly once."""
    changes = latest_change_stream(ticks.select("symbol", "id", "timestamp"))
    return start(changes.writeStream.format("parquet").option("path", out_path), checkpoint, trigger)


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


BOARD = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("payload", T.StringType()),
])
WATCHERS = T.StructType([T.StructField("subscriber_id", T.LongType()), T.StructField("symbol", T.StringType())])


def _before_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What the micro-batch before ``batch_id`` left at ``path``."""
    kept = read_parquet(spark, path, T.StructType([*schema.fields, T.StructField("slot", T.IntegerType()), T.StructField("batch", T.LongType())]))
    return kept.filter((F.col("slot") == (batch_id + 1) % 2) & (F.col("batch") == batch_id - 1)).select(*schema.fieldNames())


def _after_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep ``rows`` for the next micro-batch, beside what this one started from."""
    _overwrite(rows.withColumn("slot", F.lit(batch_id % 2)).withColumn("batch", F.lit(batch_id).cast("long")), path, "slot", "batch")


def live_tick_broadcast(
    ticks: DataFrame,
    subscriptions: DataFrame | Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Send every change-feed emission to the subscribers of its symbol.

    ``ticks`` is a stream of stored ticks, with levels as arrays or JSON text.
    ``subscriptions`` is a table, or a function that reads it: each micro-batch
    calls it again, so clients may come and go while the feed runs. A client new
    to a symbol at the time of the newest tick gets the symbol's newest tick at
    once, also after a pause: who does not watch any more is forgotten.

    Each micro-batch writes rows (subscriber_id, symbol, id, payload) under the
    stream's id and its batch id, replacing them if the batch runs again. The
    newest ticks and the watchers lie beside the query's checkpoint.
    """
    changes = latest_change_stream(ticks)
    read_subscriptions = subscriptions if callable(subscriptions) else lambda: subscriptions
    board_path, watchers_path = f"{checkpoint}/newest_ticks", f"{checkpoint}/watchers"

    def send(batch: DataFrame, batch_id: int) -> None:
        spark, current = batch.sparkSession, read_subscriptions()
        emitted = cut_lineage(E.encode_payloads(batch, "timestamp").select(*BOARD.fieldNames()))
        known = _before_batch(spark, board_path, BOARD, batch_id)
        board = cut_lineage(LK.latest_per_symbol(known.union(emitted)))
        now = board.select(F.max("timestamp")).scalar()
        watching = cut_lineage(current.filter(SB.open_at(now)).select(*WATCHERS.fieldNames()).distinct())
        newcomers = watching.join(_before_batch(spark, watchers_path, WATCHERS, batch_id), WATCHERS.fieldNames(), "left_anti")
        greeted = newcomers.join(known.select("symbol"), "symbol", "left_semi").join(board.select("symbol", "id"), "symbol")
        routed = SB.route_to_subscribers(emitted, current).unionByName(greeted).distinct()
        out = routed.join(board.select("symbol", "id", "payload"), ["symbol", "id"]).select("subscriber_id", "symbol", "id", "payload")
        out = out.withColumn("stream", F.lit(stream_id(batch))).withColumn("batch", F.lit(batch_id))
        _overwrite(out, out_path, "stream", "batch")
        _after_batch(board, board_path, batch_id)
        _after_batch(watching, watchers_path, batch_id)

    return start(changes.writeStream.foreachBatch(send), checkpoint, trigger)


TAPE_FIELDS = [T.StructField("rank", T.IntegerType()), T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())]


def read_tape(spark, tape_path: str, schema: T.StructType) -> DataFrame:
    """The newest version of the tape; it has no rows before the first."""
    versions = read_parquet(spark, tape_path, T.StructType(list(schema.fields) + TAPE_FIELDS))
    newest = versions.select(F.max("version")).scalar()
    return versions.filter(F.col("version") == newest).drop("slot")


def _write_tape(rows: DataFrame, tape_path: str, version: int) -> None:
    """Write the next version into the slot that does not hold the newest one."""
    rows = rows.withColumn("version", F.lit(version).cast("long")).withColumn("slot", F.lit(version % 2))
    _overwrite(rows, tape_path, "slot")


def stream_tick_tape(
    ticks: DataFrame,
    stored_ticks: DataFrame,
    tape_path: str,
    checkpoint: str,
    size: int = LK.DEFAULT_TICKS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ``size`` newest emitted ticks per symbol as a small table.

    The tape starts from ``stored_ticks``. Each micro-batch ranks the newest
    version together with its emissions and writes the next; two versions exist
    at a time. A batch that runs again adds the same ticks, which changes
    nothing, and a stream with a new checkpoint goes on from the tape it finds.
    """
    schema = ticks.schema
    spark = ticks.sparkSession
    if read_tape(spark, tape_path, schema).isEmpty():
        _write_tape(LK.latest_ticks_all_symbols(stored_ticks.select(*schema.fieldNames()), size), tape_path, 0)
    changes = latest_change_stream(ticks)

    def advance(batch: DataFrame, batch_id: int) -> None:
        previous = read_tape(batch.sparkSession, tape_path, schema)
        version = previous.agg(F.max("version")).first()[0]
        rows = previous.select(*schema.fieldNames()).unionByName(batch.select(*schema.fieldNames())).dropDuplicates(["id"])
        w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc(), F.col("id").desc())
        tape = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
        _write_tape(tape.transform(cut_lineage), tape_path, 0 if version is None else version + 1)

    return start(changes.writeStream.foreachBatch(advance), checkpoint, trigger)
