"""Streams replayed from landed files, one file per micro-batch."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

from depthbook import schemas
from depthbook.operators import lookups as LK
from depthbook.plans import on_tables as Q
from depthbook.sources import tables as io
from depthbook.streaming import changes as CH
from depthbook.streaming.triggers import CATCH_UP
from tests.compare import same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def land(df, folder, index):
    """Write ``df`` as one Parquet file whose modification time orders it."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(df.toArrow(), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


# (id, feed time) of each micro-batch, for one made-up symbol
BATCHES = [
    [(1, (0, 10)), (2, (0, 50))],
    [(3, (1, 30))],
    [(4, (0, 55))],
    [(5, (5, 0))],
    [(6, (5, 10))],
    [(7, (0, 58))],
]


def _at(minute, second):
    return T0 + dt.timedelta(minutes=minute, seconds=second)


def _tick_rows(batch):
    d = Decimal(1)
    return [(i, _at(*t), "A", d, d, d, d, d, Decimal(0), "[[1.0, 1.0]]", "[[2.0, 1.0]]") for i, t in batch]


def test_stream_latest_changes_conflates(spark, scratch):
    landing = f"{scratch}/ticks"
    for k, batch in enumerate(BATCHES):
        land(spark.createDataFrame(_tick_rows(batch), schemas.TICK_LOG), landing, k)
    out, checkpoint = f"{scratch}/changes", f"{scratch}/ck"

    def run():
        query = CH.stream_latest_changes(io.read_tick_log_stream(spark, landing, 1), out, checkpoint, CATCH_UP)
        query.awaitTermination()
        assert query.exception() is None

    run()
    emitted = [r["id"] for r in io.read_parquet(spark, out, schemas.CHANGES).orderBy("timestamp", "id").collect()]
    assert emitted == [2, 3, 5, 6]
    run()
    assert io.read_parquet(spark, out, schemas.CHANGES).count() == 4


def test_stream_latest_changes_over_stored_ticks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    want = LK.latest_per_symbol(io.read_tick_log(spark, f"{tables}/tick_log.parquet")).select("symbol", "id", "timestamp")
    assert same_rows(Q.stream_latest_changes(spark, tables), want)


def test_tick_tape_and_broadcast(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    tape = Q.stream_tick_tape(spark, tables)
    assert same_rows(tape, LK.latest_ticks_all_symbols(io.read_tick_log(spark, f"{tables}/tick_log.parquet")))
    sent = Q.live_tick_broadcast(spark, tables).drop("batch", "payload")
    routed = Q.route_to_subscribers(spark, tables).select("subscriber_id", "symbol", "id")
    assert same_rows(sent, routed)


def test_tick_tape_over_micro_batches(spark, scratch):
    landing = f"{scratch}/ticks"
    for k, batch in enumerate(BATCHES):
        land(spark.createDataFrame(_tick_rows(batch), schemas.TICK_LOG), landing, k)
    # seeded with one older stored tick of the same symbol
    stored = spark.createDataFrame(_tick_rows([(0, (0, 1))]), schemas.TICK_LOG)
    tape_path = f"{scratch}/tape"
    query = CH.stream_tick_tape(io.read_tick_log_stream(spark, landing, 1), stored, tape_path, f"{scratch}/ck", 3, CATCH_UP)
    query.awaitTermination()
    assert query.exception() is None
    tape = CH.read_tape(spark, tape_path, schemas.TICK_LOG).orderBy("rank").collect()
    # emissions are 2, 3, 5, 6; the tape keeps the three newest by (timestamp, id)
    assert [(r["rank"], r["id"]) for r in tape] == [(1, 6), (2, 5), (3, 3)]


def test_live_broadcast_over_micro_batches(spark, scratch):
    landing = f"{scratch}/ticks"
    for k, batch in enumerate(BATCHES):
        land(spark.createDataFrame(_tick_rows(batch), schemas.TICK_LOG), landing, k)
    # made-up subscriptions: 1 watches from the start, 2 only from 00:05, 3 another symbol
    subs = spark.createDataFrame(
        [(1, 1, "A", _at(0, 0), None), (2, 2, "A", _at(5, 0), None), (3, 3, "B", _at(0, 0), None),
         (4, 1, "A", _at(0, 0), None)],
        schemas.SUBSCRIPTIONS,
    )
    out = f"{scratch}/sent"
    query = CH.live_tick_broadcast(io.read_tick_log_stream(spark, landing, 1), subs, out, f"{scratch}/ck", CATCH_UP)
    query.awaitTermination()
    assert query.exception() is None
    sent = sorted((r["subscriber_id"], r["id"]) for r in io.read_parquet(spark, out, schemas.SENT).collect())
    assert sent == [(1, 2), (1, 3), (1, 5), (1, 6), (2, 5), (2, 6)]
