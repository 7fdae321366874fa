"""Price studies and the catch-up job against brute force in plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from depthbook.operators import costs as C
from depthbook.operators import liquidity as LQ
from depthbook.operators import matching as MT
from depthbook.operators import moves as M
from depthbook.plans import on_tables as Q
from depthbook.sources import tables as io

MINUTE = dt.timedelta(minutes=1)
NOON = dt.datetime(2026, 3, 2, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def by_symbol(ticks):
    found = defaultdict(list)
    for tick in ticks:
        mid = (tick["asks"][0][0] + tick["bids"][0][0]) / 2.0
        found[tick["symbol"]].append((tick["timestamp"], tick["id"], mid))
    return found


def test_cross_check_feeds_matches_brute_force(spark, tables):
    snapshots, messages = (by_symbol(q(spark, tables).collect()) for q in (Q.compute_ticks, Q.ingest_feed_messages))
    want = {}
    for symbol in snapshots.keys() | messages.keys():
        gaps = []
        for at, _, mid in messages[symbol]:
            in_force = [s for s in snapshots[symbol] if at - MINUTE <= s[0] <= at]
            if in_force:
                gaps.append(abs(mid - max(in_force)[2]))
        want[symbol] = (len(snapshots[symbol]), len(messages[symbol]), len(gaps), math.fsum(gaps) / len(gaps) if gaps else None, max(gaps, default=None))
    rows = Q.cross_check_feeds(spark, tables).collect()
    assert {r["symbol"]: r["matched"] for r in rows} == {s: w[2] for s, w in want.items()} and len(rows) == len(want)
    for row in rows:
        assert row[1:4] == want[row["symbol"]][:3] and row["max_gap"] == want[row["symbol"]][4]
        assert row["avg_gap"] == (pytest.approx(want[row["symbol"]][3], rel=1e-12) if row["matched"] else None)


def test_as_of_join_at_its_bounds(spark):
    rows = [("a", 0, 1), ("a", 60, 2), ("a", 60, 3), ("b", 59, 4)]
    states = spark.createDataFrame([(s, NOON + dt.timedelta(seconds=t), i) for s, t, i in rows], "symbol string, timestamp timestamp, id long")
    asked = [("a", -1), ("a", 0), ("a", 59), ("a", 60), ("a", 120), ("a", 121), ("b", 119), ("b", 120), ("c", 60)]
    events = spark.createDataFrame([(s, NOON + dt.timedelta(seconds=t), t) for s, t in asked], "symbol string, timestamp timestamp, at int")
    found = {(r["symbol"], r["at"]): r["in_force"] and r["in_force"]["id"] for r in MT.as_of_join(events, states, MINUTE).collect()}
    assert [found[key] for key in asked] == [None, 1, 1, 3, 3, None, 4, None, None]


def test_the_next_tick_is_found_beyond_empty_slices(spark):
    times = [(0, 1), (0, 2), (9, 4), (9, 3), (10, 5), (500, 6), (501, 7)]
    rows = [("a", NOON + dt.timedelta(minutes=m), i) for m, i in times] + [("b", NOON, 8)]
    found = LQ.with_next(spark.createDataFrame(rows, "symbol string, timestamp timestamp, id long")).collect()
    assert {r["tick"]["id"]: r["after"] and r["after"]["id"] for r in found} == {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: 7, 7: None, 8: None}


def test_time_in_force_is_cut_at_hours(spark):
    before = NOON - dt.timedelta(seconds=2)
    times = [(before, 1, "1.00000000", 10.0), (before, 2, "-0.00000001", 20.0), (NOON + dt.timedelta(seconds=1), 3, "0.00000002", 5.0)]
    ticks = spark.createDataFrame([(i, "a", at, s, d) for at, i, s, d in times], "id long, symbol string, timestamp timestamp, s string, depth double")
    rows = LQ.liquidity_report(ticks.withColumn("spread", ticks.s.cast("decimal(18,8)")).drop("s")).orderBy("hour").collect()
    assert [tuple(r)[2:4] for r in rows] == [(2_000_000, 2_000_000), (6_000_000, 1_000_000)]
    assert [int(r["avg_spread"].scaleb(8)) for r in rows] == [-1, 2]  # 9 / 6 units round away from zero
    assert [r["avg_depth"] for r in rows] == [20.0, 7.5]


def test_an_order_is_filled_exactly(spark):
    nan, inf = math.nan, math.inf
    books = [
        [[10.0, 1.0], [None, 9.0], [8.0, 1.0], None, [nan, 1.0], [12.0, inf], [-1.0, 5.0], [20.0, 0.0], [20.0, 10.0, 3.0]],
        [[10.0, 2.0]], [[10.0, 3.0]], [[10.0, 3.1]], [], None,
    ]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(books)], "id int, side array<array<double>>").coalesce(1)
    found = rows.select(C.fill_ratio("side", 30.0, True), C.fill_ratio("side", 30.0, False)).collect()
    assert found[0][0] == pytest.approx(30 / (1 + 1 + 12 / 20) / 8) and found[0][1] == pytest.approx(1.0)
    assert [r[0] for r in found[1:]] == [None, 1.0, pytest.approx(1.0), None, None]


def test_the_move_model_beats_a_constant(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = {r["id"]: r["p_up"] for r in Q.predict_next_move(spark, tables).collect()}
    series = defaultdict(list)
    for t in io.read_tick_log(spark, f"{tables}/tick_log.parquet").select("symbol", "timestamp", "id", "mid_price").collect():
        series[t[0]].append(t[1:])
    learnt, losses, seen = [], [], set()
    split = Q.MOVE_SPLIT.replace(tzinfo=None)
    for ticks in series.values():
        ticks.sort()
        seen |= {t[1] for t in ticks if t[0] >= split}
        for now, after in zip(ticks, ticks[1:]):
            if after[0] < split:
                learnt.append(after[2] > now[2])
            elif now[0] >= split:
                losses.append((after[2] > now[2], scored[now[1]]))
    share = sum(learnt) / len(learnt)
    loss = lambda pairs: -math.fsum(math.log(p if up else 1 - p) for up, p in pairs) / len(pairs)
    assert set(scored) == seen and all(0 < p < 1 for p in scored.values())
    assert loss(losses) < 0.97 * loss([(up, share) for up, _ in losses])


def test_features_know_nothing_later_and_cross_slices(spark):
    times = [(0, 10), (50, 12), (70, 11), (71, 15), (200, 9)]
    rows = [(i, "a", NOON + dt.timedelta(minutes=m), float(p)) for i, (m, p) in enumerate(times)]
    ticks = spark.createDataFrame(rows, "id long, symbol string, timestamp timestamp, mid_price double")
    features = lambda df: {r["id"]: r["features"].toArray().tolist() for r in M.move_features(df).collect()}
    whole = features(ticks)
    assert all(features(ticks.where(f"id <= {i}"))[i] == whole[i] for i in range(5))
    assert whole[0] == whole[4] == [0, 0] and whole[2][1] < 0 < whole[3][1]


def test_with_nothing_to_learn_from_every_move_is_even(spark, scratch):
    ticks = spark.createDataFrame([(i, "a", NOON + i * MINUTE, float(i % 3)) for i in range(5)], "id long, symbol string, timestamp timestamp, mid_price double")
    M.learn_next_move(ticks, f"{scratch}/model", NOON.replace(tzinfo=dt.timezone.utc))
    scored = M.score_next_move(ticks, f"{scratch}/model", NOON.replace(tzinfo=dt.timezone.utc)).collect()
    assert [r["p_up"] for r in scored] == pytest.approx([0.5] * 5)
