import datetime as dt

import pytest

from depthbook.operators import depth as DP
from depthbook.operators import health as H
from depthbook.operators import lookups as LK
from depthbook.operators import subscribers as SB
from depthbook.operators import ticks as K
from tests import golden as G


@pytest.fixture(scope="module")
def ticks(spark):
    return K.compute_ticks(G.books_df(spark)).cache()


def test_compute_ticks_matches_hand_values(ticks):
    got = {r["id"]: tuple(r[m] for m in K.METRICS) for r in ticks.collect()}
    assert set(got) == set(G.TICKS)
    for i, want in G.TICKS.items():
        assert got[i] == want, i


def test_kept_levels_are_cut_to_ten_unsorted(ticks):
    row = ticks.filter("id = 7").first()
    assert len(row["bids"]) == 10 and row["bids"][0] == [100.0, 1.0]
    assert ticks.filter("id = 11").first()["bids"] == [[99.0, 1.0], [100.0, 1.0]]


def test_snapshot_replays_count_once(spark):
    books = K.books_from_snapshots(G.snapshots_df(spark))
    assert K.compute_ticks(books).count() == len(G.TICKS)


def test_latest_per_symbol_breaks_ties_by_id(ticks):
    got = {r["symbol"]: r["id"] for r in LK.latest_per_symbol(ticks).collect()}
    assert got == {"A": 8, "B": 10, "C": 12}


def test_latest_ticks_and_limit_bounds(ticks):
    assert [r["id"] for r in LK.latest_ticks(ticks, "A", 3).collect()] == [8, 7, 4]
    for bad in (0, 101, 2.5, True, "3"):
        with pytest.raises(ValueError):
            LK.latest_ticks(ticks, "A", bad)


def test_depth_profile_sorts_and_accumulates(ticks):
    rows = DP.depth_profile(ticks.filter("id in (1, 11)")).collect()
    got = {(r["id"], r["side"], r["level"]): (r["price"], r["cum_volume"]) for r in rows}
    assert got[(1, "bid", 0)] == (100.0, 3.0) and got[(1, "bid", 1)] == (99.0, 5.0)
    assert got[(1, "ask", 0)] == (101.0, 1.0) and got[(1, "ask", 1)] == (102.0, 5.0)
    assert got[(11, "bid", 0)] == (100.0, 1.0) and got[(11, "bid", 1)] == (99.0, 2.0)


def test_sort_levels_is_stable_and_puts_missing_prices_last(spark):
    df = spark.createDataFrame(
        [(1, [[1.0, 1.0], [None, 9.0], [2.0, 1.0], [1.0, 2.0]], [[3.0, 1.0], None, [2.0, 5.0, 7.0], [2.0, 6.0]])],
        "id bigint, bids array<array<double>>, asks array<array<double>>",
    )
    row = DP.sort_levels(df).first()
    assert row["bids"] == [[2.0, 1.0], [1.0, 1.0], [1.0, 2.0], [None, 9.0]]
    assert row["asks"] == [[2.0, 5.0, 7.0], [2.0, 6.0], [3.0, 1.0], None]


def test_feed_health_boundary(ticks):
    a = ticks.filter("symbol = 'A'")
    for as_of, ms, status in [
        (G.at(0, 3, 10), 5000, "OK"),
        (G.at(0, 3, 10, 1000), 5001, "ERR"),
        (G.at(0, 3, 0), 5000, "OK"),
    ]:
        row = H.feed_health(a, as_of).first()
        assert (row["id"], row["latency_ms"], row["status"]) == (8, ms, status)


def test_pressure_side(ticks):
    got = {r["id"]: r["side"] for r in H.pressure_side(ticks).collect()}
    assert (got[1], got[2], got[3]) == ("buy", "sell", "buy")


def test_route_to_subscribers(spark, ticks):
    subs = spark.createDataFrame(
        [(1, 1, "A", G.at(0, 0, 0), None), (2, 2, "A", G.at(0, 0, 0), None), (3, 3, "Z", G.at(0, 0, 0), None),
         (4, 1, "A", G.at(0, 0, 0), None), (5, 4, "A", G.at(0, 5, 0), G.at(0, 1, 0))],
        "subscription_id bigint, subscriber_id bigint, symbol string, opened_at timestamp, closed_at timestamp",
    )
    got = sorted(tuple(r) for r in SB.route_to_subscribers(LK.latest_per_symbol(ticks), subs).collect())
    assert got == [("A", 8, 1), ("A", 8, 2)]


def test_conform_rejects(spark):
    # books made up for the test, one per reject reason
    books = spark.createDataFrame(
        [
            (1, "X" * 21, G.at(0, 0, 0), [[1.0, 1.0]], [[2.0, 1.0]]),
            (2, "P", G.at(0, 0, 0), [[1e10, 1.0]], [[1e10 + 2, 1.0]]),
            (3, "N", G.at(0, 0, 0), [[None, 1.0]], [[2.0, 1.0]]),
            (4, "V", G.at(0, 0, 0), [[1.0, 1.0], [0.5]], [[2.0, 1.0]]),
            (5, "L", G.at(0, 0, 0), [[1.0, 1.0], [None, 1.0]], [[2.0, 1.0]]),
            (6, "ok" + " " * 18, G.at(0, 0, 0), [[1.0, 1.0]], [[2.0, 1.0]]),
        ],
        "id bigint, symbol string, timestamp timestamp, bids array<array<double>>, asks array<array<double>>",
    )
    got = {r["id"]: r["reject_reason"] for r in K.conform_ticks(books).collect()}
    assert got == {1: "symbol_too_long", 2: "out_of_range", 3: "missing_value", 4: "missing_value", 5: None, 6: None}
