"""Laws of the book metrics and rollups over generated books."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depthbook.operators import depth as DP
from depthbook.operators import ticks as K

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = "id bigint, symbol string, timestamp timestamp, bids array<array<double>>, asks array<array<double>>"

prices = st.floats(min_value=0.01, max_value=1e6, allow_nan=False, allow_infinity=False)
volumes = st.floats(min_value=0.0, max_value=1e4, allow_nan=False, allow_infinity=False)
side = st.lists(st.tuples(prices, volumes).map(list), min_size=1, max_size=14)
book = st.tuples(side, side, st.integers(0, 600), st.sampled_from(["A", "B", "C"]))


def frame(spark, books, swap=False):
    rows = [
        (i, s, T0 + dt.timedelta(seconds=sec), a if swap else b, b if swap else a)
        for i, (b, a, sec, s) in enumerate(books)
    ]
    return spark.createDataFrame(rows, SCHEMA)


SETTINGS = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(book, min_size=1, max_size=20))
def test_metric_laws(spark, books):
    plain = {r["id"]: r for r in K.book_metrics(frame(spark, books)).collect()}
    swapped = {r["id"]: r for r in K.book_metrics(frame(spark, books, swap=True)).collect()}
    for i, r in plain.items():
        assert -1.0 <= r["imbalance"] <= 1.0
        assert swapped[i]["imbalance"] == -r["imbalance"]
        lo, hi = sorted([r["best_bid"], r["best_ask"]])
        assert lo - 1e-9 * abs(lo) <= r["micro_price"] <= hi + 1e-9 * abs(hi)


@SETTINGS
@given(st.lists(book, min_size=1, max_size=20))
def test_last_cumulative_volume_is_side_depth(spark, books):
    df = frame(spark, books)
    points = DP.depth_profile(df).groupBy("id", "side").agg(F.max_by("cum_volume", "level").alias("last"))
    got = {(r["id"], r["side"]): r["last"] for r in points.collect()}
    for i, (b, a, _, _) in enumerate(books):
        for name, levels in (("bid", b), ("ask", a)):
            assert abs(got[(i, name)] - sum(v for _, v in levels)) <= 1e-9 * max(1.0, sum(v for _, v in levels))
