"""Late arrivals, bucket repair and the refresh-loop replay against brute force."""

import datetime as dt
import os

import pandas as pd
import pytest

from depthbook.operators import arrivals as AR
from depthbook.plans import on_tables as Q

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def ticks(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    return Q.snapshot_ticks(spark, tables, with_received_at=True).cache()


def micros(ts):
    return int(pd.Timestamp(ts).value // 1000)


def test_late_arrivals_match_running_maximum(ticks):
    rows = sorted(ticks.select("id", "symbol", "timestamp", "received_at").collect(),
                  key=lambda r: (r["received_at"], r["id"]))
    want, high = {}, None
    for r in rows:
        ts = micros(r["timestamp"])
        if high is not None and ts <= high - 60_000_000:
            want[r["id"]] = high - 60_000_000 - ts
        high = ts if high is None else max(high, ts)
    for parts in (1, 3, 8):
        got = {r["id"]: r["lag_us"] for r in AR.late_arrivals(ticks, partitions=parts).collect()}
        assert got == want
