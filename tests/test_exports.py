"""Codecs, payloads, display text and depth charts against plain-Python versions."""

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from depthbook.plans import on_tables as Q

FOLDERS = ["sf0.01", "odd"]


def py_decode(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    out = []
    for level in value:
        if level is None:
            out.append(None)
            continue
        if not isinstance(level, list):
            return None
        row = []
        for x in level:
            if x is None:
                row.append(None)
            elif isinstance(x, (int, float)) and not isinstance(x, bool):
                row.append(float(x))
            else:
                return None
        out.append(row)
    return out


def fixed(value, places, sign=False):
    q = abs(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    text = f"{q:f}"
    if value < 0:
        return "-" + text
    return ("+" + text) if sign else text


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def tick_log_rows(spark, tables):
    return {r["id"]: r for r in spark.read.parquet(f"{tables}/tick_log.parquet").collect()}


def test_decode_levels(spark, tables):
    raw = tick_log_rows(spark, tables)
    got = {r["id"]: r for r in Q.decode_levels(spark, tables).collect()}
    assert set(got) == set(raw)
    for i, r in raw.items():
        assert got[i]["bids"] == py_decode(r["bids"]) and got[i]["asks"] == py_decode(r["asks"]), i


def test_encode_levels_round_trip(spark, tables):
    ticks = {r["id"]: r for r in Q.compute_ticks(spark, tables).collect()}
    for r in Q.encode_levels(spark, tables).collect():
        t = ticks[r["id"]]
        assert json.loads(r["bids_json"]) == t["bids"] and json.loads(r["asks_json"]) == t["asks"]


def test_encode_payloads(spark, tables):
    raw = tick_log_rows(spark, tables)
    for r in Q.encode_payloads(spark, tables).collect():
        t = raw[r["id"]]
        body = json.loads(r["payload"])
        assert set(body) == {"timestamp", "best_bid", "best_ask", "spread", "mid_price", "micro_price",
                             "imbalance", "bids", "asks"}
        assert r["symbol"] == t["symbol"]
        assert body["timestamp"] == t["timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        for m in ("best_bid", "best_ask", "spread", "mid_price", "micro_price", "imbalance"):
            assert body[m] == float(t[m]), m
        assert body["bids"] == py_decode(t["bids"]) and body["asks"] == py_decode(t["asks"])


def test_tick_report(spark, tables):
    raw = tick_log_rows(spark, tables)
    for r in Q.tick_report(spark, tables).collect():
        t = raw[r["id"]]
        ts = t["timestamp"]
        assert r["time_text"] == ts.strftime("%H:%M:%S.") + f"{ts.microsecond // 1000:03d}"
        assert r["bid_text"] == "$" + fixed(t["best_bid"], 2)
        assert r["ask_text"] == "$" + fixed(t["best_ask"], 2)
        assert r["spread_text"] == "$" + fixed(t["spread"], 4)
        assert r["imbalance_text"] == fixed(t["imbalance"], 3, sign=True)


def test_rollup_report_and_history(spark, tables):
    recent = {(r["symbol"], r["minute_bucket"]): r for r in Q.recent_rollups(spark, tables).collect()}
    counts = {}
    for s, _ in recent:
        counts[s] = counts.get(s, 0) + 1
    report = Q.rollup_report(spark, tables).collect()
    assert len(report) == len(recent)
    for r in report:
        src = recent[(r["symbol"], r["minute_bucket"])]
        assert r["pos"] == counts[r["symbol"]] - src["pos"] + 1
        assert r["time_text"] == src["minute_bucket"].strftime("%H:%M:%S")
        assert r["price_text"] == "$" + fixed(src["avg_micro_price"], 2)
        assert r["volatility_text"] == fixed(src["price_volatility"], 4)
        assert r["spread_text"] == fixed(src["max_spread"], 4)
        assert r["max_imbalance_text"] == fixed(src["max_imbalance"], 4)
        assert r["min_imbalance_text"] == fixed(src["min_imbalance"], 4)
    history = Q.rollup_history_payloads(spark, tables).collect()
    assert {h["symbol"] for h in history} == set(counts)
    for h in history:
        items = json.loads(h["payload"])
        rows = sorted((v for (s, _), v in recent.items() if s == h["symbol"]), key=lambda v: v["pos"])
        assert len(items) == len(rows)
        for item, row in zip(items, rows):
            assert item["minute_bucket"] == row["minute_bucket"].strftime("%Y-%m-%dT%H:%M:%S") + "+00:00"
            for m in ("avg_micro_price", "price_volatility", "max_spread", "max_imbalance", "min_imbalance",
                      "avg_imbalance"):
                assert item[m] == float(row[m])


def py_sort(side, descending):
    if side is None:
        return None
    priced = [lvl for lvl in side if lvl is not None and len(lvl) > 0 and lvl[0] is not None]
    unpriced = [lvl for lvl in side if not (lvl is not None and len(lvl) > 0 and lvl[0] is not None)]
    return sorted(priced, key=lambda lvl: -lvl[0] if descending else lvl[0]) + unpriced


def test_sort_levels_and_depth_profile(spark, tables):
    raw = tick_log_rows(spark, tables)
    sorted_rows = {r["id"]: r for r in Q.sort_levels(spark, tables).collect()}
    want_points = {}
    for i, t in raw.items():
        bids, asks = py_sort(py_decode(t["bids"]), True), py_sort(py_decode(t["asks"]), False)
        assert sorted_rows[i]["bids"] == bids and sorted_rows[i]["asks"] == asks, i
        if not bids or not asks:
            continue
        for side, levels in (("bid", bids), ("ask", asks)):
            cum = 0.0
            for n, lvl in enumerate(levels):
                price = lvl[0] if lvl is not None and len(lvl) > 0 else None
                vol = lvl[1] if lvl is not None and len(lvl) > 1 else None
                cum = None if cum is None or vol is None else cum + vol
                want_points[(i, side, n)] = (t["symbol"], price, vol, cum)
    got = {(r["id"], r["side"], r["level"]): (r["symbol"], r["price"], r["volume"], r["cum_volume"])
           for r in Q.depth_profile(spark, tables).collect()}
    assert got == want_points
    latest = {r["id"] for r in Q.latest_per_symbol(spark, tables).collect()}
    got_latest = {(r["id"], r["side"], r["level"]) for r in Q.latest_depth_profile(spark, tables).collect()}
    assert got_latest == {k for k in want_points if k[0] in latest}


def test_latency_percentiles_rank_bounds(spark, tables):
    snaps = {}
    for r in spark.read.parquet(f"{tables}/book_snapshots.parquet").collect():
        if r["event_time"] is not None:
            snaps[r["snapshot_id"]] = r
    lags = {}
    for r in snaps.values():
        delta = r["received_at"] - r["event_time"]
        us = abs(delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
        lags.setdefault(r["symbol"], []).append(us / 1000.0)
    got = {r["symbol"]: r for r in Q.latency_percentiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for s, values in lags.items():
        values.sort()
        n = len(values)
        assert got[s]["n"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            lo, hi = math.floor(target - 0.01 * n), math.ceil(target + 0.01 * n)
            allowed = set(values[max(lo, 1) - 1:min(hi, n)])
            assert got[s][col] in allowed, (s, col)


def test_reconcile_rollups(spark, tables):
    stored = {(r["minute_bucket"], r["symbol"]): r for r in spark.read.parquet(f"{tables}/minute_rollups.parquet").collect()}
    fresh = {(r["minute_bucket"], r["symbol"]): r for r in Q.minute_rollups(spark, tables).collect()}
    first, last = min(k[0] for k in fresh), max(k[0] for k in fresh)
    measures = ["avg_micro_price", "max_spread", "max_imbalance", "min_imbalance", "avg_imbalance"]
    want = {}
    for k in set(fresh) | {k for k in stored if first <= k[0] <= last}:
        if k not in stored:
            want[k] = "missing"
        elif k not in fresh:
            want[k] = "no_ticks"
        else:
            s, f = stored[k], fresh[k]
            same = all(s[m] == f[m] for m in measures) and abs(s["price_volatility"] - f["price_volatility"]) <= Decimal("1e-8")
            want[k] = "match" if same else "differs"
    got = {(r["minute_bucket"], r["symbol"]): r["status"] for r in Q.reconcile_rollups(spark, tables).collect()}
    assert got == want
