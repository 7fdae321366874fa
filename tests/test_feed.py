"""Feed message parsing and feed-time normalisation. Payloads are made up for
the tests, including deliberately broken ones."""

import datetime as dt
import json


from depthbook import schemas
from depthbook.sources import feed

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)

PAYLOADS = {
    1: '{"symbol":"A/USD","timestamp":"2024-01-01T00:00:01.5","bids":[[1.5,2],[3,null,7]],"asks":[[2,1]]}',
    2: '{"symbol":"A/USD","timestamp":"2024-01-01T00:00:01.5Z","bids":[["1.5",2]],"asks":[[2,1]]}',
    3: '{"symbol":5,"bids":[[1,2]],"asks":[[2,1]]}',
    4: "null",
    5: '{"symbol":"A/USD","bids":[[1,2]',
    6: "not json",
    7: '{"symbol":" b/usd ","timestamp":"2024-01-01T02:00:01.5+0200","bids":null,"type":"x","seq":3}',
    8: '{"symbol":"C","timestamp":"2024-01-01T00:00:01.5z","bids":[null,[1,2]],"asks":[]}',
    9: '{"symbol":"C","timestamp":"junk","bids":[[1,2]],"asks":[[2,1]]}',
    10: '{"symbol":"C","timestamp":12,"bids":[[1,2]],"asks":[[2,1]]}',
    11: '{"symbol":"C","bids":[1,2]}',
    12: '[1,2]',
    13: '{"symbol":"D","timestamp":"2024-02-30T00:00:00Z"}',
    14: '{"symbol":"D","timestamp":"2024-01-01T00:00:01.123456-05:30"}',
}


def messages(spark):
    rows = [(i, T0, "l2.X", p) for i, p in PAYLOADS.items()]
    rows.append(rows[0])  # a replayed copy
    return spark.createDataFrame(rows, schemas.BOOK_MESSAGES)


def test_parse_feed_messages(spark):
    got = {r["msg_id"]: r for r in feed.parse_feed_messages(messages(spark)).collect()}
    assert len(got) == len(PAYLOADS)
    malformed = {i for i, r in got.items() if r["parse_error"] == "malformed"}
    assert malformed == {2, 3, 4, 5, 6, 11, 12}
    for i in malformed:
        assert got[i]["symbol"] is None and got[i]["bids"] is None and got[i]["timestamp"] is None
    assert got[1]["bids"] == [[1.5, 2.0], [3.0, None, 7.0]]
    assert got[1]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert got[7]["symbol"] == " b/usd " and got[7]["bids"] is None and got[7]["asks"] is None
    assert got[7]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert got[8]["bids"] == [None, [1.0, 2.0]] and got[8]["asks"] == []
    assert got[9]["timestamp"] is None and got[10]["timestamp"] is None and got[13]["timestamp"] is None


def test_normalize_timestamps(spark):
    got = {r["msg_id"]: (r["ts_text"], r["ts"]) for r in feed.normalize_timestamps(messages(spark)).collect()}
    same = dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert got[1] == ("2024-01-01T00:00:01.5", same)
    assert got[7][1] == same and got[8][1] == same
    assert got[2] == (None, None)  # malformed payload
    assert got[9] == ("junk", None) and got[10] == (None, None)
    assert got[13] == ("2024-02-30T00:00:00Z", None)
    assert got[14][1] == dt.datetime(2024, 1, 1, 5, 30, 1, 123456)


def test_parse_feed_time_forms(spark):
    texts = [
        "2024-01-01T00:00:01.5", "2024-01-01T00:00:01.5Z", "2024-01-01T00:00:01.5z",
        "2024-01-01T02:00:01.5+0200", "2024-01-01T02:00:01.500+02:00", "2023-12-31T23:00:01.5-01:00",
        "junk", "", "2024-01-01 00:00:01", "2024-01-01T00:00:01.1234567", "2024-01-01T25:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(feed.parse_feed_time("t")).collect()]
    same = dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert got[:6] == [same] * 6
    assert got[6:] == [None] * 5


def test_quoted_numbers_roundtrip_exactly(spark):
    # Numbers must parse to the nearest double, as a JSON reader gives them.
    values = [0.30000000000000004, 77.673, 1e-08, 123456.78901234567, 41309.0]
    payload = json.dumps({"symbol": "E", "bids": [[v, v] for v in values], "asks": [[1, 1]]})
    df = spark.createDataFrame([(1, T0, "l2.E", payload)], schemas.BOOK_MESSAGES)
    row = feed.parse_feed_messages(df).first()
    assert [lvl[0] for lvl in row["bids"]] == values


def py_parse(payload):
    """Plain-Python reading of one payload: (symbol, ts_text, bids, asks) or None."""
    import json as _json
    import math as _math

    def strict(text):
        value = _json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return value

    try:
        obj = strict(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("symbol"), str):
        return None
    sides = []
    for name in ("bids", "asks"):
        side = obj.get(name)
        if side is None:
            sides.append(None)
            continue
        if not isinstance(side, list):
            return None
        out = []
        for level in side:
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
                    row.append(float(x) if not (isinstance(x, float) and _math.isinf(x)) else x)
                else:
                    return None
            out.append(row)
        sides.append(out)
    ts = obj.get("timestamp")
    return obj["symbol"], ts if isinstance(ts, str) else None, sides[0], sides[1]


def test_parse_matches_python_reader_on_tables(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder, "book_messages.parquet")
        raw = {r["msg_id"]: r["payload"] for r in spark.read.parquet(path).collect()}
        msgs = spark.read.schema(schemas.BOOK_MESSAGES).parquet(path)
        got = {r["msg_id"]: r for r in feed.parse_feed_messages(msgs).collect()}
        texts = {r["msg_id"]: r["ts_text"] for r in feed.normalize_timestamps(msgs).collect()}
        assert set(got) == set(raw)
        for i, payload in raw.items():
            want = py_parse(payload)
            if want is None:
                assert got[i]["parse_error"] == "malformed", payload[:200]
                continue
            assert got[i]["parse_error"] is None, payload[:200]
            assert (got[i]["symbol"], got[i]["bids"], got[i]["asks"]) == (want[0], want[2], want[3])
            assert texts[i] == want[1]
            assert got[i]["timestamp"] == py_time(want[1]), want[1]


def py_time(text):
    """Plain-Python reading of an ISO feed time as a naive UTC datetime, or None."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?([Zz]|[+-]\d{2}:?\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(g) for g in m.groups()[:6])
    frac = int((m.group(7) or "").ljust(6, "0"))
    zone = m.group(8)
    try:
        base = dt.datetime(y, mo, d, h, mi, sec, frac)
    except ValueError:
        return None
    if zone and zone not in ("Z", "z"):
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:])
        if hours > 18 or minutes > 59:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes)
        base = base - offset if zone[0] == "+" else base + offset
    return base
