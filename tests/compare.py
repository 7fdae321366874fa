"""Order-free comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["book_snapshots", "book_messages", "tick_log", "minute_rollups", "subscriptions"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple(str(x) for x in row)


def close(a, b, tolerance):
    if a == b:
        return True
    if a is None or b is None:
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, (Decimal, float, int)) and isinstance(b, (Decimal, float, int)) and tolerance:
        return abs(Decimal(str(a)) - Decimal(str(b))) <= tolerance
    return False


def assert_same_rows(spark_df, tables_dir, sql, tolerance=None, key_columns=None):
    """Spark rows equal DuckDB rows as multisets; numbers within ``tolerance``
    (a dict column -> Decimal) where given."""
    names, ddb = duckdb_rows(tables_dir, sql)
    assert names == spark_df.columns, (names, spark_df.columns)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v) for v in r) for r in ddb]
    assert len(got) == len(want), (len(got), len(want))
    tolerance = tolerance or {}
    tol = [Decimal(tolerance[c]) if c in tolerance else None for c in names]
    if key_columns:
        idx = [names.index(c) for c in key_columns]
        gmap = {tuple(r[i] for i in idx): r for r in got}
        wmap = {tuple(r[i] for i in idx): r for r in want}
        assert len(gmap) == len(got), "duplicate keys in Spark result"
        assert set(gmap) == set(wmap), sorted(set(gmap) ^ set(wmap), key=str)[:5]
        pairs = [(gmap[k], wmap[k]) for k in wmap]
    else:
        pairs = list(zip(sorted(got, key=_key), sorted(want, key=_key)))
    bad = []
    for g, w in pairs:
        for j, (a, b) in enumerate(zip(g, w)):
            if not close(a, b, tol[j]):
                bad.append((names[j], a, b, g[:3]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def multiset(df):
    from collections import Counter

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (order-free, duplicates counted)."""
    return a.columns == b.columns and multiset(a) == multiset(b)


def contained(a, b) -> bool:
    """Every row of ``a`` occurs in ``b`` at least as often."""
    ma, mb = multiset(a), multiset(b)
    return all(mb[k] >= n for k, n in ma.items())
