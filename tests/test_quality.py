import datetime as dt
import os

from depthbook import schemas
from depthbook.operators import quality as QL
from depthbook.plans import on_tables as Q

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_symbol_variants_small(spark):
    # symbols made up for the test
    names = ["ABC/USD", "abc/usd ", " ABC／USD", "ABC/USD-PERP-20260327-QUARTERLY", "KWTJ-USD",
             "XYZ/USD-SOMETHING-VERY-LONG", "ABCDEFGHIJKLMNOPQRSTUVWXYZ/USD", "ABC/USD"]
    rows = [(i, s, T0, T0, [[1.0, 1.0]], [[2.0, 1.0]]) for i, s in enumerate(names)]
    rows.append(rows[0])  # a replay counts once
    got = {r["symbol"]: (r["canonical"], r["snapshots"], r["is_variant"])
           for r in QL.symbol_variants(spark.createDataFrame(rows, schemas.BOOK_SNAPSHOTS)).collect()}
    assert got["ABC/USD"] == ("ABC/USD", 2, False)
    assert got["abc/usd "] == ("ABC/USD", 1, True)
    assert got[" ABC／USD"] == ("ABC/USD", 1, True)
    assert got["ABC/USD-PERP-20260327-QUARTERLY"] == ("ABC/USD", 1, True)
    assert got["KWTJ-USD"] == ("KWTJ-USD", 1, False)
    # no listed prefix: the long name stays as its own canonical text
    assert got["XYZ/USD-SOMETHING-VERY-LONG"][0] == "XYZ/USD-SOMETHING-VERY-LONG"
    assert got["ABCDEFGHIJKLMNOPQRSTUVWXYZ/USD"] == ("ABCDEFGHIJKLMNOPQRSTUVWXYZ/USD", 1, False)


def test_rollup_gaps_match_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(f"{tables}/minute_rollups.parquet").collect()
    by_symbol = {}
    for r in stored:
        by_symbol.setdefault(r["symbol"], []).append(r["minute_bucket"])
    want = set()
    for s, minutes in by_symbol.items():
        minutes.sort()
        for a, b in zip(minutes, minutes[1:]):
            missing = int((b - a).total_seconds() // 60) - 1
            if missing > 0:
                want.add((s, a + dt.timedelta(minutes=1), b, missing))
    got = {tuple(r) for r in Q.rollup_gaps(spark, tables).collect()}
    assert got == want
