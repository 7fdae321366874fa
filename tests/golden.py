"""Hand-sized books covering every branch of the metrics, with expected values
worked out by hand. Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from depthbook import schemas

UTC = dt.timezone.utc


def at(h, m, s, us=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


# id, symbol, time, bids, asks
BOOKS = [
    (1, "A", at(0, 0, 0), [[100.0, 3.0], [99.0, 2.0]], [[101.0, 1.0], [102.0, 4.0]]),
    (2, "A", at(0, 0, 30), [[100.0, 1.0]], [[102.0, 3.0]]),
    (3, "A", at(0, 0, 59, 999999), [[100.0, 0.0], [99.0, 6.0]], [[101.0, 0.0], [102.0, 2.0]]),
    (4, "A", at(0, 1, 0), [[100.0, 0.0]], [[101.0, 0.0]]),
    (5, "A", at(0, 1, 10), [], [[101.0, 1.0]]),
    (6, "A", at(0, 1, 20), [[100.0, 1.0]], None),
    (7, "A", at(0, 3, 5), [[100.0 - i, 1.0] for i in range(10)] + [[90.0, 1000.0], [89.0, 1000.0]], [[101.0, 5.0]]),
    (8, "A", at(0, 3, 5), [[101.0, 1.0]], [[100.0, 1.0]]),
    (9, "B", at(0, 0, 10), [[100.0, 33.0]], [[101.0, 31.0]]),
    (10, "B", at(0, 0, 20), [[100.0, 31.0]], [[101.0, 33.0]]),
    (11, "C", at(0, 0, 5), [[99.0, 1.0], [100.0, 1.0]], [[101.0, 2.0]]),
    (12, "C", at(0, 2, 0), [[100.0, 2.0]], [[101.0, 0.0]]),
]

D = Decimal
TICKS = {
    1: (D("100"), D("101"), D("1"), D("100.5"), D("100.75"), D("0")),
    2: (D("100"), D("102"), D("2"), D("101"), D("100.5"), D("-0.5")),
    3: (D("100"), D("101"), D("1"), D("100.5"), D("100.5"), D("0.5")),
    4: (D("100"), D("101"), D("1"), D("100.5"), D("100.5"), D("0")),
    7: (D("100"), D("101"), D("1"), D("100.5"), D("100.16666667"), D("0.3333")),
    8: (D("101"), D("100"), D("-1"), D("100.5"), D("100.5"), D("0")),
    9: (D("100"), D("101"), D("1"), D("100.5"), D("100.515625"), D("0.0313")),
    10: (D("100"), D("101"), D("1"), D("100.5"), D("100.484375"), D("-0.0313")),
    11: (D("99"), D("101"), D("2"), D("100"), D("99.66666667"), D("0")),
    12: (D("100"), D("101"), D("1"), D("100.5"), D("101"), D("1")),
}

ROLLUPS = {
    ("A", at(0, 0, 0)): (D("100.58333333"), D("0.14433757"), D("2"), D("0.5"), D("-0.5"), D("0")),
    ("A", at(0, 1, 0)): (D("100.5"), D("0"), D("1"), D("0"), D("0"), D("0")),
    ("A", at(0, 3, 0)): (D("100.33333334"), D("0.23570226"), D("1"), D("0.3333"), D("0"), D("0.1667")),
    ("B", at(0, 0, 0)): (D("100.5"), D("0.02209709"), D("1"), D("0.0313"), D("-0.0313"), D("0")),
    ("C", at(0, 0, 0)): (D("99.66666667"), D("0"), D("2"), D("0"), D("0"), D("0")),
    ("C", at(0, 2, 0)): (D("101"), D("0"), D("1"), D("1"), D("1"), D("1")),
}


def books_df(spark):
    rows = [(i, s, t, b, a) for (i, s, t, b, a) in BOOKS]
    schema = "id bigint, symbol string, timestamp timestamp, bids array<array<double>>, asks array<array<double>>"
    return spark.createDataFrame(rows, schema)


def snapshots_df(spark, replays=True):
    """The golden books as landed snapshots, with one replayed copy."""
    rows = [(i, s, t, t + dt.timedelta(milliseconds=5), b, a) for (i, s, t, b, a) in BOOKS]
    if replays:
        rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.BOOK_SNAPSHOTS)
