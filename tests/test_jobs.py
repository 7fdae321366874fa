"""Batch jobs that write the stored tables: idempotence and equality with the
pure transforms."""

import contextlib
import datetime as dt
import io as io_text
import os

import pytest
from depthbook.sources import tables as io
from tests.compare import same_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 2, 0, 0, 30, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def same(a, b):
    return same_rows(a.select(*b.columns), b)


def test_read_books_json_and_parquet_agree(spark, tables, scratch):
    parquet = io.read_books(spark, f"{tables}/book_snapshots.parquet")
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/json")
    from_json = io.read_books(spark, f"{scratch}/json", format="json")
    assert same(from_json.drop(io.DAMAGED), parquet) and not any(r["damaged"] for r in from_json.collect())
    assert io.read_books(spark, f"{scratch}/missing", format="json").count() == 0
    assert io.read_books(spark, f"{scratch}/missing").count() == 0
