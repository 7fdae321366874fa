"""Shapes of the physical plans that matter at scale."""

import contextlib
import datetime as dt
import io
import os

from depthbook.operators import ticks as K
from depthbook.plans import on_tables as Q
from depthbook.sources import tables as src

UTC = dt.timezone.utc


def plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_book_metrics_are_one_narrow_stage(spark, data_root):
    books = K.books_from_snapshots(src.read_book_snapshots(spark, f"{tables(data_root)}/book_snapshots.parquet"))
    text = plan(K.conform(K.book_metrics(books)))
    assert "Exchange" not in text and "Python" not in text and "ArrowEval" not in text
    assert "PushedFilters: [IsNotNull(bids), IsNotNull(asks)]" in text


def test_depth_profile_has_no_shuffle(spark, data_root):
    text = plan(Q.depth_profile(spark, tables(data_root)))
    assert "Exchange" not in text and "Python" not in text


def test_rollups_combine_before_the_shuffle(spark, data_root):
    text = plan(Q.minute_rollups_from_snapshots(spark, tables(data_root)))
    assert "partial_sum" in text and "SortAggregate" not in text


def test_top_k_limits_before_the_shuffle(spark, data_root):
    for df in (Q.latest_per_symbol(spark, tables(data_root)), Q.latest_ticks_all_symbols(spark, tables(data_root)),
               Q.recent_rollups(spark, tables(data_root))):
        text = plan(df)
        lines = text.splitlines()
        exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(symbol" in line)
        partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
        assert partial and partial[0] > exchange  # printed below the exchange: runs before it


def test_column_pruning_reaches_the_scan(spark, data_root):
    text = plan(Q.feed_latency(spark, tables(data_root)))
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp,symbol:string>" in text
