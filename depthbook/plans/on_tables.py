"""Every query of the library run over a folder of Parquet tables.

Each function takes a session and ``tables_dir``, a folder holding the landed
and stored tables (``book_snapshots``, ``book_messages``, ``tick_log``,
``minute_rollups``, ``subscriptions``) as ``<name>.parquet``, and returns the
query's DataFrame. Read-only queries return a lazy plan. Jobs that write tables
(ingest, rollup upkeep, retention, streams) run when called, into a fresh folder
under the session's checkpoint directory, and return what they wrote as read
back. Parameters default to the settings and clock times the stored tables were
taken at; the clock is always an explicit ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook import schemas
from depthbook.functions import book as B
from depthbook.functions import levels as L
from depthbook.operators import arrivals as AR
from depthbook.operators import costs as C
from depthbook.operators import depth as D
from depthbook.operators import exports as E
from depthbook.operators import health as H
from depthbook.operators import liquidity as LQ
from depthbook.operators import lookups as LK
from depthbook.operators import moves as M
from depthbook.operators import quality as QL
from depthbook.operators import retention as RT
from depthbook.operators import rollups as R
from depthbook.operators import snapshots as S
from depthbook.operators import studies as SD
from depthbook.operators import subscribers as SB
from depthbook.operators import ticks as K
from depthbook.plans import catch_up as CU
from depthbook.plans import jobs as J
from depthbook.plans import tables as TB
from depthbook.session import cut_lineage, new_database, new_run_folder
from depthbook.sources import feed
from depthbook.sources import tables as io
from depthbook.streaming import changes as CH
from depthbook.streaming import rollups as SR
from depthbook.streaming import ticks as ST
from depthbook.streaming.triggers import CATCH_UP

UTC = dt.timezone.utc

# Clock times the stored tables were taken at.
RETENTION_AS_OF = dt.datetime(2026, 3, 2, 0, 0, 30, tzinfo=UTC)
HEALTH_AS_OF = dt.datetime(2026, 3, 2, 0, 0, 3, tzinfo=UTC)
WATCH_AS_OF = dt.datetime(2026, 3, 2, 3, 0, 0, tzinfo=UTC)
BACKFILL_PURGED_BEFORE = dt.datetime(2026, 3, 1, 23, 0, 30, tzinfo=UTC)
CATCH_UP_AS_OF = dt.datetime(2026, 3, 2, 6, 0, 0, tzinfo=UTC)
CATCH_UP_PURGED_BEFORE = dt.datetime(2026, 3, 1, 21, 0, 0, tzinfo=UTC)
# Ticks before this time teach the move model; later ones are scored.
MOVE_SPLIT = dt.datetime(2026, 3, 1, 23, 0, 0, tzinfo=UTC)
REPLAY_START = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)
# Symbols of the sample selections.
SELECTED_SYMBOLS = ["QXRZ/USD", "ZNBK/USD"]
FOCUS_SYMBOL = "QXRZ/USD"


def _path(tables_dir: str, name: str) -> str:
    return io.table_path(tables_dir, name)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_book_snapshots(spark, _path(tables_dir, "book_snapshots"))


def _tick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_tick_log(spark, _path(tables_dir, "tick_log"))


def _stored_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_minute_rollups(spark, _path(tables_dir, "minute_rollups"))


def _subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_subscriptions(spark, _path(tables_dir, "subscriptions"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_book_messages(spark, _path(tables_dir, "book_messages"))


def _distinct_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedupe_snapshot_replays(_snapshots(spark, tables_dir))


def snapshot_ticks(spark: SparkSession, tables_dir: str, with_received_at: bool = False) -> DataFrame:
    """Ticks computed from the landed snapshots (optionally with ``received_at``)."""
    books = K.books_from_snapshots(_snapshots(spark, tables_dir))
    if not with_received_at:
        return K.compute_ticks(books)
    evaluated = K.evaluate_books(books, extra=["received_at"])
    return evaluated.filter(F.col("reject_reason").isNull()).select(*schemas.TICK_COLUMNS, "received_at")


def _decoded_tick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = _tick_log(spark, tables_dir)
    return ticks.withColumn("bids", L.decode("bids")).withColumn("asks", L.decode("asks"))


# ---- scans and per-snapshot queries --------------------------------------------


def read_book_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed snapshot as landed, replays included."""
    return _snapshots(spark, tables_dir)


def dedupe_snapshot_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot: replayed copies collapsed, nothing else removed."""
    return _distinct_snapshots(spark, tables_dir)


def drop_one_sided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots with both sides present and non-empty; crossed books pass."""
    return S.distinct_rows(S.drop_one_sided(_snapshots(spark, tables_dir)).select("snapshot_id", "symbol"))


def truncate_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's sides cut to their first ten levels, in feed order."""
    truncated = S.truncate_depth(_snapshots(spark, tables_dir).select("snapshot_id", "bids", "asks"))
    return truncated.dropDuplicates(["snapshot_id"])


def stamp_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick time of each snapshot: feed time, else landing time, and whether it was stamped."""
    snapshots = _snapshots(spark, tables_dir).select("snapshot_id", "event_time", "received_at")
    return S.stamp_ticks(S.distinct_rows(snapshots)).select("snapshot_id", "timestamp", "stamped")


def _top(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = S.drop_one_sided(_snapshots(spark, tables_dir))
    return S.dedupe_by_id(S.top_of_book(snapshots))


def top_of_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-level price and volume of both sides of each two-sided snapshot."""
    return _top(spark, tables_dir)


def book_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted spread of each two-sided snapshot, negative when crossed."""
    return S.book_spread(_top(spark, tables_dir))


def book_mid_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-price of each two-sided snapshot."""
    return S.book_mid_price(_top(spark, tables_dir))


def book_micro_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-price of each two-sided snapshot, the mid-price when top volumes are empty."""
    return S.book_micro_price(_top(spark, tables_dir))


def _depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = S.drop_one_sided(_snapshots(spark, tables_dir))
    return S.dedupe_by_id(S.depth_volume(snapshots))


def depth_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid, ask and total volume over the first ten levels of each two-sided snapshot."""
    return _depth(spark, tables_dir)


def book_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth imbalance of each two-sided snapshot over its first ten levels."""
    return S.book_imbalance(_depth(spark, tables_dir))


def conform_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reason the tick table would reject each two-sided snapshot, or null."""
    books = K.books_from_snapshots(_snapshots(spark, tables_dir))
    return K.conform_ticks(books).withColumnRenamed("id", "snapshot_id")


def compute_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks of the accepted snapshots, rounded to the stored decimal types."""
    return snapshot_ticks(spark, tables_dir)


def encode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text of both kept level lists of every computed tick."""
    return E.encode_levels(snapshot_ticks(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: exact count and approximate 50/90/99th percentiles of landing lag."""
    return H.latency_percentiles(_snapshots(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed symbol with its canonical form and snapshot count, for cleaning variants."""
    return QL.symbol_variants(_snapshots(spark, tables_dir))


def rollup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing minutes between stored rollups of each symbol, for outage review."""
    return QL.rollup_gaps(_stored_rollups(spark, tables_dir))


# ---- feed messages ------------------------------------------------------------------


def parse_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw feed message parsed into symbol, feed time and sides, or flagged malformed."""
    return feed.parse_feed_messages(_messages(spark, tables_dir)).drop("received_at")


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's feed time text and the UTC instant it names."""
    return feed.normalize_timestamps(_messages(spark, tables_dir))


# ---- stored ticks -----------------------------------------------------------------


def decode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored JSON level lists as nested arrays."""
    return E.decode_levels(_tick_log(spark, tables_dir))


def sort_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored level lists in display order: bids highest first, asks lowest first."""
    return D.sort_levels(_decoded_tick_log(spark, tables_dir).select("id", "bids", "asks"))


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-chart points of every stored tick: cumulative volume outward from the best price."""
    return D.depth_profile(_decoded_tick_log(spark, tables_dir).select("id", "symbol", "bids", "asks"))


def latest_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-chart points of each symbol's newest stored tick."""
    latest = LK.latest_per_symbol(_tick_log(spark, tables_dir))
    decoded = latest.select("id", "symbol", L.decode("bids").alias("bids"), L.decode("asks").alias("asks"))
    return D.depth_profile(decoded)


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live-feed JSON message of every stored tick, keyed by symbol."""
    return E.encode_payloads(_tick_log(spark, tables_dir))


def tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of every stored tick as the live table shows it."""
    return E.tick_report(_tick_log(spark, tables_dir))


def pressure_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy or sell pressure of every stored tick from the sign of its imbalance."""
    return H.pressure_side(_tick_log(spark, tables_dir))


def feed_latency(spark: SparkSession, tables_dir: str, as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """Age of every stored tick against the clock, in whole milliseconds."""
    return H.feed_latency(_tick_log(spark, tables_dir), as_of)


def feed_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """Per symbol: newest tick, its latency and OK or ERR health."""
    return H.feed_health(_tick_log(spark, tables_dir), as_of)


def health_board(spark: SparkSession, tables_dir: str, as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """Per symbol: the live stat card of its newest tick."""
    return H.health_board(_tick_log(spark, tables_dir), as_of)


def expire_ticks(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Stored ticks kept by the one-hour retention at ``as_of``."""
    return RT.expire_ticks(_tick_log(spark, tables_dir), as_of)


def since_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Stored ticks a refresh cycle at ``as_of`` reads."""
    return R.since_lookback(_tick_log(spark, tables_dir), as_of).select("id", "symbol", "timestamp")


def for_symbols(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored ticks of the given symbols, matched exactly."""
    chosen = SELECTED_SYMBOLS if symbols is None else symbols
    return LK.for_symbols(_tick_log(spark, tables_dir), chosen).select("id", "symbol")


def latest_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored tick of every symbol."""
    return LK.latest_per_symbol(_tick_log(spark, tables_dir))


def latest_ticks(
    spark: SparkSession, tables_dir: str, symbol: str = FOCUS_SYMBOL, limit: int = LK.DEFAULT_TICKS
) -> DataFrame:
    """One symbol's newest stored ticks, newest first."""
    return LK.latest_ticks(_tick_log(spark, tables_dir), symbol, limit)


def latest_ticks_all_symbols(spark: SparkSession, tables_dir: str, limit: int = LK.DEFAULT_TICKS) -> DataFrame:
    """Every symbol's newest stored ticks, newest first."""
    return LK.latest_ticks_all_symbols(_tick_log(spark, tables_dir), limit)


def route_to_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest tick fanned out to the clients subscribed at its time."""
    latest = LK.latest_per_symbol(_tick_log(spark, tables_dir).select("id", "timestamp", "symbol"))
    return SB.route_to_subscribers(latest, _subscriptions(spark, tables_dir))


def watched_symbols(spark: SparkSession, tables_dir: str, as_of: dt.datetime = WATCH_AS_OF) -> DataFrame:
    """Symbols with an open subscription at ``as_of`` and their number of watchers."""
    return SB.watched_symbols(_subscriptions(spark, tables_dir), as_of)


# ---- stored rollups ---------------------------------------------------------------


def expire_rollups(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Stored rollups kept by the 24-hour retention at ``as_of``."""
    return RT.expire_rollups(_stored_rollups(spark, tables_dir), as_of)


def recent_rollups(spark: SparkSession, tables_dir: str, n: int = LK.DEFAULT_ROLLUPS) -> DataFrame:
    """Each symbol's newest stored rollups, numbered oldest first."""
    return LK.recent_rollups(_stored_rollups(spark, tables_dir), n)


def rollup_extremes(spark: SparkSession, tables_dir: str, n: int = LK.DEFAULT_ROLLUPS) -> DataFrame:
    """Summary cards over each symbol's newest stored rollups."""
    return LK.rollup_extremes(_stored_rollups(spark, tables_dir), n)


def price_imbalance_series(spark: SparkSession, tables_dir: str, n: int = LK.DEFAULT_ROLLUPS) -> DataFrame:
    """Chronological micro-price and imbalance per symbol with the pressure side."""
    return LK.price_imbalance_series(_stored_rollups(spark, tables_dir), n)


def rollup_report(spark: SparkSession, tables_dir: str, n: int = LK.DEFAULT_ROLLUPS) -> DataFrame:
    """Per-minute breakdown text of each symbol's newest rollups, newest first."""
    return E.rollup_report(_stored_rollups(spark, tables_dir), n)


def rollup_history_payloads(spark: SparkSession, tables_dir: str, n: int = LK.DEFAULT_ROLLUPS) -> DataFrame:
    """One JSON history document per symbol, as the rollup endpoint serves it."""
    return E.rollup_history_payloads(_stored_rollups(spark, tables_dir), n)


# ---- rollup computation and upkeep --------------------------------------------------


def minute_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollups recomputed from every stored tick."""
    return R.minute_rollups(_tick_log(spark, tables_dir))


def minute_rollups_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollups of the ticks computed from the landed snapshots."""
    return R.minute_rollups(snapshot_ticks(spark, tables_dir))


def upsert_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rollups with every recomputed minute upserted."""
    updates = R.minute_rollups(_tick_log(spark, tables_dir))
    return R.upsert_rollups(_stored_rollups(spark, tables_dir), updates)


def reconcile_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored or recomputed minute classed as matching, differing, missing or without ticks."""
    recomputed = R.minute_rollups(_tick_log(spark, tables_dir))
    return R.reconcile_rollups(_stored_rollups(spark, tables_dir), recomputed)


def _seeded_rollup_table(spark: SparkSession, tables_dir: str, run: str) -> str:
    """Copy the stored rollups into a rollup table this run may rewrite."""
    path = f"{run}/minute_rollups"
    TB.write_rollup_table(_stored_rollups(spark, tables_dir), path)
    return path


def refresh_rollups(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = RETENTION_AS_OF,
    lookback: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """The rollup table after one refresh cycle at ``as_of``, written and read back."""
    path = _seeded_rollup_table(spark, tables_dir, new_run_folder(spark, "refresh_rollups"))
    J.refresh_rollup_table(_tick_log(spark, tables_dir), path, as_of, lookback)
    return TB.read_rollup_table(spark, path)


def backfill_rollups(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = RETENTION_AS_OF,
    lookback: dt.timedelta = dt.timedelta(hours=1),
    purged_before: dt.datetime = BACKFILL_PURGED_BEFORE,
) -> DataFrame:
    """The rollup table after the start-up backfill at ``as_of``, written and read back."""
    path = _seeded_rollup_table(spark, tables_dir, new_run_folder(spark, "backfill_rollups"))
    J.backfill_rollup_table(_tick_log(spark, tables_dir), path, as_of, lookback, purged_before)
    return TB.read_rollup_table(spark, path)


def retention_purge(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Kept and removed counts of both tables after the retention job, which rewrites them."""
    run = new_run_folder(spark, "retention_purge")
    database = new_database(run)
    ticks_path, rollups_path = (TB.create_table(spark, database, run, name) for name in ("tick_log", "minute_rollups"))
    ticks = _tick_log(spark, tables_dir).withColumn("hour", TB.hour_of("timestamp"))
    ticks.sortWithinPartitions("hour", "symbol", "timestamp").write.mode("append").partitionBy("hour").parquet(ticks_path)
    TB.write_rollup_table(_stored_rollups(spark, tables_dir), rollups_path)
    return J.retention_purge(spark, f"{database}.tick_log", f"{database}.minute_rollups", as_of)


def catch_up_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = CATCH_UP_AS_OF,
    purged_before: dt.datetime = CATCH_UP_PURGED_BEFORE,
) -> DataFrame:
    """The rollup table after both feeds were landed, rolled up and expired in one maintenance job."""
    run = new_run_folder(spark, "catch_up_tables")
    store = CU.create_store(spark, new_database(run), run)
    legacy = _decoded_tick_log(spark, tables_dir)
    TB.append_ticks(legacy, store.ticks, "legacy-import", source="legacy")
    TB.write_rollup_table(_stored_rollups(spark, tables_dir), store.rollups)
    CU.catch_up(spark, store, _path(tables_dir, "book_snapshots"), _path(tables_dir, "book_messages"), as_of, purged_before)
    return TB.read_rollup_table(spark, store.rollups)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted ticks landing a minute or more behind the newest feed time landed before them."""
    return AR.late_arrivals(snapshot_ticks(spark, tables_dir, with_received_at=True))


def repair_late_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups, from all their ticks, of the minutes that hold a late tick."""
    # The ticks feed both the late-arrival scan and the rollups; their narrow
    # columns are saved once so the landed snapshots are read and deduplicated once.
    ticks = snapshot_ticks(spark, tables_dir, with_received_at=True).select(
        "id", "symbol", "timestamp", "received_at", "spread", "micro_price", "imbalance"
    ).transform(cut_lineage)
    return AR.repair_late_buckets(ticks, AR.late_arrivals(ticks))


def rollup_refresh_replay(spark: SparkSession, tables_dir: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """The rollup table the live refresh loop leaves after replaying the landed snapshots."""
    return AR.rollup_refresh_replay(snapshot_ticks(spark, tables_dir, with_received_at=True), start)


# ---- price studies ----------------------------------------------------------------------


def _priced(books: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted ticks of ``books`` with their unrounded mid-price, without levels."""
    exact = B.mid_price(B.level_price("bids"), B.level_price("asks"))
    ticks = K.evaluate_books(books.withColumn("exact", exact), extra=["exact"], dedupe=dedupe)
    return ticks.filter(F.col("reject_reason").isNull()).select("id", "symbol", "timestamp", F.col("exact").alias("mid_price"))


def cross_check_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the ticks of both feed handlers and how far their mid-prices lie apart at one moment."""
    # Saved once: the parse would be repeated for every column taken from it, and
    # the snapshot ticks for the counts and the matching.
    messages = J.books_from_messages(cut_lineage(feed.parse_feed_messages(_messages(spark, tables_dir))))
    snapshot_ticks = cut_lineage(_priced(K.books_from_snapshots(_snapshots(spark, tables_dir))))
    return SD.cross_check_feeds(snapshot_ticks, _priced(messages, dedupe=False))


def pressure_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each symbol's price moved within a minute after buy and after sell pressure."""
    return SD.pressure_outcomes(_tick_log(spark, tables_dir))


def _quoted(spark: SparkSession, tables_dir: str, **extra: Column) -> DataFrame:
    """Accepted ticks of the landed snapshots with ``extra`` columns taken from their books, without levels; saved once."""
    ticks = K.evaluate_books(K.books_from_snapshots(_snapshots(spark, tables_dir)).withColumns(extra), extra=list(extra))
    kept = ticks.filter(F.col("reject_reason").isNull()).select("id", "symbol", "timestamp", "best_bid", "best_ask", "spread", *extra)
    return cut_lineage(kept)


def liquidity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each symbol's feed was live in each hour, and the mean spread and depth over that time."""
    return LQ.liquidity_report(_quoted(spark, tables_dir, depth=B.side_volume("bids") + B.side_volume("asks")).drop("best_bid", "best_ask"))


def flow_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each symbol's price moves, minute by minute, per unit of net buying interest."""
    volumes = {"bid_volume": B.level_volume("bids"), "ask_volume": B.level_volume("asks")}
    return LQ.flow_impact(_quoted(spark, tables_dir, **volumes).drop("spread"))


def market_order_cost(spark: SparkSession, tables_dir: str, value: float = C.ORDER_VALUE) -> DataFrame:
    """What an order of fixed value pays beyond the best price, over every landed book."""
    return C.market_order_cost(_snapshots(spark, tables_dir), value)


def predict_next_move(spark: SparkSession, tables_dir: str, split: dt.datetime = MOVE_SPLIT) -> DataFrame:
    """Probability that the next mid-price is higher, for every stored tick from ``split`` on,
    from a model learnt from the ticks before it."""
    model = f"{new_run_folder(spark, "predict_next_move")}/model"
    M.learn_next_move(_tick_log(spark, tables_dir), model, split)
    return M.score_next_move(_tick_log(spark, tables_dir), model, split)


# ---- ingest jobs ----------------------------------------------------------------------


def ingest_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table after landing the snapshot files, read back."""
    run = new_run_folder(spark, "ingest_snapshot_files")
    J.ingest_snapshot_files(spark, _path(tables_dir, "book_snapshots"), f"{run}/ticks", f"{run}/quarantine")
    return TB.read_tick_table(spark, f"{run}/ticks")


def ingest_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table after landing the raw feed messages, read back."""
    run = new_run_folder(spark, "ingest_feed_messages")
    J.ingest_feed_messages(spark, _path(tables_dir, "book_messages"), f"{run}/ticks", f"{run}/quarantine")
    return TB.read_tick_table(spark, f"{run}/ticks")


# ---- streams ----------------------------------------------------------------------------


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table after the ingest stream consumed the snapshot files, read back."""
    run = new_run_folder(spark, "stream_ticks")
    books = io.read_books_stream(spark, io.file_glob(_path(tables_dir, "book_snapshots")))
    _drain(ST.stream_ticks(books, f"{run}/ticks", f"{run}/quarantine", f"{run}/checkpoint", CATCH_UP))
    return TB.read_tick_table(spark, f"{run}/ticks")


def stream_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup table after the watermarked rollup stream consumed the snapshot files."""
    run = new_run_folder(spark, "stream_rollups")
    books = io.read_books_stream(spark, io.file_glob(_path(tables_dir, "book_snapshots")))
    _drain(SR.stream_rollups(books, f"{run}/rollups", f"{run}/checkpoint", CATCH_UP))
    return TB.read_rollup_table(spark, f"{run}/rollups")


def _tick_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_tick_log_stream(spark, io.file_glob(_path(tables_dir, "tick_log")))


def stream_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last tick the change feed emitted per symbol."""
    run = new_run_folder(spark, "stream_latest_changes")
    out = f"{run}/changes"
    _drain(CH.stream_latest_changes(_tick_log_stream(spark, tables_dir), out, f"{run}/checkpoint", CATCH_UP))
    emitted = io.read_parquet(spark, out, schemas.CHANGES)
    return LK.latest_per_symbol(emitted).select("symbol", "id", "timestamp")


def live_tick_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the live broadcast sent to subscribers."""
    run = new_run_folder(spark, "live_tick_broadcast")
    out = f"{run}/sent"
    query = CH.live_tick_broadcast(
        _tick_log_stream(spark, tables_dir), lambda: _subscriptions(spark, tables_dir), out, f"{run}/checkpoint", CATCH_UP
    )
    _drain(query)
    return io.read_parquet(spark, out, schemas.SENT).select(*schemas.SENT.fieldNames())


def stream_tick_tape(spark: SparkSession, tables_dir: str, size: int = LK.DEFAULT_TICKS) -> DataFrame:
    """The tape seeded from the stored ticks, after the change feed over the
    tick files has been consumed."""
    run = new_run_folder(spark, "stream_tick_tape")
    tape = f"{run}/tape"
    stored = _tick_log(spark, tables_dir)
    query = CH.stream_tick_tape(_tick_log_stream(spark, tables_dir), stored, tape, f"{run}/checkpoint", size, CATCH_UP)
    _drain(query)
    return CH.read_tape(spark, tape, schemas.TICK_LOG).select("rank", *schemas.TICK_LOG.fieldNames())
