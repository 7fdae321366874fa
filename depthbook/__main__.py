"""Command line for the scheduled jobs and long-running streams.

    python -m depthbook ingest-snapshots --snapshots PATH --ticks PATH --quarantine PATH
    python -m depthbook ingest-messages  --messages PATH --ticks PATH --quarantine PATH
    python -m depthbook refresh  --ticks PATH --rollups PATH [--as-of ISO] [--lookback-minutes 1]
    python -m depthbook backfill --ticks PATH --rollups PATH [--as-of ISO] [--purged-before ISO]
    python -m depthbook create-tables --database NAME --folder PATH
    python -m depthbook purge    --database NAME [--as-of ISO]
    python -m depthbook stream-ticks   --landing PATH --ticks PATH --quarantine PATH --checkpoint PATH
    python -m depthbook stream-rollups --landing PATH --rollups PATH --checkpoint PATH
    python -m depthbook stream-changes --ticks-landing PATH --out PATH --checkpoint PATH

Jobs run once and exit; streams run until stopped (or, with --catch-up, until
the files available now are consumed). ``--as-of`` defaults to the current time.
A purge removes partitions through Spark's catalogue, so its tables are created
first, in a catalogue that outlives the session; the other commands then take
the paths ``<folder>/ticks`` and ``<folder>/minute_rollups``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from depthbook import schemas
from depthbook.plans import jobs as J
from depthbook.plans import tables as TB
from depthbook.sources import tables as io
from depthbook.streaming import changes as CH
from depthbook.streaming import rollups as SR
from depthbook.streaming import ticks as ST
from depthbook.streaming.triggers import CATCH_UP, LIVE_TRIGGER


def _instant(text: str | None) -> dt.datetime:
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m depthbook", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def add(name: str, *options: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name)
        for option in options:
            p.add_argument(f"--{option}", required=True)
        return p

    add("ingest-snapshots", "snapshots", "ticks", "quarantine").add_argument("--format", default="parquet")
    add("ingest-messages", "messages", "ticks", "quarantine")
    refresh = add("refresh", "ticks", "rollups")
    refresh.add_argument("--as-of")
    refresh.add_argument("--lookback-minutes", type=int, default=1)
    backfill = add("backfill", "ticks", "rollups")
    backfill.add_argument("--as-of")
    backfill.add_argument("--lookback-minutes", type=int, default=60)
    backfill.add_argument("--purged-before")
    add("create-tables", "database", "folder")
    add("purge", "database").add_argument("--as-of")
    for name, options in (
        ("stream-ticks", ("landing", "ticks", "quarantine", "checkpoint")),
        ("stream-rollups", ("landing", "rollups", "checkpoint")),
        ("stream-changes", ("ticks-landing", "out", "checkpoint")),
    ):
        p = add(name, *options)
        p.add_argument("--catch-up", action="store_true", help="consume the files available now, then stop")
        p.add_argument("--max-files-per-trigger", type=int)
        if name != "stream-changes":
            p.add_argument("--format", default="parquet", help="landed snapshot files: parquet or json")
    return parser


def run(spark: SparkSession, argv: list[str] | argparse.Namespace) -> object:
    """Run one command with ``spark``; returns the report of a purge, else None."""
    args = argv if isinstance(argv, argparse.Namespace) else build_parser().parse_args(argv)
    c = args.command
    if c == "ingest-snapshots":
        J.ingest_snapshot_files(spark, args.snapshots, args.ticks, args.quarantine, format=args.format)
    elif c == "ingest-messages":
        J.ingest_feed_messages(spark, args.messages, args.ticks, args.quarantine)
    elif c in ("refresh", "backfill"):
        purged = _instant(args.purged_before) if c == "backfill" and args.purged_before else None
        J.refresh_from_tick_table(
            spark, args.ticks, args.rollups, _instant(args.as_of), dt.timedelta(minutes=args.lookback_minutes), purged
        )
    elif c == "purge":
        return J.retention_purge(spark, f"{args.database}.ticks", f"{args.database}.minute_rollups", _instant(args.as_of))
    elif c == "create-tables":
        for name in ("ticks", "minute_rollups"):
            TB.create_table(spark, args.database, args.folder, name)
    else:
        trigger = CATCH_UP if args.catch_up else LIVE_TRIGGER
        if c in ("stream-ticks", "stream-rollups"):
            books = io.read_books(spark, args.landing, args.format, streaming=True,
                                  max_files_per_trigger=args.max_files_per_trigger)
            if c == "stream-ticks":
                query = ST.stream_ticks(books, args.ticks, args.quarantine, args.checkpoint, trigger)
            else:
                query = SR.stream_rollups(books, args.rollups, args.checkpoint, trigger)
        else:
            ticks = io.read_stream(spark, args.ticks_landing, schemas.TICK_LOG, args.max_files_per_trigger)
            query = CH.stream_latest_changes(ticks, args.out, args.checkpoint, trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return None


def main(argv: list[str] | None = None) -> None:
    # Arguments are checked before a session starts; session settings (UI,
    # resources, checkpoint directory) come from the caller's Spark config.
    args = build_parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("depthbook").getOrCreate()
    report = run(spark, args)
    if report is not None:
        report.show()


if __name__ == "__main__":
    main()
