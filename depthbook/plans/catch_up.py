"""Upkeep of the stored tables after downtime, as one job that can be restarted.

The job lands both feeds beside the ticks already stored, rolls up every minute
whose ticks are complete, and only then expires old rows. Each step may run
again: landing skips what is stored, rollups are replaced by equal ones, and
before the first tick expires the job notes from when on ticks stay complete, so
that a rerun never rolls up a minute that has lost some.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.operators import retention as RT
from depthbook.operators import rollups as R
from depthbook.plans import jobs as J
from depthbook.plans import tables as TB
from depthbook.sources.tables import read_parquet

PROGRESS = T.StructType([T.StructField("complete_since", T.TimestampType())])


@dataclass(frozen=True)
class Store:
    """A catalogue database of stored tables and the folder that holds it."""

    database: str
    folder: str

    @property
    def ticks(self) -> str:
        return f"{self.folder}/ticks"

    @property
    def rollups(self) -> str:
        return f"{self.folder}/minute_rollups"

    def quarantine(self, source: str) -> str:
        return f"{self.folder}/quarantine_{source}"

    @property
    def progress(self) -> str:
        return f"{self.folder}/progress"


def create_store(spark: SparkSession, database: str, folder: str) -> Store:
    """A store with empty tick and rollup tables, or the one that is there."""
    for name in ("ticks", "minute_rollups"):
        TB.create_table(spark, database, folder, name)
    return Store(database, folder)


def complete_since(spark: SparkSession, store: Store, purged_before: dt.datetime) -> dt.datetime:
    """From when on all ticks are stored: ``purged_before``, or later if this job has expired some."""
    noted = read_parquet(spark, store.progress, PROGRESS).agg(F.unix_micros(F.max("complete_since"))).first()[0]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return purged_before if noted is None else max(purged_before, epoch + dt.timedelta(microseconds=noted))


def catch_up(
    spark: SparkSession,
    store: Store,
    snapshots_path: str,
    messages_path: str,
    as_of: dt.datetime,
    purged_before: dt.datetime,
) -> None:
    """Land both feeds, bring the rollups up to date and expire what is too old at ``as_of``.

    Ticks stamped from ``purged_before`` on are complete in the store. Feed
    ticks that are neither young enough to keep nor in a minute to roll up are
    not landed. A second run over the same feeds changes no table.
    """
    since, oldest = complete_since(spark, store, purged_before), as_of - RT.TICK_RETENTION
    J.ingest_snapshot_files(
        spark, snapshots_path, store.ticks, store.quarantine("snapshots"), source="snapshots", since=min(since, oldest))
    J.ingest_feed_messages(
        spark, messages_path, store.ticks, store.quarantine("messages"), source="messages", since=min(since, oldest))
    fresh = R.minute_rollups(TB.read_tick_table(spark, store.ticks, since)).filter(F.col("minute_bucket") >= F.lit(since))
    TB.upsert_rollup_table(fresh, store.rollups)
    TB.purge_table(spark, f"{store.database}.minute_rollups", "minute_bucket", as_of - RT.ROLLUP_RETENTION)
    if oldest > since:
        spark.createDataFrame([(oldest,)], PROGRESS).coalesce(1).write.mode("append").parquet(store.progress)
    TB.purge_table(spark, f"{store.database}.ticks", "timestamp", oldest)
