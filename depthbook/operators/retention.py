"""Retention filters of the stored tables.

The tick cutoff is as_of minus the retention, not aligned to a minute; the
rollup cutoff compares the start of each minute bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Retention of raw ticks and of minute rollups.
TICK_RETENTION = dt.timedelta(hours=1)
ROLLUP_RETENTION = dt.timedelta(hours=24)


def expire_ticks(ticks: DataFrame, as_of: dt.datetime, keep: dt.timedelta = TICK_RETENTION) -> DataFrame:
    """Ticks stamped at or after ``as_of - keep``; one on the cutoff stays."""
    return ticks.filter(F.col("timestamp") >= F.lit(as_of - keep))


def expire_rollups(rollups: DataFrame, as_of: dt.datetime, keep: dt.timedelta = ROLLUP_RETENTION) -> DataFrame:
    """Rollups whose minute starts at or after ``as_of - keep``."""
    return rollups.filter(F.col("minute_bucket") >= F.lit(as_of - keep))
