"""Per-partition reductions that run before a streaming shuffle.

Streaming stateful operators shuffle raw rows to the task that owns each key,
with no map-side combine. When one key (a busy symbol, or one id replayed many
times) holds a large share of a micro-batch, that task would receive all of it.
These stateless reductions shrink each input partition first, so at most one
row per key and partition crosses the network. They are exact: the stateful
operator downstream sees the same winners.

They work on Arrow record batches directly (filter and take by index), so no
value is converted to Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.session import ship_by_value

# The executor-side functions below run in Python workers.
ship_by_value(__name__)


def _last_per_key(table: pa.Table, key: str, order: list[str]) -> pa.Table:
    """Rows of ``table`` with the greatest ``order`` within each ``key``."""
    idx = pc.sort_indices(table, sort_keys=[(key, "ascending")] + [(c, "ascending") for c in order])
    ordered = table.take(idx)
    keys = ordered.column(key).to_numpy(zero_copy_only=False)
    if len(keys) == 0:
        return ordered
    last = np.ones(len(keys), dtype=bool)
    last[:-1] = keys[1:] != keys[:-1]
    return ordered.filter(pa.array(last))


def newest_per_key_in_partition(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, within each partition, the row with the greatest ``order`` per ``key``."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            both = table if best is None else pa.concat_tables([best, table])
            best = _last_per_key(both, key, order)
        if best is not None:
            yield from best.to_batches()

    return df.mapInArrow(reduce, df.schema)


def first_per_key_in_partition(df: DataFrame, key: str) -> DataFrame:
    """Keep, within each partition, the first row of each ``key``."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column(key).to_numpy(zero_copy_only=False)
            _, first = np.unique(ids, return_index=True)
            first.sort()
            keep = np.zeros(len(ids), dtype=bool)
            fresh = [i for i in first if ids[i] not in seen]
            keep[fresh] = True
            seen.update(ids[fresh].tolist())
            if fresh:
                yield batch.filter(pa.array(keep))

    return df.mapInArrow(reduce, df.schema)


def with_order_key(df: DataFrame) -> DataFrame:
    """Add ``_ts_us``, the tick time in microseconds, as a plain sort key."""
    return df.withColumn("_ts_us", F.unix_micros("timestamp"))
