"""Size-bounded shards by extendible hashing.

A directory indexed by the leading bits of each document's hash names its
shard. Only a shard over its byte limit is split, on one more bit, so shards
stay close to the limit and a document's hash alone says where it belongs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage

#: A directory up to this many shards is sent to every executor (about 50 bytes each).
BROADCAST_SHARDS = 500_000


def leading_bits(depth: Column) -> Column:
    """The first ``depth`` bits of the column ``hash`` as a number."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), (64 - depth).cast("int")))


def with_ancestors(buckets: DataFrame, depth: int) -> DataFrame:
    """``buckets`` of one depth, and the buckets of every smaller depth that they add up to."""
    return (
        buckets.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
        .withColumn("bits", F.call_function("shiftright", F.col("bits"), F.lit(depth) - F.col("depth")))
        .groupBy("depth", "bits").agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_docs").alias("shard_docs"), F.min("low").alias("low"), F.max("high").alias("high"))
    )


def shard(docs: DataFrame, limit_bytes: int) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text), by UTF-8 size.

    Returns doc_id, n_bytes, shard (the hash bits that all its documents share,
    as text; empty if everything fits one shard), shard_bytes and shard_docs.
    A shard exceeds the limit only if it holds a single document or copies of a
    single row, which no bit can part, and a shard is split only if it exceeds
    the limit. Counting starts at the depth that even shards would have; smaller
    depths follow from its sums. Null texts have no bytes, null ids are
    kept, other columns are ignored, and an empty table gives no rows.
    """
    sized = cut_lineage(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id", "text").alias("hash")))
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total / limit_bytes, 1))))
    fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("low") == F.col("high"))
    open_rows, levels = sized, []
    while True:
        buckets = open_rows.groupBy(leading_bits(F.lit(depth)).alias("bits")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        if levels:
            buckets = cut_lineage(buckets.withColumn("depth", F.lit(depth)))
            levels.append(buckets.where(fits))
        else:
            buckets = cut_lineage(with_ancestors(buckets, depth))
            halves = buckets.where(~fits).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("bits") * 2, F.col("bits") * 2 + 1)).alias("bits"))
            levels += [buckets.where(fits & (F.col("depth") == 0)), buckets.where(fits).join(halves, ["depth", "bits"], "left_semi")]
        full = buckets.where(~fits & (F.col("depth") == depth)).select("bits")
        if full.isEmpty():
            break
        open_rows = open_rows.withColumn("bits", leading_bits(F.lit(depth))).join(full, "bits", "left_semi").drop("bits")
        depth += 1
    directory = levels[0]
    for level in levels[1:]:
        directory = directory.unionByName(level)
    directory = directory.select("depth", "bits", "shard_bytes", "shard_docs")
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    if directory.count() <= BROADCAST_SHARDS:
        directory = F.broadcast(directory)
    return (
        sized.withColumn("depth", F.explode(F.array(*map(F.lit, depths or [0])))).withColumn("bits", leading_bits(F.col("depth")))
        .join(directory, ["depth", "bits"])
        .select("doc_id", "n_bytes", F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("bits"), F.col("depth"), F.lit("0"))).alias("shard"), "shard_bytes", "shard_docs")
    )
