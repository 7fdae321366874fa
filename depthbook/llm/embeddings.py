"""Near-duplicate vectors by random-hyperplane hashing.

The signs of a vector against random hyperplanes form its key in each of
several tables; vectors at a small angle share a key in at least one of them
almost surely. Pairs in a bucket are verified by their exact cosine, many at a
time as matrix products. A pair that meets in several tables counts in the
first, so no list of pairs is ever shuffled: only each vector's links and one
edge that ties it to its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage
from depthbook.llm.components import connected_components, linked
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Vectors expected in a bucket, and the most that one task compares at once.
BUCKET, BLOCK = 256, 2048


def tables_for(largest: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits per key and number of tables for groups of up to ``largest`` vectors.

    A pair right at the threshold is missed with probability ``missed``; closer
    pairs less often.
    """
    bits = min(max(math.ceil(math.log2(max(largest, 1) / BUCKET)), 2), 30)
    same_side = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(missed) / math.log(1 - same_side**bits))


def near_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = 1e-4, seed: int = 11) -> DataFrame:
    """Links and groups among ``vectors`` (vec_id, label, embedding).

    Vectors link when they have the same label and a cosine of at least
    ``threshold``, in double precision. Returns per row vec_id, n_links,
    component_id (the smallest vec_id reachable by links) and kept. Rows with a
    null label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, link with nothing; so do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. An
    empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    sound = vectors.where("label is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    distinct = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(largest, threshold, missed)

    def signed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for part in parts:
            rows = [np.asarray(v, float) for v in part.column(2).to_pylist()]
            keys = np.zeros((len(rows), tables), np.int32)
            for size in {len(v) for v in rows}:
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, bits * tables))
                own = [i for i, v in enumerate(rows) if len(v) == size]
                signs = (np.stack([rows[i] for i in own]) @ planes[size] > 0).reshape(-1, tables, bits)
                keys[own] = signs @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([v.tobytes() for v in rows], pa.binary()), part.column(3), pa.array(list(keys), pa.list_(pa.int32())),
            ], ["id", "copies", "vector", "kind", "keys"])

    # The label joins the bucket as a hash, so that it can be of any type.
    signatures = cut_lineage(distinct.select("id", "copies", "embedding", F.xxhash64("label", F.size("embedding")).alias("kind")).mapInArrow(
        signed, "id long, copies long, vector binary, kind long, keys array<int>"))
    placed = signatures.select("*", F.posexplode("keys").alias("table", "key")).withColumn("bucket", F.xxhash64("kind", "table", "key"))
    crowded = placed.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = (
        placed.join(crowded, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .select("group", "table", (F.col("block") != F.col("other")).alias("across"), "block", "id", "copies", "vector", "keys")
    )

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def group(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if len(rows) < 2:
                return
            table, across = rows["table"][0].as_py(), rows["across"][0].as_py()
            ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
            v = np.stack([np.frombuffer(x, float) for x in rows["vector"].to_pylist()])
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            near = v @ v.T >= threshold
            np.fill_diagonal(near, False)
            if across:
                near &= block[:, None] != block
            keys = np.stack(rows["keys"].to_numpy())[:, :table]
            a, b = near.nonzero()
            earlier = np.zeros(len(a), bool)
            for t in range(table):
                earlier |= keys[a, t] == keys[b, t]
            near[a[earlier], b[earlier]] = False
            some = np.flatnonzero(near.any(axis=1))
            if len(some):
                near = near[np.ix_(some, some)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(near @ copies[some]), pa.array(ids[some][linked(near)])], ["id", "links", "first"])

        held: list[pa.Table] = []
        for part in parts:
            if not part.num_rows:
                continue
            keys = part.column(0).to_numpy()
            if held and held[-1]["group"][0].as_py() != keys[0]:
                yield from group(pa.concat_tables(held).combine_chunks())
                held = []
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a:
                    yield from group(pa.concat_tables(held).combine_chunks())
                    held = []
                held.append(pa.Table.from_batches([part.slice(a, b - a)]))
        if held:
            yield from group(pa.concat_tables(held).combine_chunks())

    found = cut_lineage(placed.repartition("group").sortWithinPartitions("group").mapInArrow(compared, "id long, links long, first long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    known = distinct.join(links, "id", "left").join(groups.toDF("id", "component"), "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
