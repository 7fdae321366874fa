"""Groups of documents whose word shingles overlap, by adaptive prefix filtering.

Put every document's shingles in one common order, rare ones first. If two sets
overlap enough, their first few shingles must share at least one; with longer
beginnings they must share correspondingly more. Each document chooses its own
length: one whose first shingles are frequent, and would meet many others,
takes a longer beginning and asks for more shared shingles before anything is
verified. Of two documents the smaller one must share more of its own set, so a
shorter part of its beginning will do. The filter loses no pair; verification
counts whole sets.

Documents with equal sets are one class throughout. Large groups of near copies
meet at a hub first: each document goes to the cleanest copy among those that it
shares most with, and all that have the same hub are compared as whole sets in
one place. Only links leave it, one for each document. So the filter lists just
the pairs that have different hubs and could still join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage
from depthbook.llm.components import connected_components, linked
from depthbook.llm.words import mix, shingle_sets, slices, text_bytes, word_hashes
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Shingle counts are kept in 2**19 cells, in rows of 2**12.
CELL_BITS, ROW_BITS = 19, 12
#: Most shared shingles that a document may ask for.
LEVELS = 8
#: Cost of verifying a pair, in shared shingles met on the way.
VERIFY_COST = 30
#: Ids up to this number are sent to every executor, about 40 bytes each.
BROADCAST_IDS = 1_000_000
#: Most documents of a hub that are one block; blocks are compared two at a time.
BLOCK = 1024
#: Shingles compared in one go; bounds the working memory.
SHINGLES = 4096


def sets_of(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, ascending."""
    for part in slices(texts):
        yield from shingle_sets(*word_hashes(*text_bytes(part)), size)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold a shingle of each cell: a fixed-size summary of all texts."""
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS)
        for part in parts:
            for shingles in sets_of(part.column(0), size):
                np.add.at(total, (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
        rows = total.reshape(-1, 1 << ROW_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(list(rows))], ["row", "counts"])

    rows = (
        docs.select("text").mapInArrow(counted, "row long, counts array<double>").groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")).toPandas().sort_values("row")
    )
    return np.concatenate([*rows.counts, np.zeros(0)]) if len(rows) else np.zeros(1 << CELL_BITS)


def beginning(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The first shingles of a set, rare ones first; how many of them are early;
    and how many a partner must share.

    A set of n that links with one at least as large shares 2p/(100+p) of its
    shingles, and with any other p/100. All but that many, plus the number to be
    shared, are its early shingles and its beginning.
    """
    n = len(shingles)
    frequency = counts[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.lexsort((shingles, frequency))
    least = -(-percent * n // 100)
    levels = np.arange(1, min(LEVELS, least) + 1)
    met = np.cumsum(np.maximum(frequency[order] - usual, 0))[n - least + levels - 1]
    level = int((levels + met * (1 + VERIFY_COST / levels)).argmin()) + 1
    early = n + (-2 * percent * n // (100 + percent)) + level
    return shingles[order[: n - least + level]], early, level


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of ids whose whole sets overlap enough."""
    pairs = cut_lineage(pairs.select("a", "b"))
    ids = cut_lineage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi").select("doc_id", "text")

    def enough(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                kept = []
                for a, b in zip(sets_of(part.column(2), size), sets_of(part.column(3), size)):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    kept.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return cut_lineage(
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(enough, "a long, b long"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles any two sets share."""
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    columns = (np.cumsum(counts > 1) - 1)[columns[shared]]
    order, total = np.argsort(columns, kind="stable"), np.zeros((len(sets), len(sets)), np.float32)
    rows, columns = rows[shared][order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, SHINGLES):
        part = slice(*np.searchsorted(columns, [start, start + SHINGLES]))
        held = np.zeros((len(sets), SHINGLES), np.float32)
        held[rows[part], columns[part] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def links_at_hubs(hubs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that tie together all documents of a hub that are linked there.

    ``hubs`` (hub, id) has each document once; a hub is compared with its own.
    """
    members = hubs.select("hub", "id").union(hubs.select("hub", F.col("hub").alias("id"))).distinct()
    blocks = hubs.groupBy("hub").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("blocks"))
    placed = cut_lineage(
        members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("id").alias("doc_id"), F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("place")))
    texts = docs.join(F.broadcast(placed) if placed.count() <= BROADCAST_IDS else placed, "doc_id").select("place", "doc_id", "text")

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            ids, sets = table["doc_id"].to_numpy(), [s for texts in table["text"].chunks for s in sets_of(texts, size)]
            sizes, both = np.array(list(map(len, sets))), overlaps(sets)
            first = linked((both > 0) & (100 * both >= percent * (sizes[:, None] + sizes - both)))
            tied = first != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(ids[first[tied]]), pa.array(ids[tied])], ["a", "b"])

        held, place = [], None
        for part in parts:
            places = part.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    if held and places[start] != place:
                        yield links(held)
                        held = []
                    place = places[start]
                    held.append(part.slice(start, end - start))
        if held:
            yield links(held)

    return cut_lineage(texts.repartition("place").sortWithinPartitions("place").mapInArrow(compared, "a long, b long"))


def whole_partition(parts: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """The rows of a shuffle partition as arrays, sorted by token."""
    table = pa.Table.from_batches([p for p in parts if p.num_rows] or [])
    columns = {c: table[c].to_numpy() for c in table.column_names}
    order = np.argsort(columns["token"], kind="stable")
    return {c: v[order] for c, v in columns.items()}


def shared_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose token two documents have, early in one."""
    parts = [p for p in parts if p.num_rows]
    if not parts:
        return
    rows = whole_partition(iter(parts))
    starts = np.flatnonzero(np.append(True, np.diff(rows["token"]) != 0))
    counts = np.diff(np.append(starts, len(rows["token"])))
    kept = np.repeat((counts > 1) & np.logical_or.reduceat(rows["early"], starts), counts)
    for at in range(0, int(kept.sum()), 100_000):
        some = np.flatnonzero(kept)[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(v[some]) for v in rows.values()], [*rows])


def cleanest_holders(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and token, the document with the token that has least of its own; counted for each task."""
    parts = [p for p in parts if p.num_rows]
    if not parts:
        return
    rows = whole_partition(iter(parts))
    order = np.lexsort((rows["id"], rows["own"], rows["token"]))
    ids, token = rows["id"][order], rows["token"][order]
    starts = np.flatnonzero(np.append(True, np.diff(token) != 0))
    hubs = np.repeat(ids[starts], np.diff(np.append(starts, len(token))))
    pairs, counts = np.unique(np.stack([ids, hubs])[:, ids != hubs], axis=1, return_counts=True)
    for at in range(0, len(counts), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0, part]), pa.array(pairs[1, part]), pa.array(counts[part])], ["id", "hub", "shared"])


def document_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links. Words are runs of
    anything but ASCII white space, with A-Z lower-cased. A text with fewer
    words is one shingle; one without words, or null, has none and links with
    nothing. Rows that share a doc_id are one document, a null doc_id has no
    group, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    counts = shingle_counts(docs, size)
    usual = counts.mean() + 4 * np.sqrt(counts.mean())
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def described(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                rows = []
                for s in sets_of(part.column(1), size):
                    tokens, early, level = beginning(s, shared.value, usual, percent) if len(s) else (s, 0, 0)
                    with np.errstate(over="ignore"):
                        rows.append((len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), early, level, tokens.view(np.int64)))
                n, one, two, early, level, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(early, pa.int32()), pa.array(level, pa.int32()), pa.array(tokens, pa.list_(pa.int64())),
                ], ["doc_id", "n", "set_1", "set_2", "early", "level", "tokens"])

    described_docs = cut_lineage(docs.mapInArrow(described, "doc_id long, n long, set_1 long, set_2 long, early int, level int, tokens array<long>"))
    same = ["n", "set_1", "set_2"]
    classes = cut_lineage(described_docs.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id")))
    members = classes.select(F.col("id").alias("doc_id")).distinct()
    postings = (
        described_docs.join(F.broadcast(members) if members.count() <= BROADCAST_IDS else members, "doc_id", "left_semi")
        .select(F.posexplode("tokens").alias("at", "token"), F.col("doc_id").alias("id"), "n", "level", "early")
        .select("token", "id", "n", "at", "level", (F.col("at") < F.col("early")).alias("early")).repartition("token")
    )
    met = cut_lineage(postings.mapInArrow(shared_tokens, "token long, id long, n long, at int, level int, early boolean"))

    # An early shingle that nobody else has lowers what its document can share with anyone.
    early = F.expr(f"n - (({2 * percent} * n + {99 + percent}) div {100 + percent}) + level")
    possible = cut_lineage(met.groupBy("id", "n", "level").agg(F.count_if("early").alias("met")).select("id", "n", (F.col("n") - early + F.col("met")).alias("most")))
    enough = (100 + percent) * F.least("most", "hub_most") >= percent * (F.col("n") + F.col("hub_n"))
    hubs = cut_lineage(
        met.join(possible.select("id", (F.col("n") - F.col("most")).alias("own")), "id").select("token", "id", "own")
        .repartition("token").mapInArrow(cleanest_holders, "id long, hub long, shared long")
        .groupBy("id", "hub").agg(F.sum("shared").alias("shared"))
        .join(possible, "id").join(possible.toDF("hub", "hub_n", "hub_most"), "hub").where(enough)
        .groupBy("id").agg(F.max(F.struct("shared", (F.col("hub_most") - F.col("hub_n")).alias("clean"), (-F.col("hub")).alias("lower"))).alias("best"))
        .select("id", (-F.col("best.lower")).alias("hub")))
    links = links_at_hubs(hubs, docs, size, percent)
    tied = connected_components(links)

    def across_groups(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p for p in parts if p.num_rows]
        if not parts:
            return
        rows = whole_partition(iter(parts))
        starts = np.flatnonzero(np.append(True, np.diff(rows["token"]) != 0))
        for start, end in zip(starts, np.append(starts[1:], len(rows["token"]))):
            ids, n, place, level, early, most, group, hub = (rows[c][start:end] for c in ("id", "n", "at", "level", "early", "most", "group", "hub"))
            if (group == group[0]).all():
                continue
            smaller = np.flatnonzero(early)
            for at in range(0, len(smaller), 256):
                own = smaller[at : at + 256, None]
                later = (n[own] < n) | (n[own] == n) & (ids[own] < ids)
                # Both sets go on from here; what lies before one place only cannot be shared.
                rest = np.minimum(n[own] - place[own], n - place) - 1
                shared = np.minimum(np.minimum(place[own], place) + 1 + rest, np.minimum(most[own], most))
                enough = (100 + percent) * shared >= percent * (n[own] + n)
                met = (hub[own] == hub) | (hub[own] == ids) | (ids[own] == hub)
                a, b = (later & enough & (group[own] != group) & ~met).nonzero()
                if len(a):
                    rest, a = rest[a, b], smaller[a + at]
                    needed = -(-percent * (n[a] + n[b]) // (100 + percent))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(np.minimum(level[a], level[b])), pa.array(rest), pa.array(needed)], ["a", "b", "level", "rest", "needed"])

    left = (
        met.join(
            possible.join(tied.toDF("id", "group"), "id", "left").join(hubs, "id", "left")
            .select("id", "most", F.coalesce("group", "id").alias("group"), F.coalesce("hub", "id").alias("hub")), "id")
        .select("token", "id", "n", "at", "level", "early", "most", "group", "hub").repartition("token")
        .mapInArrow(across_groups, "a long, b long, level int, rest long, needed long")
        .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("level").alias("level"), F.min("rest").alias("rest"), F.max("needed").alias("needed"))
        .where("shared >= level and shared + rest >= needed")
    )
    groups = connected_components(links.union(verified(left, docs, size, percent)))
    known = classes.join(groups.toDF("id", "component_id"), "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return (
        described_docs.select("doc_id", *same).join(known, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )
