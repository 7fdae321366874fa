"""Ranked lexical search, term at a time with a limited number of accumulators.

Every task indexes the documents it reads and answers all queries over them, so
no list of occurrences is shuffled; only the best documents of each task meet.
A query takes its terms from the rarest on and keeps an accumulator for each
document met. Once all terms that are left could not lift a new document to the
k-th best partial score, no accumulator is added, and the frequent terms, which
have nearly all occurrences, only update those that are there. The results are
exact.

Queries are answered in blocks of bounded size, each of which all tasks know.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage
from depthbook.llm.words import slices, text_bytes, word_hashes
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Bytes of query text answered together.
BLOCK_BYTES = 4 << 20
#: Occurrences that a task indexes at once; bounds its memory.
INDEXED = 1 << 21
#: ASCII bytes that are neither letters nor digits end a term.
NOT_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Queries:
    """Terms of all queries as sorted hashes; per query the places of its terms there, and how often it has them."""

    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def queries_of(texts: pa.Array) -> Queries:
    hashes, offsets = word_hashes(*text_bytes(texts), NOT_TERMS)
    terms = np.unique(np.append(hashes, np.uint64(0)))  # never empty
    found = [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True) for a, b in zip(offsets, offsets[1:])]
    return Queries(terms, [own for own, _ in found], [repeats for _, repeats in found])


def occurrences(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Length of every document in terms, and which of ``terms`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for whole in parts:
            at = 0
            for texts in slices(whole.column(1)):
                hashes, offsets = word_hashes(*text_bytes(texts), NOT_TERMS)
                places = np.searchsorted(terms, hashes)
                wanted = np.flatnonzero(terms[np.minimum(places, len(terms) - 1)] == hashes)
                pairs, times = np.unique((np.searchsorted(offsets, wanted, "right") - 1) * len(terms) + places[wanted], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, v.astype(np.int32)) for v in (pairs % len(terms), times)]
                yield pa.RecordBatch.from_arrays([whole.column(0).slice(at, len(texts)), pa.array(np.diff(offsets)), *lists], ["doc_id", "length", "terms", "times"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<int>")


class Index:
    """The occurrences of query terms in some documents, and what each adds to a score."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, length: int):
        self.ids, lengths = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        terms, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        order = np.argsort(terms, kind="stable")
        self.docs, times = np.repeat(np.arange(len(sizes)), sizes)[order], times[order]
        longer = 100 - 25 + 25 * lengths * documents // length
        self.adds = weights[terms[order]] * (1_000_000_000 * times // (1000 * times + 12 * longer[self.docs]))
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms[order], self.adds)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for ``terms``, rarest first, with scores of at least ``least``, and maybe others."""
        left = np.append(np.cumsum((self.most[terms] * repeats)[::-1])[::-1], 0)
        scores, held = np.zeros(len(self.ids), np.int64), None
        for at, (term, times) in enumerate(zip(terms, repeats)):
            own = slice(self.bounds[term], self.bounds[term + 1])
            docs, adds = self.docs[own], self.adds[own] * times
            if held is None:
                some = scores[scores > 0]
                reached = max(least, np.partition(some, -k)[-k]) if len(some) >= k else least
                if left[at] < reached:
                    held = np.flatnonzero(scores)
            if held is None:
                scores[docs] += adds
            elif len(held) and len(docs):
                places = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
                met = docs[places] == held
                scores[held[met]] += adds[places[met]]
        found = np.flatnonzero(scores >= max(least, 1))
        return self.ids[found], scores[found]


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, the smaller id first where they are equal."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def answer(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each of ``items``, a block of queries."""
    queries = queries_of(items["text"].combine_chunks())
    found = cut_lineage(occurrences(docs, queries.terms))
    documents, length = found.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    frequency = np.zeros(len(queries.terms), np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()])
    rarest = [np.argsort(frequency[own], kind="stable") for own in queries.places]
    wanted = [(item, own[order], times[order]) for item, own, times, order in zip(items["item_id"].to_pylist(), queries.places, queries.repeats, rarest)]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights))

    def ranked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]

        def add(rows: list[pa.RecordBatch]) -> None:
            index = Index(pa.Table.from_batches(rows), weights, documents, length)
            for i, ((_, terms, repeats), (ids, scores)) in enumerate(zip(wanted, best)):
                more, theirs = index.best(terms, repeats, k, scores[-1] if len(scores) == k else 0)
                best[i] = top(np.append(ids, more), np.append(scores, theirs), k)

        held, size = [], 0
        for part in parts:
            held.append(part)
            size += len(part.column(2).flatten())
            if size >= INDEXED:
                add(held)
                held, size = [], 0
        if size:
            add(held)
        for (item, _, _), (ids, scores) in zip(wanted, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return found.where("doc_id is not null and size(terms) > 0").mapInArrow(ranked, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Returns item_id, rank from 1, doc_id and score; equal scores rank by
    ascending doc_id, and documents without a common term are left out. Terms
    are runs of ASCII letters and digits and of all other characters above
    ASCII, with A-Z lower-cased. Rare terms count more, and a term counts less
    in a long document. A null text has no terms. Repeated items are answered
    once, and texts that share an item_id are one query. Documents without
    doc_id count in the statistics only. Other columns are ignored, and where
    either table is empty there are no results.
    """
    texts = cut_lineage(items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
                        .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    blocks = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    answers = [answer(docs, texts.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block).toArrow(), k) for block in range(blocks)]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, answers).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
