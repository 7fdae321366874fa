"""Toxicity scores from positive and unlabelled text.

Only confirmed toxic documents are labels; the corpus as a whole, confirmed
documents included, is a mix of clean and toxic text. A linear classifier over the distinct words of a document is
fitted to the non-negative risk estimate for such data: the loss of calling
unlabelled text clean, less the part that its toxic share must have caused.
Where that difference falls below zero, the model has begun to memorise, and
the step goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from depthbook.llm.common import cut_lineage
from depthbook.llm.words import NOT_LETTERS, slices, text_bytes, word_hashes
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Words are told apart by this many bits of their hash.
BITS = 20
#: Characters of a word that count: inflected forms share their beginning.
STEM = 6


def word_slots(texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word slots of each text in a row, and the number of each text."""
    hashes, offsets = word_hashes(*text_bytes(texts), ends=NOT_LETTERS, stem=STEM)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    both = np.unique((text.astype(np.int64) << BITS) | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return both & ((1 << BITS) - 1), both >> BITS


def slots_by_text(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word slots of each text, ascending."""
    found = []
    for part in slices(texts):
        slots, of = word_slots(part)
        found += np.split(slots.astype(np.int32), np.searchsorted(of, np.arange(1, len(part))))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word slot; most slots have none."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get that of no known word."""
        table, totals = np.zeros(1 << BITS), [np.zeros(0)]
        table[self.slots] = self.weights
        for part in slices(texts):
            slots, of = word_slots(part)
            totals.append(self.bias + np.bincount(of, table[slots], minlength=len(part)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(totals), -30, 30)))

    def score(self, text: Column) -> Column:
        """Column form of ``probabilities``."""
        model = self

        @pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.probabilities(pa.array(texts, pa.string(), from_pandas=True)))

        return scored(text)


def fit_risk(slots: np.ndarray, rows: np.ndarray, toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    ``slots`` and ``rows`` are the non-zero cells of the 0/1 word matrix;
    ``toxic`` marks its confirmed rows and ``mixed`` those drawn from the whole
    corpus, of which ``prior`` are toxic; a row can be both.
    """
    size = int(slots.max(initial=0)) + 1
    share_p, share_u = toxic / max(toxic.sum(), 1), mixed / max(mixed.sum(), 1)
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(rows, w[slots], minlength=len(toxic)), -30, 30)))
        called_clean = -np.log1p(-np.clip(p, 0, 1 - 1e-12))
        negative = (share_u - prior * share_p) @ called_clean
        slope = (share_u - prior * share_p) * p
        slope = -slope if negative < 0 else slope + prior * share_p * (p - 1)
        g = np.append(np.bincount(slots, slope[rows], minlength=size), slope.sum())
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, significance: float = 5.0) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    ``toxic`` = 1 confirms a document, and the share of ones among the labels is
    the class prior. At most about ``sample`` confirmed documents and ``sample``
    of all documents are used, drawn by id, so the fit costs the same at any
    size. Confirmed documents stay in the second sample, which would otherwise
    hold fewer toxic texts than the prior says. Words count when their shares of
    the two samples differ by ``significance`` standard errors. Without a
    confirmed document every text scores one half percent.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count, confirmed = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not confirmed:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(0.005 / 0.995)))
    prior = min(max(confirmed / count, 1e-4), 0.5)
    total = docs.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    known = labels.where((F.col("toxic") == 1) & (draw < sample / confirmed)).select("doc_id", F.lit(True).alias("toxic"), F.lit(False).alias("mixed"))
    drawn = docs.where(draw < sample / max(total, 1)).select("doc_id").distinct().select("doc_id", F.lit(False).alias("toxic"), F.lit(True).alias("mixed"))
    wanted = F.broadcast(known.union(drawn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("mixed").alias("mixed")))  # at most 2 x sample rows

    @pandas_udf("array<int>")
    def slots_of(texts: pd.Series) -> pd.Series:
        return pd.Series(slots_by_text(pa.array(texts, pa.string(), from_pandas=True)), dtype=object)

    rows = cut_lineage(docs.select("doc_id", "text").join(wanted, "doc_id").select("toxic", "mixed", slots_of("text").alias("slots")))
    sizes = rows.agg(F.count_if(F.col("toxic")), F.count_if(F.col("mixed"))).first()
    spread = sum(1 / max(size, 1) for size in sizes)
    pooled = (F.col("in_toxic") + F.col("in_mixed") + 1) / (sum(sizes) + 2)
    errors = ((F.col("in_toxic") + 0.5) / (sizes[0] + 1) - (F.col("in_mixed") + 0.5) / (sizes[1] + 1)) / F.sqrt(pooled * (1 - pooled) * spread)
    seen = rows.select(F.explode("slots").alias("slot"), "toxic", "mixed").groupBy("slot").agg(F.count_if("toxic").alias("in_toxic"), F.count_if("mixed").alias("in_mixed"))
    kept = np.sort(np.array([row["slot"] for row in seen.where((F.abs(errors) >= significance) & (F.col("in_toxic") >= 3)).select("slot").collect()], np.int64))

    @pandas_udf("array<int>")
    def places_of(slots: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.isin(kept, own, assume_unique=True)).astype(np.int32) for own in slots])

    # Only the words that count reach the driver.
    cells = rows.select("toxic", "mixed", places_of("slots").alias("places")).toArrow()
    toxic, mixed = (cells[role].to_numpy() for role in ("toxic", "mixed"))
    places = cells["places"].combine_chunks()
    of = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    weights, bias = fit_risk(places.flatten().to_numpy().astype(np.int64), of, toxic, mixed, prior)
    return ToxicityModel(kept[: len(weights)], weights[: len(kept)], bias)
