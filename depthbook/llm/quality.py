"""Text quality from document statistics.

Fourteen numbers describe a text: its mix of character classes, its words, its
lines and how much of it repeats. Random Fourier features turn them into a
linear approximation of a Gaussian kernel, so that ridge regression can draw
curved boundaries. Its normal equations are plain sums over documents: every
task adds up its own rows, Spark adds up the tasks, and the driver solves one
small system whatever the number of documents. Isotonic regression over
counted score bins then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from depthbook.llm.words import slices, text_bytes, word_hashes
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Classes of UTF-8 bytes; bytes of other alphabets count as letters.
CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, 9, 13), "line": (10,), "stop": (44, 46), "other": ()}
CLASS_OF = np.full(256, 6)
CLASS_OF[128:] = 0
for _i, _bytes in enumerate(CLASSES.values()):
    CLASS_OF[list(_bytes)] = _i
STATISTICS = 14
#: Calibration bins per unit of the raw score.
BINS = 500


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty or null text has zeros."""
    data, offsets = text_bytes(texts)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    counts = np.zeros((n, len(CLASSES)))
    for a in range(0, len(data), 1 << 20):
        part = CLASS_OF[data[a : a + (1 << 20)]]
        first = np.searchsorted(offsets, a, "right") - 1
        ends = np.clip(offsets[first : np.searchsorted(offsets, a + len(part)) + 1] - a, 0, len(part))
        of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        added = np.bincount(of * len(CLASSES) + part, minlength=(len(ends) - 1) * len(CLASSES)).reshape(-1, len(CLASSES))
        counts[first : first + len(added)] += added[: n - first]
    words, at = word_hashes(data, offsets)
    total = np.diff(at)
    of = np.repeat(np.arange(n), total)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((words, of))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of[1:] != of[:-1])
    distinct = np.bincount(of[new], minlength=n)
    runs = np.diff(np.append(np.flatnonzero(new), len(words)))
    top = np.zeros(n)
    np.maximum.at(top, of[new], runs)
    per_word = np.maximum(total, 1)
    share = counts / size[:, None]
    return np.column_stack([
        np.log1p(np.diff(offsets)) / 5,
        np.sqrt(share),
        np.minimum(size / per_word / 10, 3),
        np.sqrt(np.bincount(of[same], minlength=n) / per_word),
        distinct / per_word,
        distinct / np.maximum(total, 1) ** 0.8,
        np.sqrt(top / per_word),
        np.sqrt(counts[:, 6] / per_word),
    ]) * (np.diff(offsets) > 0)[:, None]


def statistics_of(text: Column) -> Column:
    """Column form of ``document_statistics``."""

    @pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        parts = slices(pa.array(texts, pa.string(), from_pandas=True))
        return pd.Series([row for part in parts for row in document_statistics(part)], dtype=object)

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """A fitted regression over Fourier features, and its calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        waves = np.cos(((statistics - self.mean) / self.scale) @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: Column) -> Column:
        """Calibrated probability of good quality from a column of statistics."""
        model = self

        @pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=float)
            raw = model.raw(np.stack(rows.to_numpy()))
            # The calibrated curve has level stretches; a little of the raw score keeps their order.
            return pd.Series(0.98 * np.interp(raw, *model.knots) + 0.02 * np.clip(raw / 2, 0, 1))

        return scored(statistics)


def isotonic(x: np.ndarray, ones: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a rising curve close to the shares ``ones / count`` at ascending ``x``.

    Each block of the curve counts half a row of either kind besides its own, so
    that none is certain; blocks are joined until these shares rise.
    """
    def share(block: list[float]) -> float:
        return (block[1] + 0.5) / (block[2] + 1)

    blocks: list[list[float]] = []
    for at, good, n in zip(x, ones, count):
        blocks.append([at * n, good, n])
        while len(blocks) > 1 and share(blocks[-2]) >= share(blocks[-1]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([block[0] / block[2] for block in blocks]), np.array(list(map(share, blocks)))


def fit_quality(rows: DataFrame, features: int = 384, width: float = 4.0, ridge: float = 1e-2, seed: int = 7) -> QualityModel:
    """Learn from ``rows`` (doc_id, statistics, quality): 1 is good, 0 is poor.

    Every fifth row by id calibrates the scores and the others fit them. All
    rows count; only sums over them reach the driver. Rows with a null label
    are ignored and repeated rows count as often as they occur. Unless both
    parts have good and poor rows, nothing can be learnt and every score is
    exactly one half.
    """
    rows = rows.where("quality is not null").select("statistics", F.col("quality").cast("double").alias("quality"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates"))
    vector = array_to_vector("statistics")
    random = np.random.default_rng(seed)
    start = QualityModel(
        np.zeros(STATISTICS), np.ones(STATISTICS), random.normal(size=(STATISTICS, features)) / width,
        random.uniform(0, 2 * np.pi, features), np.eye(features + 1)[-1], (np.array([0.0, 1.0]), np.array([0.5, 0.5])),
    )
    if rows.isEmpty():
        return start
    moments = rows.select(Summarizer.metrics("mean", "variance").summary(vector).alias("m")).select(vector_to_array("m.mean"), vector_to_array("m.variance")).first()
    start = QualityModel(np.array(moments[0]), np.sqrt(np.array(moments[1])) + 1e-3, *[getattr(start, k) for k in ("directions", "phases", "weights", "knots")])

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for part in parts:
            if part.num_rows:
                z = start.features(np.stack(part.column(0).to_numpy(zero_copy_only=False)))
                total += z.T @ np.column_stack([z, part.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(features + 1)), pa.array(list(total))], ["row", "sums"])

    equations = (
        rows.where("not calibrates").select("statistics", "quality").mapInArrow(sums, "row long, sums array<double>")
        .groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toPandas().sort_values("row")
    )
    if not len(equations):
        return start
    system = np.stack(equations.sums.to_numpy())
    count = system[-1, -2]
    if not 0 < system[-1, -1] < count:
        return start
    weights = np.linalg.solve(system[:, :-1] / count + ridge / features * np.eye(features + 1), system[:, -1] / count)
    fitted = QualityModel(start.mean, start.scale, start.directions, start.phases, weights, start.knots)

    @pandas_udf("long")
    def bin_of(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.floor(fitted.raw(np.stack(statistics.to_numpy())) * BINS)) if len(statistics) else pd.Series([], dtype="int64")

    bins = rows.where("calibrates").groupBy(bin_of("statistics").alias("bin")).agg(F.sum("quality").alias("ones"), F.count("*").alias("count")).toPandas().sort_values("bin")
    if not 0 < bins.ones.sum() < bins["count"].sum():
        return start
    knots = isotonic((bins.bin.to_numpy(float) + 0.5) / BINS, bins.ones.to_numpy(float), bins["count"].to_numpy(float))
    return QualityModel(start.mean, start.scale, start.directions, start.phases, weights, knots)
