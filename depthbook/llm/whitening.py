"""Whitening of embeddings by spectrum slicing.

Whitened vectors have no correlation and unit variance along the leading
components of their covariance. The covariance comes from sums that every task
makes of its own vectors, so only one square matrix reaches the driver. There,
the signs in an LDL' factorisation of the covariance less a multiple of the
identity count the eigenvalues above that multiple. Counts close in on one
eigenvalue at a time, Rayleigh quotient iteration finishes it, and two more
counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Steps to one unit of an embedding's numbers, which are whole numbers from here on.
SCALE = 256
#: Eigenvalues closer than this share of the largest one count as equal, and smaller ones as zero.
PRECISION = 1e-13


def rows_of(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, column: str, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``sums`` makes of a batch: a matrix of fixed size."""
    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums(rows_of(part.column(0)).astype(float)) for part in parts if part.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "sums"])

    rows = vectors.select(column).mapInArrow(partial, "row long, sums array<double>").groupBy("row")
    return np.stack(rows.agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toPandas().sort_values("row").sums)


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of vectors, which are centred before they are multiplied.

    The sums of whole numbers are whole too, and exact however the vectors are spread over tasks.
    """
    entries = vectors.select(F.posexplode(column).alias("at", "entry")).groupBy("at")
    _, counts, sums = zip(*sorted(entries.agg(F.count("*"), F.sum("entry")).collect()))
    n, sums = counts[0], np.array(sums)
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    return n, sums, summed(vectors, column, products) / n


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``.

    They are as many as the positive pivots of the shifted matrix. Where no
    number on its diagonal is large enough to be a pivot, two rows make one
    together, with one eigenvalue on each side of zero.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest) and (largest := np.abs(rest).max()) > 0:
        at = int(np.abs(np.diag(rest)).argmax())
        if abs(rest[at, at]) >= 0.64 * largest:
            own, count = [at], count + int(rest[at, at] > 0)
        else:
            own, count = list(divmod(int(np.abs(rest).argmax()), len(rest))), count + 1
        others = np.delete(np.arange(len(rest)), own)
        across = rest[np.ix_(others, own)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(own, own)], across.T)
    return count


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues of a covariance, none of them zero, and their unit eigenvectors.

    Vectors of equal eigenvalues are any that stand at right angles.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    top = np.abs(matrix).sum(axis=1).max(initial=0)
    close, draw = PRECISION * top, np.random.default_rng(5)
    while len(values) < min(most, len(matrix)) and eigenvalues_above(matrix, close) > len(values):
        number, value = len(values), None
        low, high = close, (values[-1] if values else top) + 2 * close
        over_low, over_high = len(matrix), number  # how many eigenvalues are above, at most and at least
        while value is None:
            # Halve until the next eigenvalue is alone, or as good as equal to its neighbours.
            middle = (low + high) / 2
            if (above := eigenvalues_above(matrix, middle)) > number:
                low, over_low = middle, above
            else:
                high, over_high = middle, above
            if high - low > close and over_low - over_high != 1:
                continue
            vector, shift, near = draw.normal(size=len(matrix)), (low + high) / 2, False
            for step in range(12):
                try:
                    vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                    shift += close / 8
                    continue
                for _ in range(2):
                    vector = vector - vectors.T @ (vectors @ vector)
                    vector /= np.linalg.norm(vector)
                if step:  # from the second solution on, the quotient is the better guess
                    shift = vector @ matrix @ vector
                if near:  # one step more takes it to the last digits
                    break
                near = step > 0 and np.linalg.norm(matrix @ vector - shift * vector) < close
            if eigenvalues_above(matrix, shift + 2 * close) <= number < eigenvalues_above(matrix, shift - 2 * close):
                value = shift
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the vectors that it was fitted to."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vec_id`` of scaled vectors, ``deviation`` from the mean and ``whitened``.

        The deviation is the sum of the squares of n * x - sums, exact as long as it fits 64 bits.
        """
        model = vectors.sparkSession.sparkContext.broadcast(self)

        def whitened(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = model.value
            for part in parts:
                x = rows_of(part.column(1))
                deviation = ((own.n * x - own.sums) ** 2).sum(axis=1)
                scores = (x - own.sums / own.n) @ own.components.T / np.sqrt(own.values)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(deviation), pa.array(list(scores), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.select("vec_id", "x").mapInArrow(whitened, f"vec_id {kind}, deviation long, whitened array<double>")


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding in whole steps, of all sound rows.

    Rows whose embedding is null or holds null or non-finite numbers are left
    out. Shorter embeddings count as if zeros followed.
    """
    sound = vectors.where("embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))")
    size = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return sound.select("vec_id", F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding"))).alias("x"))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every sound row of ``vectors`` (vec_id, embedding), whitened.

    The mean and the covariance are those of the distinct vectors, so repeated
    ones weigh no more than others; each row still gets its result. Returns one
    row per vector and component, from 1 by falling variance: ``n`` distinct
    vectors, the vector's ``deviation`` from their mean, its ``whitened``
    coordinate, the share of the variance ``explained``, and ``identity_error``,
    how far the covariance of the whitened vectors is from the identity.
    Components without variance have no rows, and so an empty table has none.
    Other columns are ignored.
    """
    rows = cut_lineage(scaled(vectors))
    distinct = cut_lineage(rows.select("x").where(F.size("x") > 0).distinct())
    result = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(vectors.schema["vec_id"].dataType.simpleString())
    if distinct.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    n, sums, spread = covariance(distinct, "x")
    model = Whitening(n, sums, *leading_components(spread, components), float(np.trace(spread)))
    if not len(model.values):
        return vectors.sparkSession.createDataFrame([], result)
    error = np.abs(covariance(model.apply(distinct.withColumn("vec_id", F.lit(0))), "whitened")[2] - np.eye(len(model.values))).max()
    shares = F.array(*map(F.lit, map(float, model.values / model.variance)))
    return model.apply(rows).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
