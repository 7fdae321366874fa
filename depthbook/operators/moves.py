"""A fitted model of whether a symbol's next mid-price will be higher.

Mid-prices swing around a slowly moving level, so the model looks at how far a
tick lies from the few before it, measured in their own spread. It is a logistic
regression, stored after fitting and loaded again to score later ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.operators.matching import micros
from depthbook.session import cut_lineage

#: Earlier ticks that a tick is compared with.
HISTORY = 3
#: Ticks of one symbol and slice of time are compared in one task.
SLICE = dt.timedelta(hours=1)
#: Distances beyond so many deviations count alike.
FURTHEST = 3.0


def move_features(ticks: DataFrame, history: int = HISTORY, span: dt.timedelta = SLICE) -> DataFrame:
    """``id``, ``symbol``, ``timestamp`` and ``features`` of every tick, with the
    next tick's time (``next_at``) and whether its mid-price is higher (``rises``).

    Features draw on the tick and the ``history`` ones before it, by (timestamp,
    id); they are 0 where there are none. A busy symbol is cut into slices of
    ``span``, each of which begins with the last ticks of the one before. The
    last tick of a slice has no next tick here.
    """
    rows = ticks.select("id", "symbol", "timestamp", F.col("mid_price").cast("double").alias("mid"), F.floor(F.unix_micros("timestamp") / micros(span)).alias("slice"))
    own = Window.partitionBy("symbol", "slice")
    newest = F.row_number().over(own.orderBy(F.desc("timestamp"), F.desc("id")))
    carried = rows.withColumn("age", newest).where(F.col("age") <= history).drop("age").withColumn("slice", F.col("slice") + 1)
    order = own.orderBy("timestamp", "id")
    before, with_own = order.rowsBetween(-history, -1), order.rowsBetween(-history, 0)
    compared = rows.withColumn("own", F.lit(True)).union(carried.withColumn("own", F.lit(False))).select(
        "id", "symbol", "timestamp", "own",
        F.lead("timestamp").over(order).alias("next_at"),
        (F.lead("mid").over(order) > F.col("mid")).alias("rises"),
        *[(F.col("mid") - level).alias(name) for name, level in (("from_level", F.avg("mid").over(before)), ("from_last", F.lag("mid").over(order)))],
        F.stddev_pop("mid").over(with_own).alias("deviation"),
    )

    def bounded(distance: str) -> F.Column:
        steps = F.when(F.col("deviation") > 0, F.col(distance) / F.col("deviation"))
        return F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.coalesce(steps, F.lit(0.0))))

    features = array_to_vector(F.array(bounded("from_level"), bounded("from_last")))
    return compared.where("own").select("id", "symbol", "timestamp", "next_at", "rises", features.alias("features"))


def learn_next_move(ticks: DataFrame, model_path: str, before: dt.datetime) -> None:
    """Fit the model to the ticks whose next tick is before ``before``, and store it at ``model_path``.

    One neutral example of each outcome is added, so that the model knows both:
    with nothing else to learn from it gives one half.
    """
    known = move_features(ticks.where(F.col("timestamp") < F.lit(before))).where(F.col("next_at") < F.lit(before))
    neutral = ticks.sparkSession.createDataFrame([(0.0, [0.0, 0.0]), (1.0, [0.0, 0.0])], "label double, features array<double>")
    examples = known.select(F.col("rises").cast("double").alias("label"), "features").union(neutral.select("label", array_to_vector("features")))
    LogisticRegression(regParam=1e-4).fit(cut_lineage(examples)).write().save(model_path)


def score_next_move(ticks: DataFrame, model_path: str, since: dt.datetime) -> DataFrame:
    """``id``, ``symbol`` and ``p_up``, the stored model's probability of a higher
    next mid-price, for every tick from ``since`` on."""
    scored = LogisticRegressionModel.load(model_path).transform(move_features(ticks).where(F.col("timestamp") >= F.lit(since)))
    return scored.select("id", "symbol", vector_to_array("probability")[1].alias("p_up"))
