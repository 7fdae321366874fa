"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthbook.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, whole."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def following(ids: DataFrame, column: str) -> DataFrame:
    """Each id of ``column``, which must be unique, with the next one in order as
    ``next``; the last is followed by the first.

    The order is global, but no task sees more than one range of ids: only the
    first id of each range meets those of the others.
    """
    ranges = cut_lineage(ids.select(column).repartitionByRange(column).withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min(column).alias("first"))
    over_ranges = Window.partitionBy(F.lit(1)).orderBy("range")
    whole = over_ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(over_ranges), F.first("first").over(whole)).alias("first"))
    inside = ranges.withColumn("next", F.lead(column).over(Window.partitionBy("range").orderBy(column)))
    return inside.join(F.broadcast(firsts), "range").select(column, F.coalesce("next", "first").alias("next"))
