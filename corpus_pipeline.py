"""From raw documents to packed training sequences.

Five stages, each a DataFrame in and a DataFrame out, written as Parquet in
between. The first four return the columns of ``documents``; the last returns
token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm import jaccard, packing, personal, quality, queries, toxicity
from depthbook.llm.common import read_table
from depthbook.session import new_run_folder

#: Documents with at least this probability of being toxic go.
TOXIC = 0.7
#: Documents with less than this probability of good quality go.
GOOD = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that a classifier of confirmed cases finds toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those whose statistics mark them as poor."""
    labels = read_table(spark, sf_dir, "labels").where("quality is not null").select("doc_id", "quality")
    rows = docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    model = quality.fit_quality(queries.cut_lineage(rows).join(labels, "doc_id"))
    return docs.where(model.score(quality.statistics_of(F.col("text"))) >= GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = queries.cut_lineage(jaccard.document_groups(docs).where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(F.broadcast(copies) if copies.count() <= jaccard.BROADCAST_IDS else copies, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind."""
    redacted = docs.withColumn("text", personal.redact(F.col("text"), personal.fit_trees(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of every document, placed in sequences of 2,048."""
    return packing.pack(docs, queries.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is kept in the session's checkpoint folder."""
    folder, docs = new_run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
