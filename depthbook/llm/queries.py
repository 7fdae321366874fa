"""The corpus operators over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm import bytepairs, conversations, embeddings, fingerprints, jaccard, packing, quality, search, sharding, subwords, toxicity, whitening
from depthbook.llm.common import cut_lineage, fold, following, read_table

#: A score from which a document counts as one of the class.
LIKELY = 0.7


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judged(held_out: Column, score: Column) -> list[Column]:
    return [F.col("doc_id"), held_out.alias("held_out"), score.alias("score")]


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    held_out = fold(F.col("doc_id"), 4) == 2
    rows = cut_lineage(read_table(spark, tables_dir, "documents").select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(rows.where(~held_out).join(labels, "doc_id"))
    return rows.select(*judged(held_out, model.score(F.col("statistics")))).withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return docs.select(*judged(held_out, model.score(F.col("text")))).withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at most 32 MiB of text each."""
    return sharding.shard(read_table(spark, tables_dir, "documents"), 32 << 20)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one repeats, as one training text."""
    return conversations.render_chats(read_table(spark, tables_dir, "conversations"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2,048."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.document_groups(read_table(spark, tables_dir, "documents"), size=4, percent=85)


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    vocabulary = bytepairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bytepairs.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bytepairs.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each
    other and with the next document.

    The copy ends in the beginning of the next document, a quarter of its
    length, which shows how well fingerprints measure a known change.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = cut_lineage(docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprints.fingerprint(F.col("text")).alias("fingerprint")))
    order = following(prints, "doc_id")
    changed = (F.col("n_chars") / 4).cast("int")
    wanted = order.join(prints.select("doc_id", "n_chars"), "doc_id").select(F.col("doc_id").alias("for_id"), F.col("next").alias("doc_id"), changed.alias("changed"))
    heads = docs.join(wanted, "doc_id").join(prints.select("doc_id", F.col("fingerprint").alias("next_fingerprint")), "doc_id").select(
        F.col("for_id").alias("doc_id"), F.expr("substring(text, 1, changed)").alias("head"), "next_fingerprint")
    edited = (
        docs.join(prints, "doc_id").join(heads, "doc_id")
        .withColumn("edited", F.concat(F.expr("substring(text, 1, int(n_chars) - int(n_chars / 4))"), "head"))
        .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    )
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where its text has leaked."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded into pieces and decoded again."""
    model = subwords.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = subwords.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    decoded = subwords.decode(encoded.drop("text"), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading components, whitened."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
