"""Chat transcripts from logs that repeat each conversation as it grows.

Chat services often log the whole conversation at every turn, so one exchange
appears as many conversations, each the beginning of the next. A running hash
over the turns gives every beginning an identity of its own; a conversation
whose whole hash is the beginning of a longer one is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.llm.common import cut_lineage

BEGINNING = ["n_turns", "hash_1", "hash_2"]


def turn_hashes() -> list[Column]:
    """Two hashes of a turn's role and text, which tell nulls from other values."""
    nulls = F.col("role").isNull(), F.col("text").isNull()
    return [F.xxhash64("role", "text", *nulls).alias("h1"), F.xxhash64("text", "role", F.lit(1), *nulls).alias("h2")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns`` (conv_id, turn, role, text) that begin no longer one.

    Returns conv_id, n_turns and copies: of equal conversations the smallest
    id stands for all. Turns are ordered by turn, role and text; exact repeats
    within a conversation count once, and rows without conv_id are ignored.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *turn_hashes(), "role", F.length("text").alias("size"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "size", "h1", "h2")
    content = F.struct("turn", "h1", "h2")
    distinct = turns.withColumn("again", F.coalesce(content.eqNullSafe(F.lag(content).over(order)), F.lit(False))).where("not again")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beginnings = cut_lineage(
        distinct.withColumn("n_turns", F.row_number().over(order)).withColumn("last", F.lead(F.lit(1)).over(order).isNull())
        .select("conv_id", "n_turns", "last", F.bit_xor(F.xxhash64("n_turns", "h1")).over(running).alias("hash_1"), F.bit_xor(F.xxhash64("n_turns", "h2")).over(running).alias("hash_2")))
    whole = beginnings.where("last").groupBy(*BEGINNING).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = beginnings.where("not last").select(*BEGINNING).distinct()
    return whole.join(longer, BEGINNING, "left_anti").select("conv_id", "n_turns", "copies")


def render_chats(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>\n") -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, copies, text.

    Each turn is written as opening, role, line break, text, closing. A null
    role reads ``user`` and a null text is empty. An empty table gives no rows.
    """
    line = F.concat(F.lit(opening), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(closing))
    size = F.length("text")
    texts = (
        turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns", "copies")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", size.alias("size"), *turn_hashes(), line.alias("line")))).alias("lines"))
    )
    return texts.select("conv_id", "n_turns", "copies", F.array_join("lines.line", "").alias("text"))
