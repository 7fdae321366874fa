"""Feed data quality: symbol variants and holes in the rollup history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.operators.ticks import MAX_SYMBOL_LENGTH
from depthbook.session import cut_lineage

# Characters a feed writes in place of the ASCII slash of a trading pair.
FULL_WIDTH_SLASH = "／"
# Separator between a listed symbol and a suffix appended to it.
SUFFIX_SEPARATOR = "-"


def canonical_text(symbol: Column | str) -> Column:
    """Symbol text with surrounding spaces removed, upper case and ASCII slash."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(F.trim(F.translate(s, FULL_WIDTH_SLASH, "/")))


def symbol_variants(snapshots: DataFrame) -> DataFrame:
    """Every distinct feed symbol with its canonical form and snapshot count.

    The canonical form fixes case, surrounding spaces and a full-width slash. A
    name longer than a stored symbol may be maps to the longest of its prefixes
    ending before a '-' that is itself a canonical symbol of normal length. The
    names are counted first, so the matching runs over one row per name: the
    prefixes are exploded and equi-joined with the short names, never compared
    pairwise. The counts (one row per name) are checkpointed when this function
    is called, so the snapshots are read once although the counts are used
    three times.
    """
    counts = (
        snapshots.select("snapshot_id", "symbol")
        .distinct()
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .withColumn("_text", canonical_text("symbol"))
        .transform(cut_lineage)
    )
    listed = (
        counts.filter(F.char_length("_text") <= MAX_SYMBOL_LENGTH).select(F.col("_text").alias("_prefix")).distinct()
    )
    long_names = counts.filter(F.char_length("_text") > MAX_SYMBOL_LENGTH).select("symbol", "_text")
    parts = F.split("_text", SUFFIX_SEPARATOR)
    prefixes = long_names.filter(F.size(parts) > 1).select(
        "symbol",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(parts) - 1),
                lambda n: F.array_join(F.slice(parts, 1, n), SUFFIX_SEPARATOR),
            )
        ).alias("_prefix"),
    )
    matched = (
        prefixes.join(listed, on="_prefix", how="inner")
        .groupBy("symbol")
        .agg(F.max_by("_prefix", F.char_length("_prefix")).alias("_base"))
    )
    canonical = F.coalesce("_base", "_text")
    return (
        counts.join(matched, on="symbol", how="left")
        .select("symbol", canonical.alias("canonical"), "snapshots")
        .withColumn("is_variant", F.col("symbol") != F.col("canonical"))
    )


def rollup_gaps(rollups: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive stored rollups of a symbol.

    One row per gap: the first missing minute, the next minute present, and the
    number of minutes missing. A symbol's rollups are at most one per minute, so
    each window partition is bounded by the time span, not by the tick volume.
    """
    w = Window.partitionBy("symbol").orderBy("minute_bucket")
    following = F.lead("minute_bucket").over(w)
    steps = rollups.select("symbol", "minute_bucket", following.alias("_next"))
    minutes = ((F.unix_micros("_next") - F.unix_micros("minute_bucket")) / F.lit(60_000_000)).cast("long") - 1
    return steps.filter(F.col("_next").isNotNull()).select(
        "symbol",
        (F.col("minute_bucket") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        F.col("_next").alias("gap_end"),
        minutes.alias("missing_minutes"),
    ).filter(F.col("missing_minutes") > 0)
