"""Level lists: JSON text codecs and display ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthbook.functions.book import col

LEVELS_DDL = "array<array<double>>"


def is_one_value(text: Column | str) -> Column:
    """True when the text is one JSON value with nothing behind it.

    The parser stops after the first value. Put into an array before a digest
    of the text, which the text itself cannot hold, a single value is followed
    by that digest and anything else is not.
    """
    mark = F.md5(col(text).cast("binary"))
    items = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(items, "$[1]", "string") == mark, F.lit(False))


def decode(text: Column | str) -> Column:
    """Parse JSON text into nested arrays of doubles.

    Order, extra elements and JSON nulls are kept. Null text, and text that is
    not an array of arrays of numbers and nulls (numbers written as strings
    included), gives null.

    The text is parsed once, as a field of an object with an end mark behind it.
    Level lists hold no quotes, so only text that is one whole value lets the
    parser reach the mark.
    """
    text = col(text)
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit('{"levels":'), text, F.lit(',"end":1}')), f"struct<levels {LEVELS_DDL}, end int>", strict)
    return F.when(~F.contains(text, F.lit('"')), F.transform(F.array(parsed), lambda p: F.when(p["end"] == 1, p["levels"]))[0])


def encode(levels: Column | str) -> Column:
    """JSON text of a level list; a null list gives null text."""
    return F.to_json(col(levels))


def _by_price(descending: bool):
    """Comparator on level prices; levels without a price sort last."""

    def compare(a: Column, b: Column) -> Column:
        pa, pb = F.get(a, 0), F.get(b, 0)
        first, second = (pb, pa) if descending else (pa, pb)
        return (
            F.when(pa.isNull() & pb.isNull(), F.lit(0))
            .when(pa.isNull(), F.lit(1))
            .when(pb.isNull(), F.lit(-1))
            .when(first < second, F.lit(-1))
            .when(first > second, F.lit(1))
            .otherwise(F.lit(0))
        )

    return compare


def sort_bids(side: Column | str) -> Column:
    """Bids by descending price; equal prices keep their order (the sort is stable)."""
    return F.array_sort(col(side), _by_price(descending=True))


def sort_asks(side: Column | str) -> Column:
    """Asks by ascending price; equal prices keep their order (the sort is stable)."""
    return F.array_sort(col(side), _by_price(descending=False))


def cumulative_points(side: Column | str) -> Column:
    """For each level, a struct of level index, price, volume and the running
    volume from the first level through it; null from the first null volume on."""
    side = col(side)
    return F.transform(
        side,
        lambda level, i: F.struct(
            i.cast("int").alias("level"),
            F.get(level, 0).alias("price"),
            F.get(level, 1).alias("volume"),
            F.aggregate(F.slice(side, 1, i + 1), F.lit(0.0), lambda acc, x: acc + F.get(x, 1)).alias(
                "cum_volume"
            ),
        ),
    )
