"""Display text for numbers and times, as the live pages show them.

Numbers are rounded half away from zero from the stored decimal, written with a
fixed number of places, no thousands separators and a leading '-' when
negative (also when the value rounds to zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.functions.book import col


def magnitude(value: Column | str, places: int) -> Column:
    """|value| rounded half up to ``places`` decimals, as plain digits."""
    return F.round(F.abs(col(value)), places).cast(T.DecimalType(38, places)).cast("string")


def fixed(value: Column | str, places: int) -> Column:
    """``value`` with exactly ``places`` decimals; negative values start with '-'."""
    value = col(value)
    digits = magnitude(value, places)
    return F.when(value < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def signed(value: Column | str, places: int) -> Column:
    """Like :func:`fixed`, with '+' before zero and positive values."""
    value = col(value)
    return F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("+")), magnitude(value, places))


def dollars(value: Column | str, places: int) -> Column:
    """'$' followed by :func:`fixed`."""
    return F.concat(F.lit("$"), fixed(value, places))


def clock_millis(ts: Column | str) -> Column:
    """UTC time of day as 'HH:MM:SS.mmm', milliseconds truncated."""
    return F.date_format(col(ts), "HH:mm:ss.SSS")


def clock_seconds(ts: Column | str) -> Column:
    """UTC time of day as 'HH:MM:SS'."""
    return F.date_format(col(ts), "HH:mm:ss")


def iso_micros(ts: Column | str) -> Column:
    """ISO text with six fractional digits and a '+00:00' offset."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def iso_seconds(ts: Column | str) -> Column:
    """ISO text to whole seconds with a '+00:00' offset."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ssxxx")


# Largest magnitude whose unscaled 8-place decimal is exactly a double, so that
# one division gives the nearest double.
_EXACT_DIVISION_BOUND = 9.0e7


def nearest_double(value: Column | str) -> Column:
    """The double nearest to a stored decimal.

    Small magnitudes convert by one correctly rounded division; larger ones go
    through the decimal text, which Java parses to the nearest double.
    """
    value = col(value)
    return F.when(F.abs(value) < _EXACT_DIVISION_BOUND, value.cast("double")).otherwise(
        value.cast("string").cast("double")
    )
