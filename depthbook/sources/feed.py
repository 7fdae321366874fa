"""Raw JSON feed messages: well-formedness, fields and feed timestamps.

Each payload is parsed once into a VARIANT to check its shape (an object with a
string symbol, and sides that are arrays of numeric levels), and once with a
fixed struct schema for the values, so numbers are read as Java parses them.
Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.functions.book import col
from depthbook.functions.levels import LEVELS_DDL, is_one_value

# Variant type of a side that is an array whose items are null or arrays of
# numbers and nulls (VOID marks an empty array or a null).
_NUMBER = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)"
_SIDE_SHAPE = rf"^(VOID|ARRAY<(VOID|ARRAY<{_NUMBER}>)>)$"

# Accepted feed time text: date, 'T', time, optional 1-6 digit fraction, then
# 'Z', 'z', '+HH:MM', '-HH:MM', '+HHMM', '-HHMM' or nothing.
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?([Zz]|[+-]\d{2}:?\d{2})?\z"

PAYLOAD_DDL = f"struct<symbol string, timestamp string, bids {LEVELS_DDL}, asks {LEVELS_DDL}>"


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_variant(payload: Column | str) -> Column:
    """The payload as a VARIANT; null when it is not one JSON value."""
    return F.when(is_one_value(payload), F.try_parse_json(col(payload)))


def well_formed(v: Column | str) -> Column:
    """True when the parsed payload ``v`` is an object with a string 'symbol'
    whose 'bids' and 'asks', when present and not null, are arrays of null or
    numeric levels."""
    v = col(v)
    side_ok = [F.coalesce(_variant_type(v, f"$.{s}"), F.lit("VOID")).rlike(_SIDE_SHAPE) for s in ("bids", "asks")]
    return F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT<")
        & (_variant_type(v, "$.symbol") == F.lit("STRING"))
        & side_ok[0]
        & side_ok[1],
        F.lit(False),
    )


def timestamp_text(v: Column | str) -> Column:
    """The parsed payload's 'timestamp' when it is a JSON string, else null."""
    v = col(v)
    return F.when(_variant_type(v, "$.timestamp") == F.lit("STRING"), F.variant_get(v, "$.timestamp", "string"))


def parse_feed_time(text: Column | str) -> Column:
    """Instant of an ISO feed time; 'Z', 'z' and no zone mean UTC, numeric
    offsets are honoured, and any other text or an impossible time gives null."""
    text = col(text)
    ok = text.rlike(_ISO)
    base = F.regexp_extract(text, _ISO, 1)
    fraction = F.rpad(F.regexp_extract(text, _ISO, 3), 6, "0")
    zone = F.regexp_extract(text, _ISO, 4)
    offset = (
        F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(base, F.lit("."), fraction, offset)
    return F.when(ok, F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def parse_feed_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message: symbol, feed time, sides and parse_error.

    A malformed payload gets parse_error 'malformed' and nulls elsewhere.
    Replays are exact copies, so they collapse on the full row.
    """
    distinct = messages.select("msg_id", "received_at", "payload").distinct()
    checked = distinct.withColumn("_v", parse_variant("payload")).withColumn("_good", well_formed("_v"))
    good = F.col("_good")
    parsed = F.from_json("payload", PAYLOAD_DDL)
    return checked.select(
        "msg_id",
        "received_at",
        F.when(good, parsed["symbol"]).alias("symbol"),
        F.when(good, parse_feed_time(timestamp_text("_v"))).alias("timestamp"),
        F.when(good, parsed["bids"]).alias("bids"),
        F.when(good, parsed["asks"]).alias("asks"),
        F.when(~good, F.lit("malformed")).alias("parse_error"),
    )


def normalize_timestamps(messages: DataFrame) -> DataFrame:
    """``msg_id``, the raw feed time text of well-formed payloads, and its instant."""
    distinct = messages.select("msg_id", "payload").distinct()
    parsed = distinct.withColumn("_v", parse_variant("payload"))
    text = F.when(well_formed("_v"), timestamp_text("_v"))
    return parsed.select("msg_id", text.alias("ts_text")).withColumn("ts", parse_feed_time("ts_text"))
