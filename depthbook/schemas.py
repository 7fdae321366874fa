"""Fixed schemas of every table the library reads or writes.

Nothing is inferred: readers apply these schemas so that a dirty file fails
loudly instead of silently changing a column's type.
"""

from pyspark.sql import types as T

LEVELS = T.ArrayType(T.ArrayType(T.DoubleType()))
PRICE = T.DecimalType(18, 8)
RATIO = T.DecimalType(8, 4)

BOOK_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
])

BOOK_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

METRIC_FIELDS = [
    T.StructField("best_bid", PRICE),
    T.StructField("best_ask", PRICE),
    T.StructField("spread", PRICE),
    T.StructField("mid_price", PRICE),
    T.StructField("micro_price", PRICE),
    T.StructField("imbalance", RATIO),
]

# Stored ticks as the legacy writer kept them: levels as JSON text.
TICK_LOG = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("timestamp", T.TimestampType()),
     T.StructField("symbol", T.StringType())]
    + METRIC_FIELDS
    + [T.StructField("bids", T.StringType()), T.StructField("asks", T.StringType())]
)

# Ticks as this library computes and stores them: levels as nested arrays.
TICKS = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("timestamp", T.TimestampType()),
     T.StructField("symbol", T.StringType())]
    + METRIC_FIELDS
    + [T.StructField("bids", LEVELS), T.StructField("asks", LEVELS)]
)

ROLLUP_MEASURES = [
    T.StructField("avg_micro_price", PRICE),
    T.StructField("price_volatility", PRICE),
    T.StructField("max_spread", PRICE),
    T.StructField("max_imbalance", RATIO),
    T.StructField("min_imbalance", RATIO),
    T.StructField("avg_imbalance", RATIO),
]

ROLLUPS = T.StructType(
    [T.StructField("minute_bucket", T.TimestampType()),
     T.StructField("symbol", T.StringType())]
    + ROLLUP_MEASURES
)

MINUTE_ROLLUPS = T.StructType([T.StructField("id", T.LongType())] + ROLLUPS.fields)

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
])

TICK_COLUMNS = [f.name for f in TICKS.fields]
ROLLUP_COLUMNS = [f.name for f in ROLLUPS.fields]
MEASURE_COLUMNS = [f.name for f in ROLLUP_MEASURES]

# Emissions of the conflated change feed.
CHANGES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Messages sent to live subscribers, by micro-batch.
SENT = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("batch", T.LongType()),
])
