"""Reference SQL, in the DuckDB dialect, for the queries whose result plain SQL
can state. Tables are views named after the stored tables, times are UTC, and
each constant is named for what it computes. The test suite runs these next to
the Spark queries over the same files and compares the results.

Decimals are rounded the way the stored types round: a double is cast to text
first (its shortest form), then to the decimal type. Means of decimals are
computed exactly on integer units, rounding half away from zero.
"""

# Distinct two-sided snapshots with their first ten levels and the metrics as
# doubles; shared by the per-snapshot queries below.
_METRICS = """
WITH distinct_snapshots AS (
    SELECT DISTINCT ON (snapshot_id) * FROM book_snapshots
), kept AS (
    SELECT snapshot_id, symbol, coalesce(event_time, received_at) AS ts,
           bids[1:10] AS bids, asks[1:10] AS asks
    FROM distinct_snapshots
    WHERE bids IS NOT NULL AND asks IS NOT NULL AND len(bids) > 0 AND len(asks) > 0
), tops AS (
    SELECT *, bids[1][1] AS bp, bids[1][2] AS bq, asks[1][1] AS ap, asks[1][2] AS aq,
           list_reduce(list_prepend(0.0::DOUBLE, list_transform(bids, lambda x: x[2])), lambda a, x: a + x) AS bd,
           list_reduce(list_prepend(0.0::DOUBLE, list_transform(asks, lambda x: x[2])), lambda a, x: a + x) AS ad
    FROM kept
), metrics AS (
    SELECT snapshot_id, symbol, ts, bids, asks,
           bp AS best_bid, ap AS best_ask, ap - bp AS spread, (ap + bp) / 2 AS mid_price,
           CASE WHEN bp IS NULL OR bq IS NULL OR ap IS NULL OR aq IS NULL THEN NULL
                WHEN bq + aq > 0 THEN (bq * ap + aq * bp) / (bq + aq)
                ELSE (ap + bp) / 2 END AS micro_price,
           CASE WHEN bd IS NULL OR ad IS NULL THEN NULL
                WHEN bd + ad > 0 THEN (bd - ad) / (bd + ad)
                ELSE 0.0 END AS imbalance
    FROM tops
), stored AS (
    SELECT *,
           try_cast(CAST(best_bid AS VARCHAR) AS DECIMAL(18,8)) AS d_best_bid,
           try_cast(CAST(best_ask AS VARCHAR) AS DECIMAL(18,8)) AS d_best_ask,
           try_cast(CAST(spread AS VARCHAR) AS DECIMAL(18,8)) AS d_spread,
           try_cast(CAST(mid_price AS VARCHAR) AS DECIMAL(18,8)) AS d_mid_price,
           try_cast(CAST(micro_price AS VARCHAR) AS DECIMAL(18,8)) AS d_micro_price,
           try_cast(CAST(imbalance AS VARCHAR) AS DECIMAL(8,4)) AS d_imbalance
    FROM metrics
), assessed AS (
    SELECT *,
        CASE WHEN length(symbol) > 20 THEN 'symbol_too_long'
             WHEN best_bid IS NULL OR best_ask IS NULL OR spread IS NULL OR mid_price IS NULL
                  OR micro_price IS NULL OR imbalance IS NULL THEN 'missing_value'
             WHEN NOT (isfinite(best_bid) AND isfinite(best_ask) AND isfinite(spread) AND isfinite(mid_price)
                       AND isfinite(micro_price) AND isfinite(imbalance))
                  OR d_best_bid IS NULL OR d_best_ask IS NULL OR d_spread IS NULL OR d_mid_price IS NULL
                  OR d_micro_price IS NULL OR d_imbalance IS NULL THEN 'out_of_range'
        END AS reject_reason
    FROM stored
), ticks AS (
    SELECT snapshot_id AS id, ts AS "timestamp", symbol,
           d_best_bid AS best_bid, d_best_ask AS best_ask, d_spread AS spread,
           d_mid_price AS mid_price, d_micro_price AS micro_price, d_imbalance AS imbalance,
           bids, asks
    FROM assessed WHERE reject_reason IS NULL
)
"""

COMPUTE_TICKS_SQL = _METRICS + "SELECT * FROM ticks"

CONFORM_TICKS_SQL = _METRICS + "SELECT snapshot_id, symbol, reject_reason FROM assessed"

DROP_ONE_SIDED_SQL = _METRICS + "SELECT snapshot_id, symbol FROM kept"

TOP_OF_BOOK_SQL = _METRICS + """
SELECT snapshot_id, bp AS bid_price, bq AS bid_volume, ap AS ask_price, aq AS ask_volume FROM tops"""

BOOK_SPREAD_SQL = _METRICS + "SELECT snapshot_id, spread FROM metrics"

BOOK_MID_PRICE_SQL = _METRICS + "SELECT snapshot_id, mid_price FROM metrics"

BOOK_MICRO_PRICE_SQL = _METRICS + "SELECT snapshot_id, micro_price FROM metrics"

DEPTH_VOLUME_SQL = _METRICS + """
SELECT snapshot_id, bd AS bid_depth, ad AS ask_depth, bd + ad AS total_depth FROM tops"""

BOOK_IMBALANCE_SQL = _METRICS + "SELECT snapshot_id, imbalance FROM metrics"

STAMP_TICKS_SQL = """
SELECT DISTINCT snapshot_id, coalesce(event_time, received_at) AS "timestamp", event_time IS NULL AS stamped
FROM book_snapshots"""

DEDUPE_SNAPSHOT_REPLAYS_SQL = "SELECT DISTINCT ON (snapshot_id) * FROM book_snapshots"

TRUNCATE_DEPTH_SQL = """
SELECT DISTINCT ON (snapshot_id) snapshot_id, bids[1:10] AS bids, asks[1:10] AS asks FROM book_snapshots"""

# Exact decimal mean, in units of the last place, rounded half away from zero.
_ROLLUP_MEASURES = """
    CAST(sign(sum(CAST(micro_price AS DECIMAL(38,8)) * 100000000)::HUGEINT)
         * ((2 * abs(sum(CAST(micro_price AS DECIMAL(38,8)) * 100000000)::HUGEINT) + count(micro_price))
            // (2 * count(micro_price))) AS DECIMAL(38,0)) / 100000000 AS avg_micro_price,
    CAST(coalesce(stddev_samp(micro_price::DOUBLE), 0) AS DECIMAL(18,8)) AS price_volatility,
    max(spread) AS max_spread,
    max(imbalance) AS max_imbalance,
    min(imbalance) AS min_imbalance,
    CAST(sign(sum(CAST(imbalance AS DECIMAL(38,4)) * 10000)::HUGEINT)
         * ((2 * abs(sum(CAST(imbalance AS DECIMAL(38,4)) * 10000)::HUGEINT) + count(imbalance))
            // (2 * count(imbalance))) AS DECIMAL(38,0)) / 10000 AS avg_imbalance
"""

_ROLLUP_TYPES = """
SELECT minute_bucket, symbol,
       CAST(avg_micro_price AS DECIMAL(18,8)) AS avg_micro_price, price_volatility,
       CAST(max_spread AS DECIMAL(18,8)) AS max_spread,
       CAST(max_imbalance AS DECIMAL(8,4)) AS max_imbalance,
       CAST(min_imbalance AS DECIMAL(8,4)) AS min_imbalance,
       CAST(avg_imbalance AS DECIMAL(8,4)) AS avg_imbalance
"""

MINUTE_ROLLUPS_SQL = (
    "WITH r AS (SELECT date_trunc('minute', \"timestamp\") AS minute_bucket, symbol,"
    + _ROLLUP_MEASURES
    + " FROM tick_log GROUP BY ALL)"
    + _ROLLUP_TYPES
    + " FROM r"
)

MINUTE_ROLLUPS_FROM_SNAPSHOTS_SQL = (
    _METRICS
    + ", r AS (SELECT date_trunc('minute', \"timestamp\") AS minute_bucket, symbol,"
    + _ROLLUP_MEASURES
    + " FROM ticks GROUP BY ALL)"
    + _ROLLUP_TYPES
    + " FROM r"
)

UPSERT_ROLLUPS_SQL = (
    "WITH r AS (SELECT date_trunc('minute', \"timestamp\") AS minute_bucket, symbol,"
    + _ROLLUP_MEASURES
    + " FROM tick_log GROUP BY ALL), updates AS ("
    + _ROLLUP_TYPES
    + """ FROM r)
SELECT * FROM updates
UNION ALL
SELECT minute_bucket, symbol, avg_micro_price, price_volatility, max_spread, max_imbalance, min_imbalance, avg_imbalance
FROM minute_rollups m
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.minute_bucket = m.minute_bucket AND u.symbol = m.symbol)"""
)

LATEST_PER_SYMBOL_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id DESC) AS rn FROM tick_log
) WHERE rn = 1"""

LATEST_TICKS_ALL_SYMBOLS_SQL = """
SELECT CAST(rn AS INTEGER) AS rank, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id DESC) AS rn FROM tick_log
) WHERE rn <= 15"""

LATEST_TICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, *
FROM tick_log WHERE symbol = 'QXRZ/USD'
ORDER BY "timestamp" DESC, id DESC LIMIT 15"""

FOR_SYMBOLS_SQL = "SELECT id, symbol FROM tick_log WHERE symbol IN ('QXRZ/USD', 'ZNBK/USD')"

SINCE_LOOKBACK_SQL = """
SELECT id, symbol, "timestamp" FROM tick_log WHERE "timestamp" >= TIMESTAMPTZ '2026-03-01 23:59:00+00'"""

EXPIRE_TICKS_SQL = "SELECT * FROM tick_log WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-01 23:00:30+00'"

EXPIRE_ROLLUPS_SQL = "SELECT * FROM minute_rollups WHERE minute_bucket >= TIMESTAMPTZ '2026-03-01 00:00:30+00'"

PRESSURE_SIDE_SQL = "SELECT id, imbalance, CASE WHEN imbalance >= 0 THEN 'buy' ELSE 'sell' END AS side FROM tick_log"

# Whole milliseconds since the epoch, the fraction dropped.
_HEALTH_CLOCK_MS = "(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:03+00') // 1000)"

FEED_LATENCY_SQL = f"""
SELECT id, symbol, abs({_HEALTH_CLOCK_MS} - (epoch_us("timestamp") // 1000)) AS latency_ms FROM tick_log"""

FEED_HEALTH_SQL = f"""
SELECT symbol, id, abs({_HEALTH_CLOCK_MS} - (epoch_us("timestamp") // 1000)) AS latency_ms,
       CASE WHEN abs({_HEALTH_CLOCK_MS} - (epoch_us("timestamp") // 1000)) > 5000 THEN 'ERR' ELSE 'OK' END AS status
FROM ({LATEST_PER_SYMBOL_SQL})"""

WATCHED_SYMBOLS_SQL = """
SELECT symbol, count(DISTINCT subscriber_id) AS watchers FROM subscriptions
WHERE opened_at <= TIMESTAMPTZ '2026-03-02 03:00:00+00'
  AND (closed_at IS NULL OR TIMESTAMPTZ '2026-03-02 03:00:00+00' < closed_at)
GROUP BY symbol"""

ROUTE_TO_SUBSCRIBERS_SQL = f"""
SELECT DISTINCT t.symbol, t.id, s.subscriber_id
FROM ({LATEST_PER_SYMBOL_SQL}) t JOIN subscriptions s ON s.symbol = t.symbol
WHERE s.opened_at <= t."timestamp" AND (s.closed_at IS NULL OR t."timestamp" < s.closed_at)"""

_RECENT = """
SELECT * EXCLUDE (id, age), CAST(count(*) OVER (PARTITION BY symbol) - age + 1 AS INTEGER) AS pos FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_bucket DESC) AS age FROM minute_rollups
) WHERE age <= 60"""

RECENT_ROLLUPS_SQL = _RECENT

ROLLUP_EXTREMES_SQL = f"""
SELECT symbol,
       CAST(max(coalesce(price_volatility, 0)) AS DECIMAL(18,8)) AS max_volatility,
       CAST(max(coalesce(max_spread, 0)) AS DECIMAL(18,8)) AS max_spread,
       CAST(max(coalesce(max_imbalance, 0)) AS DECIMAL(8,4)) AS max_buy,
       CAST(min(coalesce(min_imbalance, 0)) AS DECIMAL(8,4)) AS max_sell
FROM ({_RECENT}) GROUP BY symbol"""

PRICE_IMBALANCE_SERIES_SQL = f"""
SELECT symbol, minute_bucket, avg_micro_price, avg_imbalance,
       CASE WHEN avg_imbalance >= 0 THEN 'buy' ELSE 'sell' END AS side, pos
FROM ({_RECENT})"""

HEALTH_BOARD_SQL = f"""
SELECT symbol, id, "timestamp", mid_price, micro_price, spread, imbalance,
       CASE WHEN imbalance >= 0 THEN 'buy' ELSE 'sell' END AS side,
       abs({_HEALTH_CLOCK_MS} - (epoch_us("timestamp") // 1000)) AS latency_ms,
       CASE WHEN abs({_HEALTH_CLOCK_MS} - (epoch_us("timestamp") // 1000)) > 5000 THEN 'ERR' ELSE 'OK' END AS status
FROM ({LATEST_PER_SYMBOL_SQL})"""


def _rollups_of(source: str) -> str:
    return (
        "SELECT minute_bucket, symbol, avg_micro_price, price_volatility, max_spread, max_imbalance, min_imbalance, "
        "avg_imbalance FROM (WITH r AS (SELECT date_trunc('minute', \"timestamp\") AS minute_bucket, symbol,"
        + _ROLLUP_MEASURES
        + f" FROM ({source}) GROUP BY ALL)"
        + _ROLLUP_TYPES
        + " FROM r)"
    )


def _upsert_into_stored(updates: str) -> str:
    return f"""
WITH updates AS ({updates})
SELECT * FROM updates
UNION ALL
SELECT minute_bucket, symbol, avg_micro_price, price_volatility, max_spread, max_imbalance, min_imbalance, avg_imbalance
FROM minute_rollups m
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.minute_bucket = m.minute_bucket AND u.symbol = m.symbol)"""


REFRESH_ROLLUPS_SQL = _upsert_into_stored(
    _rollups_of("SELECT * FROM tick_log WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-01 23:59:00+00'")
)

BACKFILL_ROLLUPS_SQL = _upsert_into_stored(
    "SELECT * FROM ("
    + _rollups_of("SELECT * FROM tick_log WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-01 23:00:00+00'")
    + ") WHERE minute_bucket >= TIMESTAMPTZ '2026-03-01 23:00:30+00'"
)

RECONCILE_ROLLUPS_SQL = f"""
WITH fresh AS ({_rollups_of("SELECT * FROM tick_log")}),
stored AS (
    SELECT * FROM minute_rollups
    WHERE minute_bucket BETWEEN (SELECT min(minute_bucket) FROM fresh) AND (SELECT max(minute_bucket) FROM fresh)
)
SELECT coalesce(s.minute_bucket, f.minute_bucket) AS minute_bucket, coalesce(s.symbol, f.symbol) AS symbol,
       CASE WHEN s.symbol IS NULL THEN 'missing'
            WHEN f.symbol IS NULL THEN 'no_ticks'
            WHEN s.avg_micro_price = f.avg_micro_price AND s.max_spread = f.max_spread
                 AND s.max_imbalance = f.max_imbalance AND s.min_imbalance = f.min_imbalance
                 AND s.avg_imbalance = f.avg_imbalance
                 AND abs(s.price_volatility - f.price_volatility) <= 0.00000001 THEN 'match'
            ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN fresh f ON s.minute_bucket = f.minute_bucket AND s.symbol = f.symbol"""

# Accepted snapshot ticks with their landing time, for the arrival-order queries.
_TICKS_LANDED = _METRICS + """, landed AS (
    SELECT t.*, s.received_at FROM ticks t
    JOIN (SELECT DISTINCT snapshot_id, received_at FROM book_snapshots) s ON s.snapshot_id = t.id
), scanned AS (
    SELECT *, max(epoch_us("timestamp")) OVER (
        ORDER BY received_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_us
    FROM landed
), late AS (
    SELECT id, symbol, "timestamp", received_at, (high_us - 60000000) - epoch_us("timestamp") AS lag_us
    FROM scanned WHERE epoch_us("timestamp") <= high_us - 60000000
)
"""

LATE_ARRIVALS_SQL = _TICKS_LANDED + "SELECT * FROM late"

REPAIR_LATE_BUCKETS_SQL = (
    _TICKS_LANDED
    + ", late_keys AS (SELECT DISTINCT date_trunc('minute', \"timestamp\") AS mb, symbol FROM late)"
    + " SELECT * FROM ("
    + _rollups_of("SELECT * FROM ticks")
    + ") r WHERE EXISTS (SELECT 1 FROM late_keys k WHERE k.mb = r.minute_bucket AND k.symbol = r.symbol)"
)

# The last cycle covering a bucket: refresh k (1..4320) at start + 5k s covers
# buckets from its minute minus one minute; the backfill at start covers the
# hour before. Each bucket keeps the ticks landed by that cycle.
ROLLUP_REFRESH_REPLAY_SQL = (
    _TICKS_LANDED
    + """, clocked AS (
    SELECT *, epoch_us(date_trunc('minute', "timestamp")) AS b_us,
           epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS s_us
    FROM landed
), covered AS (
    SELECT *, least((b_us + 120000000 - s_us - 1) // 5000000, 4320) AS k FROM clocked
), visible AS (
    SELECT * FROM covered
    WHERE epoch_us(received_at) <= CASE
        WHEN b_us + 120000000 - s_us > 0 AND k >= 1 THEN s_us + k * 5000000
        WHEN b_us >= s_us - 3600000000 THEN s_us
        ELSE NULL END
)
"""
    + _rollups_of("SELECT * FROM visible")
)

INGEST_SNAPSHOT_FILES_SQL = COMPUTE_TICKS_SQL

RETENTION_PURGE_SQL = """
SELECT 'tick_log' AS table_name,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-01 23:00:30+00') AS kept,
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-01 23:00:30+00') AS removed
FROM tick_log
UNION ALL
SELECT 'minute_rollups',
       count(*) FILTER (WHERE minute_bucket >= TIMESTAMPTZ '2026-03-01 00:00:30+00'),
       count(*) FILTER (WHERE minute_bucket < TIMESTAMPTZ '2026-03-01 00:00:30+00')
FROM minute_rollups"""

ROLLUP_GAPS_SQL = """
SELECT symbol, minute_bucket + INTERVAL 1 MINUTE AS gap_start, nxt AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(minute_bucket)) // 60000000 - 1 AS BIGINT) AS missing_minutes
FROM (SELECT symbol, minute_bucket, lead(minute_bucket) OVER (PARTITION BY symbol ORDER BY minute_bucket) AS nxt
      FROM minute_rollups)
WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(minute_bucket)) // 60000000 - 1 > 0"""


def _fixed(column: str, places: int, plus: bool = False) -> str:
    """Text of a decimal rounded half away from zero to ``places``, '-' when negative."""
    digits = f"CAST(CAST(round(abs({column}), {places}) AS DECIMAL(38,{places})) AS VARCHAR)"
    positive = f"'+' || {digits}" if plus else digits
    return f"CASE WHEN {column} < 0 THEN '-' || {digits} ELSE {positive} END"


TICK_REPORT_SQL = f"""
SELECT id, strftime("timestamp", '%H:%M:%S.%g') AS time_text,
       '$' || {_fixed('best_bid', 2)} AS bid_text,
       '$' || {_fixed('best_ask', 2)} AS ask_text,
       '$' || {_fixed('spread', 4)} AS spread_text,
       {_fixed('imbalance', 3, plus=True)} AS imbalance_text
FROM tick_log"""

ROLLUP_REPORT_SQL = f"""
SELECT symbol, minute_bucket, CAST(age AS INTEGER) AS pos, strftime(minute_bucket, '%H:%M:%S') AS time_text,
       '$' || {_fixed('avg_micro_price', 2)} AS price_text,
       {_fixed('price_volatility', 4)} AS volatility_text,
       {_fixed('max_spread', 4)} AS spread_text,
       {_fixed('max_imbalance', 4)} AS max_imbalance_text,
       {_fixed('min_imbalance', 4)} AS min_imbalance_text
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_bucket DESC) AS age FROM minute_rollups)
WHERE age <= 60"""

READ_BOOK_SNAPSHOTS_SQL = "SELECT * FROM book_snapshots"

# However the stream splits its input, the tick table ends equal to the ticks
# computed in one batch.
STREAM_TICKS_SQL = COMPUTE_TICKS_SQL

# The last emission of each symbol is its newest tick.
STREAM_LATEST_CHANGES_SQL = f'SELECT symbol, id, "timestamp" FROM ({LATEST_PER_SYMBOL_SQL})'

# Canonical symbols: trimmed, upper case, ASCII slash; a name longer than 20
# characters maps to its longest '-'-bounded prefix that is a listed name.
SYMBOL_VARIANTS_SQL = """
WITH counts AS (
    SELECT symbol, count(*) AS snapshots, upper(trim(replace(symbol, '／', '/'))) AS text
    FROM (SELECT DISTINCT snapshot_id, symbol FROM book_snapshots) GROUP BY symbol
), listed AS (
    SELECT DISTINCT text AS prefix FROM counts WHERE length(text) <= 20
), prefixes AS (
    SELECT symbol, array_to_string(string_split(text, '-')[1:n], '-') AS prefix
    FROM counts, range(1, len(string_split(text, '-'))) AS r(n)
    WHERE length(text) > 20
), matched AS (
    SELECT p.symbol, arg_max(p.prefix, length(p.prefix)) AS base
    FROM prefixes p JOIN listed l ON l.prefix = p.prefix GROUP BY p.symbol
)
SELECT c.symbol, coalesce(m.base, c.text) AS canonical, c.snapshots,
       c.symbol <> coalesce(m.base, c.text) AS is_variant
FROM counts c LEFT JOIN matched m ON m.symbol = c.symbol"""


# Each tick's outcome is the newest tick of its symbol in the minute after it.
PRESSURE_OUTCOMES_SQL = """
WITH outcomes AS (
    SELECT t.id, t.symbol, CASE WHEN t.imbalance >= 0 THEN 'buy' ELSE 'sell' END AS side,
           arg_max(n.mid_price, (n."timestamp", n.id)) - t.mid_price AS change
    FROM tick_log t LEFT JOIN tick_log n
      ON n.symbol = t.symbol AND n."timestamp" > t."timestamp" AND n."timestamp" <= t."timestamp" + INTERVAL 1 MINUTE
    GROUP BY t.id, t.symbol, t.imbalance, t.mid_price
), counted AS (
    SELECT symbol, side, count(*) AS ticks, count(*) FILTER (change > 0) AS rose, count(*) FILTER (change < 0) AS fell,
           count(*) FILTER (change = 0) AS unchanged, CAST(sum(change) * 100000000 AS HUGEINT) AS units, count(change) AS n
    FROM outcomes GROUP BY symbol, side
)
SELECT symbol, side, ticks, rose, fell, unchanged,
       CASE WHEN n > 0 THEN CAST(CAST(sign(units) * ((abs(units) * 2 + n) // (2 * n)) AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(20, 8)) END AS avg_change
FROM counted"""

# Sound levels of each side from the best price on, with the value taken before each.
MARKET_ORDER_COST_SQL = """
WITH books AS (
    SELECT DISTINCT snapshot_id, symbol, bids, asks FROM book_snapshots
), levels AS (
    SELECT snapshot_id, 'buy' AS side, unnest(asks) AS level, 1 AS direction FROM books
    UNION ALL SELECT snapshot_id, 'sell', unnest(bids), -1 FROM books
), sound AS (
    SELECT snapshot_id, side, level[1] AS price, level[2] AS volume, direction FROM levels
    WHERE level[1] > 0 AND level[2] > 0 AND isfinite(level[1]) AND isfinite(level[2])
), eaten AS (
    SELECT *, coalesce(sum(price * volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           first_value(price) OVER w AS best
    FROM sound WINDOW w AS (PARTITION BY snapshot_id, side ORDER BY price * direction, volume)
), ratios AS (
    SELECT snapshot_id, side, 50000 / sum(least(volume, (50000 - before) / price)) / any_value(best) AS ratio
    FROM eaten WHERE before < 50000 GROUP BY snapshot_id, side HAVING sum(price * volume) >= 50000
)
SELECT b.symbol, s.side, count(*) AS books, count(ratio) AS filled, avg(ratio) AS avg_ratio,
       CASE s.side WHEN 'buy' THEN max(ratio) ELSE min(ratio) END AS worst_ratio
FROM books b CROSS JOIN (VALUES ('buy'), ('sell')) s(side) LEFT JOIN ratios r ON r.snapshot_id = b.snapshot_id AND r.side = s.side
GROUP BY b.symbol, s.side"""

# Each tick counts until the next one, for five seconds at most; what reaches into the next hour counts there.
LIQUIDITY_REPORT_SQL = _METRICS + """
, spans AS (
    SELECT symbol, spread, list_sum(list_transform(bids, lambda x: x[2])) + list_sum(list_transform(asks, lambda x: x[2])) AS depth,
           epoch_us("timestamp") AS start,
           least(start + 5000000, lead(epoch_us("timestamp")) OVER (PARTITION BY symbol ORDER BY "timestamp", id)) AS stop,
           start // 3600000000 * 3600000000 AS hour
    FROM ticks
), parts AS (
    SELECT symbol, spread, depth, hour, least(stop, hour + 3600000000) - start AS us FROM spans
    UNION ALL SELECT symbol, spread, depth, hour + 3600000000, stop - hour - 3600000000 FROM spans
), totals AS (
    SELECT symbol, hour, CAST(sum(us) AS HUGEINT) AS live, coalesce(sum(us) FILTER (spread < 0), 0) AS crossed,
           CAST(sum(CAST(spread * 100000000 AS HUGEINT) * us) AS HUGEINT) AS units, sum(depth * us) AS depth
    FROM parts WHERE us > 0 GROUP BY symbol, hour
)
SELECT symbol, make_timestamptz(hour) AS hour, CAST(live AS BIGINT) AS live_us, CAST(crossed AS BIGINT) AS crossed_us,
       CAST(CAST(sign(units) * ((abs(units) * 2 + live) // (2 * live)) AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(18, 8)) AS avg_spread,
       depth / live AS avg_depth
FROM totals"""

# Volumes that arrived at and left the best quotes since the tick before, against the move of the mid-price.
FLOW_IMPACT_SQL = _METRICS + """
, pairs AS (
    SELECT symbol, "timestamp", best_bid AS b, best_ask AS a, bids[1][2] AS v, asks[1][2] AS w,
           lag(best_bid) OVER o AS b0, lag(best_ask) OVER o AS a0, lag(bids[1][2]) OVER o AS v0, lag(asks[1][2]) OVER o AS w0
    FROM ticks WINDOW o AS (PARTITION BY symbol ORDER BY "timestamp", id)
), minutes AS (
    SELECT symbol, CAST(sum(a + b - a0 - b0) AS DOUBLE) / 2 AS move,
           sum((b >= b0)::INT * v - (b <= b0)::INT * v0 - (a <= a0)::INT * w + (a >= a0)::INT * w0) AS flow
    FROM pairs WHERE b0 IS NOT NULL GROUP BY symbol, date_trunc('minute', "timestamp")
)
SELECT symbol, count(*) AS minutes,
       CASE WHEN count(*) > 2 AND min(flow) < max(flow) AND min(move) < max(move) THEN regr_slope(move, flow) END AS impact,
       CASE WHEN count(*) > 2 AND min(flow) < max(flow) AND min(move) < max(move) THEN regr_r2(move, flow) END AS r2
FROM minutes GROUP BY symbol"""
