"""SQL queries for the expected results of the streaming jobs after all input has been processed."""

from gridspread.plans.common_sql import (
    FEED_RECORDS,
    DEDUPLICATED_RECORDS,
    PAIRS,
    TRADE_DIRECTION,
    pair_spreads_sql,
)
from gridspread.plans.grid_sql import HOURLY_UTILISATION
from gridspread.plans.signals_sql import screen_pairs_sql
from gridspread.plans.zones_sql import NEGATIVE_PRICE_RUNS

STREAM_INGEST = (
    f"SELECT timestamp, zone, price AS price_eur_mwh FROM {DEDUPLICATED_RECORDS}"
)

STREAM_ARBITRAGE_SIGNALS = f"""
SELECT timestamp, spread_pair, spread_value, z_score, persistent, {TRADE_DIRECTION} AS trade_direction
FROM {screen_pairs_sql()} WHERE arb_candidate"""

STREAM_THRESHOLD_ALERTS = f"""
WITH firsts AS {DEDUPLICATED_RECORDS}
SELECT a.timestamp, spread_pair, a.price - b.price AS spread_value, {TRADE_DIRECTION} AS trade_direction,
    greatest(a.arrival_seq, b.arrival_seq) AS trigger_seq
FROM {PAIRS} JOIN firsts a ON a.zone = zone_a JOIN firsts b ON b.zone = zone_b AND b.timestamp = a.timestamp
WHERE abs(spread_value) > 20"""

STREAM_DAILY_ZONE_STATS = f"""
SELECT zone, timestamp::DATE AS day, count(*) AS n_prices, min(price) AS daily_min, max(price) AS daily_max,
    max(price) - min(price) AS daily_range, avg(price) AS daily_mean, count(*) FILTER (price < 0) AS n_negative
FROM {DEDUPLICATED_RECORDS} WHERE price IS NOT NULL GROUP BY ALL"""

STREAM_NEGATIVE_PRICE_LOG = f"SELECT * EXCLUDE (mean_price) FROM {NEGATIVE_PRICE_RUNS}"

STREAM_UTILISATION = HOURLY_UTILISATION

STREAM_SPREAD_BOARD = f"""
WITH history AS {pair_spreads_sql()},
newest AS (FROM history QUALIFY timestamp = max(timestamp) OVER (PARTITION BY pair_order))
SELECT spread_pair, newest.timestamp, newest.price_a, newest.price_b, newest.spread_value, count(*) AS n_spreads_24h,
    min(history.spread_value) AS low_24h, max(history.spread_value) AS high_24h
FROM newest JOIN history USING (spread_pair)
WHERE history.timestamp > newest.timestamp - INTERVAL 24 HOUR GROUP BY ALL"""

STREAM_FEED_HEALTH = """
WITH failures AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY zone ORDER BY requested_at, request_id) AS previous
    FROM feed_requests WHERE load_kind = 'poll' AND error_text IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (requested_at > previous + INTERVAL 20 MINUTE)
        OVER (PARTITION BY zone ORDER BY requested_at, request_id) AS outage
    FROM failures
)
SELECT zone, min(requested_at) AS first_failure, max(requested_at) AS last_failure, count(*) AS n_failures,
    first(error_text ORDER BY requested_at, request_id) AS first_error
FROM numbered GROUP BY zone, outage"""

# Covers only the part of the live service's output that is independent of delivery boundaries.
LAST_REFRESH_PRICES = f"""
WITH recent AS (FROM {DEDUPLICATED_RECORDS} QUALIFY timestamp >= max(timestamp) OVER () - INTERVAL 48 HOUR)
SELECT spine.timestamp, spread_pair, a.price AS price_a, b.price AS price_b,
    (a.zone IS NOT NULL)::BIGINT + (b.zone IS NOT NULL)::BIGINT AS n_zone_stats
FROM (SELECT DISTINCT timestamp FROM recent) spine
JOIN {PAIRS} ON zone_a IN (SELECT zone FROM recent) AND zone_b IN (SELECT zone FROM recent)
LEFT JOIN recent a ON a.zone = zone_a AND a.timestamp = spine.timestamp
LEFT JOIN recent b ON b.zone = zone_b AND b.timestamp = spine.timestamp"""

LIVE_RUN_ACCOUNT = f"""
WITH added AS (SELECT arrival_seq, true AS is_new FROM {DEDUPLICATED_RECORDS} ANTI JOIN prices USING (timestamp, zone)),
entries AS (
    SELECT received_at AS moment, if(status = 'bad_zone', '*', zone) AS zone, status, is_new
    FROM {FEED_RECORDS} LEFT JOIN added USING (arrival_seq)
    UNION ALL BY NAME SELECT requested_at AS moment, zone, request_id, error_text FROM feed_requests
)
SELECT coalesce(strftime(time_bucket(INTERVAL 15 MINUTE, moment), '%Y-%m-%d %H:%M'), 'unknown') AS run, zone,
    count(request_id) AS n_requests, count(error_text) AS n_failed, count(*) FILTER (status = 'valid') AS n_offered,
    count(*) FILTER (status <> 'valid') AS n_rejected, count(is_new) AS n_inserted
FROM entries GROUP BY ALL"""
