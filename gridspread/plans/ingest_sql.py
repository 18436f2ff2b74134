"""Reference SQL for the results of the ingestion jobs and feed audits."""

from gridspread.plans.common_sql import (
    AS_OF,
    FEED_RECORDS,
    DEDUPLICATED_RECORDS,
    NON_NULL_PRICES,
    VALID_RECORDS,
    merged_prices_sql,
)

POLLED = f"timestamp BETWEEN {AS_OF} - INTERVAL 2 HOUR AND {AS_OF}"

INGEST_RECENT = f"SELECT timestamp, zone, price AS price_eur_mwh, inserted FROM {merged_prices_sql()} WHERE {POLLED}"

APPEND_PRICES = f"SELECT timestamp, zone, price AS price_eur_mwh, inserted FROM {merged_prices_sql()}"

BACKFILL_MONTHLY = f"""
WITH chunks AS (
    SELECT first AT TIME ZONE 'Europe/Brussels' AS chunk_start,
        least((first + INTERVAL 1 MONTH) AT TIME ZONE 'Europe/Brussels', {AS_OF}) AS chunk_end
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH) months(first)
), offered AS (
    SELECT zone, chunk_start, chunk_end,
        count(*) FILTER (status = 'valid') AS n_offered, count(*) FILTER (status = 'bad_price') AS n_rejected
    FROM {FEED_RECORDS} JOIN chunks ON timestamp >= chunk_start AND timestamp < chunk_end
    WHERE status IN ('valid', 'bad_price') GROUP BY ALL
)
SELECT offered.*, count(*) FILTER (inserted) AS n_inserted, count(timestamp) AS n_stored, avg(price) AS mean_price
FROM offered LEFT JOIN {merged_prices_sql()} held
    ON held.zone = offered.zone AND timestamp >= chunk_start AND timestamp < chunk_end
GROUP BY ALL"""

STRICT_RANGE_LOAD = f"""
WITH batch AS (
    SELECT zone, timestamp, count(*) AS n FROM {VALID_RECORDS}
    WHERE request_id IN (SELECT request_id FROM feed_requests WHERE load_kind = 'trial')
        AND timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+02' AND timestamp < TIMESTAMPTZ '2026-04-10 00:00:00+02'
    GROUP BY ALL
), verdicts AS (
    SELECT batch.zone, sum(n)::BIGINT AS n_offered, count(*) FILTER (n > 1 OR prices.zone IS NOT NULL) AS n_conflicts
    FROM batch LEFT JOIN prices ON prices.zone = batch.zone AND prices.timestamp = batch.timestamp GROUP BY ALL
)
SELECT *, if(n_conflicts = 0, 'stored', 'failed') AS status, if(n_conflicts = 0, n_offered, 0) AS n_inserted,
    if(n_conflicts = 0, n_offered, 0) + (SELECT count(*) FROM prices WHERE prices.zone = verdicts.zone) AS n_stored
FROM verdicts"""

FEED_NORMALIZE = f"SELECT arrival_seq, timestamp, zone, price AS price_eur_mwh, status FROM {FEED_RECORDS}"

INGEST_REPORT = f"""
WITH added AS (SELECT arrival_seq, true AS is_new FROM {DEDUPLICATED_RECORDS} ANTI JOIN prices USING (timestamp, zone)),
counts AS (
    SELECT request_id, requests.zone, load_kind, error_text, count(arrival_seq) AS n_records,
        count(*) FILTER (status <> 'valid') AS n_rejected, count(is_new) AS n_inserted
    FROM feed_requests requests LEFT JOIN {FEED_RECORDS} USING (request_id) LEFT JOIN added USING (arrival_seq)
    GROUP BY ALL
)
SELECT request_id, zone, load_kind,
    CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN n_records = 0 THEN 'empty'
        WHEN n_rejected > 0 THEN 'partial' ELSE 'ok' END AS status,
    n_records, n_rejected, n_inserted
FROM counts"""

UNION_FEEDS = f"""
SELECT timestamp, records.zone, first(price ORDER BY arrival_seq) AS price_eur_mwh,
    first(coalesce(load_kind, 'unknown') ORDER BY arrival_seq) AS first_kind,
    count(*) AS n_deliveries, count(DISTINCT coalesce(load_kind, 'unknown')) AS n_kinds
FROM {VALID_RECORDS} records LEFT JOIN feed_requests USING (request_id) GROUP BY ALL"""

PRICE_CORRECTIONS = f"""
WITH latest AS (
    SELECT timestamp, zone, arg_max(price, arrival_seq) AS latest_price, max(arrival_seq) AS latest_seq
    FROM {VALID_RECORDS} WHERE price IS NOT NULL GROUP BY ALL
)
SELECT timestamp, zone, price AS kept_price, latest_price, latest_seq, latest_price - price AS difference
FROM latest JOIN {merged_prices_sql()} USING (timestamp, zone) WHERE price IS DISTINCT FROM latest_price"""

PRICE_GAPS = f"""
WITH gaps AS (
    SELECT zone, lag(timestamp) OVER (PARTITION BY zone ORDER BY timestamp) AS last_before, timestamp AS first_after
    FROM {NON_NULL_PRICES} QUALIFY epoch(first_after) - epoch(last_before) > 3600
)
SELECT *, date_sub('minute', last_before, first_after) AS gap_minutes,
    (SELECT count(*) FROM prices
        WHERE prices.zone = gaps.zone AND timestamp > last_before AND timestamp < first_after) AS n_blank,
    (SELECT count(DISTINCT timestamp) FROM {VALID_RECORDS} records WHERE records.zone = gaps.zone
        AND price IS NOT NULL AND timestamp > last_before AND timestamp < first_after) AS n_recoverable
FROM gaps"""

FEED_LATENCY = f"""
WITH lags AS (
    SELECT zone, timestamp, (epoch_us(min(received_at)) - epoch_us(timestamp)) / 1e6 AS lag
    FROM {VALID_RECORDS} WHERE price IS NOT NULL AND received_at IS NOT NULL GROUP BY zone, timestamp
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY zone, timestamp::DATE ORDER BY lag) AS reached FROM lags
)
SELECT zone, timestamp::DATE AS day, count(*) AS n_prices,
    min(lag) FILTER (reached >= 0.5) AS median_lag_s, min(lag) FILTER (reached >= 0.95) AS p95_lag_s,
    max(lag) AS max_lag_s, count(*) FILTER (lag > 7200) AS n_over_2h, count(*) FILTER (lag > 172800) AS n_over_48h
FROM ranked GROUP BY ALL"""

REFETCH_PLAN = """
WITH pieces AS (
    SELECT zone, edge AS piece_start, lead(edge) OVER (PARTITION BY zone ORDER BY edge) AS piece_end
    FROM (SELECT DISTINCT zone, unnest([range_start, range_end]) AS edge FROM feed_requests)
), judged AS (
    SELECT pieces.*, coalesce(bool_and(error_text IS NOT NULL), false) AS lost
    FROM pieces LEFT JOIN feed_requests asked
        ON asked.zone = pieces.zone AND range_start <= piece_start AND range_end >= piece_end
    GROUP BY ALL
)
SELECT zone, min(piece_start) AS range_start, max(piece_end) AS range_end
FROM (SELECT *, count(*) FILTER (NOT lost) OVER (PARTITION BY zone ORDER BY piece_start) AS run FROM judged)
WHERE lost GROUP BY zone, run"""

ZONE_FRESHNESS = f"""
WITH newest AS (FROM {NON_NULL_PRICES} WHERE timestamp <= {AS_OF} QUALIFY timestamp = max(timestamp) OVER (PARTITION BY zone))
SELECT zone, timestamp AS last_timestamp, price AS last_price, date_sub('minute', timestamp, {AS_OF}) AS age_minutes,
    CASE WHEN timestamp IS NULL THEN 'silent' WHEN age_minutes > 120 THEN 'stale' ELSE 'current' END AS status
FROM zones LEFT JOIN newest USING (zone)"""

RESOLUTION_HISTORY = """
WITH steps AS (
    SELECT zone, timestamp::DATE AS day,
        date_sub('minute', lag(timestamp) OVER (PARTITION BY zone, day ORDER BY timestamp), timestamp) AS step_minutes
    FROM prices
), days AS (
    SELECT zone, day, step_minutes FROM steps WHERE step_minutes IS NOT NULL GROUP BY zone, day, step_minutes
    QUALIFY row_number() OVER (PARTITION BY zone, day ORDER BY count(*) DESC, step_minutes) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY day)
        - row_number() OVER (PARTITION BY zone, step_minutes ORDER BY day) AS stretch
    FROM days
)
SELECT zone, step_minutes, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM numbered GROUP BY zone, step_minutes, stretch"""

EXACT_FEED_REDUNDANCY = f"""
SELECT coalesce(zone, '*') AS zone, coalesce(month, '*') AS month,
    count(*) AS n_records, count(DISTINCT (timestamp, code)) AS n_keys
FROM (SELECT *, zone AS code, strftime(timestamp, '%Y-%m') AS month FROM {VALID_RECORDS}) records
GROUP BY CUBE (records.zone, records.month)"""
