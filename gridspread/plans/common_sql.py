"""Subqueries shared by the DuckDB statements, which expect the datasets as views and a UTC session.

They favour readability and correctness over performance, and use the default settings throughout.
"""

AS_OF = "TIMESTAMPTZ '2026-04-13 12:00:00+00'"

PRICES = "(SELECT timestamp, zone, if(isfinite(price_eur_mwh), price_eur_mwh, NULL) AS price FROM prices)"
NON_NULL_PRICES = f"(FROM {PRICES} WHERE price IS NOT NULL)"
RECENT_PRICES = f"(FROM {PRICES} WHERE timestamp >= {AS_OF} - INTERVAL 48 HOUR)"
PAIRS = "(SELECT *, zone_a || '_' || zone_b AS spread_pair FROM zone_pairs)"

HOURLY_PRICES = f"""(
    SELECT zone, date_trunc('hour', timestamp) AS hour_start, avg(price) AS price, min(price) AS low, max(price) AS high
    FROM {NON_NULL_PRICES} GROUP BY ALL)"""

TRADE_DIRECTION = """CASE
    WHEN spread_value > 0 THEN 'Buy ' || zone_b || ', Sell ' || zone_a
    WHEN spread_value < 0 THEN 'Buy ' || zone_a || ', Sell ' || zone_b
    WHEN spread_value = 0 THEN 'No directional edge' END"""

FEED_RECORDS = r"""(
    SELECT arrival_seq, request_id, received_at, timestamp, zone, price, CASE
        WHEN zone IS NULL OR zone NOT IN (SELECT zone FROM zones) THEN 'bad_zone'
        WHEN timestamp IS NULL THEN 'bad_time'
        WHEN price IS NULL AND coalesce(text, '') NOT IN ('', 'NaN') THEN 'bad_price'
        ELSE 'valid' END AS status
    FROM (
        SELECT *,
            if(regexp_full_match(delivery_start, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)'),
                try_cast(delivery_start AS TIMESTAMPTZ), NULL) AS timestamp,
            if(regexp_full_match(text, '-?\d+(\.\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
                try_cast(text AS DOUBLE), NULL) AS price
        FROM (SELECT DISTINCT * EXCLUDE (price), trim(price, ' ') AS text FROM price_feed)))"""
VALID_RECORDS = f"(FROM {FEED_RECORDS} WHERE status = 'valid')"
DEDUPLICATED_RECORDS = f"""(
    FROM {VALID_RECORDS} QUALIFY row_number() OVER (PARTITION BY timestamp, zone ORDER BY arrival_seq) = 1)"""


def monitored_prices_sql(prices: str) -> str:
    return f"(FROM {prices} WHERE zone IN (SELECT zone FROM zones))"


def merged_prices_sql(feed_filter: str = "true") -> str:
    """Build SQL for the stored prices plus each new key's first feed record, if it matches ``feed_filter``."""
    return f"""(
        SELECT *, false AS inserted FROM {PRICES}
        UNION ALL
        SELECT timestamp, zone, price, true FROM {DEDUPLICATED_RECORDS} ANTI JOIN prices USING (timestamp, zone)
        WHERE {feed_filter})"""


def pair_spreads_sql(prices: str = PRICES) -> str:
    return f"""(
        WITH quoted AS (FROM {prices} WHERE price IS NOT NULL)
        SELECT a.timestamp, pairs.*, a.price AS price_a, b.price AS price_b, a.price - b.price AS spread_value
        FROM {PAIRS} pairs
        JOIN quoted a ON a.zone = zone_a
        JOIN quoted b ON b.zone = zone_b AND b.timestamp = a.timestamp)"""


def insert_only_merge_sql(target_sql: str, source_sql: str, series_keys: str) -> str:
    """Build SQL for an insert-only merge of source into target, keyed on timestamp and ``series_keys``."""
    return f"""
        WITH first_run AS ({target_sql}), second_run AS ({source_sql})
        FROM first_run UNION ALL FROM second_run ANTI JOIN first_run USING (timestamp, {series_keys})"""


def latest_reports_sql(table: str, series_keys: str, value_col: str) -> str:
    return f"""(
        SELECT timestamp, date_trunc('hour', timestamp) AS hour_start, {series_keys},
            if(isfinite({value_col}), {value_col}, NULL) AS {value_col}
        FROM {table} QUALIFY row_number() OVER (PARTITION BY timestamp, {series_keys} ORDER BY arrival_seq DESC) = 1)"""


FLOWS = latest_reports_sql("link_flows", "from_zone, to_zone", "flow_mw")
CAPACITY = latest_reports_sql("link_capacity", "from_zone, to_zone", "capacity_mw")
GENERATION = latest_reports_sql(
    "zone_generation", "zone, production_type", "generation_mw"
)

WIND_SOLAR_SHARES = f"""(
    SELECT zone, hour_start,
        sum(if(production_type IN ('wind', 'solar'), generation_mw, 0)) / sum(generation_mw) AS share
    FROM {GENERATION} WHERE generation_mw > 0 GROUP BY ALL)"""
