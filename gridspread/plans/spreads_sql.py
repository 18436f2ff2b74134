"""SQL queries for spread reports."""

from gridspread.plans.common_sql import (
    NON_NULL_PRICES,
    PRICES,
    TRADE_DIRECTION,
    monitored_prices_sql,
    pair_spreads_sql,
)

ADHOC_SPREAD = f"""
SELECT timestamp, a.price AS de_lu, b.price AS fr, a.price - b.price AS de_lu_minus_fr
FROM (FROM {PRICES} WHERE zone = 'DE_LU') a FULL JOIN (FROM {PRICES} WHERE zone = 'FR') b USING (timestamp)"""

LATEST_SPREADS = (
    f"FROM (FROM ({ADHOC_SPREAD}) ORDER BY timestamp DESC LIMIT 20) ORDER BY timestamp"
)

_LOCATED = f"(FROM {NON_NULL_PRICES} JOIN zones USING (zone))"

ALL_PAIR_SPREADS = f"""
SELECT timestamp, a.zone AS zone_a, b.zone AS zone_b, market_area, a.price - b.price AS spread_value,
    a.country <> b.country AS cross_border
FROM {_LOCATED} a JOIN {_LOCATED} b USING (timestamp, market_area) WHERE a.zone < b.zone"""

INTRA_COUNTRY_SPREADS = f"""
SELECT timestamp, a.zone AS zone_a, b.zone AS zone_b, country, a.price AS price_a, b.price AS price_b,
    a.price - b.price AS spread_value
FROM {_LOCATED} a JOIN {_LOCATED} b USING (timestamp, country) WHERE a.zone < b.zone"""

THRESHOLD_ALERTS = f"""
SELECT timestamp, spread_pair, spread_value, {TRADE_DIRECTION} AS trade_direction,
    NOT coalesce(abs(previous) > 20 AND sign(previous) = sign(spread_value), false) AS is_new
FROM (SELECT *, lag(spread_value) OVER (PARTITION BY pair_order ORDER BY timestamp) AS previous FROM {pair_spreads_sql()})
WHERE abs(spread_value) > 20"""

SPREAD_LEVELS = f"""
SELECT interval_hours, spread_pair,
    to_timestamp(floor(epoch(timestamp) / (3600 * interval_hours)) * 3600 * interval_hours) AS interval_start,
    count(*) AS n_spreads, arg_min(spread_value, timestamp) AS open_spread, max(spread_value) AS high_spread,
    min(spread_value) AS low_spread, arg_max(spread_value, timestamp) AS close_spread, avg(spread_value) AS mean_spread
FROM {pair_spreads_sql()}, (VALUES (1), (4), (24)) lengths(interval_hours) GROUP BY ALL"""

ZONE_PAIR_SCAN = f"""
WITH days AS (SELECT zone, timestamp::DATE AS day, avg(price) AS price FROM {monitored_prices_sql(NON_NULL_PRICES)} GROUP BY ALL),
compared AS (
    SELECT a.zone AS zone_a, b.zone AS zone_b, count(*) AS n_days, avg(a.price - b.price) AS mean_spread,
        avg(abs(a.price - b.price)) AS mean_abs_spread,
        if(least(max(a.price) - min(a.price), max(b.price) - min(b.price)) >= 1e-9, corr(a.price, b.price), NULL)
            AS correlation
    FROM days a JOIN days b USING (day) WHERE a.zone < b.zone GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, EXISTS (
    FROM zone_pairs known
    WHERE least(known.zone_a, known.zone_b) = compared.zone_a AND greatest(known.zone_a, known.zone_b) = compared.zone_b
) AS is_configured
FROM compared"""
