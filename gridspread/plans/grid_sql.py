"""Reference SQL for the interconnector and generation reports."""

from gridspread.plans.common_sql import (
    CAPACITY,
    FLOWS,
    GENERATION,
    HOURLY_PRICES,
    NON_NULL_PRICES,
    PRICES,
    WIND_SOLAR_SHARES,
    pair_spreads_sql,
)

_LIMITS = (
    f"(SELECT from_zone, to_zone, timestamp AS hour_start, capacity_mw FROM {CAPACITY})"
)

HOURLY_UTILISATION = f"""
SELECT *, if(capacity_mw > 0, mean_flow_mw / capacity_mw, NULL) AS utilisation
FROM (
    SELECT from_zone, to_zone, hour_start, count(*) AS n_flows, avg(flow_mw) AS mean_flow_mw
    FROM {FLOWS} WHERE flow_mw IS NOT NULL GROUP BY ALL
) LEFT JOIN {_LIMITS} USING (from_zone, to_zone, hour_start)"""

INTERCONNECTOR_UTILISATION = f"""
SELECT timestamp, from_zone, to_zone, flow_mw, capacity_mw,
    if(capacity_mw > 0, flow_mw / capacity_mw, NULL) AS utilisation
FROM {FLOWS} LEFT JOIN {_LIMITS} USING (from_zone, to_zone, hour_start)"""

GENERATION_MIX = f"""
SELECT timestamp, zone, production_type, generation_mw,
    sum(if(generation_mw > 0, generation_mw, 0)) OVER (PARTITION BY timestamp, zone) AS total_mw,
    if(generation_mw < 0, 0, generation_mw) / nullif(total_mw, 0) AS share
FROM {GENERATION}"""

INTRADAY_VS_DAY_AHEAD = f"""
WITH intraday AS (
    SELECT timestamp, zone,
        first(if(isfinite(price_eur_mwh), price_eur_mwh, NULL) ORDER BY arrival_seq) AS intraday_price
    FROM intraday_prices GROUP BY ALL
)
SELECT intraday.*, price AS day_ahead_price, intraday_price - price AS difference
FROM intraday LEFT JOIN {PRICES} USING (timestamp, zone)"""

SPREAD_DRIVERS = f"""
SELECT timestamp, spread_pair, spread_value, utilisation, a.share AS wind_solar_share_a, b.share AS wind_solar_share_b
FROM (SELECT *, date_trunc('hour', timestamp) AS spread_hour FROM {pair_spreads_sql()})
LEFT JOIN ({HOURLY_UTILISATION}) links ON links.hour_start = spread_hour
    AND from_zone = if(spread_value >= 0, zone_b, zone_a) AND to_zone = if(spread_value >= 0, zone_a, zone_b)
LEFT JOIN {WIND_SOLAR_SHARES} a ON a.zone = zone_a AND a.hour_start = spread_hour
LEFT JOIN {WIND_SOLAR_SHARES} b ON b.zone = zone_b AND b.hour_start = spread_hour"""

CONGESTION_RENT = f"""
SELECT from_zone, to_zone, links.hour_start::DATE AS day, count(*) AS n_hours, sum(mean_flow_mw) AS energy_mwh,
    sum(mean_flow_mw * (receiver.price - sender.price)) AS rent_eur,
    sum(if(receiver.price - sender.price < -0.001, mean_flow_mw, 0)) AS adverse_mwh
FROM ({HOURLY_UTILISATION}) links
JOIN {HOURLY_PRICES} sender ON sender.zone = from_zone AND sender.hour_start = links.hour_start
JOIN {HOURLY_PRICES} receiver ON receiver.zone = to_zone AND receiver.hour_start = links.hour_start
GROUP BY ALL"""

SPREAD_BY_UTILISATION = f"""
WITH gaps AS (
    SELECT links.*, receiver.price - sender.price AS gap FROM ({INTERCONNECTOR_UTILISATION}) links
    JOIN {NON_NULL_PRICES} sender ON sender.zone = from_zone AND sender.timestamp = links.timestamp
    JOIN {NON_NULL_PRICES} receiver ON receiver.zone = to_zone AND receiver.timestamp = links.timestamp
    WHERE utilisation IS NOT NULL
)
SELECT from_zone, to_zone,
    CASE WHEN utilisation >= 0.9 THEN 'full' WHEN utilisation >= 0.5 THEN 'high'
        WHEN utilisation > 0 THEN 'low' ELSE 'idle' END AS band,
    count(*) AS n_flows, avg(gap) AS mean_gap, max(gap) AS max_gap,
    avg((gap = 0)::INT) AS equal_share, avg((abs(gap) > 20)::INT) AS wide_share
FROM gaps GROUP BY ALL"""

NEGATIVE_PRICE_OVERSUPPLY = f"""
SELECT zone, date_trunc('month', hour_start)::DATE AS month_start, count(*) AS n_hours,
    count(*) FILTER (low < 0) AS n_negative_hours, min(low) AS min_price,
    avg(share) FILTER (low < 0) AS share_when_negative, avg(share) FILTER (low >= 0) AS share_otherwise
FROM {HOURLY_PRICES} LEFT JOIN {WIND_SOLAR_SHARES} USING (zone, hour_start) GROUP BY ALL HAVING min(low) < 0"""

ZONE_NET_POSITION = f"""
WITH links AS ({HOURLY_UTILISATION}),
ends AS (
    SELECT from_zone AS zone, hour_start, mean_flow_mw AS sent, 0 AS received FROM links
    UNION ALL SELECT to_zone, hour_start, 0, mean_flow_mw FROM links
), exchanged AS (
    SELECT zone, hour_start, sum(sent) AS export_mw, sum(received) AS import_mw, sum(sent - received) AS net_export_mw
    FROM ends GROUP BY ALL
), produced AS (
    SELECT zone, hour_start, sum(mean_mw) AS generation_mw
    FROM (SELECT zone, production_type, hour_start, avg(generation_mw) AS mean_mw FROM {GENERATION} GROUP BY ALL)
    GROUP BY ALL
)
SELECT exchanged.*, generation_mw, price AS mean_price
FROM exchanged LEFT JOIN produced USING (zone, hour_start) LEFT JOIN {HOURLY_PRICES} USING (zone, hour_start)"""

PRICE_COUPLING_GROUPS = f"""
WITH RECURSIVE equal AS (FROM {pair_spreads_sql()} WHERE price_a = price_b),
couplings AS (
    SELECT timestamp, zone_a AS member, zone_b AS neighbour FROM equal UNION SELECT timestamp, zone_b, zone_a FROM equal
), reached AS (
    SELECT timestamp, zone, price, zone AS member FROM {NON_NULL_PRICES}
    UNION SELECT timestamp, zone, price, neighbour FROM reached JOIN couplings USING (timestamp, member)
)
SELECT timestamp, zone, price AS price_eur_mwh, min(member) AS group_zone, count(*) AS group_size
FROM reached GROUP BY ALL"""

CHEAPEST_REACHABLE_ZONE = f"""
WITH RECURSIVE open_links AS (
    SELECT timestamp, from_zone, to_zone, count(DISTINCT to_zone) OVER (PARTITION BY timestamp) AS longest_path
    FROM {FLOWS} JOIN {CAPACITY} USING (timestamp, from_zone, to_zone)
    WHERE capacity_mw > 0 AND flow_mw / capacity_mw < 0.9
), reached AS (
    SELECT timestamp, zone, zone AS source_zone, price AS source_price, 0 AS hops
    FROM {NON_NULL_PRICES} SEMI JOIN open_links USING (timestamp)
    UNION
    SELECT reached.timestamp, to_zone, source_zone, source_price, hops + 1
    FROM reached JOIN open_links ON open_links.timestamp = reached.timestamp AND from_zone = zone
    WHERE hops < longest_path
)
SELECT timestamp, zone, price AS price_eur_mwh, source_zone, source_price, hops, price - source_price AS saving
FROM reached JOIN {NON_NULL_PRICES} USING (timestamp, zone)
QUALIFY row_number() OVER (PARTITION BY timestamp, zone ORDER BY source_price, hops, source_zone) = 1"""
