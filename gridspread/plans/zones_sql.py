"""SQL queries for per-zone statistics."""

from gridspread.plans.common_sql import (
    AS_OF,
    HOURLY_PRICES,
    NON_NULL_PRICES,
    PRICES,
    RECENT_PRICES,
    monitored_prices_sql,
)

IS_PEAK = "hour(timestamp) BETWEEN 8 AND 19"


def daily_series_sql(prices: str) -> str:
    return f"""(
        WITH calendar AS (
            SELECT zone,
                unnest(generate_series(min(timestamp::DATE), max(timestamp::DATE), INTERVAL 1 DAY))::DATE AS day
            FROM {prices} GROUP BY zone
        ), days AS (
            SELECT zone, day, count(price) AS n_prices, min(price) AS daily_min, max(price) AS daily_max,
                max(price) - min(price) AS daily_range
            FROM calendar LEFT JOIN (SELECT *, timestamp::DATE AS day FROM {prices}) USING (zone, day) GROUP BY ALL
        )
        SELECT *, avg(daily_min) OVER seven AS daily_avg_min_7d, avg(daily_max) OVER seven AS daily_avg_max_7d,
            avg(daily_range) OVER seven AS daily_avg_range_7d
        FROM days WINDOW seven AS (PARTITION BY zone ORDER BY day ROWS 6 PRECEDING))"""


def weekly_series_sql(prices: str) -> str:
    return f"""(
        WITH labelled AS (SELECT *, date_trunc('week', timestamp)::DATE + 6 AS week_end FROM {prices}),
        calendar AS (
            SELECT zone, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
            FROM labelled GROUP BY zone
        )
        SELECT zone, week_end, count(price) AS n_prices, avg(price) AS weekly_mean, stddev_samp(price) AS weekly_std,
            avg(price) - lag(avg(price)) OVER (PARTITION BY zone ORDER BY week_end) AS wow_change
        FROM calendar LEFT JOIN labelled USING (zone, week_end) GROUP BY zone, week_end)"""


def zone_stats_table_sql(prices: str) -> str:
    return f"""
        WITH monitored AS {monitored_prices_sql(prices)},
        framed AS (
            SELECT *, lag(price, 16) OVER series AS earlier, list(price) OVER (series ROWS 95 PRECEDING) AS recent,
                if({IS_PEAK}, price, NULL) AS peak, if({IS_PEAK}, NULL, price) AS offpeak,
                if(count(peak) OVER long >= 48 AND count(offpeak) OVER long >= 48,
                    avg(peak) OVER long / nullif(avg(offpeak) OVER long, 0), NULL) AS peak_offpeak_ratio
            FROM monitored
            WINDOW series AS (PARTITION BY zone ORDER BY timestamp),
                long AS (PARTITION BY zone ORDER BY timestamp ROWS 671 PRECEDING)
        )
        SELECT timestamp, framed.zone, days.* EXCLUDE (zone, day, n_prices), weekly_mean, weekly_std, wow_change,
            price - earlier AS price_momentum_4h,
            if(list_count(recent) >= 4, 100 * len([other FOR other IN recent IF other < price]) / len(recent), NULL)
                AS price_percentile_rank,
            peak_offpeak_ratio
        FROM framed JOIN {daily_series_sql("monitored")} days ON days.zone = framed.zone AND day = timestamp::DATE
        LEFT JOIN {weekly_series_sql("monitored")} weeks
            ON weeks.zone = framed.zone AND week_end = day - dayofweek(day)::INT"""


ZONE_STATS_BATCH = zone_stats_table_sql(PRICES)

REFRESH_ZONE_STATS = zone_stats_table_sql(RECENT_PRICES)

ZONE_STATS_CATCH_UP = (
    f"FROM ({ZONE_STATS_BATCH}) WHERE timestamp >= {AS_OF} - INTERVAL 48 HOUR"
)

DAILY_ZONE_STATS = f"FROM {daily_series_sql(PRICES)}"

WEEKLY_ZONE_STATS = f"FROM {weekly_series_sql(PRICES)}"

PEAK_OFFPEAK_SPREAD = f"""
SELECT zone, timestamp::DATE AS day,
    count(*) FILTER ({IS_PEAK}) AS n_peak, count(*) FILTER (NOT {IS_PEAK}) AS n_offpeak,
    avg(price) FILTER ({IS_PEAK}) AS peak_mean, avg(price) FILTER (NOT {IS_PEAK}) AS offpeak_mean,
    peak_mean - offpeak_mean AS peak_offpeak_spread
FROM {NON_NULL_PRICES} GROUP BY zone, day"""

ZONE_STATS_LOCAL_CALENDAR = f"""
WITH shifted AS (SELECT timestamp AT TIME ZONE 'Europe/Brussels' AS timestamp, zone, price FROM {NON_NULL_PRICES}),
days AS (
    SELECT zone, timestamp::DATE AS local_day, count(*) AS n_prices, min(price) AS daily_min, max(price) AS daily_max,
        max(price) - min(price) AS daily_range,
        avg(price) FILTER ({IS_PEAK}) AS peak_mean, avg(price) FILTER (NOT {IS_PEAK}) AS offpeak_mean
    FROM shifted GROUP BY ALL
)
SELECT days.*, weekly_mean, weekly_std, wow_change
FROM days JOIN {weekly_series_sql("shifted")} weeks ON weeks.zone = days.zone AND week_end - local_day BETWEEN 0 AND 6"""

ZONE_STATS_POINT_IN_TIME = f"""
WITH days AS (
    SELECT zone, day,
        avg(daily_range) OVER (PARTITION BY zone ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_range
    FROM {daily_series_sql(PRICES)}
)
SELECT timestamp, own.zone, min(price) OVER so_far AS min_so_far, max(price) OVER so_far AS max_so_far,
    max_so_far - min_so_far AS range_so_far, prior_range AS prior_avg_range_7d,
    weekly_mean AS prior_week_mean, wow_change AS prior_wow_change
FROM {PRICES} own JOIN days ON days.zone = own.zone AND day = timestamp::DATE
LEFT JOIN {weekly_series_sql(PRICES)} weeks ON weeks.zone = own.zone AND week_end = day - isodow(day)::INT
WINDOW so_far AS (PARTITION BY own.zone, day ORDER BY timestamp)"""

PRICE_ROLLUP = f"""
SELECT period_kind, date_trunc(period_kind, hour_start)::DATE AS period_start, scope,
    CASE scope WHEN 'zone' THEN zone WHEN 'country' THEN country ELSE 'all' END AS scope_name,
    count(*) AS n_hours, avg(price) AS base_price, min(low) AS min_price, max(high) AS max_price,
    count(*) FILTER (low < 0) AS n_negative_hours
FROM {HOURLY_PRICES} JOIN zones USING (zone),
    (VALUES ('day'), ('month'), ('year')) periods(period_kind), (VALUES ('zone'), ('country'), ('all')) scopes(scope)
WHERE scope <> 'country' OR country IS NOT NULL GROUP BY ALL"""

NEGATIVE_PRICE_RUNS = f"""(
    WITH marked AS (
        SELECT *, count(*) FILTER (price IS NULL OR price >= 0) OVER series AS run, lead(timestamp) OVER series AS next
        FROM {PRICES} WINDOW series AS (PARTITION BY zone ORDER BY timestamp)
    )
    SELECT zone, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp, count(*) AS n_rows,
        min(price) AS min_price, avg(price) AS mean_price, last(next ORDER BY timestamp) AS closed_at
    FROM marked WHERE price < 0 GROUP BY zone, run)"""

NEGATIVE_PRICE_LOG = f"SELECT * EXCLUDE (closed_at) FROM {NEGATIVE_PRICE_RUNS}"

ZONE_SERIES_EXPORT = f"""
SELECT zone, row_number() OVER series AS row_no, timestamp, price AS price_eur_mwh,
    date_sub('minute', lag(timestamp) OVER series, timestamp) AS step_minutes
FROM {monitored_prices_sql(PRICES)} WINDOW series AS (PARTITION BY zone ORDER BY timestamp)"""

PIVOT_PRICES = f"""
SELECT timestamp, max(price) FILTER (zone = 'DE_LU') AS de_lu, max(price) FILTER (zone = 'FR') AS fr,
    max(price) FILTER (zone = 'NL') AS nl, max(price) FILTER (zone = 'BE') AS be,
    max(price) FILTER (zone = 'NO_2') AS no_2
FROM {PRICES} WHERE zone IN ('DE_LU', 'FR', 'NL', 'BE', 'NO_2') GROUP BY timestamp"""

QUARTER_HOUR_PRICES = f"""
WITH on_grid AS (SELECT *, timestamp::DATE AS day FROM {PRICES} WHERE epoch_us(timestamp) % 900000000 = 0),
resolutions AS (
    SELECT zone, day,
        CASE WHEN bool_and(minute(timestamp) = 0) THEN 60 WHEN bool_and(minute(timestamp) IN (0, 30)) THEN 30
            ELSE 15 END AS resolution_minutes
    FROM on_grid GROUP BY ALL
)
SELECT timestamp + to_minutes(unnest(range(0, resolution_minutes, 15))) AS timestamp, zone, price AS price_eur_mwh,
    on_grid.timestamp AS source_timestamp, resolution_minutes
FROM on_grid JOIN resolutions USING (zone, day)"""
