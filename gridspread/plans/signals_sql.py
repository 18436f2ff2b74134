"""SQL queries for signals and signal reports."""

from gridspread.plans.common_sql import (
    AS_OF,
    PAIRS,
    PRICES,
    RECENT_PRICES,
    TRADE_DIRECTION,
    VALID_RECORDS,
    insert_only_merge_sql,
    monitored_prices_sql,
    merged_prices_sql,
)
from gridspread.plans.ingest_sql import POLLED
from gridspread.plans.zones_sql import zone_stats_table_sql

BEST_FIRST = "round(abs(z_score), 9) DESC, pair_order"


def _rolling_stats_sql(column: str, min_periods: int = 6) -> str:
    """Return SQL expressions for the mean, standard deviation and z-score over the window named ``frame``."""
    return f"""
        if(count({column}) OVER frame >= {min_periods}, avg({column}) OVER frame, NULL) AS roll_mean,
        CASE WHEN count({column}) OVER frame < {min_periods} THEN NULL
            WHEN min({column}) OVER frame = max({column}) OVER frame THEN 0
            ELSE stddev_samp({column}) OVER frame END AS roll_std,
        ({column} - roll_mean) / nullif(roll_std, 0) AS z_score"""


def zone_grid_sql(prices: str = PRICES) -> str:
    """Return SQL that aligns each monitored zone present in ``prices`` to a shared timestamp spine."""
    return f"""(
        WITH monitored AS {monitored_prices_sql(prices)}
        SELECT timestamp, zone, price
        FROM (SELECT DISTINCT timestamp FROM monitored) CROSS JOIN (SELECT DISTINCT zone FROM monitored)
        LEFT JOIN monitored USING (timestamp, zone))"""


def zone_rolling_stats_sql(prices: str = PRICES) -> str:
    return f"""(
        SELECT *, {_rolling_stats_sql("price")} FROM {zone_grid_sql(prices)}
        WINDOW frame AS (PARTITION BY zone ORDER BY timestamp ROWS 23 PRECEDING))"""


def market_rolling_stats_sql(prices: str = PRICES) -> str:
    return f"""(
        SELECT *, {_rolling_stats_sql("divergence")}
        FROM (
            SELECT timestamp, count(price) AS n_zones, max(price) - min(price) AS divergence, min(price) AS lowest
            FROM {monitored_prices_sql(prices)} GROUP BY timestamp)
        WINDOW frame AS (ORDER BY timestamp ROWS 23 PRECEDING))"""


def screen_pairs_sql(
    prices: str = PRICES, frame_rows: int = 24, min_periods: int = 6
) -> str:
    return f"""(
        WITH grid AS {zone_grid_sql(prices)},
        paired AS (
            SELECT a.timestamp, pairs.*, a.price AS price_a, b.price AS price_b, a.price - b.price AS spread_value
            FROM {PAIRS} pairs
            JOIN grid a ON a.zone = zone_a JOIN grid b ON b.zone = zone_b AND b.timestamp = a.timestamp
        ), scored AS (
            SELECT *, {_rolling_stats_sql("spread_value", min_periods)},
                coalesce(abs(spread_value) > 20, false) AS abs_flag, coalesce(abs(z_score) > 2, false) AS z_flag,
                abs_flag AND z_flag AS arb_candidate
            FROM paired WINDOW frame AS (PARTITION BY pair_order ORDER BY timestamp ROWS {frame_rows - 1} PRECEDING)
        )
        SELECT *, arb_candidate AND lag(arb_candidate, 1, false) OVER series AS persistent
        FROM scored WINDOW series AS (PARTITION BY pair_order ORDER BY timestamp))"""


def best(screened: str) -> str:
    return f"""(
        SELECT timestamp, 'spread_' || spread_pair AS best_opportunity_pair, spread_value AS best_opportunity_spread,
            z_score AS best_opportunity_z, {TRADE_DIRECTION} AS trade_direction
        FROM {screened} WHERE z_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY {BEST_FIRST}) = 1)"""


def signals_table_sql(prices: str) -> str:
    return f"""
        WITH source AS {prices}, screened AS {screen_pairs_sql("source")},
        spikes AS (
            SELECT timestamp, bool_or(price > 1.5 * roll_mean) AS spike FROM {zone_rolling_stats_sql("source")} GROUP BY ALL)
        SELECT timestamp, spread_pair, spread_value, screened.roll_mean, screened.roll_std, screened.z_score,
            arb_candidate, persistent, {TRADE_DIRECTION} AS trade_direction,
            divergence, market.z_score AS divergence_z, coalesce(lowest < 0, false) AS negative_price_flag,
            coalesce(spike, false) AS price_spike_flag, best_opportunity_pair, best_opportunity_z
        FROM screened JOIN {market_rolling_stats_sql("source")} market USING (timestamp) JOIN spikes USING (timestamp)
        LEFT JOIN {best("screened")} USING (timestamp)"""


SIGNALS_BATCH = signals_table_sql(PRICES)

REFRESH_SIGNALS = signals_table_sql(RECENT_PRICES)

SCHEDULED_TICK = f"""
WITH recent AS (FROM {merged_prices_sql(POLLED)} WHERE timestamp >= {AS_OF} - INTERVAL 48 HOUR),
gained AS (
    SELECT 'prices' AS table_name, zone AS series, timestamp, price AS value FROM recent WHERE inserted
    UNION ALL SELECT 'signals', spread_pair, timestamp, roll_std FROM ({signals_table_sql("(FROM recent)")})
    UNION ALL SELECT 'zone_stats', zone, timestamp, daily_range FROM ({zone_stats_table_sql("recent")})
)
SELECT table_name, series, count(*) AS n_inserted, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    count(value) AS n_values, avg(value) AS mean_value
FROM gained GROUP BY ALL"""

SHARED_STORE_SQL = f"""
WITH held AS {merged_prices_sql(POLLED)},
ticked AS (FROM held WHERE timestamp >= {AS_OF} - INTERVAL 48 HOUR),
stored_signals AS ({insert_only_merge_sql(signals_table_sql("(FROM ticked)"), signals_table_sql("(FROM held)"), "spread_pair")}),
stored_stats AS ({insert_only_merge_sql(zone_stats_table_sql("ticked"), zone_stats_table_sql("held"), "zone")}),
facts AS (FROM held JOIN stored_stats USING (timestamp, zone))
SELECT stored_signals.timestamp, spread_pair, spread_value, z_score, persistent, a.price AS price_a, b.price AS price_b,
    a.price_percentile_rank AS rank_a, b.price_percentile_rank AS rank_b,
    a.weekly_mean AS weekly_mean_a, b.weekly_mean AS weekly_mean_b
FROM stored_signals JOIN {PAIRS} USING (spread_pair)
LEFT JOIN facts a ON a.timestamp = stored_signals.timestamp AND a.zone = zone_a
LEFT JOIN facts b ON b.timestamp = stored_signals.timestamp AND b.zone = zone_b
WHERE arb_candidate"""

SIGNALS_REPAIR = f"""
SELECT timestamp, spread_pair, if(stale.arb_candidate IS NULL, 'inserted', 'updated') AS change,
    fresh.spread_value, fresh.z_score, fresh.arb_candidate, fresh.persistent, stale.arb_candidate AS was_candidate
FROM ({signals_table_sql(merged_prices_sql())}) fresh LEFT JOIN ({SIGNALS_BATCH}) stale USING (timestamp, spread_pair)
WHERE fresh.spread_value IS DISTINCT FROM stale.spread_value OR fresh.arb_candidate IS DISTINCT FROM stale.arb_candidate
    OR fresh.persistent IS DISTINCT FROM stale.persistent"""

ARBITRAGE_SCREEN = f"""
SELECT timestamp, spread_pair, price_a, price_b, spread_value, z_score, abs_flag, z_flag, arb_candidate, persistent
FROM {screen_pairs_sql()} WHERE spread_value IS NOT NULL"""

BEST_OPPORTUNITY = f"""
SELECT * EXCLUDE (trade_direction)
FROM (SELECT DISTINCT timestamp FROM {monitored_prices_sql(PRICES)}) LEFT JOIN {best(screen_pairs_sql())} USING (timestamp)"""

MARKET_DIVERGENCE = f"""
SELECT timestamp, n_zones, divergence,
    roll_mean AS divergence_roll_mean, roll_std AS divergence_roll_std, z_score AS divergence_z
FROM {market_rolling_stats_sql()}"""

ZONE_VOLATILITY = f"SELECT timestamp, zone, price AS price_eur_mwh, roll_std AS rolling_vol FROM {zone_rolling_stats_sql()}"

PRICE_SPIKE_LOG = f"""
SELECT timestamp, zone, price AS price_eur_mwh, roll_mean FROM {zone_rolling_stats_sql()} WHERE price > 1.5 * roll_mean"""

ACTIVE_SIGNALS = f"FROM {best(screen_pairs_sql())} WHERE abs(best_opportunity_z) > 2"

LATEST_ALERT = f"SELECT * EXCLUDE (best_opportunity_spread) {ACTIVE_SIGNALS} ORDER BY timestamp DESC LIMIT 1"

MARKET_AREA_SIGNALS = f"""
WITH levels AS (
    SELECT timestamp, market_area, count(price) AS n_zones, count(*) FILTER (price < 0) AS n_negative,
        max(price) - min(price) AS divergence
    FROM {PRICES} JOIN zones USING (zone) WHERE market_area IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT timestamp, a.market_area, 'spread_' || spread_pair AS best_opportunity_pair, z_score AS best_opportunity_z
    FROM {screen_pairs_sql()} JOIN zones a ON a.zone = zone_a JOIN zones b ON b.zone = zone_b
    WHERE a.market_area = b.market_area AND z_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, a.market_area ORDER BY {BEST_FIRST}) = 1
)
FROM levels LEFT JOIN winners USING (timestamp, market_area)"""

DAILY_SUMMARY = f"""
SELECT timestamp::DATE AS day, spread_pair, count(*) AS n_spreads, min(spread_value) AS min_spread,
    avg(spread_value) AS mean_spread, max(spread_value) AS max_spread, max(abs(z_score)) AS max_abs_z,
    count(*) FILTER (arb_candidate) AS n_candidates, count(*) FILTER (persistent) AS n_persistent
FROM {screen_pairs_sql()} WHERE spread_value IS NOT NULL GROUP BY ALL"""

RECURRING_SPREADS = f"""
SELECT spread_pair, isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour_of_day, count(*) AS n_spreads,
    avg(spread_value) AS mean_spread, avg((spread_value > 0)::INT) AS positive_share,
    avg(arb_candidate::INT) AS candidate_rate
FROM {screen_pairs_sql()} WHERE spread_value IS NOT NULL GROUP BY ALL"""

PAIR_LEADERBOARD = f"""
WITH months AS (
    SELECT date_trunc('month', timestamp)::DATE AS month_start, pair_order, spread_pair,
        count(*) FILTER (persistent) AS n_persistent, count(*) AS n_candidates,
        avg(abs(spread_value)) AS mean_abs_spread
    FROM {screen_pairs_sql()} WHERE arb_candidate GROUP BY ALL
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY n_persistent DESC, n_candidates DESC, pair_order)::INT
        AS place,
    spread_pair, n_persistent, n_candidates, mean_abs_spread
FROM months QUALIFY place <= 10"""

ARBITRAGE_EPISODES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT arb_candidate) OVER (PARTITION BY pair_order ORDER BY timestamp) AS episode
    FROM {screen_pairs_sql()}
)
SELECT spread_pair, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp, count(*) AS n_rows,
    first(spread_value ORDER BY abs(spread_value) DESC, timestamp) AS peak_spread, max(abs(z_score)) AS max_abs_z
FROM numbered WHERE arb_candidate GROUP BY spread_pair, episode"""

SIGNAL_OUTCOMES = f"""
WITH followed AS (
    SELECT *, sign(spread_value) * (spread_value - lead(spread_value, horizon_rows) OVER series) AS narrowing
    FROM {screen_pairs_sql()}, (VALUES (1), (4), (16)) horizons(horizon_rows)
    WINDOW series AS (PARTITION BY pair_order, horizon_rows ORDER BY timestamp)
)
SELECT spread_pair, persistent, horizon_rows, count(*) AS n_signals, count(narrowing) AS n_measured,
    count(*) FILTER (narrowing > 0.005) AS n_narrowed, avg(narrowing) AS mean_narrowing
FROM followed WHERE arb_candidate GROUP BY ALL"""

SIGNAL_PARAMETER_SWEEP = f"""
WITH framed AS (
    SELECT 12 AS frame_rows, * FROM {screen_pairs_sql(PRICES, 12, 4)}
    UNION ALL SELECT 24, * FROM {screen_pairs_sql(PRICES, 24, 6)}
    UNION ALL SELECT 96, * FROM {screen_pairs_sql(PRICES, 96, 24)}
), tested AS (
    SELECT spread_pair, frame_rows, spread_threshold, z_threshold,
        abs(spread_value) > spread_threshold AND abs(z_score) > z_threshold AS hit, lag(hit) OVER series AS hit_before
    FROM framed, (VALUES (10), (20), (40)) sizes(spread_threshold), (VALUES (2), (3)) scores(z_threshold)
    WINDOW series AS (PARTITION BY pair_order, frame_rows, spread_threshold, z_threshold ORDER BY timestamp)
)
SELECT spread_pair, frame_rows, spread_threshold, z_threshold,
    count(*) FILTER (hit) AS n_candidates, count(*) FILTER (hit AND hit_before) AS n_persistent
FROM tested GROUP BY ALL"""

_LANDED = "to_timestamp(ceil(epoch(received_at) / 900) * 900)"

_ARRIVALS = f"""(
    SELECT timestamp, zone, price, {_LANDED} AS landed FROM {VALID_RECORDS} WHERE received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, zone ORDER BY received_at, arrival_seq) = 1)"""

LIVE_SIGNALS_REPLAY = f"""
WITH arrivals AS {_ARRIVALS},
seen AS (
    SELECT tick, timestamp, zone, price FROM (SELECT DISTINCT landed AS tick FROM arrivals)
    JOIN arrivals ON landed <= tick AND timestamp + INTERVAL 48 HOUR >= tick
), grid AS (
    FROM (SELECT DISTINCT tick, timestamp FROM seen) JOIN (SELECT DISTINCT tick, zone FROM seen) USING (tick)
    LEFT JOIN seen USING (tick, timestamp, zone)
), paired AS (
    SELECT a.tick, a.timestamp, spread_pair, a.price - b.price AS spread_value FROM {PAIRS}
    JOIN grid a ON a.zone = zone_a JOIN grid b ON b.zone = zone_b AND b.tick = a.tick AND b.timestamp = a.timestamp
), scored AS (
    SELECT *, {_rolling_stats_sql("spread_value")}, coalesce(abs(spread_value) > 20 AND abs(z_score) > 2, false) AS arb_candidate
    FROM paired WINDOW frame AS (PARTITION BY tick, spread_pair ORDER BY timestamp ROWS 23 PRECEDING)
)
SELECT timestamp, spread_pair, tick AS written_at, spread_value, z_score, arb_candidate,
    arb_candidate AND lag(arb_candidate, 1, false) OVER (PARTITION BY tick, spread_pair ORDER BY timestamp)
        AS persistent
FROM scored QUALIFY tick = min(tick) OVER (PARTITION BY timestamp, spread_pair)"""

SIGNAL_DRIFT = f"""
SELECT spread_pair, timestamp::DATE AS day, count(*) AS n_written,
    count(*) FILTER (live.arb_candidate AND hindsight.arb_candidate) AS n_confirmed,
    count(*) FILTER (live.arb_candidate < hindsight.arb_candidate) AS n_missed,
    count(*) FILTER (live.arb_candidate > hindsight.arb_candidate) AS n_false
FROM ({LIVE_SIGNALS_REPLAY}) live JOIN {screen_pairs_sql(_ARRIVALS)} hindsight USING (timestamp, spread_pair) GROUP BY ALL"""

LATE_ZONE_AUDIT = f"""
WITH landings AS (
    SELECT timestamp, zone, min({_LANDED}) AS landed
    FROM {VALID_RECORDS} WHERE received_at <= timestamp + INTERVAL 48 HOUR GROUP BY ALL
), waits AS (
    SELECT spread_pair, a.timestamp, date_sub('minute', frozen, greatest(a.landed, b.landed)) AS wait
    FROM {PAIRS} JOIN landings a ON a.zone = zone_a JOIN landings b ON b.zone = zone_b AND b.timestamp = a.timestamp
    JOIN (SELECT timestamp, min(landed) AS frozen FROM landings GROUP BY ALL) firsts ON firsts.timestamp = a.timestamp
)
SELECT spread_pair, timestamp::DATE AS day, count(*) AS n_timestamps, count(*) FILTER (wait > 0) AS n_late,
    max(wait) AS max_wait_minutes
FROM waits GROUP BY ALL"""
