"""Reference SQL for the least-squares fits and the holdout sets used to score the models."""

from gridspread.plans.common_sql import (
    HOURLY_PRICES,
    WIND_SOLAR_SHARES,
    pair_spreads_sql,
)
from gridspread.plans.signals_sql import screen_pairs_sql

SPREAD_MEAN_REVERSION = f"""
WITH history AS {pair_spreads_sql()},
cases AS (
    SELECT later.spread_pair, later.spread_value AS y, earlier.spread_value AS x
    FROM history later JOIN history earlier
        ON earlier.pair_order = later.pair_order AND earlier.timestamp = later.timestamp - INTERVAL 1 HOUR
), fits AS (
    SELECT spread_pair, count(*) AS n_cases, if(max(x) - min(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept,
        if(max(x) - min(x) >= 1e-9, regr_slope(y, x), NULL) AS slope
    FROM cases GROUP BY ALL HAVING count(*) >= 30
)
SELECT *, CASE WHEN slope > 0 AND slope < 1 THEN intercept / (1 - slope) END AS long_run_spread,
    CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_hours
FROM fits"""

# Frisch-Waugh-Lovell: each coefficient is the slope on its share's residual after regressing out the other share.
SPREAD_DRIVER_REGRESSION = f"""
WITH cases AS (
    SELECT spread_pair, spread_value AS y, first.share AS a, second.share AS b FROM {pair_spreads_sql()}
    JOIN {WIND_SOLAR_SHARES} AS first ON first.zone = zone_a AND first.hour_start = date_trunc('hour', timestamp)
    JOIN {WIND_SOLAR_SHARES} AS second ON second.zone = zone_b AND second.hour_start = first.hour_start
), remainders AS (
    SELECT *, a - regr_slope(a, b) OVER pair * b AS own_a, b - regr_slope(b, a) OVER pair * a AS own_b
    FROM cases WINDOW pair AS (PARTITION BY spread_pair)
), fits AS (
    SELECT spread_pair, regr_slope(y, own_a) AS coef_a, regr_slope(y, own_b) AS coef_b
    FROM remainders WHERE isfinite(own_a + own_b) GROUP BY ALL
    HAVING least(max(own_a) - min(own_a), max(own_b) - min(own_b)) >= 1e-9
)
SELECT spread_pair, count(*) AS n_cases, avg(y - coef_a * a - coef_b * b) AS intercept, coef_a, coef_b,
    if(max(y) - min(y) >= 1e-9, 1 - var_pop(y - coef_a * a - coef_b * b) / var_pop(y), NULL) AS r_squared
FROM cases LEFT JOIN fits USING (spread_pair) GROUP BY spread_pair, coef_a, coef_b HAVING count(*) >= 30"""


def _holdout_sql(samples_sql: str, time: str) -> str:
    return f"""
        FROM ({samples_sql})
        QUALIFY dense_rank() OVER (ORDER BY {time}::DATE DESC) <= ceil(count(DISTINCT {time}::DATE) OVER () / 5)"""


HELD_OUT_PRICE_HOURS = _holdout_sql(
    f"""
    SELECT later.zone, later.hour_start, later.price AS actual_price, earlier.price AS baseline_price
    FROM {HOURLY_PRICES} later JOIN {HOURLY_PRICES} earlier
        ON earlier.zone = later.zone AND earlier.hour_start = later.hour_start - INTERVAL 24 HOUR""",
    "hour_start",
)

HELD_OUT_GENERATION_HOURS = _holdout_sql(
    f"""
    SELECT zone, hour_start, low < 0 AS is_negative
    FROM {HOURLY_PRICES} JOIN {WIND_SOLAR_SHARES} USING (zone, hour_start)""",
    "hour_start",
)

HELD_OUT_CANDIDATES = _holdout_sql(
    f"""
    SELECT timestamp, spread_pair, lead(arb_candidate) OVER (PARTITION BY pair_order ORDER BY timestamp) AS persists
    FROM {screen_pairs_sql()} QUALIFY arb_candidate AND persists IS NOT NULL""",
    "timestamp",
)
