"""Least-squares fits per pair, solved from moments that Spark aggregates in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import value_range
from gridspread.functions.times import HOUR, hour_start
from gridspread.market import Market
from gridspread.operators.fundamentals import hourly_generation
from gridspread.operators.joins import join_zone_pairs
from gridspread.operators.series import with_value_earlier
from gridspread.operators.spreads import compute_pair_spreads

MIN_OBSERVATIONS = 30

# Tolerances below which a variable is treated as constant and two variables as collinear, respectively.
_MIN_VARIATION = 1e-9
_MIN_INDEPENDENCE = 1e-12


def fit_mean_reversion(
    spreads: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Regress each pair's spread on its one-hour lag.

    A slope between 0 and 1 means that the spread reverts to ``long_run_spread`` with a half-life
    of ``half_life_hours``.
    """
    lagged_spreads = with_value_earlier(
        spreads.select("spread_pair", "timestamp", "spread_value"),
        ["spread_pair"],
        "spread_value",
        HOUR,
        "earlier",
    )
    has_variation = value_range("earlier") >= _MIN_VARIATION
    slope = F.col("slope")
    is_mean_reverting = (slope > 0) & (slope < 1)
    return (
        lagged_spreads.filter(F.col("earlier").isNotNull())
        .groupBy("spread_pair")
        .agg(
            F.count("*").alias("n_cases"),
            F.when(has_variation, F.regr_intercept("spread_value", "earlier")).alias(
                "intercept"
            ),
            F.when(has_variation, F.regr_slope("spread_value", "earlier")).alias(
                "slope"
            ),
        )
        .filter(F.col("n_cases") >= min_observations)
        .withColumns(
            {
                "long_run_spread": F.when(
                    is_mean_reverting, F.col("intercept") / (1 - slope)
                ),
                "half_life_hours": F.when(
                    is_mean_reverting, F.log(F.lit(0.5)) / F.log(slope)
                ),
            }
        )
    )


def fit_driver_regression(
    prices: DataFrame,
    generation: DataFrame,
    market: Market,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Regress each pair's spread on both zones' wind and solar shares; estimates are null if the fit is not unique."""
    a = "wind_solar_share_a"
    b = "wind_solar_share_b"
    y = "spread_value"
    shares = join_zone_pairs(
        hourly_generation(generation),
        market.pairs,
        ["hour_start"],
        ["wind_solar_share"],
    )
    moments = (
        compute_pair_spreads(prices, market)
        .select(hour_start().alias("hour_start"), "pair_order", y)
        .join(shares, ["hour_start", "pair_order"])
        .groupBy("spread_pair")
        .agg(
            F.count("*").alias("n_cases"),
            *(
                F.avg(name).alias(f"mean_{suffix}")
                for suffix, name in (("a", a), ("b", b), ("y", y))
            ),
            *(
                F.var_pop(name).alias(alias)
                for alias, name in (("aa", a), ("bb", b), ("yy", y))
            ),
            *(
                F.covar_pop(*names).alias(alias)
                for alias, names in (("ab", (a, b)), ("ay", (a, y)), ("by", (b, y)))
            ),
            (F.least(value_range(a), value_range(b)) >= _MIN_VARIATION).alias(
                "shares_vary"
            ),
            (value_range(y) >= _MIN_VARIATION).alias("spread_varies"),
        )
        .filter(F.col("n_cases") >= min_observations)
    )
    var_a, var_b, var_y, cov_ab, cov_ay, cov_by = map(
        F.col, ("aa", "bb", "yy", "ab", "ay", "by")
    )
    determinant = var_a * var_b - cov_ab * cov_ab
    has_unique_solution = F.col("shares_vary") & (
        determinant > _MIN_INDEPENDENCE * var_a * var_b
    )
    coef_a = F.when(
        has_unique_solution, F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    )
    coef_b = F.when(
        has_unique_solution, F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    )
    return moments.select(
        "spread_pair",
        "n_cases",
        (F.col("mean_y") - coef_a * F.col("mean_a") - coef_b * F.col("mean_b")).alias(
            "intercept"
        ),
        coef_a.alias("coef_a"),
        coef_b.alias("coef_b"),
        F.when(
            F.col("spread_varies"),
            F.try_divide(coef_a * cov_ay + coef_b * cov_by, var_y),
        ).alias("r_squared"),
    )
