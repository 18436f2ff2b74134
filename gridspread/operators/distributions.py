"""Price and spread distributions, computed with mergeable sketches to avoid sorting a group in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.times import month_start
from gridspread.operators.prices import filter_finite_prices
from gridspread.sources.schemas import PRICE

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_SPREAD_PERCENTILES = (1, 5, 50, 95, 99)
_CURVE_STEP = 5


def spread_quantiles(spreads: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate percentiles of the signed spread per pair and UTC month."""
    fractions = [percent / 100 for percent in _SPREAD_PERCENTILES]
    monthly_stats = spreads.groupBy(
        "spread_pair", month_start().alias("month_start")
    ).agg(
        F.count("*").alias("n_spreads"),
        F.min("spread_value").alias("min_spread"),
        F.max("spread_value").alias("max_spread"),
        F.percentile_approx("spread_value", fractions, _PERCENTILE_ACCURACY).alias(
            "levels"
        ),
    )
    percentile_cols = {
        f"p{percent:02d}": F.col("levels")[index]
        for index, percent in enumerate(_SPREAD_PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_cols).drop("levels")


def price_duration_curve(prices: DataFrame) -> DataFrame:
    """Return the approximate price at every fifth percentile, per zone and overall. The min and max are exact."""
    inner_percentiles = F.percentile_approx(
        PRICE,
        [percent / 100 for percent in range(_CURVE_STEP, 100, _CURVE_STEP)],
        _PERCENTILE_ACCURACY,
    )
    percentiles = F.concat(
        F.array(F.min(PRICE)), inner_percentiles, F.array(F.max(PRICE))
    )
    return (
        filter_finite_prices(prices)
        .rollup("zone")
        .agg(F.count("*").alias("n_prices"), percentiles.alias("levels"))
        .select("zone", "n_prices", F.posexplode("levels").alias("step", "price_level"))
        .select(
            F.when(F.col("zone").isNull(), "all").otherwise("zone").alias("scope"),
            F.coalesce("zone", F.lit("all")).alias("scope_name"),
            (F.col("step") * _CURVE_STEP).alias("percentile"),
            "n_prices",
            "price_level",
        )
    )
