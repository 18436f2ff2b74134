"""Detect persistent regimes in each zone pair's spread history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.config import WIDE_SPREAD_THRESHOLD
from gridspread.functions.numeric import rolling_median
from gridspread.functions.times import utc_day

REGIMES = ("coupled", "congested", "stressed")


@dataclass(frozen=True)
class RegimeRules:
    """Thresholds for classifying days by mean absolute spread, and the minimum duration of a regime.

    A day is coupled up to ``coupled_spread``. It is stressed above both ``wide_spread`` and
    ``stress_multiple`` times the pair's median daily value, and congested in between.
    """

    coupled_spread: float = 5.0
    wide_spread: float = WIDE_SPREAD_THRESHOLD
    stress_multiple: float = 1.5
    min_days: int = 3
    threshold_deviations: float = 2.0


def _aggregate_daily_totals(spreads: DataFrame, rules: RegimeRules) -> DataFrame:
    abs_spread = F.abs("spread_value")
    return spreads.groupBy("spread_pair", utc_day().alias("day")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("n"),
        F.sum("spread_value").alias("signed"),
        F.sum(abs_spread).alias("size"),
        F.sum(abs_spread * abs_spread).alias("square"),
        F.count_if(abs_spread == 0).alias("equal"),
        F.count_if(abs_spread > rules.wide_spread).alias("wide"),
    )


def _with_run_number(
    daily_totals: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Number each pair's runs of consecutive daily rows with the same ``value_col``, starting at 1."""
    ordered_window = Window.partitionBy("spread_pair").orderBy("day")
    changes = daily_totals.withColumn(
        "changed", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(ordered_window))
    )
    return changes.withColumn(output_col, F.count_if("changed").over(ordered_window))


def _with_regime(daily_totals: DataFrame, rules: RegimeRules) -> DataFrame:
    pair_window = Window.partitionBy("spread_pair")
    mean_abs = F.col("size") / F.col("n")
    ordered_window = pair_window.orderBy("day")
    centered_window = ordered_window.rowsBetween(1 - rules.min_days, rules.min_days - 1)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    stress_level = F.greatest(
        F.median(mean_abs).over(pair_window) * rules.stress_multiple,
        F.lit(rules.wide_spread),
    )
    grade = (
        F.when(mean_abs <= rules.coupled_spread, 0)
        .when(mean_abs > stress_level, 2)
        .otherwise(1)
    )
    smoothed = daily_totals.withColumn("grade", grade).withColumn(
        "smooth", rolling_median("grade", centered_window)
    )

    meets_min_days = (
        F.count("*").over(Window.partitionBy("spread_pair", "run")) >= rules.min_days
    )
    runs = _with_run_number(smoothed, "smooth", "run").withColumn(
        "lasting", F.when(meets_min_days, F.col("smooth"))
    )
    regime_index = F.coalesce(
        F.last("lasting", ignorenulls=True).over(ordered_window),
        F.first("lasting", ignorenulls=True).over(unbounded_window),
        F.ceil(F.median("grade").over(pair_window)).cast("int"),
    )
    return runs.withColumn("regime", F.lit(list(REGIMES))[regime_index])


def detect_spread_regimes(
    spreads: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Return one row per pair and regime period. Each spread belongs to exactly one period.

    Daily grades are smoothed with a rolling median, and any remaining run shorter than ``min_days`` is
    merged into the previous regime (or the next, at the start of the series). ``suggested_threshold`` is
    the outlier threshold for absolute spreads within the regime. Detection is retrospective and uses
    look-ahead. All window functions run on daily aggregates.
    """

    def mean(total_col: str) -> Column:
        return F.sum(total_col) / F.sum("n")

    stddev = F.sqrt(
        F.greatest(mean("square") - mean("size") * mean("size"), F.lit(0.0))
    )
    return (
        _with_run_number(
            _with_regime(_aggregate_daily_totals(spreads, rules), rules),
            "regime",
            "regime_no",
        )
        .groupBy("spread_pair", "regime_no", "regime")
        .agg(
            F.min("first").alias("start_timestamp"),
            F.max("last").alias("end_timestamp"),
            F.count("*").alias("n_days"),
            F.sum("n").alias("n_spreads"),
            mean("signed").alias("mean_spread"),
            mean("size").alias("mean_abs_spread"),
            mean("equal").alias("equal_share"),
            mean("wide").alias("wide_share"),
            (mean("size") + rules.threshold_deviations * stddev).alias(
                "suggested_threshold"
            ),
        )
    )
