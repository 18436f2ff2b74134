"""Spreads at timestamps where both zones have a price, and reports that need no rolling window."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.config import WIDE_SPREAD_THRESHOLD
from gridspread.functions.labels import trade_direction
from gridspread.functions.times import HOUR, period_number
from gridspread.market import Market
from gridspread.operators.joins import join_zone_pairs, side
from gridspread.operators.prices import filter_finite_prices
from gridspread.operators.series import look_back
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize


def compute_pair_spreads(
    prices: DataFrame, market: Market, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each pair's ``price_a``, ``price_b`` and ``spread_value``, plus ``extra_cols`` from both zones."""
    finite_prices = filter_finite_prices(prices).withColumnRenamed(PRICE, "price")
    pair_prices = join_zone_pairs(
        finite_prices, market.pairs, ["timestamp"], ["price", *extra_cols]
    )
    return pair_prices.withColumn("spread_value", F.col("price_a") - F.col("price_b"))


def _compute_spreads_within_group(
    prices: DataFrame, market: Market, group_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise spreads between zones that share a non-null value of the zone attribute ``group_col``.

    The self-join key includes the timestamp, so fan-out is bounded by the number of zones in the group.
    """
    zone_prices = (
        filter_finite_prices(prices)
        .withColumnRenamed(PRICE, "price")
        .join(market.zones, "zone")
    )
    join_keys = ["timestamp", group_col]
    value_cols = ["price", *extra_cols]
    return (
        side(zone_prices, "a", join_keys, value_cols)
        .join(side(zone_prices, "b", join_keys, value_cols), join_keys)
        .filter(F.col("zone_a") < F.col("zone_b"))
        .withColumn("spread_value", F.col("price_a") - F.col("price_b"))
    )


def compute_market_area_spreads(prices: DataFrame, market: Market) -> DataFrame:
    """Compute spreads between all zones in each market area, whether or not they are a configured pair."""
    cross_border = (F.col("country_a") != F.col("country_b")).alias("cross_border")
    spreads = _compute_spreads_within_group(prices, market, "market_area", ["country"])
    return spreads.select(
        "timestamp", "zone_a", "zone_b", "market_area", "spread_value", cross_border
    )


def compute_intra_country_spreads(prices: DataFrame, market: Market) -> DataFrame:
    """Compute spreads between zones in the same country, which indicate internal grid congestion."""
    spreads = _compute_spreads_within_group(prices, market, "country")
    return spreads.select(
        "timestamp", "zone_a", "zone_b", "country", "price_a", "price_b", "spread_value"
    )


def build_threshold_alerts(
    prices: DataFrame, market: Market, threshold: float = WIDE_SPREAD_THRESHOLD
) -> DataFrame:
    """Return spreads whose absolute value exceeds ``threshold``.

    ``is_new`` is true unless the pair's previous spread also breached the threshold with the same sign.
    """
    spreads = materialize(
        compute_pair_spreads(prices, market).select(
            "pair_order", "timestamp", "spread_value"
        ),
        "spreads",
    )
    breach_sign = F.when(
        F.abs("spread_value") > threshold, F.signum("spread_value")
    ).otherwise(0)
    return (
        look_back(spreads, ["pair_order"], {"previous_breach": breach_sign})
        .filter(F.abs("spread_value") > threshold)
        .join(market.pairs, "pair_order")
        .select(
            "timestamp",
            "spread_pair",
            "spread_value",
            trade_direction().alias("trade_direction"),
            (~breach_sign.eqNullSafe(F.col("previous_breach"))).alias("is_new"),
        )
    )


def compute_spread_ohlc(spreads: DataFrame, interval_hours: Sequence[int]) -> DataFrame:
    """Compute the open, high, low, close and mean of each pair's spread, in intervals aligned to UTC midnight."""
    if not interval_hours or any(hours < 1 or 24 % hours for hours in interval_hours):
        raise ValueError(
            f"interval lengths must divide 24 hours, got {list(interval_hours)}"
        )

    # Pre-aggregate once at the greatest common divisor of the intervals, then roll up to each interval.
    grain_hours = math.gcd(*interval_hours)
    bars = spreads.groupBy(
        "spread_pair",
        (period_number("timestamp", grain_hours * HOUR) * grain_hours).alias("hour"),
    ).agg(
        F.count("*").alias("n"),
        F.min_by("spread_value", "timestamp").alias("open"),
        F.max("spread_value").alias("high"),
        F.min("spread_value").alias("low"),
        F.max_by("spread_value", "timestamp").alias("close"),
        F.sum("spread_value").alias("total"),
    )
    interval_start = F.timestamp_seconds(
        (F.col("hour") - F.pmod("hour", "interval_hours")) * 3600
    )
    return (
        bars.withColumn("interval_hours", F.explode(F.lit(sorted(set(interval_hours)))))
        .groupBy(
            "interval_hours", "spread_pair", interval_start.alias("interval_start")
        )
        .agg(
            F.sum("n").alias("n_spreads"),
            F.min_by("open", "hour").alias("open_spread"),
            F.max("high").alias("high_spread"),
            F.min("low").alias("low_spread"),
            F.max_by("close", "hour").alias("close_spread"),
            (F.sum("total") / F.sum("n")).alias("mean_spread"),
        )
    )
