"""Spreads between zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridspread.config import WIDE_SPREAD_THRESHOLD
from gridspread.operators import pair_scan, spreads
from gridspread.operators.distributions import spread_quantiles
from gridspread.operators.prices import get_latest_rows, two_zone_spread
from gridspread.sources.datasets import MarketData


def adhoc_spread(
    spark: SparkSession, data_dir: str, zone_a: str = "DE_LU", zone_b: str = "FR"
) -> DataFrame:
    """Return the full price and spread history for any two zones."""
    return two_zone_spread(MarketData(spark, data_dir).prices, zone_a, zone_b)


def latest_spreads(
    spark: SparkSession,
    data_dir: str,
    zone_a: str = "DE_LU",
    zone_b: str = "FR",
    n: int = 20,
) -> DataFrame:
    """Return the latest ``n`` rows of prices and spreads for two zones, in ascending timestamp order."""
    return get_latest_rows(adhoc_spread(spark, data_dir, zone_a, zone_b), n)


def all_pair_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads for every pair of monitored zones within each market area."""
    data = MarketData(spark, data_dir)
    return spreads.compute_market_area_spreads(data.prices, data.market)


def intra_country_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads between bidding zones in the same country."""
    data = MarketData(spark, data_dir)
    return spreads.compute_intra_country_spreads(data.prices, data.market)


def threshold_alerts(
    spark: SparkSession, data_dir: str, threshold: float = WIDE_SPREAD_THRESHOLD
) -> DataFrame:
    """Return an alert for each spread whose absolute value exceeds ``threshold``."""
    data = MarketData(spark, data_dir)
    return spreads.build_threshold_alerts(data.prices, data.market, threshold)


def spread_levels(
    spark: SparkSession, data_dir: str, interval_hours: Sequence[int] = (1, 4, 24)
) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and mean spread per pair and interval for the dashboard."""
    data = MarketData(spark, data_dir)
    return spreads.compute_spread_ohlc(
        spreads.compute_pair_spreads(data.prices, data.market), interval_hours
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly spread quantiles per pair, for tuning alert thresholds."""
    data = MarketData(spark, data_dir)
    return spread_quantiles(spreads.compute_pair_spreads(data.prices, data.market))


def zone_pair_scan(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Compute the spread and correlation of daily prices for every pair of monitored zones, across market areas."""
    data = MarketData(spark, data_dir)
    return pair_scan.scan_zone_pairs(data.prices, data.market, min_days)
