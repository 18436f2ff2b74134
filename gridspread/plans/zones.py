"""Per-zone statistics. Jobs write to ``location``, which defaults to a new directory."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridspread.config import (
    DEFAULT_ZONES,
    MARKET_TIME_ZONE,
    REFRESH_LOOKBACK,
    ZoneStatsSettings,
)
from gridspread.jobs.derive import Derivation
from gridspread.jobs.publish import export_zone_series, publish_report, read_zone_series
from gridspread.market import Market
from gridspread.operators import prices, zone_stats
from gridspread.operators.distributions import price_duration_curve
from gridspread.operators.runs import find_negative_price_runs
from gridspread.plans.defaults import AS_OF, open_store_with_history
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import new_location

_DEFAULTS = ZoneStatsSettings()


def zone_stats_batch(
    spark: SparkSession,
    data_dir: str,
    settings: ZoneStatsSettings = _DEFAULTS,
    market: Market | None = None,
    location: str | None = None,
) -> DataFrame:
    """Compute and store zone statistics for the full price history, using the dataset's zones by default."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    Derivation(store, market or data.market, stats_settings=settings).store_zone_stats()
    return store.zone_stats.read()


def refresh_zone_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = REFRESH_LOOKBACK,
    location: str | None = None,
) -> DataFrame:
    """Recompute statistics for the lookback window before ``as_of``, insert new keys and return the stored table."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    Derivation(store, data.market).refresh_zone_stats(as_of, lookback)
    return store.zone_stats.read()


def zone_stats_catch_up(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = REFRESH_LOOKBACK,
    location: str | None = None,
) -> DataFrame:
    """Refresh the latest zone statistics, reading enough history to match the batch job's results."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    Derivation(store, data.market, full_history=True).refresh_zone_stats(
        as_of, lookback
    )
    return store.zone_stats.read()


def daily_zone_stats(
    spark: SparkSession, data_dir: str, settings: ZoneStatsSettings = _DEFAULTS
) -> DataFrame:
    """Compute each zone's daily min, max and range with 7-day rolling averages, including days with no data."""
    return zone_stats.compute_daily_stats(MarketData(spark, data_dir).prices, settings)


def weekly_zone_stats(
    spark: SparkSession, data_dir: str, settings: ZoneStatsSettings = _DEFAULTS
) -> DataFrame:
    """Compute each zone's weekly mean, standard deviation and week-over-week change, including weeks with no data."""
    return zone_stats.compute_weekly_stats(MarketData(spark, data_dir).prices, settings)


def peak_offpeak_spread(
    spark: SparkSession, data_dir: str, settings: ZoneStatsSettings = _DEFAULTS
) -> DataFrame:
    """Compute the daily spread between peak and off-peak prices for each zone."""
    return zone_stats.compute_peak_offpeak_spread(
        MarketData(spark, data_dir).prices, settings
    )


def zone_stats_local_calendar(
    spark: SparkSession, data_dir: str, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Compute zone statistics per local trading day, using local peak hours and the week containing that day."""
    return zone_stats.compute_local_calendar_stats(
        MarketData(spark, data_dir).prices, time_zone
    )


def zone_stats_point_in_time(
    spark: SparkSession, data_dir: str, settings: ZoneStatsSettings = _DEFAULTS
) -> DataFrame:
    """Compute point-in-time daily and weekly zone statistics without look-ahead bias."""
    return zone_stats.compute_point_in_time_stats(
        MarketData(spark, data_dir).prices, settings
    )


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, monthly and yearly base prices at zone, country and market level."""
    data = MarketData(spark, data_dir)
    return zone_stats.compute_price_rollup(data.prices, data.market)


def negative_price_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Every run of negative prices in a zone, published as the table ``negative_price_log``."""
    runs = find_negative_price_runs(MarketData(spark, data_dir).prices).drop(
        "closed_at"
    )
    location = location or new_location(spark, "reports")
    return publish_report(
        runs, location, "negative_price_log", ("zone", "start_timestamp")
    )


def zone_series_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export each monitored zone's history as a separate time series with row numbers, and read the export back."""
    data = MarketData(spark, data_dir)
    output_dir = location or new_location(spark, "zone-series")
    export_zone_series(data.prices, data.market, output_dir)
    return read_zone_series(spark, output_dir)


def pivot_prices(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = DEFAULT_ZONES
) -> DataFrame:
    """Pivot prices to wide format, with one column per selected zone."""
    return prices.pivot_prices(MarketData(spark, data_dir).prices, zones)


def quarter_hour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample prices from any source resolution to the 15-minute grid assumed by the row-based window statistics."""
    return prices.upsample_to_quarter_hours(MarketData(spark, data_dir).prices)


def approx_price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate price distribution over the full history, per zone and market-wide."""
    return price_duration_curve(MarketData(spark, data_dir).prices)
