"""Model training and scoring. Forecasts and probabilities cover the holdout set: the latest 20% of days."""

from pyspark.sql import DataFrame, SparkSession

from gridspread.models import classifiers, regimes, regressions
from gridspread.models.forecast import forecast_prices
from gridspread.models.shapes import cluster_daily_shapes
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.sources.datasets import MarketData


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's hourly price a day ahead, with the previous day's price as a naive baseline."""
    return forecast_prices(MarketData(spark, data_dir).prices)


def negative_price_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a zone's hour is to have negative prices, judging by its generation mix."""
    data = MarketData(spark, data_dir)
    return classifiers.score_negative_prices(data.prices, data.generation)


def signal_persistence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an arbitrage candidate persists to the next timestamp."""
    data = MarketData(spark, data_dir)
    return classifiers.score_signal_persistence(data.prices, data.market)


def spread_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly each pair's spread reverts to its long-run mean."""
    data = MarketData(spark, data_dir)
    return regressions.fit_mean_reversion(
        compute_pair_spreads(data.prices, data.market)
    )


def spread_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each pair's spread on the wind and solar shares of its two zones."""
    data = MarketData(spark, data_dir)
    return regressions.fit_driver_regression(data.prices, data.generation, data.market)


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 6
) -> DataFrame:
    """Cluster zone-days by price shape, such as midday troughs and evening peaks."""
    return cluster_daily_shapes(MarketData(spark, data_dir).prices, n_clusters)


def spread_regimes(
    spark: SparkSession,
    data_dir: str,
    rules: regimes.RegimeRules = regimes.RegimeRules(),
) -> DataFrame:
    """Segment each pair's history into coupled, congested and stressed regimes, with a threshold for each."""
    data = MarketData(spark, data_dir)
    return regimes.detect_spread_regimes(
        compute_pair_spreads(data.prices, data.market), rules
    )
