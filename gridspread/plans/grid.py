"""Queries on interconnectors, generation and the intraday market, and their effect on prices."""

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.measurements import load_intraday_prices
from gridspread.operators import causes, fundamentals, network
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import new_location


def interconnector_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cross-border flow as a fraction of the link's capacity for that hour."""
    data = MarketData(spark, data_dir)
    return fundamentals.utilisation(data.flows, data.capacity)


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production type's share of generation per zone and timestamp."""
    return fundamentals.generation_mix(MarketData(spark, data_dir).generation)


def intraday_vs_day_ahead(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load intraday prices into ``location`` (default: a new directory) and compare them with day-ahead prices."""
    data = MarketData(spark, data_dir)
    intraday_table = load_intraday_prices(
        spark, location or new_location(spark, "store"), data.intraday
    )
    return fundamentals.intraday_vs_day_ahead(intraday_table.read(), data.prices)


def spread_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each spread with the interconnector's utilisation and both zones' wind and solar share."""
    data = MarketData(spark, data_dir)
    return causes.spread_drivers(
        data.prices, data.market, data.flows, data.capacity, data.generation
    )


def spread_cause_attribution(
    spark: SparkSession, data_dir: str, rules: causes.CauseRules = causes.CauseRules()
) -> DataFrame:
    """Assign each wide spread a likely cause: congestion, reduced capacity, renewable oversupply or scarcity."""
    data = MarketData(spark, data_dir)
    return causes.attribute_causes(
        data.prices, data.market, data.flows, data.capacity, data.generation, rules
    )


def congestion_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily congestion rent (flow times price spread) per interconnector."""
    data = MarketData(spark, data_dir)
    return fundamentals.congestion_rent(data.flows, data.prices)


def spread_by_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price spreads by interconnector and utilisation band."""
    data = MarketData(spark, data_dir)
    return fundamentals.spread_by_utilisation(data.flows, data.capacity, data.prices)


def negative_price_oversupply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind and solar share in hours with negative prices against the other hours."""
    data = MarketData(spark, data_dir)
    return fundamentals.negative_price_oversupply(data.prices, data.generation)


def zone_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly exports, imports, generation and mean price."""
    data = MarketData(spark, data_dir)
    return fundamentals.net_positions(data.flows, data.generation, data.prices)


def price_coupling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of zones that clear at the same price, per timestamp."""
    data = MarketData(spark, data_dir)
    return network.price_coupling_groups(data.prices, data.market)


def cheapest_reachable_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each zone and hour, find the cheapest zone that could supply it over links with spare capacity."""
    data = MarketData(spark, data_dir)
    return network.cheapest_reachable_zone(data.prices, data.flows, data.capacity)


def flow_traced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind and solar share of each zone's supply by tracing cross-border flows."""
    data = MarketData(spark, data_dir)
    return network.flow_traced_mix(data.generation, data.flows)
