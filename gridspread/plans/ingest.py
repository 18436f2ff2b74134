"""Price ingestion and feed audits. Jobs write to ``location`` (default: a new directory)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridspread.config import HISTORY_START, POLL_LOOKBACK
from gridspread.jobs import ingest
from gridspread.jobs.backfill import backfill
from gridspread.jobs.publish import publish_report
from gridspread.jobs.setup import describe_store, set_up_store
from gridspread.jobs.strict import strict_load
from gridspread.operators import coverage, feed_quality
from gridspread.plans.defaults import (
    AS_OF,
    TRIAL_END,
    TRIAL_START,
    open_store,
    open_store_with_history,
)
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import new_location


def store_setup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialise the store with the price history, expose it to SQL and list its columns. Idempotent."""
    history = MarketData(spark, data_dir).prices
    return describe_store(
        set_up_store(spark, location or new_location(spark, "store"), history)
    )


def ingest_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = POLL_LOOKBACK,
    location: str | None = None,
) -> DataFrame:
    """Ingest the latest prices and return the stored rows in the poll window, with inserted rows flagged.

    Input and inserted row counts per zone are published as the table ``poll_report``.
    """
    data = MarketData(spark, data_dir)
    result = ingest.ingest_recent(
        open_store_with_history(data, location), data.feed, data.market, as_of, lookback
    )
    publish_report(result.report(), result.store.location, "poll_report", ("zone",))
    return result.stored()


def backfill_monthly(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Backfill the store by local calendar month and return a report per zone and month."""
    data = MarketData(spark, data_dir)
    return backfill(
        open_store_with_history(data, location), data.feed, data.market, start, end
    )


def strict_range_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRIAL_START,
    end: datetime = TRIAL_END,
    location: str | None = None,
) -> DataFrame:
    """Load each zone's trial batch atomically and report the outcome per zone."""
    data = MarketData(spark, data_dir)
    return strict_load(
        open_store_with_history(data, location),
        data.feed,
        data.requests,
        data.market,
        start,
        end,
    )


def append_prices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the full feed into the prices table and return the table with inserted rows flagged."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    return store.prices.read_marked(
        [ingest.append_prices(store, data.feed, data.market)]
    )


def feed_normalize(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the feed, quarantine invalid records and return every record with its status."""
    data = MarketData(spark, data_dir)
    return ingest.normalize_feed(open_store(data, location), data.feed, data.market)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed request's status and its received, rejected and inserted record counts."""
    data = MarketData(spark, data_dir)
    return feed_quality.build_ingest_report(
        data.feed, data.requests, data.prices, data.market
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate poll, backfill and trial prices, recording which load kind delivered each first."""
    data = MarketData(spark, data_dir)
    return feed_quality.union_feeds(data.feed, data.requests, data.market)


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price corrections ignored by first-write-wins storage."""
    data = MarketData(spark, data_dir)
    return feed_quality.find_price_corrections(data.feed, data.prices, data.market)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's price history and count the prices recoverable from the feed for each gap."""
    data = MarketData(spark, data_dir)
    return feed_quality.find_price_gaps(data.prices, data.feed, data.market)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latency from delivery start to a price's first arrival, per zone and day."""
    data = MarketData(spark, data_dir)
    return feed_quality.feed_latency(data.feed, data.market)


def approx_feed_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed redundancy from approximate distinct key counts per zone, per month and overall."""
    data = MarketData(spark, data_dir)
    return feed_quality.feed_redundancy(data.feed, data.market)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery ranges to refetch because every request covering them failed."""
    return coverage.build_refetch_plan(MarketData(spark, data_dir).requests)


def zone_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of each monitored zone's latest price and whether polling can still catch up."""
    data = MarketData(spark, data_dir)
    return coverage.zone_freshness(data.prices, data.market, as_of)


def resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each zone's prices were hourly, half-hourly or quarter-hourly."""
    return coverage.resolution_history(MarketData(spark, data_dir).prices)
