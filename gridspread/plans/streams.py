"""Replay archived data through the streaming jobs in multiple deliveries, restarting the query before each one."""

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.account import RunAccount
from gridspread.jobs.derive import Derivation
from gridspread.plans.defaults import open_store_with_history
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import new_location, scratch_scope
from gridspread.sources.store import Store
from gridspread.streaming.alerts import ArbitrageCandidates, ThresholdAlerts
from gridspread.streaming.boards import DailyPrices, LinkUtilisation, SpreadBoard
from gridspread.streaming.inbox import (
    REPLAY_DELIVERIES,
    Inbox,
    split_into_deliveries,
    replay,
)
from gridspread.streaming.logs import FeedHealth, NegativePriceLog
from gridspread.streaming.service import FeedIngest, LiveService


def stream_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Ingest the feed as a stream, deduplicating overlapping and late deliveries to one price per key."""
    data = MarketData(spark, data_dir)
    job = FeedIngest(Store(spark, new_location(spark, "store")), data.market)
    return replay(job, data.feed, "arrival_seq", deliveries)


def live_service(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Run the live service over the feed and return its latest signals joined with the currently stored prices."""
    data = MarketData(spark, data_dir)
    job = LiveService(
        Derivation(Store(spark, new_location(spark, "store")), data.market)
    )
    return replay(job, data.feed, "arrival_seq", deliveries)


def live_run_account(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Ingest the feed on top of the price history and return request and record counts per run and zone."""
    data = MarketData(spark, data_dir)
    metrics = RunAccount(open_store_with_history(data, None))
    metrics.enter_requests(data.requests)
    replay(
        FeedIngest(metrics.store, data.market, metrics),
        data.feed,
        "arrival_seq",
        deliveries,
    )
    return metrics.read()


def stream_arbitrage_signals(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Emit arbitrage candidates as prices arrive. The results match those of the batch job."""
    data = MarketData(spark, data_dir)
    job = ArbitrageCandidates(spark, new_location(spark, "candidates"), data.market)
    return replay(job, data.prices, "timestamp", deliveries)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Emit one alert per wide spread as soon as both zones' prices have arrived."""
    data = MarketData(spark, data_dir)
    job = ThresholdAlerts(spark, new_location(spark, "alerts"), data.market)
    return replay(job, data.feed, "arrival_seq", deliveries)


def stream_daily_zone_stats(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Maintain daily price aggregates per zone, updating past days when late prices arrive."""
    data = MarketData(spark, data_dir)
    job = DailyPrices(spark, new_location(spark, "daily-prices"), data.market)
    return replay(job, data.feed, "arrival_seq", deliveries)


def stream_negative_price_log(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Runs of negative prices logged as they happen, including those still going on."""
    job = NegativePriceLog(spark, new_location(spark, "negative-prices"))
    return replay(
        job, MarketData(spark, data_dir).prices, "timestamp", deliveries
    ).drop("mean_price")


def stream_spread_board(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Track each pair's latest spread and its 24-hour low and high for the live dashboard."""
    data = MarketData(spark, data_dir)
    job = SpreadBoard(spark, new_location(spark, "board"), data.market)
    return replay(job, data.prices, "timestamp", deliveries)


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Sessionize each zone's failed polls into outages."""
    job = FeedHealth(spark, new_location(spark, "feed-health"))
    return replay(
        job, MarketData(spark, data_dir).requests, "requested_at", deliveries
    ).drop("first_request_id")


def stream_utilisation(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Compute hourly interconnector utilisation from flow and capacity streams, handling late data and revisions."""
    data = MarketData(spark, data_dir)
    job = LinkUtilisation(spark, new_location(spark, "utilisation"))
    source_dfs = (data.flows, data.capacity)
    with scratch_scope(spark):
        flows_inbox, capacity_inbox = (
            Inbox(spark, new_location(spark, "inbox"), df.schema) for df in source_dfs
        )
        for flows_batch, capacity_batch in zip(
            *(split_into_deliveries(df, "arrival_seq", deliveries) for df in source_dfs)
        ):
            flows_inbox.deliver(flows_batch)
            capacity_inbox.deliver(capacity_batch)
            job.drain(job.combine(flows_inbox.stream, capacity_inbox.stream))
    return job.result()
