"""Trading signals and their backtests. Jobs write to ``location`` (default: a new directory)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.config import REFRESH_LOOKBACK, SignalSettings
from gridspread.jobs.derive import Derivation
from gridspread.jobs.ingest import append_prices
from gridspread.jobs.publish import publish_report
from gridspread.jobs.setup import set_up_store
from gridspread.market import Market
from gridspread.operators import replay, signal_reports, signals
from gridspread.operators.spine import Spine
from gridspread.plans.defaults import AS_OF, open_store_with_history
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import materialize, new_location
from gridspread.sources.store import Store

_DEFAULTS = SignalSettings()
_CANDIDATES = """
SELECT timestamp, spread_pair, zone_a, zone_b, spread_value, z_score, persistent
FROM signals JOIN pairs USING (spread_pair)
WHERE arb_candidate"""
_FACTS = """
WITH legs AS (SELECT timestamp, explode(array(zone_a, zone_b)) AS zone FROM candidates)
SELECT timestamp, zone, price_eur_mwh, price_percentile_rank, weekly_mean
FROM prices LEFT SEMI JOIN legs USING (timestamp, zone)
JOIN zone_stats USING (timestamp, zone)"""
_CANDIDATES_IN_CONTEXT = """
SELECT candidates.timestamp, spread_pair, spread_value, z_score, persistent,
    a.price_eur_mwh AS price_a, b.price_eur_mwh AS price_b,
    a.price_percentile_rank AS rank_a, b.price_percentile_rank AS rank_b,
    a.weekly_mean AS weekly_mean_a, b.weekly_mean AS weekly_mean_b
FROM candidates
JOIN facts a ON a.timestamp = candidates.timestamp AND a.zone = zone_a
JOIN facts b ON b.timestamp = candidates.timestamp AND b.zone = zone_b"""


def _spine(spark: SparkSession, data_dir: str, settings: SignalSettings) -> Spine:
    data = MarketData(spark, data_dir)
    return Spine(data.prices, data.market, settings)


def signals_batch(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings = _DEFAULTS,
    market: Market | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the signals table from the full price history, by default for the dataset's zones and pairs."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    Derivation(store, market or data.market, settings).store_signals()
    return store.signals.read()


def refresh_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = REFRESH_LOOKBACK,
    location: str | None = None,
) -> DataFrame:
    """Recompute signals in the lookback window before ``as_of``, insert new keys and return the signals table."""
    data = MarketData(spark, data_dir)
    store = open_store_with_history(data, location)
    Derivation(store, data.market).refresh_signals(as_of, lookback)
    return store.signals.read()


def scheduled_tick(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Run one scheduled tick: poll prices, refresh signals and zone statistics, and report inserts per table."""
    data = MarketData(spark, data_dir)
    return (
        Derivation(open_store_with_history(data, location), data.market)
        .tick(data.feed, as_of)
        .gains
    )


def shared_store_sql(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Run setup, a tick and both batch jobs on one store, then join its three tables by name in a new session.

    Returns each stored arbitrage candidate with the stored price, percentile rank and weekly mean of its two zones.
    """
    data = MarketData(spark, data_dir)
    location = location or new_location(spark, "store")
    job = Derivation(set_up_store(spark, location, data.prices), data.market)
    job.tick(data.feed, as_of)
    job.store_signals()
    job.store_zone_stats()

    session = spark.newSession()
    for conf_key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(conf_key, spark.conf.get(conf_key))
    Store(session, location).expose()
    MarketData(session, data_dir).market.pairs.createOrReplaceTempView("pairs")
    # Materialise both views, as each is read twice. As a subquery, facts would join the full history once per leg.
    for view_name, query in (("candidates", _CANDIDATES), ("facts", _FACTS)):
        materialize(session.sql(query), view_name).createOrReplaceTempView(view_name)
    return session.sql(_CANDIDATES_IN_CONTEXT)


def signals_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store signals, backfill prices, repair the signals and return rows with new or changed spreads or flags."""
    data = MarketData(spark, data_dir)
    job = Derivation(open_store_with_history(data, location), data.market)
    job.store_signals()
    append_prices(job.store, data.feed, data.market)

    tracked_cols = ("spread_value", "arb_candidate", "persistent")
    is_unchanged = F.struct(*tracked_cols) == F.struct(
        *(f"before.{name}" for name in tracked_cols)
    )
    return (
        job.repair_signals(shown=tracked_cols)
        .filter(~is_unchanged)
        .select(
            "timestamp",
            "spread_pair",
            F.when(F.col("before").isNull(), "inserted")
            .otherwise("updated")
            .alias("change"),
            "spread_value",
            "z_score",
            "arb_candidate",
            "persistent",
            F.col("before.arb_candidate").alias("was_candidate"),
        )
    )


def arbitrage_screen(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Return every spread with both prices and flags for the absolute spread and z-score thresholds."""
    columns = (
        "price_a",
        "price_b",
        "spread_value",
        "z_score",
        "abs_flag",
        "z_flag",
        "arb_candidate",
        "persistent",
    )
    return signals.screen_pairs(_spine(spark, data_dir, settings)).select(
        "timestamp", "spread_pair", *columns
    )


def best_opportunity(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Return the pair with the most anomalous spread at each timestamp."""
    return signals.find_best_opportunities(_spine(spark, data_dir, settings)).drop(
        "trade_direction"
    )


def market_divergence(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Compute the max-min price range across zones, with its rolling mean, standard deviation and z-score."""
    return signals.compute_market_divergence(_spine(spark, data_dir, settings)).drop(
        "slot", "negative_price_flag"
    )


def zone_volatility(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Compute rolling price volatility per zone, with all zones aligned on the market's timestamps."""
    return signals.compute_zone_volatility(_spine(spark, data_dir, settings))


def price_spike_log(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Return the zone-level price spikes that trigger the market-wide spike flag."""
    return signals.find_price_spikes(_spine(spark, data_dir, settings))


def active_signals(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Return every timestamp whose best opportunity is significant, with its trade direction."""
    return signals.find_active_signals(_spine(spark, data_dir, settings))


def latest_alert(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings = _DEFAULTS,
    near: datetime = AS_OF,
) -> DataFrame:
    """Return the latest significant signal of any age, searching back from ``near`` and including later prices."""
    data = MarketData(spark, data_dir)
    return signals.find_latest_active_signal(
        data.prices, data.market, near, settings
    ).drop("best_opportunity_spread")


def market_area_signals(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Divergence, negative prices and the best opportunity for each market area on its own."""
    area_signals = signals.compute_market_area_signals(
        _spine(spark, data_dir, settings)
    )
    return area_signals.drop("best_opportunity_spread", "trade_direction")


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings = _DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Publish each pair's daily spread extremes, mean and signal counts as the table ``daily_summary``."""
    summary = signal_reports.daily_summary(_spine(spark, data_dir, settings))
    return publish_report(
        summary,
        location or new_location(spark, "reports"),
        "daily_summary",
        ("day", "spread_pair"),
    )


def recurring_spreads(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Compute each pair's typical spread and signal rate by weekday and hour."""
    return signal_reports.recurring_spreads(_spine(spark, data_dir, settings))


def pair_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings = _DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """Return each month's top pairs, ranked by number of persistent arbitrage signals."""
    return signal_reports.pair_leaderboard(_spine(spark, data_dir, settings), places)


def arbitrage_episodes(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Group consecutive arbitrage candidates into episodes, with their length and peak."""
    return signal_reports.arbitrage_episodes(_spine(spark, data_dir, settings))


def signal_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings = _DEFAULTS,
    horizons: Sequence[int] = (1, 4, 16),
) -> DataFrame:
    """Measure how often and by how much spreads narrowed after new versus persistent signals."""
    data = MarketData(spark, data_dir)
    return signal_reports.signal_outcomes(data.prices, data.market, horizons, settings)


def signal_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    frame_rows: Sequence[int] = (12, 24, 96),
    spread_thresholds: Sequence[float] = (10, 20, 40),
    z_thresholds: Sequence[float] = (2, 3),
) -> DataFrame:
    """Count each pair's signals over a grid of window sizes and thresholds."""
    data = MarketData(spark, data_dir)
    return signal_reports.parameter_sweep(
        data.prices, data.market, frame_rows, spread_thresholds, z_thresholds
    )


def live_signals_replay(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Replay the feed by arrival time to reconstruct the signals as the live service first wrote them."""
    data = MarketData(spark, data_dir)
    return replay.replay_live_signals(
        replay.get_landed_prices(data.feed, data.market), data.market, settings
    )


def signal_drift(
    spark: SparkSession, data_dir: str, settings: SignalSettings = _DEFAULTS
) -> DataFrame:
    """Report the live service's missed and false-positive candidates due to late prices, per pair and day."""
    data = MarketData(spark, data_dir)
    return replay.signal_drift(
        replay.get_landed_prices(data.feed, data.market), data.market, settings
    )


def late_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live spreads missed because one zone's price arrived late, per pair and day."""
    data = MarketData(spark, data_dir)
    return replay.audit_late_zones(data.feed, data.market)
