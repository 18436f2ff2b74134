"""Trading signals: how unusual each spread is, and the state of the market around it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.config import SignalSettings
from gridspread.functions.labels import opportunity_name, trade_direction
from gridspread.functions.numeric import false_if_null, value_range
from gridspread.functions.times import (
    DAY,
    Span,
    epoch_micros,
    iter_lookback_spans,
    format_utc_minute,
)
from gridspread.market import Market
from gridspread.operators.joins import join_zone_pairs
from gridspread.operators.prices import get_latest_rows
from gridspread.operators.rolling import StatsFrame, MeanFrame
from gridspread.operators.spine import Spine
from gridspread.sources import schemas
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

# Z-scores are compared at nine decimals, so that rounding noise never decides between equal pairs.
_Z_ROUNDING_SCALE = 1e9


def screen_pairs_by_block(spine: Spine, padded: bool = False) -> DataFrame:
    """``Spine.pair_rows`` with their statistics and flags, still in blocks so that more windows can follow."""
    return _with_spread_stats_and_flags(spine, spine.pair_rows(padded), ["pair_order"])


def _with_spread_stats_and_flags(
    spine: Spine, spreads: DataFrame, series: Sequence[str]
) -> DataFrame:
    settings = spine.settings
    window = spine.window(*series)
    frame = StatsFrame("spread_value", settings.frame_rows)
    recent = window.rowsBetween(1 - settings.persistence_rows, Window.currentRow)
    return (
        spine.with_frames(spreads, series, [frame])
        .select(
            *spreads.columns,
            frame.mean.alias("roll_mean"),
            frame.std.alias("roll_std"),
            frame.z.alias("z_score"),
        )
        .withColumns(
            {
                "abs_flag": false_if_null(
                    F.abs("spread_value") > settings.spread_threshold
                ),
                "z_flag": false_if_null(F.abs("z_score") > settings.z_threshold),
            }
        )
        .withColumn("arb_candidate", F.col("abs_flag") & F.col("z_flag"))
        .withColumn(
            "persistent",
            F.count_if("arb_candidate").over(recent) == settings.persistence_rows,
        )
    )


def screen_pairs(spine: Spine, padded: bool = False) -> DataFrame:
    """Each pair's prices, spread, rolling mean, deviation, z-score and flags over time.

    A spread is an ``arb_candidate`` if it is both wide (``abs_flag``) and unusual (``z_flag``), and
    ``persistent`` once it has been a candidate on enough consecutive slots. Only rows with a spread
    are returned, unless ``padded`` asks for every slot.
    """
    rows = spine.settle(screen_pairs_by_block(spine, padded)).join(
        spine.market.pairs, "pair_order"
    )
    return rows if padded else rows.filter(F.col("spread_value").isNotNull())


def compute_market_divergence(spine: Spine) -> DataFrame:
    """Per timestamp, the gap between the dearest and the cheapest zone, and how unusual it is."""
    frame = StatsFrame("divergence", spine.settings.frame_rows)
    rows = spine.market_rows().withColumn(
        "divergence", F.col("max_price") - F.col("min_price")
    )
    return spine.drop_copies(spine.with_frames(rows, [], [frame])).select(
        "slot",
        "timestamp",
        "n_zones",
        "divergence",
        frame.mean.alias("divergence_roll_mean"),
        frame.std.alias("divergence_roll_std"),
        frame.z.alias("divergence_z"),
        false_if_null(F.col("min_price") < spine.settings.negative_threshold).alias(
            "negative_price_flag"
        ),
    )


def compute_zone_volatility(spine: Spine) -> DataFrame:
    """Every zone at every timestamp, with the rolling deviation of its price level."""
    frame = StatsFrame(PRICE, spine.settings.volatility_rows)
    rows = spine.with_frames(spine.zone_rows(padded=True), ["zone"], [frame])
    return spine.settle(rows).select(
        "timestamp", "zone", PRICE, frame.std.alias("rolling_vol")
    )


def _filter_spikes(spine: Spine, zone_rows: DataFrame) -> DataFrame:
    frame = MeanFrame(PRICE, spine.settings.spike_rows)
    rows = spine.with_frames(zone_rows, ["zone"], [frame]).withColumn(
        "roll_mean", frame.mean
    )
    return rows.filter(
        F.col(PRICE) > F.col("roll_mean") * spine.settings.spike_multiplier
    )


def find_price_spikes(spine: Spine) -> DataFrame:
    """The prices above a multiple of their zone's rolling mean. A flat negative price therefore counts too."""
    return spine.settle(_filter_spikes(spine, spine.zone_rows())).select(
        "timestamp", "zone", PRICE, "roll_mean"
    )


def compute_market_context(spine: Spine) -> DataFrame:
    """``market_divergence`` plus whether any zone's price spikes at the timestamp."""
    # Padding finds no more spikes, but lets the signals table use one shuffle of prices for zones and pairs.
    spiking = (
        spine.drop_copies(_filter_spikes(spine, spine.zone_rows(padded=True)))
        .groupBy("slot")
        .count()
    )
    return (
        compute_market_divergence(spine)
        .join(spine.per_slot(spiking), "slot", "left")
        .withColumn("price_spike_flag", F.col("count").isNotNull())
        .drop("count")
    )


def _best_pair_agg() -> Column:
    """Aggregate: the pair with the largest z magnitude, ties going to the one listed first."""
    strength = F.floor(F.abs("z_score") * _Z_ROUNDING_SCALE + 0.5)
    entry = F.struct((-strength).alias("rank"), "pair_order", "spread_value", "z_score")
    return F.min(F.when(F.col("z_score").isNotNull(), entry))


def _select_best_per_group(
    screened: DataFrame, market: Market, by: Sequence[str]
) -> DataFrame:
    """The best opportunity of each group that has a z-score."""
    best = (
        screened.filter(F.col("z_score").isNotNull())
        .groupBy(*by)
        .agg(_best_pair_agg().alias("best"))
    )
    return (
        best.select(*by, "best.*")
        .join(market.pairs, "pair_order")
        .select(
            *by,
            opportunity_name().alias("best_opportunity_pair"),
            F.col("spread_value").alias("best_opportunity_spread"),
            F.col("z_score").alias("best_opportunity_z"),
            trade_direction().alias("trade_direction"),
        )
    )


def find_best_opportunities(spine: Spine) -> DataFrame:
    """At every timestamp the pair with the most unusual spread; null where no pair has a z-score."""
    best = _select_best_per_group(
        spine.settle(screen_pairs_by_block(spine)), spine.market, ["timestamp"]
    )
    return spine.timestamps.select("timestamp").join(
        spine.per_slot(best), "timestamp", "left"
    )


def find_active_signals(spine: Spine) -> DataFrame:
    """The best opportunities that pass the z threshold, however narrow or short-lived their spread."""
    return _select_best_per_group(
        spine.settle(screen_pairs_by_block(spine).filter("z_flag")),
        spine.market,
        ["timestamp"],
    )


def find_latest_active_signal(
    prices: DataFrame, market: Market, near: datetime, settings: SignalSettings
) -> DataFrame:
    """The last row of ``active_signals``, found by scoring ever more history until there is one. Runs jobs.

    The first try covers the prices from a day before ``near`` onwards. ``near`` only changes how much is read.
    """
    for step in iter_lookback_spans(epoch_micros(near), DAY):
        spine = Spine(prices.filter(Span(step.start).holds()), market, settings)
        first_whole_frame = 0 if step.start is None else settings.frame_rows - 1
        if spine.length < first_whole_frame:
            continue
        unusual = screen_pairs_by_block(spine).filter(
            F.col("z_flag") & (F.col("slot") >= first_whole_frame)
        )
        found = materialize(
            get_latest_rows(
                _select_best_per_group(spine.settle(unusual), market, ["timestamp"]), 1
            ),
            "alert",
        )
        if step.start is None or not found.isEmpty():
            return found


def compute_market_area_signals(spine: Spine) -> DataFrame:
    """Divergence, negative prices and the best opportunity within each market area."""
    market = spine.market
    by = ["timestamp", "market_area"]
    areas = market.zones.select("zone", "market_area").dropna()
    levels = (
        spine.prices.join(areas, "zone")
        .groupBy(*by)
        .agg(
            F.count(PRICE).alias("n_zones"),
            F.count_if(F.col(PRICE) < spine.settings.negative_threshold).alias(
                "n_negative"
            ),
            value_range(PRICE).alias("divergence"),
        )
    )
    inner_pairs = (
        join_zone_pairs(areas, market.pairs, [], ["market_area"])
        .filter(F.col("market_area_a") == F.col("market_area_b"))
        .select("pair_order", F.col("market_area_a").alias("market_area"))
    )
    screened = spine.settle(screen_pairs_by_block(spine)).join(
        market.per_pair(inner_pairs), "pair_order"
    )
    return levels.join(_select_best_per_group(screened, market, by), by, "left")


def signals(spine: Spine, notes: DataFrame | None = None) -> DataFrame:
    """The signals table: every pair at every timestamp, with the market-wide values repeated on each row.

    Each task gives a bounded number of rows that are close in time, so they can be stored as they come. Given
    ``notes`` of ``(timestamp, spread_pair, note)``, each row also has the ``note`` of its key, or null. Runs a job.
    """
    screened = spine.drop_copies(
        _with_spread_stats_and_flags(
            spine, spine.pair_rows_in_parts(notes), ["part", "pair_order"]
        )
    )
    # Screening the blocks twice, first for each slot's best pair, means that no screened row is ever shuffled.
    best = _select_best_per_group(screened, spine.market, ["slot"]).select(
        "slot", "best_opportunity_pair", "best_opportunity_z"
    )
    context = compute_market_context(spine).join(spine.per_slot(best), "slot", "left")
    return (
        spine.join_in_parts(screened, context)
        .join(spine.market.pairs, "pair_order")
        .withColumn("trade_direction", trade_direction())
        .select(*schemas.SIGNALS.names, *([] if notes is None else ["note"]))
    )


def build_alert_message(signals_table: DataFrame, z_threshold: float) -> DataFrame:
    """The latest significant best opportunity in a signals table, as one line of text; no row if there is none."""
    is_best = F.col("best_opportunity_pair") == opportunity_name()
    alert = get_latest_rows(
        signals_table.filter(is_best & (F.abs("z_score") > z_threshold)), 1
    )
    parts = format_utc_minute(), "best_opportunity_pair", "z_score", "trade_direction"
    return alert.select(F.format_string("%s UTC %s z=%.2f: %s", *parts).alias("alert"))
