"""Reconstructs from the feed's arrival times what the live service knew at each of its ticks.

Ticks are numbered from the epoch. A price is visible from the tick at which it has ``landed`` until
it ``expires`` from the service's look-back. All ticks are evaluated at once, not one after another.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.config import REFRESH_LOOKBACK, TICK_INTERVAL, SignalSettings
from gridspread.functions.numeric import false_if_null
from gridspread.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    period_number,
    shift_timestamp,
    utc_day,
)
from gridspread.market import Market
from gridspread.operators.feed import PRICE_KEY, get_valid_records
from gridspread.operators.joins import join_zone_pairs
from gridspread.operators.rolling import get_min_periods
from gridspread.operators.signals import screen_pairs
from gridspread.operators.spine import Spine
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

# The ticks of one shift, plus the tick just before it, fit the bits of a long.
_TICKS_PER_BITMASK = 48
_FRAME_BUCKET = 12 * HOUR


def _tick_at_or_after(time: Column) -> Column:
    return (
        period_number(shift_timestamp(time, -timedelta(microseconds=1)), TICK_INTERVAL)
        + 1
    )


def get_landed_prices(feed: DataFrame, market: Market) -> DataFrame:
    """Per timestamp and zone, the price received first and the tick at which it ``landed``. Runs a job."""
    received = get_valid_records(feed.filter(F.col("received_at").isNotNull()), market)
    first = received.groupBy(*PRICE_KEY).agg(
        F.min(F.struct("received_at", "arrival_seq", PRICE)).alias("first")
    )
    landed = _tick_at_or_after(F.col("first.received_at")).alias("landed")
    return materialize(
        first.select(*PRICE_KEY, f"first.{PRICE}", landed), "landed-prices"
    )


def audit_late_zones(
    feed: DataFrame, market: Market, lookback: timedelta = REFRESH_LOOKBACK
) -> DataFrame:
    """Per pair and UTC day, how many spreads the service lost to a late zone and how long it should have waited.

    A timestamp's signals are frozen by the tick at which its first zone lands.
    """
    timely = get_valid_records(feed, market).filter(
        F.col("received_at") <= shift_timestamp("timestamp", lookback)
    )
    landings = timely.groupBy(*PRICE_KEY).agg(
        _tick_at_or_after(F.min("received_at")).alias("landed")
    )
    frozen = F.min("landed").over(Window.partitionBy("timestamp"))
    waits = landings.withColumn(
        "wait", (F.col("landed") - frozen) * (TICK_INTERVAL // MINUTE)
    )
    wait = F.greatest("wait_a", "wait_b")
    return (
        join_zone_pairs(waits, market.pairs, ["timestamp"], ["wait"])
        .groupBy("spread_pair", utc_day().alias("day"))
        .agg(
            F.count("*").alias("n_timestamps"),
            F.count_if(wait > 0).alias("n_late"),
            F.max(wait).alias("max_wait_minutes"),
        )
    )


def _bitmask_base_tick() -> Column:
    return F.col("shift") * _TICKS_PER_BITMASK - 1


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _build_visibility_bitmasks(visible: DataFrame, key: str) -> DataFrame:
    """``(key, shift, ticks)``, where ``ticks`` has a bit for each tick at which any row of the key is visible."""
    shifts = F.sequence(
        F.floor(F.col("landed") / _TICKS_PER_BITMASK),
        F.floor((F.col("expires") + 1) / _TICKS_PER_BITMASK),
    )
    first = F.greatest(F.col("landed") - _bitmask_base_tick(), F.lit(0))
    last = F.least(F.col("expires") - _bitmask_base_tick(), F.lit(_TICKS_PER_BITMASK))
    ticks = F.bit_or(_bit(last + 1) - _bit(first))
    return (
        visible.withColumn("shift", F.explode(shifts))
        .groupBy(key, "shift")
        .agg(ticks.alias("ticks"))
    )


def _find_first_write_ticks(
    visible: DataFrame, on_spine: DataFrame, market: Market
) -> DataFrame:
    """``(timestamp, pair_order, tick)``: the first tick that sees the timestamp and both of the pair's zones."""
    pairs = join_zone_pairs(
        _build_visibility_bitmasks(visible, "zone"), market.pairs, ["shift"], ["ticks"]
    )
    common = F.col("ticks").bitwiseAND(F.col("ticks_a")).bitwiseAND(F.col("ticks_b"))
    first_bit = F.bit_count(common.bitwiseAND(-common) - 1)
    # With bit zero set, the key was already written in the shift before.
    return (
        pairs.join(on_spine, "shift")
        .filter((common != 0) & (first_bit > 0))
        .groupBy("timestamp", "pair_order")
        .agg(F.min(_bitmask_base_tick() + first_bit).alias("tick"))
    )


def _frame_bounds(
    visible: DataFrame, on_spine: DataFrame, settings: SignalSettings
) -> DataFrame:
    """For each tick that lands a price and each timestamp that it sees, the frames which end there.

    Frame ``n`` runs from ``start_n`` to ``end_n``, the timestamp ``n`` rows earlier on that tick's spine.
    """
    ticks = visible.select(
        F.col("landed").alias("tick"),
        F.floor(F.col("landed") / _TICKS_PER_BITMASK).alias("shift"),
    )
    is_seen = F.col("ticks").bitwiseAND(_bit(F.col("tick") - _bitmask_base_tick())) != 0
    spine = Window.partitionBy("tick").orderBy("timestamp")
    oldest = F.first("timestamp").over(spine.rowsBetween(Window.unboundedPreceding, 0))
    bounds = {}
    for back in range(settings.persistence_rows):
        bounds[f"start_{back}"] = F.coalesce(
            F.lag("timestamp", back + settings.frame_rows - 1).over(spine), oldest
        )
        bounds[f"end_{back}"] = F.lag("timestamp", back).over(spine)
    return (
        ticks.distinct()
        .join(on_spine, "shift")
        .filter(is_seen)
        .select("tick", "timestamp")
        .withColumns(bounds)
    )


def _frame_signal(back: int, settings: SignalSettings) -> Column:
    """Aggregate: ``(spread_value, z_score, arb_candidate)`` at the end of one frame."""
    framed = F.when(
        F.col("seen_at").between(F.col(f"start_{back}"), F.col(f"end_{back}")),
        F.col("seen_spread"),
    )
    spread = F.max(
        F.when(F.col("seen_at") == F.col(f"end_{back}"), F.col("seen_spread"))
    )
    varies = (F.count(framed) >= get_min_periods(settings.frame_rows)) & (
        F.max(framed) > F.min(framed)
    )
    z = F.when(varies, F.try_divide(spread - F.avg(framed), F.stddev(framed)))
    candidate = false_if_null(
        (F.abs(spread) > settings.spread_threshold) & (F.abs(z) > settings.z_threshold)
    )
    return F.struct(
        spread.alias("spread_value"),
        z.alias("z_score"),
        candidate.alias("arb_candidate"),
    )


def _join_visible_spreads(
    writes: DataFrame, spreads: DataFrame, settings: SignalSettings
) -> DataFrame:
    """Repeat each write for every spread of its pair that lies in its frames and had landed by its tick."""
    seen = spreads.select(
        F.col("pair_order").alias("seen_pair"),
        F.col("timestamp").alias("seen_at"),
        F.col("spread_value").alias("seen_spread"),
        F.greatest("landed_a", "landed_b").alias("seen_from"),
    )
    reach = F.col(f"start_{settings.persistence_rows - 1}")
    buckets = F.sequence(
        period_number(reach, _FRAME_BUCKET), period_number("timestamp", _FRAME_BUCKET)
    )
    in_reach = (
        (F.col("bucket") == period_number("seen_at", _FRAME_BUCKET))
        & (F.col("pair_order") == F.col("seen_pair"))
        & F.col("seen_at").between(reach, F.col("timestamp"))
        & (F.col("seen_from") <= F.col("tick"))
    )
    return writes.withColumn("bucket", F.explode(buckets)).join(seen, in_reach, "left")


def replay_live_signals(
    landed: DataFrame,
    market: Market,
    settings: SignalSettings = SignalSettings(),
    lookback: timedelta = REFRESH_LOOKBACK,
) -> DataFrame:
    """Each pair's signals as the service first wrote them, from only the ``landed_prices`` that it had by then."""
    expires = period_number(shift_timestamp("timestamp", lookback), TICK_INTERVAL)
    visible = landed.filter(F.col("landed") <= expires)
    # Nothing is written after the last landing, however far ahead a timestamp lies.
    last_tick = visible.agg(F.max("landed")).first()[0]
    visible = visible.withColumn("expires", F.least(expires, F.lit(last_tick)))

    on_spine = _build_visibility_bitmasks(visible, "timestamp")
    bounds = _frame_bounds(visible, on_spine, settings)
    writes = _find_first_write_ticks(visible, on_spine, market).join(
        bounds, ["tick", "timestamp"]
    )
    frames = F.array(
        *(_frame_signal(back, settings) for back in range(settings.persistence_rows))
    )
    return (
        _join_visible_spreads(
            writes, compute_pair_spreads(visible, market, ["landed"]), settings
        )
        .groupBy("timestamp", "pair_order", "tick")
        .agg(frames.alias("frames"))
        .withColumn("current", F.col("frames")[0])
        .join(market.pairs, "pair_order")
        .select(
            "timestamp",
            "spread_pair",
            F.timestamp_micros(F.col("tick") * to_micros(TICK_INTERVAL)).alias(
                "written_at"
            ),
            "current.*",
            F.array_min("frames.arb_candidate").alias("persistent"),
        )
    )


def signal_drift(
    landed: DataFrame, market: Market, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Per pair and UTC day, how the service's candidates differ from those found with all prices in hand.

    Only rows that the service wrote are judged. ``n_missed`` are candidates only with hindsight, and
    ``n_false`` were raised live but do not hold once the late prices are in.
    """
    key = ["timestamp", "spread_pair"]
    live = F.col("arb_candidate")
    confirmed = false_if_null(F.col("confirmed"))
    hindsight = (
        screen_pairs(Spine(landed, market, settings))
        .filter(live)
        .select(*key, live.alias("confirmed"))
    )
    return (
        replay_live_signals(landed, market, settings)
        .join(hindsight, key, "left")
        .groupBy("spread_pair", utc_day().alias("day"))
        .agg(
            F.count("*").alias("n_written"),
            F.count_if(live & confirmed).alias("n_confirmed"),
            F.count_if(~live & confirmed).alias("n_missed"),
            F.count_if(live & ~confirmed).alias("n_false"),
        )
    )
