"""Daily, weekly and rolling price statistics of each zone.

Windows over a whole zone only ever run on one row per day or week. Windows over price rows run on
one block or one day of a zone.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspread.config import ZoneStatsSettings
from gridspread.functions.numeric import finite_or_null, false_if_null, zero_if_null
from gridspread.functions.times import (
    ALL_TIME,
    WEEK,
    Span,
    hour_of_day,
    to_micros,
    iter_lookback_spans,
    utc_day,
    to_local_time,
    week_end,
)
from gridspread.market import Market
from gridspread.operators.joins import tasks_for
from gridspread.operators.prices import (
    nullify_non_finite_prices,
    hourly_prices,
    filter_finite_prices,
)
from gridspread.operators.rolling import MeanFrame, with_frames, with_last_values
from gridspread.sources import schemas
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

TASK_ROWS = 1_000_000
# A task that also stores its rows holds them twice, sorted for the frames and for the month folders, so it is split.
_WRITE_SPLIT_FACTOR = 3
# Covers the three weeks that calendar figures look back, and the longest default frame of an hourly zone.
_DEFAULT_LOOKBACK = 5 * WEEK
_SEVEN_DAY_AVG_COLUMNS = {
    "daily_avg_min_7d": "daily_min",
    "daily_avg_max_7d": "daily_max",
    "daily_avg_range_7d": "daily_range",
}
_WEEKLY_COLUMNS = ("weekly_mean", "weekly_std", "wow_change")


def _day(settings: ZoneStatsSettings, time: Column | str = "timestamp") -> Column:
    return utc_day(to_local_time(time, settings.time_zone))


def _split_peak_offpeak_prices(settings: ZoneStatsSettings) -> tuple[Column, Column]:
    """The price in peak hours and the price in the other hours, each null outside its period."""
    hour = hour_of_day(to_local_time("timestamp", settings.time_zone))
    is_peak = (hour >= settings.peak_start_hour) & (hour < settings.peak_end_hour)
    return F.when(is_peak, F.col(PRICE)), F.when(~is_peak, F.col(PRICE))


def _trailing_days_window(date: str, first: int, last: int) -> WindowSpec:
    """A zone's rows from ``first`` to ``last`` calendar days back, so that empty days take their place."""
    return (
        Window.partitionBy("zone")
        .orderBy(F.unix_date(date))
        .rangeBetween(-first, -last)
    )


def _aggregate_by_day(prices: DataFrame, settings: ZoneStatsSettings) -> DataFrame:
    peak, offpeak = _split_peak_offpeak_prices(settings)
    return (
        nullify_non_finite_prices(prices)
        .groupBy("zone", _day(settings).alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(PRICE).alias("n_prices"),
            F.min(PRICE).alias("daily_min"),
            F.max(PRICE).alias("daily_max"),
            F.sum(PRICE).alias("daily_total"),
            F.var_pop(PRICE).alias("daily_variance"),
            F.count(peak).alias("n_peak"),
            F.count(offpeak).alias("n_offpeak"),
            F.avg(peak).alias("peak_mean"),
            F.avg(offpeak).alias("offpeak_mean"),
        )
        .withColumn("daily_range", F.col("daily_max") - F.col("daily_min"))
    )


def _with_seven_day_averages(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            name: F.avg(daily).over(_trailing_days_window("day", 6, 0))
            for name, daily in _SEVEN_DAY_AVG_COLUMNS.items()
        }
    )


def _previous_week_value(figure: str) -> Column:
    """An empty week gives null, never an older week's figure."""
    return F.max(figure).over(_trailing_days_window("week_end", 7, 7))


def _with_current_week_stats(days: DataFrame) -> DataFrame:
    """Add the figures of each day's Monday-to-Sunday week, pooled from those of its days."""
    week = _trailing_days_window("week_end", 0, 0)
    n_prices = F.sum("n_prices").over(week)
    offset = F.try_divide("daily_total", "n_prices") - F.col("weekly_mean")
    squares = F.sum(
        F.col("n_prices") * (F.col("daily_variance") + offset * offset)
    ).over(week)
    is_flat = F.min("daily_min").over(week) == F.max("daily_max").over(week)
    deviation = F.sqrt(
        F.try_divide(F.when(is_flat, 0.0).otherwise(squares), n_prices - 1)
    )
    return (
        days.withColumn("week_end", week_end("day"))
        .withColumn(
            "weekly_mean", F.try_divide(F.sum("daily_total").over(week), n_prices)
        )
        .withColumns(
            {
                "weekly_std": deviation,
                "wow_change": F.col("weekly_mean")
                - _previous_week_value("weekly_mean"),
            }
        )
    )


def _fill_calendar_gaps(periods: DataFrame, date: str, step_days: int) -> DataFrame:
    """Insert an empty row for each period that a zone skips."""
    days_to_next = F.datediff(
        F.lead(date).over(Window.partitionBy("zone").orderBy(date)), date
    )
    offsets = F.explode(
        F.sequence(F.lit(0), zero_if_null(F.col("days_to_next") - 1), F.lit(step_days))
    )
    figures = (name for name in periods.columns if name not in ("zone", date))
    return (
        periods.withColumn("days_to_next", days_to_next)
        .withColumn("offset", offsets)
        .select(
            "zone",
            F.date_add(date, "offset").alias(date),
            *(
                F.when(F.col("offset") == 0, F.col(name)).alias(name)
                for name in figures
            ),
        )
        .withColumn("n_prices", zero_if_null("n_prices"))
    )


def compute_daily_stats(
    prices: DataFrame, settings: ZoneStatsSettings = ZoneStatsSettings()
) -> DataFrame:
    """Daily extremes and their seven-day averages, from each zone's first day to its last."""
    days = _with_seven_day_averages(
        _fill_calendar_gaps(_aggregate_by_day(prices, settings), "day", 1)
    )
    return days.select(
        "zone",
        "day",
        "n_prices",
        *_SEVEN_DAY_AVG_COLUMNS.values(),
        *_SEVEN_DAY_AVG_COLUMNS,
    )


def compute_weekly_stats(
    prices: DataFrame, settings: ZoneStatsSettings = ZoneStatsSettings()
) -> DataFrame:
    """Mean, deviation and change of the mean, from each zone's first Monday-to-Sunday week to its last."""
    weeks = (
        nullify_non_finite_prices(prices)
        .groupBy("zone", week_end(_day(settings)).alias("week_end"))
        .agg(
            F.count(PRICE).alias("n_prices"),
            F.avg(PRICE).alias("weekly_mean"),
            F.stddev(PRICE).alias("weekly_std"),
        )
        .withColumn(
            "wow_change", F.col("weekly_mean") - _previous_week_value("weekly_mean")
        )
    )
    return _fill_calendar_gaps(weeks, "week_end", 7)


def compute_peak_offpeak_spread(
    prices: DataFrame, settings: ZoneStatsSettings = ZoneStatsSettings()
) -> DataFrame:
    """Per zone and day, the mean peak price, the mean off-peak price and their difference."""
    days = _aggregate_by_day(filter_finite_prices(prices), settings).select(
        "zone", "day", "n_peak", "n_offpeak", "peak_mean", "offpeak_mean"
    )
    return days.withColumn(
        "peak_offpeak_spread", F.col("peak_mean") - F.col("offpeak_mean")
    )


def compute_local_calendar_stats(prices: DataFrame, time_zone: str) -> DataFrame:
    """Per zone and local trading day: extremes, peak and off-peak means, and the week holding the day."""
    return _with_current_week_stats(
        _aggregate_by_day(
            filter_finite_prices(prices), ZoneStatsSettings(time_zone=time_zone)
        )
    ).select(
        "zone",
        F.col("day").alias("local_day"),
        "n_prices",
        *_SEVEN_DAY_AVG_COLUMNS.values(),
        "peak_mean",
        "offpeak_mean",
        *_WEEKLY_COLUMNS,
    )


def compute_point_in_time_stats(
    prices: DataFrame, settings: ZoneStatsSettings = ZoneStatsSettings()
) -> DataFrame:
    """For each price row, daily and weekly figures that use no later price. Safe for back-tests."""
    past = _with_current_week_stats(_aggregate_by_day(prices, settings)).select(
        "zone",
        "day",
        F.avg("daily_range")
        .over(_trailing_days_window("day", 7, 1))
        .alias("prior_avg_range_7d"),
        _previous_week_value("weekly_mean").alias("prior_week_mean"),
        _previous_week_value("wow_change").alias("prior_wow_change"),
    )
    so_far = (
        Window.partitionBy("zone", "day")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = nullify_non_finite_prices(prices).withColumn("day", _day(settings))
    return (
        rows.withColumns(
            {
                "min_so_far": F.min(PRICE).over(so_far),
                "max_so_far": F.max(PRICE).over(so_far),
            }
        )
        .join(past, ["zone", "day"])
        .select(
            "timestamp",
            "zone",
            "min_so_far",
            "max_so_far",
            (F.col("max_so_far") - F.col("min_so_far")).alias("range_so_far"),
            "prior_avg_range_7d",
            "prior_week_mean",
            "prior_wow_change",
        )
    )


def _explode_days_into_blocks(
    days: DataFrame, settings: ZoneStatsSettings, span: Span
) -> DataFrame:
    """Repeat each day for every ``block`` that needs its rows to cover the span.

    A day belongs to one block and is copied into the later ones whose frames reach back to it. The
    reach is counted in rows, because no margin of time is enough across a gap.
    """
    by_zone = Window.partitionBy("zone")
    rows_through = F.sum("n_rows").over(
        by_zone.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    wanted = span.touches("day", lambda time: _day(settings, time))
    home, last = (
        F.floor(F.col(row) / settings.block_rows)
        for row in ("first_row", "last_reached")
    )
    return (
        days.withColumn("first_row", rows_through - F.col("n_rows"))
        .withColumn(
            "last_reached",
            F.col("first_row") + F.col("n_rows") - 1 + settings.history_rows,
        )
        .withColumn(
            "first_wanted", F.min(F.when(wanted, F.col("first_row"))).over(by_zone)
        )
        .filter(F.col("last_reached") >= F.col("first_wanted"))
        .withColumn("block", F.explode(F.sequence(home, last)))
        .withColumn("is_copy", F.col("block") > home)
    )


def _block_rows(
    prices: DataFrame, blocks: DataFrame, settings: ZoneStatsSettings, split: int = 1
) -> DataFrame:
    """The price rows of the days in ``blocks``, about ``TASK_ROWS / split`` to a task and every block whole.

    A day travels to its block as one row, so that its calendar figures are not shuffled with every price.
    """
    # A list skips nulls, so NaN holds the place of a missing price.
    lists = F.collect_list("timestamp").alias("times"), F.collect_list(
        F.coalesce(PRICE, F.lit(math.nan))
    ).alias("held")
    return (
        prices.select("zone", _day(settings).alias("day"), "timestamp", PRICE)
        .repartition("zone", "day")
        .groupBy("zone", "day")
        .agg(*lists)
        .join(blocks.hint("merge"), ["zone", "day"])
        .repartition(split * tasks_for(prices, TASK_ROWS), "zone", "block")
        .select(
            *blocks.columns,
            F.inline(F.arrays_zip("times", "held")).alias("timestamp", PRICE),
        )
        .withColumn(PRICE, finite_or_null(PRICE))
    )


def _build_block_rows_for_insert(
    prices: DataFrame, blocks: DataFrame, settings: ZoneStatsSettings, stored: DataFrame
) -> DataFrame:
    """``_block_rows`` in which those of the ``stored`` keys count as copies. The keys travel with their day."""
    stored_days = (
        stored.select("zone", _day(settings).alias("day"), "timestamp")
        .repartition("zone", "day")
        .groupBy("zone", "day")
        .agg(F.collect_list("timestamp").alias("stored_times"))
    )
    marked = blocks.join(stored_days.hint("merge"), ["zone", "day"], "left")
    is_stored = false_if_null(F.array_contains("stored_times", F.col("timestamp")))
    rows = _block_rows(prices, marked, settings, _WRITE_SPLIT_FACTOR)
    return rows.withColumn("is_copy", F.col("is_copy") | is_stored).drop("stored_times")


def _compute_rolling_stats(blocks: DataFrame, settings: ZoneStatsSettings) -> DataFrame:
    price, series = F.col(PRICE), ["zone", "block"]
    window = Window.partitionBy(*series).orderBy("timestamp")
    peak, offpeak = (
        MeanFrame(side, settings.ratio_rows, settings.ratio_min_values)
        for side in ("peak", "offpeak")
    )
    sides = dict(zip((peak.value, offpeak.value), _split_peak_offpeak_prices(settings)))
    framed = with_frames(
        blocks.withColumns(sides), series, "timestamp", [peak, offpeak]
    ).withColumns(
        {
            "price_momentum_4h": price
            - F.lag(price, settings.momentum_rows).over(window),
            "peak_offpeak_ratio": F.try_divide(peak.mean, offpeak.mean),
        }
    )
    # Ties are not lower, and rows without a price still count in the denominator.
    n_lower = F.size(F.filter("recent", lambda other: other < price))
    needed = settings.percentile_min_values
    has_enough = (F.col("n_lower") >= needed) | (
        F.size(F.array_compact("recent")) >= needed
    )
    return (
        with_last_values(framed, window, PRICE, settings.percentile_rows, "recent")
        .withColumn("n_lower", n_lower)
        .withColumn(
            "price_percentile_rank",
            F.when(has_enough, F.col("n_lower") / F.size("recent") * 100),
        )
    )


def zone_stats(
    prices: DataFrame,
    settings: ZoneStatsSettings = ZoneStatsSettings(),
    span: Span = ALL_TIME,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The zone statistics table: a row for each price row in ``span``, with values from all of ``prices``.

    Daily and weekly figures cover whole days and weeks, later rows included, so they are not safe
    as back-test features; ``point_in_time_stats`` is. Runs a job.

    The ``(timestamp, zone)`` keys that are already ``stored`` get no row, though their prices still count. The
    other rows then come in tasks small enough to write them.
    """
    shows_own_week = F.lit(settings.week_alignment == "containing") | (
        F.col("day") == F.col("week_end")
    )
    weekly = (
        F.when(shows_own_week, F.col(name))
        .otherwise(_previous_week_value(name))
        .alias(name)
        for name in _WEEKLY_COLUMNS
    )
    days = _with_current_week_stats(
        _with_seven_day_averages(_aggregate_by_day(prices, settings))
    )
    days = days.withColumn(
        "calendar",
        F.struct(*_SEVEN_DAY_AVG_COLUMNS.values(), *_SEVEN_DAY_AVG_COLUMNS, *weekly),
    )
    blocks = _explode_days_into_blocks(days, settings, span).select(
        "zone", "day", "block", "is_copy", "calendar"
    )
    if stored is None:
        rows = _block_rows(prices, blocks, settings)
    else:
        rows = _build_block_rows_for_insert(prices, blocks, settings, stored)
    return (
        _compute_rolling_stats(rows, settings)
        .filter(~F.col("is_copy") & span.holds())
        .select("*", "calendar.*")
        .select(*schemas.ZONE_STATS.names)
    )


def load_price_history(
    prices_in: Callable[[Span], DataFrame],
    market: Market,
    span: Span,
    settings: ZoneStatsSettings,
) -> DataFrame:
    """Enough of the monitored prices for ``zone_stats`` to give the span its full-history values. Runs jobs.

    That is the last few weeks. For zones with too few rows there, ever longer steps of older prices are read,
    until each has enough or the history ends.
    """
    if span.start is None:
        return market.monitored(prices_in(ALL_TIME))
    horizon = span.start - to_micros(_DEFAULT_LOOKBACK)
    history = materialize(market.monitored(prices_in(Span(horizon))), "history")
    is_thin = F.bool_or(span.holds()) & (
        F.count_if(Span(end=span.start).holds()) < settings.history_rows
    )
    for step in iter_lookback_spans(horizon, 2 * _DEFAULT_LOOKBACK):
        thin = market.with_zones(
            history.groupBy("zone").agg(is_thin.alias("is_thin")).filter("is_thin")
        )
        if not thin.n_zones:
            break
        history = history.unionByName(
            materialize(thin.monitored(prices_in(step)), "history")
        )
    return history


def compute_price_rollup(prices: DataFrame, market: Market) -> DataFrame:
    """Daily, monthly and yearly base prices per zone, per country and overall; every zone-hour weighs the same."""
    days = (
        hourly_prices(prices)
        .groupBy("zone", utc_day("hour_start").alias("day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("mean_price").alias("total"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.count_if(F.col("min_price") < 0).alias("n_negative_hours"),
        )
        .join(market.zones, "zone")
    )

    def each(**choices: Column) -> Column:
        return F.explode(
            F.create_map(
                *(
                    part
                    for kind, value in choices.items()
                    for part in (F.lit(kind), value)
                )
            )
        )

    periods = each(
        day=F.col("day"), month=F.trunc("day", "month"), year=F.trunc("day", "year")
    )
    scopes = each(zone=F.col("zone"), country=F.col("country"), all=F.lit("all"))
    return (
        days.select("*", periods.alias("period_kind", "period_start"))
        .select("*", scopes.alias("scope", "scope_name"))
        .filter(F.col("scope_name").isNotNull())
        .groupBy("period_kind", "period_start", "scope", "scope_name")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            (F.sum("total") / F.sum("n_hours")).alias("base_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("n_negative_hours").alias("n_negative_hours"),
        )
    )
