"""Tests for zone statistics, using small inputs with hand-calculated expected values."""

from datetime import UTC, datetime, timedelta

import pytest
from pytest import approx

from gridspread import MarketData, ZoneStatsSettings
from gridspread.operators.zone_stats import (
    compute_local_calendar_stats,
    compute_point_in_time_stats,
    zone_stats,
)
from gridspread.plans import zones_sql
from gridspread.sources.schemas import PRICES
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    columns,
    make_noon_prices_df,
    make_prices_df,
    records,
    run_sql,
    table,
)


def test_weekly_stats_use_previous_week_except_on_sunday(spark):
    stats = columns(zone_stats(make_noon_prices_df(spark, range(1, 16))))
    assert stats["weekly_mean"] == [None] * 6 + [4] * 7 + [11] * 2
    assert stats["weekly_std"][6:] == approx([2.160247] * 9)
    assert stats["wow_change"] == [None] * 13 + [7] * 2


def test_weekly_stats_can_align_to_containing_week(spark):
    stats = columns(
        zone_stats(
            make_noon_prices_df(spark, range(1, 16)),
            ZoneStatsSettings(week_alignment="containing"),
        )
    )
    assert stats["weekly_mean"] == [4] * 7 + [11] * 7 + [15]


def test_weekly_stats_are_not_forward_filled_over_empty_week(spark):
    stats = columns(zone_stats(make_noon_prices_df(spark, [*range(1, 8), 15, 21])))
    assert stats["weekly_mean"][-2:] == [None, 18]
    assert stats["wow_change"][-2:] == [None, None]


def test_seven_day_averages_weight_calendar_days_equally(spark):
    quarter_hour_prices = [10.0, 30.0, *[...] * 94, 20.0, *[...] * 575, 40.0]
    stats = columns(zone_stats(make_prices_df(spark, FR=quarter_hour_prices)))
    assert stats["daily_range"] == [20, 20, 0, 0]
    assert stats["daily_avg_min_7d"] == [10, 10, 15, 30]
    assert stats["daily_avg_max_7d"] == [30, 30, 25, 30]
    assert stats["daily_avg_range_7d"] == [20, 20, 10, 0]


def test_momentum_lags_by_rows_regardless_of_time_spacing(spark):
    assert columns(zone_stats(make_noon_prices_df(spark, range(1, 19))))[
        "price_momentum_4h"
    ] == [None] * 16 + [16, 16]


def test_percentile_rank_excludes_ties_and_counts_null_rows(spark):
    stats = columns(
        zone_stats(
            make_prices_df(spark, FR=[10.0, 20.0, 20.0, 20.0, NAN, 30.0, -0.0, 0.0])
        )
    )
    assert stats["price_percentile_rank"] == approx(
        [None, None, None, 25, 0, 66.666667, 0, 0]
    )


@pytest.mark.parametrize(
    "night, ratio", [([50.0, 50.0], 2), ([0.0, 0.0], None), ([0.1, -0.1], None)]
)
def test_peak_ratio_requires_min_periods_and_nonzero_denominator(spark, night, ratio):
    full_day_prices = night * 16 + [100.0] * 48 + night * 8
    assert columns(zone_stats(make_prices_df(spark, FR=full_day_prices)))[
        "peak_offpeak_ratio"
    ] == [None] * 95 + [ratio]


def test_stored_key_filter_matches_anti_join_with_duplicates_and_nulls(spark):
    duplicate_rows = [(at(0), "FR", 9.0), (at(1), "FR", None)] * 2
    prices = table(
        spark,
        [*duplicate_rows, (at(2), "FR", NAN), (None, "FR", 50.0), (at(0), None, 60.0)],
        PRICES,
    )
    stored_keys = [
        (at(0), "FR"),
        (at(0), "FR"),
        (None, "FR"),
        (at(1), None),
        (at(2), "BE"),
        (at(3), "FR"),
        (at(500), "FR"),
    ]
    stats = zone_stats(
        prices, stored=table(spark, [(*key, 70.0) for key in stored_keys], PRICES)
    )
    assert records(stats, "timestamp", "zone", "daily_max") == [
        (at(1), "FR", 9),
        (at(1), "FR", 9),
        (at(2), "FR", 9),
    ]


def test_local_calendar_stats_handle_dst_transitions(spark):
    starts = datetime(2025, 3, 29, 23, tzinfo=UTC), datetime(
        2025, 10, 25, 22, tzinfo=UTC
    )
    rows = [
        (start + timedelta(hours=hour), "FR", float(hour))
        for start in starts
        for hour in range(25)
    ]
    stats = compute_local_calendar_stats(table(spark, rows, PRICES), "Europe/Brussels")
    assert records(stats, "n_prices", "peak_mean") == [
        (2, None),
        (23, 12.5),
        (25, 14.5),
    ]


def test_point_in_time_stats_ignore_future_prices(spark, awkward_dir):
    prices = MarketData(spark, awkward_dir).prices
    is_within_cutoff = prices.timestamp <= datetime(2026, 4, 12, 9, tzinfo=UTC)
    assert_same_rows(
        compute_point_in_time_stats(prices.filter(is_within_cutoff)),
        compute_point_in_time_stats(prices).filter(is_within_cutoff),
    )


@pytest.mark.parametrize("block_rows", [50, 700])
def test_results_are_independent_of_block_size(spark, medium_dir, block_rows):
    data = MarketData(spark, medium_dir)
    stats = zone_stats(
        data.market.monitored(data.prices), ZoneStatsSettings(block_rows=block_rows)
    )
    assert_same_rows(stats, run_sql(zones_sql.ZONE_STATS_BATCH, medium_dir))


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="week_alignment"):
        ZoneStatsSettings(week_alignment="monday")
    with pytest.raises(ValueError, match="ratio_rows"):
        ZoneStatsSettings(ratio_rows=0)
