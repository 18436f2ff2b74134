"""Tests for the feed, live service and grid reports, using hand-calculated expected values."""

from datetime import date, timedelta

from pytest import approx

from gridspread import Market
from gridspread.operators import coverage, feed_quality, replay
from gridspread.operators.fundamentals import congestion_rent
from gridspread.operators.prices import upsample_to_quarter_hours
from gridspread.operators.spreads import compute_pair_spreads, compute_spread_ohlc
from gridspread.sources import schemas
from tests.support import (
    NAN,
    at,
    make_feed_row,
    make_feed_df,
    make_price_rows,
    make_prices_df,
    records,
    table,
)

FIRST_DAY = date(2024, 1, 1)


def test_refetch_plan_includes_only_ranges_without_successful_request(spark):
    requests = [
        ("FR", 0, 8, "busy"),
        ("FR", 6, 12, ""),
        ("FR", 4, 7, None),
        ("NL", 0, 4, "busy"),
        ("NL", 0, 4, None),
    ]
    requests += [
        ("BE", 5, 5, "busy"),
        ("BE", 600, 700, "busy"),
        ("BE", 700, 2000, "busy"),
    ]
    log = [
        (n, zone, "poll", at(start), at(end), at(end), error)
        for n, (zone, start, end, error) in enumerate(requests)
    ]
    assert records(
        coverage.build_refetch_plan(table(spark, log, schemas.FEED_REQUESTS))
    ) == [
        ("BE", at(600), at(2000)),
        ("FR", at(0), at(4)),
        ("FR", at(7), at(12)),
    ]


def test_zone_is_stale_when_gap_exceeds_poll_lookback(spark):
    prices = make_prices_df(
        spark, FR=[1.0, 2.0, None, *[...] * 7, 3.0], NL=[4.0], BE=[NAN], UNLISTED=[5.0]
    )
    assert records(
        coverage.zone_freshness(prices, Market.of(spark, ["FR", "NL", "BE"], []), at(9))
    ) == [
        ("BE", None, None, None, "silent"),
        ("FR", at(1), 2, 120, "current"),
        ("NL", at(0), 4, 135, "stale"),
    ]


def test_resolution_is_inferred_from_most_frequent_interval(spark):
    steps_by_day = [(0, 4, 8, 9), (0, 4), (7,), (0, 1, 2, 6), (8, 12)]
    rows = [
        (at(96 * day + step), "FR", None)
        for day, steps in enumerate(steps_by_day)
        for step in steps
    ]
    history = coverage.resolution_history(table(spark, rows, schemas.PRICES))
    assert records(history, "first_day", "last_day", "step_minutes", "n_days") == [
        (date(2024, 1, 1), date(2024, 1, 2), 60, 2),
        (date(2024, 1, 4), date(2024, 1, 4), 15, 1),
        (date(2024, 1, 5), date(2024, 1, 5), 60, 1),
    ]


def make_feed_with_late_price(spark, de_lu_prices, lands_at):
    """Build a feed where every price is on time except the sixth FR price, which arrives at step `lands_at`."""
    rows = [
        make_feed_row(step, "DE_LU", at(step), price, received=at(step))
        for step, price in enumerate(de_lu_prices)
    ]
    rows += [
        make_feed_row(
            10 + step, "FR", at(step), 50, received=at(lands_at if step == 5 else step)
        )
        for step in range(7)
    ]
    return make_feed_df(spark, rows)


def test_late_price_is_missing_from_own_row_but_included_in_later_frames(spark, market):
    feed = make_feed_with_late_price(spark, [50] * 5 + [80, 350], lands_at=5.01)
    landed_prices = replay.get_landed_prices(feed, market)
    assert records(replay.replay_live_signals(landed_prices, market))[4:] == [
        (at(4), "DE_LU_FR", at(4), 0, None, False, False),
        (at(5), "DE_LU_FR", at(5), None, None, False, False),
        (at(6), "DE_LU_FR", at(6), 300, approx(2.25647, abs=1e-5), True, True),
    ]
    assert records(replay.signal_drift(landed_prices, market)) == [
        ("DE_LU_FR", FIRST_DAY, 7, 1, 1, 0)
    ]
    assert records(replay.audit_late_zones(feed, market)) == [
        ("DE_LU_FR", FIRST_DAY, 7, 1, 15)
    ]


def test_late_outlier_makes_candidate_a_false_positive(spark, market):
    feed = make_feed_with_late_price(spark, [50] * 5 + [550, 80], lands_at=9)
    drift = replay.signal_drift(replay.get_landed_prices(feed, market), market)
    assert records(drift) == [("DE_LU_FR", FIRST_DAY, 7, 0, 1, 1)]
    assert records(replay.audit_late_zones(feed, market)) == [
        ("DE_LU_FR", FIRST_DAY, 7, 1, 60)
    ]


def test_price_gap_counts_null_prices_and_prices_available_in_feed(spark, market):
    stored_prices = make_prices_df(
        spark, FR=[1.0, ..., ..., ..., 2.0, None, NAN, ..., ..., 3.0, None]
    )
    feed_prices = [(5, 7), (5, 8), (7, None), (8, "n/a"), (9, 1)]
    feed = make_feed_df(
        spark,
        [
            make_feed_row(seq, "FR", at(step), price)
            for seq, (step, price) in enumerate(feed_prices)
        ],
    )
    assert records(feed_quality.find_price_gaps(stored_prices, feed, market)) == [
        ("FR", at(4), at(9), 75, 2, 1)
    ]


def test_feed_latency_uses_first_arrival_of_each_price(spark, market):
    arrivals = [
        (0, -900, 1),
        (1, 0, 1),
        (1, 9999, 1),
        (2, 7200, 1),
        (3, 5, None),
        (3, 7201, 1),
        (4, 172_801, 1),
    ]
    rows = [
        make_feed_row(
            seq, "FR", at(step), price, received=at(step) + timedelta(seconds=lag)
        )
        for seq, (step, lag, price) in enumerate(arrivals)
    ]
    latency = feed_quality.feed_latency(make_feed_df(spark, rows), market)
    assert records(latency) == [("FR", FIRST_DAY, 5, 7200, 172_801, 172_801, 2, 1)]


def test_congestion_rent_is_hourly_energy_times_price_spread(spark):
    reports = [(1, 0, 100.0), (2, 1, 400.0), (3, 0, 200.0), (4, 4, 50.0), (5, 8, 999.0)]
    flows = table(
        spark,
        [(seq, at(step), "FR", "BE", mw) for seq, step, mw in reports],
        schemas.LINK_FLOWS,
    )
    prices = make_prices_df(spark, FR=[10.0] * 9, BE=[20.0, 40.0, NAN, ..., 6.0])
    assert records(congestion_rent(flows, prices)) == [
        ("FR", "BE", FIRST_DAY, 2, 350, 300 * 20 - 50 * 4, 50)
    ]


def test_spread_ohlc_is_computed_for_each_interval(spark, market):
    spreads = compute_pair_spreads(
        make_prices_df(spark, FR=[5.0, -1.0, None, 2.0, 10.0], BE=[0.0] * 5), market
    )
    assert records(compute_spread_ohlc(spreads, (1, 4))) == [
        (1, "FR_BE", at(0), 3, 5, 5, -1, 2, 2),
        (1, "FR_BE", at(4), 1, 10, 10, 10, 10, 10),
        (4, "FR_BE", at(0), 4, 5, 10, -1, 10, 4),
    ]


def test_upsampling_expands_coarse_prices_without_filling_gaps(spark):
    rows = [
        *make_price_rows(
            FR=[1.0, *[...] * 7, NAN], NL=[..., ..., 2.0], BE=[3.0, ..., ..., 4.0]
        ),
        (at(0.5), "FR", 9.0),
    ]
    upsampled = upsample_to_quarter_hours(table(spark, rows, schemas.PRICES))
    assert records(
        upsampled,
        "zone",
        "timestamp",
        schemas.PRICE,
        "source_timestamp",
        "resolution_minutes",
    ) == [
        ("BE", at(0), 3, at(0), 15),
        ("BE", at(3), 4, at(3), 15),
        *(("FR", at(step), 1, at(0), 60) for step in range(4)),
        *(("FR", at(step), None, at(8), 60) for step in range(8, 12)),
        *(("NL", at(step), 2, at(2), 30) for step in (2, 3)),
    ]
    assert records(
        upsample_to_quarter_hours(upsampled), *schemas.PRICES.names
    ) == records(upsampled, *schemas.PRICES.names)
