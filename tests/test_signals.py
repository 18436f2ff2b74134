"""Tests for signal computation, using small inputs with hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridspread import Market, SignalSettings
from gridspread.functions.times import Span, epoch_micros
from gridspread.operators.prices import get_latest_rows
from gridspread.operators.signals import (
    find_active_signals,
    build_alert_message,
    find_latest_active_signal,
    screen_pairs,
    signals,
    compute_zone_volatility,
)
from gridspread.operators.spine import Spine
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize
from tests.support import INF, NAN, at, columns, make_prices_df, records

SPIKING_PRICES = [50.0] * 5 + [80.0, 350.0, 50.0]
FLAT_PRICES = [50.0] * 8
WARM_UP_NULLS = [None] * 5


@pytest.fixture
def spine_of(spark, market):
    return lambda settings=SignalSettings(), **series: Spine(
        make_prices_df(spark, **series), market, settings
    )


def test_two_zones_end_to_end(spine_of):
    spine = spine_of(DE_LU=SPIKING_PRICES, FR=FLAT_PRICES)
    result = columns(signals(spine))

    assert set(result["spread_pair"]) == {"DE_LU_FR"}
    assert result["spread_value"] == result["divergence"] == [0, 0, 0, 0, 0, 30, 300, 0]
    assert result["roll_mean"] == approx([*WARM_UP_NULLS, 5, 47.142857, 41.25])
    assert result["roll_std"] == approx(
        [*WARM_UP_NULLS, 12.247449, 112.058658, 105.076503]
    )
    assert result["z_score"] == approx([*WARM_UP_NULLS, 2.041241, 2.256471, -0.392571])
    assert result["z_score"] == result["divergence_z"] == result["best_opportunity_z"]
    assert result["arb_candidate"] == [False] * 5 + [True, True, False]
    assert (
        result["persistent"]
        == result["price_spike_flag"]
        == [False] * 6 + [True, False]
    )
    assert result["trade_direction"][4:7] == [
        "No directional edge",
        "Buy FR, Sell DE_LU",
        "Buy FR, Sell DE_LU",
    ]
    assert result["best_opportunity_pair"] == WARM_UP_NULLS + ["spread_DE_LU_FR"] * 3

    assert columns(compute_zone_volatility(spine).filter("zone = 'DE_LU'"))[
        "rolling_vol"
    ] == approx(result["roll_std"])
    assert records(
        get_latest_rows(find_active_signals(spine), 1), "timestamp", "trade_direction"
    ) == [(at(6), "Buy FR, Sell DE_LU")]


def test_alert_message_includes_time_pair_z_score_and_direction(spine_of):
    alert = build_alert_message(
        signals(spine_of(DE_LU=SPIKING_PRICES, FR=FLAT_PRICES, NL=FLAT_PRICES)),
        z_threshold=2,
    )
    assert records(alert) == [
        ("2024-01-01 01:30 UTC spread_DE_LU_FR z=2.26: Buy FR, Sell DE_LU",)
    ]


def test_spread_threshold_is_exclusive(spine_of):
    screened = screen_pairs(spine_of(DE_LU=[50.0] * 5 + [70.0], FR=FLAT_PRICES[:6]))
    assert records(screened, "timestamp", "z_flag", "abs_flag", "arb_candidate")[
        -1
    ] == (at(5), True, False, False)


def test_constant_spread_has_zero_std_and_null_z_score(spine_of):
    result = columns(signals(spine_of(DE_LU=[50.1] * 30, FR=[80.3, ..., 80.3] * 10)))
    assert set(result["roll_std"][8:]) == {0.0}
    assert set(result["z_score"]) == set(result["best_opportunity_pair"]) == {None}
    assert set(result["arb_candidate"]) == {False}
    assert set(result["trade_direction"]) == {"Buy DE_LU, Sell FR", None}


@pytest.mark.parametrize("first, second", [("FR", "NL"), ("NL", "FR")])
def test_best_opportunity_tie_resolves_to_first_listed_pair(spark, first, second):
    market = Market.of(
        spark, pairs=[("DE_LU", first), (second, "DE_LU"), ("DE_LU", first)]
    )
    result = columns(
        signals(
            Spine(
                make_prices_df(
                    spark, DE_LU=SPIKING_PRICES, FR=FLAT_PRICES, NL=[50.3] * 8
                ),
                market,
            )
        )
    )
    assert len(result["timestamp"]) == 16
    assert set(result["best_opportunity_pair"]) == {None, f"spread_DE_LU_{first}"}


@pytest.mark.parametrize("missing", [..., NAN, INF])
def test_missing_price_counts_as_frame_row_and_resets_persistence(spine_of, missing):
    result = columns(
        signals(spine_of(DE_LU=[*SPIKING_PRICES[:6], missing, 350.0], FR=FLAT_PRICES))
    )
    gap_row = {name: values[6] for name, values in result.items()}
    assert (
        gap_row["spread_value"],
        gap_row["z_score"],
        gap_row["roll_mean"],
        gap_row["divergence"],
    ) == (None, None, approx(5), 0)
    assert result["arb_candidate"][5:] == [True, False, True]
    assert not any(result["persistent"])


def test_spine_excludes_timestamps_without_monitored_rows(spine_of):
    spine = spine_of(
        DE_LU=[*SPIKING_PRICES[:6], ..., 350.0],
        FR=[*FLAT_PRICES[:6], ..., 50.0],
        ELSEWHERE=FLAT_PRICES,
    )
    assert columns(screen_pairs(spine))["persistent"] == [False] * 6 + [True]


def test_constant_negative_price_is_flagged_as_spike(spine_of):
    result = columns(signals(spine_of(DE_LU=FLAT_PRICES[:6], FR=[-10.0] * 6)))
    assert all(result["negative_price_flag"])
    assert result["price_spike_flag"] == [False] * 5 + [True]


def test_thresholds_and_persistence_are_configurable(spine_of):
    settings = SignalSettings(
        spread_threshold=0.5,
        z_threshold=1,
        persistence_rows=3,
        frame_rows=5,
        block_rows=2,
    )
    result = columns(
        screen_pairs(
            spine_of(
                settings, DE_LU=[0.0, 0.0, 0.0, 1.0, 10.0, 100.0, 1000.0], FR=[0.0] * 7
            )
        )
    )
    assert result["arb_candidate"] == [False] * 3 + [True] * 4
    assert result["persistent"] == [False] * 5 + [True] * 2


@pytest.mark.parametrize("near", [-500, 96 + 3, 96 + 6, 200_000])
def test_latest_signal_is_found_from_any_search_start(spark, market, near):
    latest_signal = find_latest_active_signal(
        make_prices_df(spark, DE_LU=SPIKING_PRICES, FR=FLAT_PRICES),
        market,
        at(near),
        SignalSettings(),
    )
    assert records(latest_signal) == [
        (at(6), "spread_DE_LU_FR", 300, approx(2.256471), "Buy FR, Sell DE_LU")
    ]


def test_latest_signal_search_ignores_truncated_frames_and_stops_at_first_match(
    spark, market
):
    prices = make_prices_df(
        spark,
        DE_LU=[50.0] * 2000 + [9000.0] + [50.0] * 5 + [80.0] * 30,
        FR=[50.0] * 2010,
    )
    is_recent = Span(epoch_micros(at(1000))).holds()
    prices = materialize(prices, "prices")
    guarded_prices = prices.withColumn(
        PRICE,
        F.when(is_recent, F.col(PRICE)).otherwise(F.raise_error("read too far back")),
    )
    assert records(
        find_latest_active_signal(
            guarded_prices, market, at(2001 + 96), SignalSettings()
        ),
        "timestamp",
    ) == [(at(2000),)]
