"""Tests for model accuracy on held-out days, absence of look-ahead bias, and recovery of synthetic patterns."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridspread import MarketData
from gridspread.models.classifiers import score_negative_prices
from gridspread.models.forecast import forecast_prices
from gridspread.models.regimes import detect_spread_regimes
from gridspread.models.regressions import fit_driver_regression, fit_mean_reversion
from gridspread.models.shapes import cluster_daily_shapes
from gridspread.operators.causes import attribute_causes
from gridspread.operators.fundamentals import CAPACITY, FLOWS, GENERATION
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.plans import common_sql, grid, models, models_sql, spreads_sql
from gridspread.sources.schemas import PRICE, PRICES
from tests.support import (
    assert_same_rows,
    at,
    columns,
    make_prices_df,
    records,
    run_sql,
    table,
)


def hourly(prices):
    return [value for price in prices for value in (float(price), ..., ..., ...)]


def compute_roc_auc(labels, scores):
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return ((positive > negative) + 0.5 * (positive == negative)).mean()


def test_forecast_outperforms_previous_day_baseline(spark, medium_dir):
    result = models.price_forecast(spark, medium_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_price"),
        run_sql(models_sql.HELD_OUT_PRICE_HOURS, medium_dir),
    )
    result_pdf = result.to_pandas()
    error, baseline_error = (
        np.linalg.norm(result_pdf[name] - result_pdf.actual_price)
        for name in ("forecast_price", "baseline_price")
    )
    assert error <= 0.95 * baseline_error


@pytest.mark.parametrize(
    "query, cases, label, required",
    [
        (
            models.negative_price_classifier,
            models_sql.HELD_OUT_GENERATION_HOURS,
            "is_negative",
            0.8,
        ),
        (
            models.signal_persistence_classifier,
            models_sql.HELD_OUT_CANDIDATES,
            "persists",
            0.6,
        ),
    ],
    ids=["negative prices", "persistence"],
)
def test_classifiers_meet_minimum_auc_on_held_out_data(
    spark, medium_dir, awkward_dir, query, cases, label, required
):
    for data_dir in (awkward_dir, medium_dir):
        result = query(spark, data_dir).toArrow()
        assert_same_rows(result.drop_columns("probability"), run_sql(cases, data_dir))
        result_pdf = result.to_pandas()
        assert result_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(result_pdf[label], result_pdf.probability) >= required


@pytest.mark.parametrize(
    "predict, output, first_unknown",
    [
        (
            lambda prices_df, _: forecast_prices(prices_df),
            "forecast_price",
            timedelta(hours=1),
        ),
        (score_negative_prices, "probability", timedelta(minutes=15)),
    ],
    ids=["forecast", "negative prices"],
)
def test_predictions_use_only_prices_lagged_at_least_one_day(
    spark, medium_dir, predict, output, first_unknown
):
    data = MarketData(spark, medium_dir)
    hour = datetime(2026, 4, 12, 10, tzinfo=UTC)
    is_unavailable = F.col("timestamp") >= hour - timedelta(days=1) + first_unknown
    perturbed_df = data.prices.withColumn(
        PRICE, F.when(is_unavailable, F.col(PRICE) - 500).otherwise(F.col(PRICE))
    )

    def get_predictions(prices_df):
        return (
            predict(prices_df, data.generation)
            .where(F.col("hour_start") <= hour)
            .select("zone", "hour_start", output)
        )

    assert_same_rows(get_predictions(perturbed_df), get_predictions(data.prices))


def test_forecast_falls_back_to_baseline_without_training_data(spark):
    forecast = columns(forecast_prices(make_prices_df(spark, FR=hourly(range(30)))))
    assert forecast["forecast_price"] == forecast["baseline_price"] == list(range(6))


def test_clusters_are_compact_and_converged(spark, medium_dir):
    hourly_prices = run_sql(
        f"SELECT *, hour_start::DATE AS day, hour(hour_start) AS h FROM {common_sql.HOURLY_PRICES}",
        medium_dir,
    )
    daily_pdf = (
        hourly_prices.to_pandas()
        .pivot(index=["zone", "day"], columns="h", values="price")
        .dropna()
    )
    daily_pdf = daily_pdf[np.ptp(daily_pdf, axis=1) > 0.001]
    shapes = daily_pdf.sub(daily_pdf.min(axis=1), axis=0).div(
        np.ptp(daily_pdf, axis=1), axis=0
    )

    result_pdf = (
        models.daily_shape_clusters(spark, medium_dir)
        .toPandas()
        .set_index(["zone", "day"])
        .sort_index()
    )
    assert result_pdf.index.equals(shapes.index)
    assert set(result_pdf.cluster_id) <= set(range(6))
    centroids = shapes.groupby(result_pdf.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        shapes.to_numpy() - centroids.loc[result_pdf.cluster_id].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result_pdf.distance.to_numpy() == approx(assigned_distances)
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


def test_fewer_shapes_than_clusters(spark):
    clusters_df = cluster_daily_shapes(
        make_prices_df(spark, FR=hourly(range(48)), NL=hourly([5] * 24))
    )
    assert (
        records(clusters_df, "zone", "cluster_id", "distance")
        == [("FR", 0, approx(0))] * 2
    )


def test_mean_reversion_recovers_known_decay_parameters(spark, market):
    prices_df = make_prices_df(
        spark,
        DE_LU=hourly(10 + 1000 * 0.5 ** (np.arange(40) / 4)),
        FR=hourly([0] * 40),
        NL=hourly([3] * 40),
    )
    actual = records(
        fit_mean_reversion(compute_pair_spreads(prices_df, market)),
        "spread_pair",
        "long_run_spread",
        "half_life_hours",
    )
    fits = {row[0]: row[1:] for row in actual}
    assert fits == {
        "DE_LU_FR": approx((10, 4)),
        "DE_LU_NL": approx((7, 4)),
        "FR_NL": (None, None),
    }


def test_driver_regression_recovers_known_coefficients_unless_shares_are_collinear(
    spark, market
):
    de_shares, fr_shares = np.random.default_rng(1).uniform(0.1, 0.9, (2, 40))
    shares_by_zone = {"DE_LU": de_shares, "FR": fr_shares, "NL": de_shares / 2}
    generation_rows = [
        (at(4 * hour), zone, production_type, float(mw))
        for zone, zone_shares in shares_by_zone.items()
        for hour, share in enumerate(zone_shares)
        for production_type, mw in (("wind", share), ("gas", 1 - share))
    ]
    generation_df = table(
        spark,
        [(seq, *row) for seq, row in enumerate(generation_rows)],
        GENERATION.schema,
    )
    prices_df = make_prices_df(
        spark,
        DE_LU=hourly(5 - 60 * de_shares + 20 * fr_shares),
        FR=hourly([0] * 40),
        NL=hourly([0] * 40),
    )
    assert {
        row[0]: row[2:]
        for row in records(fit_driver_regression(prices_df, generation_df, market))
    } == {
        "DE_LU_FR": approx((5, -60, 20, 1)),
        "DE_LU_NL": (None,) * 4,
        "FR_NL": (0, 0, 0, None),
    }


def test_regimes_track_sustained_changes_and_ignore_transient_ones(spark, market):
    levels = [0] * 5 + [90] + [0] * 4 + [-15] * 6 + [1, 1] + [15] * 4 + [80, 120] * 3
    rows = [
        (at(96 * day), zone, price)
        for day, level in enumerate(levels)
        for zone, price in (("DE_LU", float(level)), ("FR", 0.0))
    ]
    regimes_df = detect_spread_regimes(
        compute_pair_spreads(table(spark, rows, PRICES), market)
    )
    assert records(regimes_df, "regime_no", "regime", "n_days") == [
        (1, "coupled", 10),
        (2, "congested", 12),
        (3, "stressed", 6),
    ]
    assert columns(regimes_df)["suggested_threshold"][-1] == approx(140)


def test_regimes_cover_every_spread_once(spark, awkward_dir):
    regimes = models.spread_regimes(spark, awkward_dir).toArrow().to_pandas()
    spreads = run_sql(f"FROM {common_sql.pair_spreads_sql()}", awkward_dir).to_pandas()
    matched = spreads.merge(regimes, on="spread_pair").query(
        "start_timestamp <= timestamp <= end_timestamp"
    )
    assert len(matched) == len(spreads) == regimes.n_spreads.sum()
    for _, regime in matched.groupby(["spread_pair", "regime_no"]):
        assert (len(regime), regime.spread_value.abs().mean()) == approx(
            (regime.n_spreads.iloc[0], regime.mean_abs_spread.iloc[0])
        )


def test_attribution_identifies_each_simulated_cause(spark, market):
    baseline = {
        "german": 50.0,
        "french": 50.0,
        "capacity": 1000.0,
        "flow": 200.0,
        "wind": 20.0,
    }
    scenarios = {
        "link_reduced": {"french": 72.0, "capacity": 300.0, "flow": 300.0},
        "scarcity": {"french": 400.0, "flow": 1000.0},
        "oversupply": {"german": -5.0, "wind": 90.0, "flow": 1000.0},
        "link_full": {"french": 72.0, "flow": 950.0},
        "no_link_data": {"french": 72.0, "flow": None},
        "unexplained": {"french": 72.0},
    }
    days = [
        (n, at(96 * n), baseline | overrides)
        for n, overrides in enumerate([{}] * 7 + list(scenarios.values()))
    ]
    prices = [
        (time, zone, day[key])
        for _, time, day in days
        for zone, key in (("DE_LU", "german"), ("FR", "french"))
    ]
    flows, capacity = (
        [(n, time, "DE_LU", "FR", day[key]) for n, time, day in days]
        for key in ("flow", "capacity")
    )
    generation = [(2 * n, time, "DE_LU", "wind", day["wind"]) for n, time, day in days]
    generation += [
        (2 * n + 1, time, "DE_LU", "gas", 100 - day["wind"]) for n, time, day in days
    ]

    datasets = (flows, FLOWS), (capacity, CAPACITY), (generation, GENERATION)
    report_dfs = [table(spark, rows, dataset.schema) for rows, dataset in datasets]
    assert columns(attribute_causes(table(spark, prices, PRICES), market, *report_dfs))[
        "cause"
    ] == list(scenarios)


def test_attribution_assigns_one_cause_per_wide_spread(spark, awkward_dir):
    result = grid.spread_cause_attribution(spark, awkward_dir).toArrow()
    spread_columns = ["timestamp", "spread_pair", "spread_value"]
    assert_same_rows(
        result.select(spread_columns),
        run_sql(spreads_sql.THRESHOLD_ALERTS, awkward_dir).select(spread_columns),
    )
    assert result["cause"].null_count == 0
