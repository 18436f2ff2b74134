"""Tests that sketch-based approximate queries stay within their error bounds."""

import pytest

from gridspread.plans import common_sql, ingest, ingest_sql, spreads, zones
from tests.support import records, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, probabilities, estimates):
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


def test_spread_quantiles(spark, data_dir):
    exact = run_sql(
        f"SELECT *, date_trunc('month', timestamp)::DATE AS month FROM {common_sql.pair_spreads_sql()}",
        data_dir,
    )
    spreads_by_pair_month = dict(
        iter(exact.to_pandas().groupby(["spread_pair", "month"]).spread_value)
    )
    actual = records(spreads.approx_spread_quantiles(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(spreads_by_pair_month)
    for pair, month, n, min_spread, max_spread, *estimates in actual:
        values = spreads_by_pair_month[pair, month]
        assert (n, min_spread, max_spread) == (len(values), values.min(), values.max())
        assert_quantiles(
            values,
            [0, 0.01, 0.05, 0.5, 0.95, 0.99, 1],
            [min_spread, *estimates, max_spread],
        )


def test_price_duration_curves(spark, data_dir):
    prices = run_sql(f"FROM {common_sql.NON_NULL_PRICES}", data_dir).to_pandas()
    exact = {("all", "all"): prices.price} | {
        ("zone", zone): values for zone, values in prices.groupby("zone").price
    }
    levels = zones.approx_price_duration_curve(spark, data_dir).toPandas()
    curves = levels.sort_values("percentile").groupby(["scope", "scope_name"])

    assert set(curves.groups) == set(exact)
    for scope, curve in curves:
        assert curve.percentile.tolist() == list(range(0, 101, 5))
        assert set(curve.n_prices) == {len(exact[scope])}
        assert curve.price_level.iloc[[0, -1]].tolist() == [
            exact[scope].min(),
            exact[scope].max(),
        ]
        assert_quantiles(exact[scope], curve.percentile / 100, curve.price_level)


def test_feed_redundancy(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(ingest_sql.EXACT_FEED_REDUNDANCY, data_dir).to_pylist()
    )
    actual = records(ingest.approx_feed_redundancy(spark, data_dir))

    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for (*_, n_records, n_keys, redundancy), (*_, exact_n_keys) in zip(actual, exact):
        assert abs(n_keys - exact_n_keys) <= max(0.05 * exact_n_keys, 2)
        assert redundancy == n_records / n_keys
