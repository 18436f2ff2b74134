"""Tests for the time series operators, checked against plain Python reference implementations."""

import math
import statistics

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from gridspread.operators.joins import salted_lookup
from gridspread.operators.prices import pivot_prices, two_zone_spread, unpivot_prices
from gridspread.operators.rolling import (
    StatsFrame,
    MeanFrame,
    get_min_periods,
    with_frames,
)
from gridspread.sources.schemas import PRICE, PRICES
from tests.support import at, columns, make_price_rows, make_prices_df, records, table

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
price_strategy = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.1, -0.1]),
    st.integers(-50_000, 400_000).map(lambda cents: cents / 100),
)
sparse_prices_strategy = st.dictionaries(
    st.integers(-3000, 3000), price_strategy, min_size=5, max_size=40
)


def build_rolling_frames(prices: list, frame_rows: int) -> list[list[float]]:
    return [
        [p for p in prices[max(0, end - frame_rows) : end] if p is not None]
        for end in range(1, len(prices) + 1)
    ]


@few_examples
@given(
    prices=st.lists(price_strategy, min_size=30, max_size=80), rows=st.integers(4, 31)
)
def test_rolling_stats_match_reference_for_any_frame_size(spark, prices, rows):
    frame = StatsFrame(PRICE, rows)
    rolling_df = with_frames(
        make_prices_df(spark, FR=prices), ["zone"], "timestamp", [frame]
    )
    actual = columns(
        rolling_df.select("timestamp", frame.mean.alias("mean"), frame.std.alias("std"))
    )
    for name, statistic in (("mean", statistics.mean), ("std", statistics.stdev)):
        expected = [
            statistic(values) if len(values) >= get_min_periods(rows) else None
            for values in build_rolling_frames(prices, rows)
        ]
        assert actual[name] == approx(expected, abs=1e-10)


def test_rolling_mean_keeps_precision_after_outlier_leaves_frame(spark):
    prices = [12.34, 1e300, None, 56.78, 0.1, -0.1, 0.0, 3.33, 4.44, 70_000.5]
    frame = MeanFrame(PRICE, 3, required_values=1)
    means = with_frames(
        make_prices_df(spark, FR=prices), ["zone"], "timestamp", [frame]
    ).withColumn("mean", frame.mean)
    expected = [
        math.fsum(values) / len(values) for values in build_rolling_frames(prices, 3)
    ]
    assert columns(means)["mean"] == approx(expected, rel=1e-15, abs=0)


def test_salted_lookup_matches_left_join(spark):
    facts = spark.range(3000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    )
    dimension = spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted = salted_lookup(facts, dimension, "key", F.col("id"), rows_per_salt=50)
    assert records(salted, "id", "key", "value") == records(
        facts.join(dimension, "key", "left"), "id", "key", "value"
    )


def test_pivot_unpivot_round_trip(spark):
    series = {"FR": [1.0, None, 3.0], "IT.north": [4.0, 5.0, None]}
    wide_df = pivot_prices(make_prices_df(spark, **series), list(series))
    assert records(unpivot_prices(wide_df, list(series))) == sorted(
        make_price_rows(**series)
    )


def test_swapping_two_zones_negates_their_spread(spark):
    prices = make_prices_df(
        spark, NO_2=[5.0, ..., 1.0], BE=[2.0, 3.0, 4.0], FR=[1.0] * 9
    )
    assert columns(two_zone_spread(prices, "NO_2", "BE"))["no_2_minus_be"] == [
        3,
        None,
        -3,
    ]
    assert columns(two_zone_spread(prices, "BE", "NO_2"))["be_minus_no_2"] == [
        -3,
        None,
        3,
    ]
