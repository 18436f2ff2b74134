"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from gridspread import Market, MarketData, SignalSettings
from gridspread.functions.times import Span
from gridspread.operators import fundamentals, joins
from gridspread.operators.feed import get_valid_records
from gridspread.operators.pair_scan import scan_zone_pairs
from gridspread.operators.signals import signals
from gridspread.operators.spine import Spine
from gridspread.operators.zone_stats import zone_stats
from gridspread.plans import grid, signals_sql, spreads
from gridspread.sources.schemas import LINK_FLOWS, PRICES
from tests.support import (
    assert_same_rows,
    at,
    make_prices_df,
    run_sql,
    get_shuffled_columns,
    table,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_dir):
    return MarketData(spark, small_dir)


def test_core_plans_avoid_python_udfs_cross_joins_and_single_partition_exchanges(
    data, plan_of
):
    for df in (signals(Spine(data.prices, data.market)), zone_stats(data.prices)):
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(df)
        )


def test_latest_spreads_pushes_down_zone_filter_and_avoids_global_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(spreads.latest_spreads(spark, small_dir))
    assert "PushedFilters: [In(zone, [DE_LU,FR])]" in plan
    assert "TakeOrderedAndProject" in plan


def test_poll_pushes_down_time_filter_and_parses_feed_once(data, plan_of):
    plan = plan_of(
        get_valid_records(data.feed, data.market, Span.between(at(0), at(8))).select(
            "timestamp", "zone"
        )
    )
    assert "GreaterThanOrEqual(delivery_start,2023-12-31)" in plan
    assert plan.count("RLIKE(delivery_start") == 1
    assert "received_at" not in plan


def test_time_range_read_prunes_month_partitions(spark, store):
    store.prices.insert_absent(
        table(spark, [(at(step), "FR", 1.0) for step in (-1, 0, 3000)], PRICES)
    )
    (input_file,) = store.prices.read(Span.between(at(0), at(9))).inputFiles()
    assert "utc_month=2024-01-01" in input_file


def test_short_zone_list_is_pushed_down_to_scan(spark, data, plan_of):
    assert "PushedFilters: [In(zone, [BE,FR])]" in plan_of(
        Market.of(spark, ["FR", "BE"]).monitored(data.prices)
    )


def test_zone_stats_scan_twice_and_join_once(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(zone_stats(MarketData(session, small_dir).prices)),
        re.MULTILINE,
    )
    assert [node for node in nodes if node == "Scan" or "Join" in node] == [
        "Scan",
        "Scan",
        "SortMergeJoin",
    ]


def test_zone_windows_are_partitioned_by_block_even_for_small_inputs(data, plan_of):
    assert re.search(
        r"hashpartitioning\(zone#\d+, block#",
        plan_of(zone_stats(data.market.monitored(data.prices))),
    )


def test_pair_scan_requests_one_partition_per_tile_pair(spark, plan_of):
    zones = [f"ZONE_{i}" for i in range(16)]
    pairs_df = scan_zone_pairs(
        make_prices_df(spark, **dict.fromkeys(zones, [1.0])),
        Market.of(spark, zones),
        1,
        tile_zones=1,
    )
    assert re.search(r"high_tile#\d+L, 136\), REPARTITION_BY_NUM", plan_of(pairs_df))


def test_tables_above_broadcast_limit_use_shuffle_join(
    spark, small_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = MarketData(session, small_dir)
    signals_df = signals(Spine(data.prices, data.market))
    assert "Broadcast" not in plan_of(signals_df)
    assert_same_rows(signals_df, run_sql(signals_sql.SIGNALS_BATCH, small_dir))


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_calendar_stats_shuffle_at_daily_grain_and_partition_count_scales_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr("gridspread.operators.zone_stats.TASK_ROWS", 2)
    stats_df = zone_stats(make_prices_df(spark, FR=[1.0, None] * 100))
    assert not any(
        {"calendar", "timestamp"} <= columns
        for columns in get_shuffled_columns(stats_df)
    )
    assert (
        stats_df.rdd.getNumPartitions() >= 100
        and sum(count_rows_per_partition(stats_df)) == 200
    )


def test_signal_partition_sizes_are_bounded_without_shuffling_signals(
    spark, market, monkeypatch
):
    monkeypatch.setattr("gridspread.operators.spine.PART_ROWS", 50)
    prices_df = make_prices_df(
        spark, DE_LU=[float(step % 7) for step in range(1000)], FR=[1.0] * 1000
    )
    signals_df = signals(Spine(prices_df, market, SignalSettings(block_rows=50)))
    assert not any(
        "roll_mean" in columns for columns in get_shuffled_columns(signals_df)
    )
    assert count_rows_per_partition(signals_df) == [50] * 20


def test_signals_are_not_shuffled_when_timestamps_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 100)
    monkeypatch.setattr("gridspread.operators.spine.PART_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    prices_df = make_prices_df(
        session, DE_LU=[float(step % 7) for step in range(1000)], FR=[1.0] * 1000
    )
    signals_df = signals(
        Spine(prices_df, Market.of(session), SignalSettings(block_rows=50))
    )
    assert not any(
        "roll_mean" in columns for columns in get_shuffled_columns(signals_df)
    )
    assert count_rows_per_partition(signals_df) == [50] * 20


def test_block_split_across_partitions_retains_market_context(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        "gridspread.operators.spine.tasks_for", lambda n_rows, rows_per_task: 37
    )
    data = MarketData(spark, awkward_dir)
    signals_df = signals(
        Spine(data.prices, data.market, SignalSettings(block_rows=400))
    )
    assert_same_rows(signals_df, run_sql(signals_sql.SIGNALS_BATCH, awkward_dir))


def test_zone_row_partition_sizes_are_bounded(spark, market, monkeypatch):
    monkeypatch.setattr("gridspread.operators.spine.PART_ROWS", 50)
    spine = Spine(
        make_prices_df(spark, DE_LU=[2.0] * 1000, FR=[1.0] * 1000),
        market,
        SignalSettings(block_rows=10),
    )
    partition_sizes = count_rows_per_partition(
        spine.drop_copies(spine.zone_rows(padded=True))
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150


def test_reports_are_repartitioned_before_aggregation_to_bound_task_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(fundamentals, "TASK_REPORTS", 10)
    hourly_df = fundamentals.FLOWS.hourly(
        table(spark, [(n, at(n), "FR", "BE", 1.0) for n in range(400)], LINK_FLOWS)
    )
    assert get_shuffled_columns(hourly_df) == [{*LINK_FLOWS.names, "hour_start"}]
    assert (
        hourly_df.rdd.getNumPartitions() >= 40
        and sum(count_rows_per_partition(hourly_df)) == 100
    )


def test_cause_attribution_joins_do_not_shuffle_derived_spread_columns(
    spark, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_columns = set().union(
        *get_shuffled_columns(grid.spread_cause_attribution(session, awkward_dir))
    )
    assert "price_a" in shuffled_columns and not shuffled_columns & {
        "spread_pair",
        "spread_value",
        "dear_price",
    }
