"""Tests for refreshing and repairing the derived tables."""

from datetime import UTC, datetime

import pytest

from gridspread import Market, SignalSettings, Store, ZoneStatsSettings
from gridspread.functions.times import Span
from gridspread.jobs.derive import Derivation
from gridspread.operators.prices import get_latest_rows
from gridspread.operators.signals import signals
from gridspread.operators.spine import Spine
from gridspread.operators.zone_stats import zone_stats
from gridspread.sources.archive import Archive
from gridspread.sources.schemas import PRICES
from gridspread.sources.tables import Table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    columns,
    make_feed_row,
    make_feed_df,
    make_noon_prices_df,
    make_price_rows,
    make_prices_df,
    records,
    get_shuffled_columns,
    corrupt_month_partition,
    table,
)


@pytest.fixture
def derivation(store, market):
    return Derivation(store, market)


@pytest.mark.parametrize(
    "full_history, expected", [(False, (14, 13.5, None)), (True, (12, 11, 7))]
)
def test_refresh_reads_only_lookback_window_unless_full_history(
    spark, store, market, full_history, expected
):
    store.prices.insert_absent(make_noon_prices_df(spark, range(1, 16)))
    Derivation(store, market, full_history=full_history).refresh_zone_stats(
        datetime(2024, 1, 15, 12, tzinfo=UTC)
    )
    rows = records(
        store.zone_stats.read(),
        "timestamp",
        "daily_avg_min_7d",
        "weekly_mean",
        "wow_change",
    )
    assert len(rows) == 3
    assert rows[-1][1:] == expected


def test_full_history_signal_refresh_matches_batch(spark, store, market):
    gap = [...] * 5000
    de_prices = [float(step * step % 97) for step in range(40)]
    store.prices.insert_absent(
        make_prices_df(
            spark, DE_LU=[*de_prices, *gap, 900.0], FR=[*[1.0] * 40, *gap, 1.0]
        )
    )
    Derivation(store, market, full_history=True).refresh_signals(at(5040))
    assert_same_rows(
        store.signals.read(),
        get_latest_rows(signals(Spine(store.prices.read(), market)), 1),
    )


def test_late_arriving_price_does_not_update_signals_until_repair(
    spark, store, market, derivation
):
    store.prices.insert_absent(
        make_prices_df(spark, DE_LU=[50.0] * 5 + [80.0, 350.0], FR=[50.0] * 6)
    )
    derivation.refresh_signals(at(6))
    store.prices.insert_absent(make_prices_df(spark, FR=[50.0] * 8))
    derivation.refresh_signals(at(7))
    assert columns(store.signals.read())["spread_value"][5:] == [30, None, None]

    repaired_df = derivation.repair_signals(Span.between(at(6), at(8)))
    assert records(repaired_df, "timestamp", "spread_value", "persistent") == [
        (at(6), 300, True)
    ]
    store.prices.insert_absent(make_prices_df(spark, NL=[-1.0] * 9))
    derivation.repair_signals()
    assert_same_rows(store.signals.read(), signals(Spine(store.prices.read(), market)))
    assert derivation.repair_signals().isEmpty()


def test_repair_recomputes_only_signals_affected_by_new_prices(
    spark, store, market, derivation
):
    steps = range(0, 12_000, 50)
    rows = [
        (at(step), zone, float(step * len(zone) % 97))
        for step in steps
        for zone in ("DE_LU", "FR")
    ]
    late_rows = [rows.pop(401), (at(11_001), "FR", 500.0)]
    store.prices.insert_absent(table(spark, [*rows, (at(0), "NL", 1.0)], PRICES))
    derivation.store_signals()
    store.prices.insert_absent(table(spark, late_rows, PRICES))

    corrupt_month_partition(store.signals.path, "2024-01")
    repaired_timestamps = columns(derivation.repair_signals().select("timestamp"))[
        "timestamp"
    ]
    assert (repaired_timestamps[0], repaired_timestamps[-1]) == (at(10_000), at(11_950))
    since_february = Span.between(at(31 * 96), at(12_000))
    batch_df = signals(Spine(store.prices.read(), market))
    assert_same_rows(
        store.signals.read(since_february), batch_df.filter(since_february.holds())
    )


def test_batch_and_full_repair_each_scan_prices_twice(spark, market, tmp_path):
    rows = make_price_rows(DE_LU=[5.0, 6.0], FR=[1.0, 2.0])
    n_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: n_read.add(1) or row
    )
    spark.createDataFrame(counting_rdd, PRICES).createOrReplaceTempView(
        "counted_prices"
    )
    derivation = Derivation(
        Store(spark, str(tmp_path), Archive.of_table(spark, "counted_prices")), market
    )
    derivation.store_signals()
    assert n_read.value == 2 * len(rows)

    derivation.store.prices.insert_new(make_prices_df(spark, NL=[3.0]))
    assert derivation.repair_signals().filter("before IS NULL").count() == 4
    assert n_read.value == 4 * len(rows)


def test_null_price_registers_new_zone_but_null_or_unlisted_zone_is_ignored(
    spark, store, market
):
    edge_case_rows = [
        (at(0), "NL", None),
        (at(0), "NL", None),
        (at(2), None, 1.0),
        (at(2), "UNLISTED", 1.0),
    ]
    spine = Spine(table(spark, edge_case_rows, PRICES), market, store_zones=True)
    assert records(spine.zones) == [("NL",)]
    assert records(spine.timestamps, "slot", "timestamp", "n_zones") == [(0, at(0), 0)]

    derivation = Derivation(store, market)
    assert derivation.repair_signals().isEmpty()
    store.prices.insert_absent(make_prices_df(spark, DE_LU=[5.0] * 60, FR=[1.0] * 60))
    derivation.store_signals()
    store.prices.insert_absent(make_prices_df(spark, NL=[None], UNLISTED=[1.0]))
    repaired_df = derivation.repair_signals()
    assert repaired_df.columns == [*store.signals.spec.schema.names, "before"]
    assert records(repaired_df.groupBy("spread_pair").count()) == [
        ("DE_LU_NL", 60),
        ("FR_NL", 60),
    ]
    assert store.signals.stored_keys().count() == 180


def test_settings_change_invalidates_all_signals(spark, store, market, derivation):
    store.prices.insert_absent(
        make_prices_df(spark, DE_LU=[50.0] * 5 + [80.0], FR=[50.0] * 6)
    )
    derivation.store_signals()
    repaired_df = Derivation(
        store, market, SignalSettings(spread_threshold=40)
    ).repair_signals()
    assert records(repaired_df, "timestamp", "arb_candidate") == [(at(5), False)]


def test_full_history_refresh_spans_long_gap_without_reading_older_partitions(
    spark, store, market
):
    step_after_gap = 700 + 20 * 7 * 96
    rows = [
        (at(step), "FR", float(step % 89))
        for step in (-100_000, *range(700), step_after_gap)
    ]
    store.prices.insert_absent(table(spark, rows, PRICES))
    expected = get_latest_rows(zone_stats(store.prices.read()), 1).toArrow()

    corrupt_month_partition(store.prices.path, "2021-02")
    Derivation(store, market, full_history=True).refresh_zone_stats(at(step_after_gap))
    assert expected["peak_offpeak_ratio"].null_count == 0
    assert_same_rows(store.zone_stats.read(), expected)


def test_failed_step_is_isolated_and_completes_on_rerun(
    spark, store, derivation, monkeypatch, caplog
):
    feed_df = make_feed_df(
        spark, [make_feed_row(1, "DE_LU", at(0), 30), make_feed_row(2, "FR", at(0), 10)]
    )

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(store.signals, "insert_absent", raise_disk_full)
        derivation.tick(feed_df, at(1))
    assert "refreshing signals failed" in caplog.text
    assert [table.read().count() for table in store.tables] == [2, 0, 2]

    insert_counts_df = derivation.tick(feed_df, at(1)).gains
    assert records(insert_counts_df, "table_name", "series", "n_inserted") == [
        ("signals", "DE_LU_FR", 1)
    ]
    assert derivation.tick(feed_df, at(1)).gains.isEmpty()


@pytest.fixture
def shuffled_by_writes(monkeypatch):
    """Collect the names of all columns shuffled upstream of a table write."""
    shuffled_columns = set()
    original_conformed = Table._conformed

    def conformed_spy(target, df, *args):
        shuffled_columns.update(*get_shuffled_columns(df))
        return original_conformed(target, df, *args)

    monkeypatch.setattr(Table, "_conformed", conformed_spy)
    return shuffled_columns


def test_repair_reports_selected_previous_values_without_shuffling_stats(
    spark, store, derivation, shuffled_by_writes
):
    store.prices.insert_absent(make_prices_df(spark, DE_LU=[5.0, 6.0], FR=[1.0]))
    derivation.store_signals()
    store.prices.insert_absent(make_prices_df(spark, FR=[..., 2.0, 3.0]))

    assert records(
        derivation.repair_signals(shown=["divergence"]),
        "timestamp",
        "spread_value",
        "before",
    ) == [
        (at(1), 4, {"divergence": 0}),
        (at(2), None, None),
    ]
    assert "note" in shuffled_by_writes and not shuffled_by_writes & {
        "roll_mean",
        "roll_std",
        "trade_direction",
    }
    assert (
        store.signals.read_marked([derivation.refresh_signals(at(2))])
        .filter("inserted")
        .isEmpty()
    )


def test_batch_preserves_refreshed_rows_without_shuffling_signals(
    spark, store, derivation, shuffled_by_writes
):
    store.prices.insert_absent(
        make_prices_df(spark, DE_LU=[..., 6.0, 7.0], FR=[..., 2.0])
    )
    derivation.refresh_signals(at(2))
    store.prices.insert_absent(make_prices_df(spark, DE_LU=[9.0], FR=[1.0, ..., 3.0]))
    derivation.store_signals()

    assert records(store.signals.read(), "timestamp", "spread_value") == [
        (at(0), 8),
        (at(1), 4),
        (at(2), None),
    ]
    assert "note" in shuffled_by_writes and not shuffled_by_writes & {
        "roll_mean",
        "roll_std",
        "trade_direction",
    }


def test_batch_skips_existing_zone_stats_without_shuffling_stats(
    spark, store, market, monkeypatch
):
    shuffled_columns = set()
    original_write = store.zone_stats._write

    def write_spy(df, load):
        shuffled_columns.update(*get_shuffled_columns(df))
        return original_write(df, load)

    monkeypatch.setattr(store.zone_stats, "_write", write_spy)
    derivation = Derivation(
        store, market, stats_settings=ZoneStatsSettings(block_rows=100)
    )
    store.prices.insert_absent(make_prices_df(spark, FR=[*[...] * 95, 500.0, None]))
    derivation.store_zone_stats()
    initial_rows = records(store.zone_stats.read())
    store.prices.insert_absent(
        make_prices_df(
            spark, FR=[float(step % 7) for step in range(300)], BE=[1.0] * 96
        )
    )
    stored_df = store.zone_stats.read_marked([derivation.store_zone_stats()])

    assert shuffled_columns and not shuffled_columns & {
        "price_momentum_4h",
        "price_percentile_rank",
        "peak_offpeak_ratio",
    }
    assert (
        len(initial_rows) == 2
        and records(stored_df.filter("NOT inserted").drop("inserted")) == initial_rows
    )
    batch_df = zone_stats(store.prices.read())
    expected_inserts_df = batch_df.filter(
        (batch_df.zone == "BE") | ~batch_df.timestamp.isin(at(95), at(96))
    )
    assert_same_rows(stored_df.filter("inserted").drop("inserted"), expected_inserts_df)


def test_batch_is_idempotent_when_pair_names_collide(spark, store):
    prices = dict.fromkeys(["A", "A_B", "B_C", "C"], [1.0, 2.0])
    store.prices.insert_absent(make_prices_df(spark, **prices))
    derivation = Derivation(
        store, Market.of(spark, prices, [("A_B", "C"), ("A", "B_C")])
    )
    derivation.store_signals()
    assert (
        store.signals.read_marked([derivation.store_signals()])
        .filter("inserted")
        .isEmpty()
    )
