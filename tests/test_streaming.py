"""Tests for the streaming jobs, covering micro-batch boundaries, out-of-order data and mid-batch crashes."""

import itertools
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridspread import MarketData
from gridspread.functions.times import Span
from gridspread.jobs.account import RunAccount
from gridspread.jobs.derive import Derivation
from gridspread.operators.fundamentals import CAPACITY, FLOWS
from gridspread.plans import streams, streams_sql
from gridspread.sources import schemas
from gridspread.streaming.alerts import ArbitrageCandidates, ThresholdAlerts
from gridspread.streaming.boards import DailyPrices, LinkUtilisation, SpreadBoard
from gridspread.streaming.inbox import Inbox, split_into_deliveries
from gridspread.streaming.logs import FeedHealth, NegativePriceLog
from gridspread.streaming.service import FeedIngest, LiveService
from tests.support import (
    assert_same_rows,
    at,
    make_feed_row,
    make_feed_df,
    make_prices_df,
    records,
    run_sql,
    corrupt_month_partition,
    table,
)

YEARS_AGO = at(-100_000)


@pytest.fixture
def with_crashes(spark, tmp_path, monkeypatch):
    """Return a job runner that fully writes each micro-batch, fails before its checkpoint, then replays it."""

    def run(job, *batches):
        def process_then_crash(batch_df, batch_id, process=job.process):
            process(batch_df, batch_id)
            raise InterruptedError("stopped before the checkpoint")

        inbox = Inbox(spark, str(tmp_path / "inbox"), batches[0].schema)
        for batch_df in batches:
            inbox.deliver(batch_df)
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(job, "process", process_then_crash)
                job.drain(inbox.stream)
            job.drain(inbox.stream)
        return job.result()

    return run


def split_at(prices, *steps):
    bounds = itertools.pairwise(map(at, [-1, *steps, 10_000]))
    return [prices.filter(Span.between(start, end).holds()) for start, end in bounds]


def test_ingest_keeps_first_record_regardless_of_lateness(
    spark, store, market, with_crashes
):
    first_batch = make_feed_df(
        spark,
        [make_feed_row(1, "FR", at(0), None), make_feed_row(2, "FR", at(1), "n/a")],
    )
    second_batch = make_feed_df(
        spark,
        [
            make_feed_row(2, "FR", at(1), "n/a"),
            make_feed_row(3, "FR", at(0), 5),
            make_feed_row(4, "FR", YEARS_AGO, 6),
        ],
    )
    prices = with_crashes(FeedIngest(store, market), first_batch, second_batch)
    assert records(prices) == [(YEARS_AGO, "FR", 6), (at(0), "FR", None)]
    assert records(store.quarantine.read(), "arrival_seq", "price", "status") == [
        (2, "n/a", "bad_price")
    ]


def test_run_metrics_count_each_record_once_across_batches_and_crashes(
    spark, store, market, with_crashes
):
    store.prices.insert_absent(make_prices_df(spark, FR=[1.0]))
    metrics = RunAccount(store)
    log = [
        (1, "FR", "poll", at(0), at(1), at(1.2), None),
        (2, "BE", "poll", at(0), at(1), at(1.3), ""),
    ]
    for _ in range(2):
        metrics.enter_requests(table(spark, log, schemas.FEED_REQUESTS))
    arrivals = [
        ("FR", 0, 5, 1.5),
        ("FR", 1, 5, 1.5),
        ("NL", 1, "n/a", 1.9),
        ("FR", 1, 6, 1.9),
        ("fr", 1, 5, 2),
    ]
    rows = [
        make_feed_row(n, zone, at(step), price, received=at(received_step))
        for n, (zone, step, price, received_step) in enumerate(arrivals)
    ]
    rows.append(make_feed_row(9, "FR", YEARS_AGO, None))

    with_crashes(
        FeedIngest(store, market, metrics),
        make_feed_df(spark, rows[:3]),
        make_feed_df(spark, rows[1:] * 2),
    )
    assert records(metrics.read()) == [
        ("2024-01-01 00:15", "BE", 1, 1, 0, 0, 0),
        ("2024-01-01 00:15", "FR", 1, 0, 3, 0, 1),
        ("2024-01-01 00:15", "NL", 0, 0, 0, 1, 0),
        ("2024-01-01 00:30", "*", 0, 0, 0, 1, 0),
        ("unknown", "FR", 0, 0, 1, 0, 1),
    ]


def test_batch_reads_only_affected_month_partitions(spark, store, market):
    service = LiveService(Derivation(store, market), account=RunAccount(store))
    for path in (
        *(stored_table.path for stored_table in (*store.tables, store.quarantine)),
        f"{store.location}/offers",
    ):
        corrupt_month_partition(path, "2023-11")
    rows = [("DE_LU", 30), ("FR", 10), ("NL", "n/a")]
    service.process(
        make_feed_df(
            spark,
            [
                make_feed_row(n, zone, at(0), price)
                for n, (zone, price) in enumerate(rows)
            ],
        ),
        0,
    )
    assert records(service.result(), "spread_value") == [(20,)]


def test_frames_and_persistence_carry_across_batches(
    spark, market, tmp_path, with_crashes
):
    prices = make_prices_df(
        spark, DE_LU=[50.0] * 5 + [80.0, 350.0, 50.0], FR=[50.0] * 8
    )
    candidates = with_crashes(
        ArbitrageCandidates(spark, str(tmp_path), market), *split_at(prices, 3, 6, 6)
    )
    assert records(candidates, "timestamp", "persistent") == [
        (at(5), False),
        (at(6), True),
    ]


def test_alert_waits_for_both_prices_and_ignores_corrections(
    spark, market, tmp_path, with_crashes
):
    first_batch = make_feed_df(
        spark, [make_feed_row(1, "FR", at(0), 10), make_feed_row(2, "BE", at(0), 10)]
    )
    second_batch = make_feed_df(
        spark, [make_feed_row(3, "FR", at(0), 90), make_feed_row(4, "NL", at(0), 80)]
    )
    alerts = with_crashes(
        ThresholdAlerts(spark, str(tmp_path), market), first_batch, second_batch
    )
    assert records(alerts) == [(at(0), "FR_NL", -70, "Buy FR, Sell NL", 4)]


def test_late_price_updates_daily_aggregate_once(spark, market, tmp_path, with_crashes):
    first_batch = make_feed_df(
        spark, [make_feed_row(1, "FR", at(0), 10), make_feed_row(2, "FR", at(9600), 1)]
    )
    second_batch = make_feed_df(
        spark, [make_feed_row(3, "FR", at(50), -4), make_feed_row(4, "FR", at(50), 99)]
    )
    daily_stats = with_crashes(
        DailyPrices(spark, str(tmp_path), market), first_batch, second_batch
    )
    assert [row[2:] for row in records(daily_stats)] == [
        (2, -4, 10, 14, 3, 1),
        (1, 1, 1, 0, 1, 0),
    ]


def test_negative_price_run_spans_batches_without_rows_for_its_zone(
    spark, tmp_path, with_crashes
):
    prices = make_prices_df(
        spark, FR=[-1.0, ..., -3.0, 0.0, -4.0], NL=[-2.0, None, 1.0]
    )
    runs = with_crashes(NegativePriceLog(spark, str(tmp_path)), *split_at(prices, 1, 2))
    assert records(runs) == [
        ("FR", at(0), at(2), 2, -3, -2, at(3)),
        ("FR", at(4), at(4), 1, -4, -4, None),
        ("NL", at(0), at(0), 1, -2, -2, at(1)),
    ]


def test_failures_at_most_twenty_minutes_apart_form_one_outage(
    spark, tmp_path, with_crashes
):
    def make_failed_requests_df(*offset_seconds):
        times = (at(0) + timedelta(seconds=offset) for offset in offset_seconds)
        rows = [
            (-index, "FR", "poll", at(0), at(0), time, f"error {index}")
            for index, time in enumerate(times)
        ]
        return table(spark, rows, schemas.FEED_REQUESTS)

    outages = with_crashes(
        FeedHealth(spark, str(tmp_path)),
        make_failed_requests_df(0, 0, 1200),
        make_failed_requests_df(2400, 3600.000001),
    )
    assert records(outages, "n_failures", "first_error") == [
        (1, "error 1"),
        (4, "error 1"),
    ]


def test_revisions_update_and_retract_hourly_utilisation(spark, tmp_path, with_crashes):
    def make_reports_df(flows, capacity):
        flows, capacity = (
            [(seq, at(step), "FR", "BE", mw) for seq, step, mw in rows]
            for rows in (flows, capacity)
        )
        return LinkUtilisation.combine(
            table(spark, flows, FLOWS.schema), table(spark, capacity, CAPACITY.schema)
        )

    first_batch = make_reports_df(
        flows=[(5, 1, 300.0), (6, 4, 100.0)], capacity=[(1, 4, 500.0)]
    )
    second_batch = make_reports_df(
        flows=[(2, 1, 999.0), (7, 4, None)], capacity=[(2, 0, 600.0)]
    )
    hourly_utilisation = with_crashes(
        LinkUtilisation(spark, str(tmp_path)), first_batch, second_batch
    )
    assert records(hourly_utilisation) == [("FR", "BE", at(0), 1, 300, 600, 0.5)]


def test_spread_board_handles_out_of_order_prices(
    spark, awkward_dir, tmp_path, with_crashes
):
    data = MarketData(spark, awkward_dir)
    unordered_batches = split_into_deliveries(
        data.prices.withColumn("lot", F.hash("zone", "timestamp")), "lot", 2
    )
    with_crashes(
        SpreadBoard(spark, str(tmp_path), data.market),
        *(batch_df.drop("lot") for batch_df in unordered_batches),
    )
    assert_same_rows(
        spark.table("spread_board"),
        run_sql(streams_sql.STREAM_SPREAD_BOARD, awkward_dir),
    )


def test_late_price_updates_board_low_but_not_latest_spread(spark, market, tmp_path):
    board = SpreadBoard(spark, str(tmp_path), market)
    gap = [...] * 94
    board.process(
        make_prices_df(
            spark, FR=[10.0, 10.0, *gap, 10.0], BE=[..., ..., *gap, 7.0], NL=[1.0]
        ),
        0,
    )
    board.process(make_prices_df(spark, BE=[99.0, 15.0]), 1)
    assert records(board.result()) == [
        ("FR_BE", at(96), 10, 7, 3, 2, -5, 3),
        ("FR_NL", at(0), 10, 1, 9, 1, 9, 9),
    ]


def test_live_service_covers_latest_prices(spark, awkward_dir):
    result = streams.live_service(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["spread_value", "z_score"]),
        run_sql(streams_sql.LAST_REFRESH_PRICES, awkward_dir),
    )
    rows = result.to_pylist()
    assert all(
        row["spread_value"] is None
        or row["spread_value"] == row["price_a"] - row["price_b"]
        for row in rows
    )
    scored_rows = [row for row in rows if row["z_score"] is not None]
    assert scored_rows and all(
        row["spread_value"] is not None and abs(row["z_score"]) < 4.7
        for row in scored_rows
    )


def test_live_service_writes_no_duplicates_after_crash(
    spark, store, market, with_crashes
):
    feed = make_feed_df(
        spark, [make_feed_row(1, "DE_LU", at(0), 30), make_feed_row(2, "FR", at(0), 10)]
    )
    result = with_crashes(LiveService(Derivation(store, market)), feed)
    assert records(result) == [(at(0), "DE_LU_FR", 30, 10, 2, 20, None)]
    assert [stored_table.read().count() for stored_table in store.tables] == [2, 1, 2]


def test_scheduled_service_recovers_from_failed_refresh(
    spark, store, market, tmp_path, monkeypatch, caplog
):
    def fail(*_):
        raise OSError("disk full")

    inbox = Inbox(spark, str(tmp_path / "inbox"), schemas.PRICE_FEED)
    query = LiveService(Derivation(store, market)).start(
        inbox.stream, every=timedelta(seconds=0.5)
    )
    try:
        with monkeypatch.context() as patch:
            patch.setattr(store.signals, "insert_absent", fail)
            inbox.deliver(
                make_feed_df(
                    spark,
                    [
                        make_feed_row(1, "DE_LU", at(0), 30),
                        make_feed_row(2, "FR", at(0), 10),
                    ],
                ).coalesce(1)
            )
            query.processAllAvailable()
        assert "refreshing signals failed" in caplog.text
        assert [stored_table.read().count() for stored_table in store.tables] == [
            2,
            0,
            2,
        ]

        inbox.deliver(
            make_feed_df(spark, [make_feed_row(3, "FR", at(1), "n/a")]).coalesce(1)
        )
        query.processAllAvailable()
        assert records(store.signals.read(), "timestamp", "spread_value") == [
            (at(0), 20)
        ]

        inbox.deliver(
            make_feed_df(spark, [make_feed_row(4, "FR", at(1), 10)]).coalesce(1)
        )
        query.processAllAvailable()
        assert records(store.signals.read(), "timestamp", "spread_value") == [
            (at(0), 20),
            (at(1), None),
        ]
    finally:
        query.stop()


def test_failed_refresh_is_backfilled_after_restart_regardless_of_age(
    spark, store, market, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    def process_batch(step):
        feed = make_feed_df(
            spark,
            [
                make_feed_row(step, "DE_LU", at(step), 30),
                make_feed_row(step + 1, "FR", at(step), 10),
            ],
        )
        LiveService(Derivation(store, market)).process(feed, step)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(store.signals, "insert_absent", fail)
        process_batch(0)
    process_batch(1000)
    assert records(store.signals.read(), "timestamp", "spread_value") == [
        (at(0), 20),
        (at(1000), 20),
    ]
