"""Tests for feed validation and ingestion. All malformed input here is synthetic."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from gridspread import MarketData, Store
from gridspread.functions.times import Span
from gridspread.jobs import ingest
from gridspread.jobs.backfill import backfill, month_bounds
from gridspread.jobs.strict import strict_load
from gridspread.operators.feed import validate_feed
from gridspread.plans.ingest import store_setup
from gridspread.sources import landing, schemas
from gridspread.sources.landing import read_landing_records, write_landing_records
from gridspread.sources.schemas import PRICE
from tests.support import (
    assert_same_rows,
    at,
    make_feed_row,
    make_feed_df,
    make_prices_df,
    records,
    run_sql,
    get_shuffled_columns,
    table,
)

BRUSSELS = ZoneInfo("Europe/Brussels")


def test_validation_parses_timestamps_strictly(spark, market):
    expected = {
        "2024-10-27T02:00:00+02:00": datetime(2024, 10, 27, 0, tzinfo=UTC),
        "2024-10-27T02:00:00+01:00": datetime(2024, 10, 27, 1, tzinfo=UTC),
        "2024-02-29T23:30:00-00:30": datetime(2024, 3, 1, tzinfo=UTC),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys(
            [
                None,
                "",
                "2024-01-01",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00Z",
                "2023-02-29T00:00:00Z",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01T24:00:00Z",
                "2024-01-01T00:00:60Z",
                "2024-01-01T00:00:00.5Z",
                "2024-01-01T00:00:00z",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01T00:00:00+25:00",
                "2024-01-01T00:00:00+01:60",
                "2024-01-01T00:00:00+0100",
            ]
        ),
        **dict.fromkeys(
            [
                " 2024-01-01T00:00:00Z",
                "2024-01-01T00:00:00Z\n",
                "0000-01-01T00:00:00Z",
                "２024-01-01T00:00:00Z",
            ]
        ),
    }
    feed_df = make_feed_df(
        spark, [make_feed_row(seq, "FR", text, 1) for seq, text in enumerate(expected)]
    )
    assert (
        dict(records(validate_feed(feed_df, market), "delivery_start", "timestamp"))
        == expected
    )


def test_validation_accepts_missing_prices_and_rejects_malformed_prices(spark, market):
    expected = {
        " -3.50 ": (-3.5, "valid"),
        "007": (7, "valid"),
        **dict.fromkeys([None, "", "  ", " NaN"], (None, "valid")),
        **dict.fromkeys(
            [
                "nan",
                "-",
                "1e3",
                "+1",
                "1.",
                ".5",
                "1,5",
                "−1",
                "1d",
                "\t1",
                "1\n",
                "٣",
                "9" * 400,
            ],
            (None, "bad_price"),
        ),
    }
    feed_df = make_feed_df(
        spark,
        [make_feed_row(seq, "FR", at(0), text) for seq, text in enumerate(expected)],
    )
    assert {
        row[0]: row[1:]
        for row in records(validate_feed(feed_df, market), "price", PRICE, "status")
    } == expected


def test_ingest_keeps_first_write_and_is_idempotent(spark, store, market):
    store.prices.insert_absent(make_prices_df(spark, FR=[10.0, None]))
    incoming = [
        ("FR", 0, 99),
        ("FR", 1, 20),
        ("FR", 2, 30),
        ("FR", 2, 31),
        ("FR", 9, 1),
        ("NL", 2, "n/a"),
    ]
    feed_df = make_feed_df(
        spark,
        [
            make_feed_row(seq, zone, at(step), price)
            for seq, (zone, step, price) in enumerate(incoming)
        ]
        * 2,
    )

    for n_inserted in (1, 0):
        report_df = ingest.ingest_recent(store, feed_df, market, as_of=at(8)).report()
        counts = records(report_df, "zone", "n_offered", "n_rejected", "n_inserted")
        assert counts == [("FR", 4, 0, n_inserted), ("NL", 0, 1, 0)]
        assert records(store.prices.read()) == [
            (at(0), "FR", 10),
            (at(1), "FR", None),
            (at(2), "FR", 30),
        ]


def test_poll_reports_and_quarantines_rejected_records(spark, store, market):
    rows = [
        make_feed_row(1, "FR", at(7), "n/a"),
        make_feed_row(2, "NL", "yesterday", 5, received=at(7)),
        make_feed_row(3, "NL", "long ago", 5, received=at(-500)),
        make_feed_row(4, "nl", at(7), 5),
    ]
    for _ in range(2):
        report_df = ingest.ingest_recent(
            store, make_feed_df(spark, rows * 2), market, as_of=at(8)
        ).report()
        assert records(report_df, "zone", "n_offered", "n_rejected") == [
            ("FR", 0, 1),
            ("NL", 0, 1),
        ]
    assert records(store.quarantine.read(), *schemas.PRICE_FEED.names) == [
        rows[0],
        rows[1],
        rows[3],
    ]


def test_strict_load_rejects_entire_zone_on_key_conflict(spark, store, market):
    store.prices.insert_absent(make_prices_df(spark, FR=[None]))
    incoming = [
        ("FR", 0),
        ("FR", 1),
        ("NL", 0),
        ("NL", 0),
        ("NL", 1),
        ("BE", 0),
        ("BE", 1),
        ("BE", 4),
    ]
    feed_df = make_feed_df(
        spark,
        [
            make_feed_row(seq, zone, at(step), 5)
            for seq, (zone, step) in enumerate(incoming)
        ]
        * 2,
    )
    requests_df = table(
        spark, [(1, "FR", "trial", at(0), at(4), at(4), None)], schemas.FEED_REQUESTS
    )

    report_df = strict_load(store, feed_df, requests_df, market, at(0), at(4))
    assert records(report_df) == [
        ("BE", 2, 0, "stored", 2, 2),
        ("FR", 2, 1, "failed", 0, 1),
        ("NL", 3, 1, "failed", 0, 0),
    ]
    assert records(store.prices.read(), "zone") == [("BE",), ("BE",), ("FR",)]


@pytest.mark.parametrize(
    "next_end, expected",
    [(2, ("FR", 4, 0, "stored", 4, 4)), (1, ("FR", 3, 3, "failed", 0, 4))],
)
def test_next_strict_load_completes_partially_committed_load(
    spark, store, market, monkeypatch, next_end, expected
):
    feed_df = make_feed_df(
        spark, [make_feed_row(step, "FR", at(step), step) for step in range(-2, 2)]
    )
    requests_df = table(
        spark, [(1, "FR", "trial", at(-2), at(2), at(2), None)], schemas.FEED_REQUESTS
    )

    def commit_december_then_fail(df, _, load, insert=store.prices.insert_absent):
        insert(df, Span.between(at(-2), at(0)), load)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.prices, "insert_absent", commit_december_then_fail)
        strict_load(store, feed_df, requests_df, market, at(-2), at(2))
    assert store.prices.read().count() == 2

    report_df = strict_load(
        Store(spark, store.location), feed_df, requests_df, market, at(-2), at(next_end)
    )
    assert records(report_df) == [expected]
    assert records(store.prices.read()) == [
        (at(step), "FR", step) for step in range(-2, 2)
    ]


def test_backfill_chunks_align_to_local_months():
    bounds = month_bounds(
        datetime(2023, 12, 31, tzinfo=BRUSSELS), datetime(2024, 4, 15, tzinfo=BRUSSELS)
    )
    utc_bounds = [f"{bound.astimezone(UTC):%m-%d %H}" for bound in bounds]
    assert utc_bounds == [
        "12-30 23",
        "12-31 23",
        "01-31 23",
        "02-29 23",
        "03-31 22",
        "04-14 22",
    ]
    with pytest.raises(ValueError, match="empty"):
        month_bounds(at(1), at(1))
    with pytest.raises(ValueError, match="time zone"):
        month_bounds(datetime(2024, 1, 1), at(1))


def test_interrupted_backfill_completes_on_restart(spark, store, market, monkeypatch):
    days = [datetime(2024, month, 15, tzinfo=UTC) for month in (1, 2, 3)]
    feed_df = make_feed_df(
        spark, [make_feed_row(seq, "FR", day, seq) for seq, day in enumerate(days)]
    )
    args = store, feed_df, market, at(0), datetime(2024, 3, 20, tzinfo=UTC)

    def insert_once_then_fail(df, span, insert=store.prices.insert_absent):
        insert(df, span)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.prices, "insert_absent", insert_once_then_fail)
        backfill(*args, chunks_per_commit=1)

    report_rows = records(
        backfill(*args, chunks_per_commit=1), "chunk_start", "n_inserted", "n_stored"
    )
    assert [row[1:] for row in report_rows] == [(0, 1), (1, 1), (1, 1)]
    assert records(store.prices.read()) == [
        (day, "FR", seq) for seq, day in enumerate(days)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_landing_file_round_trip_preserves_all_fields(
    spark, awkward_dir, tmp_path, file_format
):
    texts = ["a\r\nb", "a\rb", "\\N", "\\", '""', "#", " é ", "arrival_seq"]
    edge_cases_df = make_feed_df(
        spark,
        [
            make_feed_row(-seq, text, text, text, received=at(0.000001))
            for seq, text in enumerate(texts, 1)
        ],
    )
    feed_df = MarketData(spark, awkward_dir).feed.union(edge_cases_df)
    write_landing_records(feed_df, str(tmp_path), file_format)
    assert_same_rows(
        read_landing_records(spark, str(tmp_path)).select(*feed_df.columns), feed_df
    )


def test_loading_landing_directory_is_idempotent(spark, store, market, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_records(
        make_feed_df(
            spark, [make_feed_row(2, "FR", at(0), 2), make_feed_row(3, "fr", at(0), 3)]
        ),
        str(landing_dir),
        "csv",
    )
    write_landing_records(
        make_feed_df(spark, [make_feed_row(1, "FR", at(0), 1)]),
        str(landing_dir),
        "json",
    )
    (landing_dir / "json" / "cut-short.json").write_text(
        '{"arrival_seq": 4, "zo\n{"zone": "FR"}\n'
    )

    for _ in range(2):
        assert records(ingest.load_landed_files(store, str(landing_dir), market)) == [
            (at(0), "FR", 1, 1, "json")
        ]
    assert records(store.quarantine.read(), "zone", "price", "status") == [
        ("fr", "3", "bad_zone")
    ]
    assert spark.read.parquet(f"{store.location}/unreadable_lines").count() == 2


def make_response_xml(request_id, zone, start, resolution, prices):
    points = "".join(
        f"<Point><position>{n}</position><price>{price}</price></Point>"
        for n, price in prices.items()
    )
    period = f"<Period><start>{start}</start><resolution>{resolution}</resolution>{points}</Period>"
    return f"<Response><request_id>{request_id}</request_id><zone>{zone}</zone>{period}</Response>"


def test_xml_load_derives_point_timestamps_and_tolerates_malformed_input(
    spark, store, market, tmp_path
):
    store.prices.insert_absent(make_prices_df(spark, FR=[9.0]))
    first = make_response_xml(
        1,
        "FR",
        "2024-01-01T01:00:00+01:00",
        "PT60M",
        {1: 1, 2: "", 4: "&lt;b&gt;4&lt;/b&gt;"},
    )
    second = make_response_xml(
        2,
        "FR",
        "2024-01-01T01:00:00Z",
        "PT30M",
        {1: 2, 5: " -4.5 ", 6: "&#9;6", "x": 7},
    )
    invalid = [
        make_response_xml(3, "fr", "2024-01-01T00:00:00Z", "PT15M", {2: 1}),
        make_response_xml(4, "NL", "soon", "PT15M", {}),
    ]
    corrupt = [second[:-30], "<html><body>Bad gateway</body></html>"]
    content_by_format = {
        "xml": first.replace("><P", ">\n  <P"),
        "xml_lines": "\n".join([second, *invalid, *corrupt] * 2),
    }
    for file_format, text in content_by_format.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / "landed").write_text(text)

    for is_new in (True, False):
        assert records(ingest.load_responses(store, str(tmp_path), market)) == [
            (1, "FR", at(0), 1, "valid", False),
            (1, "FR", at(4), None, "valid", is_new),
            (1, "FR", at(12), None, "bad_price", False),
            (2, "FR", at(4), 2, "valid", False),
            (2, "FR", at(12), -4.5, "valid", is_new),
            (2, "FR", at(14), None, "bad_price", False),
            (2, "FR", None, 7, "bad_time", False),
            (3, "fr", at(1), 1, "bad_zone", False),
        ]
    assert records(store.prices.read()) == [
        (at(0), "FR", 9),
        (at(4), "FR", None),
        (at(12), "FR", -4.5),
    ]
    assert records(
        spark.read.parquet(f"{store.location}/unreadable_lines"), "text"
    ) == [(text,) for text in corrupt]
    rejected_df = spark.read.parquet(f"{store.location}/rejected_points")
    assert records(rejected_df, "price") == [("\t6",), ("1",), ("7",), ("<b>4</b>",)]


def test_store_setup_is_idempotent(spark, awkward_dir, tmp_path):
    store_setup(spark, awkward_dir, str(tmp_path))
    column_summaries = records(store_setup(spark, awkward_dir, str(tmp_path)))
    counts = run_sql(
        "SELECT count(*) AS n, count(*) FILTER (isfinite(price_eur_mwh)) AS m FROM prices",
        awkward_dir,
    )
    n_rows, n_values = counts.to_pylist()[0].values()

    assert len(column_summaries) == 32
    assert column_summaries[:3] == [
        ("prices", PRICE, 3, "double", False, n_rows, n_values),
        ("prices", "timestamp", 1, "timestamp", True, n_rows, n_rows),
        ("prices", "zone", 2, "string", True, n_rows, n_rows),
    ]
    assert {row[5:] for row in column_summaries[3:]} == {(0, 0)}
    assert [
        spark.table(name).count() for name in ("prices", "signals", "zone_stats")
    ] == [n_rows, 0, 0]
    assert Store(spark, str(tmp_path)).prices.read().count() == n_rows


def test_xml_load_reports_deduplicated_points_with_one_shuffle(
    spark, store, market, tmp_path
):
    incoming = [(1, ""), (1, 8), (1, 7), (2, 1)]
    documents = (
        make_response_xml(request_id, "FR", "2024-01-01T00:00:00Z", "PT15M", {1: price})
        for request_id, price in incoming
    )
    (tmp_path / "xml_lines").mkdir()
    (tmp_path / "xml_lines" / "landed").write_text("\n".join(documents))

    points_df = ingest.load_responses(store, str(tmp_path), market)
    assert len(get_shuffled_columns(points_df)) == 1
    assert records(points_df) == [
        (1, "FR", at(0), 7, "valid", True),
        (2, "FR", at(0), 1, "valid", False),
    ]
    assert records(store.prices.read()) == [(at(0), "FR", 7)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_landing_files_are_compressed_and_respect_record_limit(
    spark, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(landing, "FILE_RECORDS", 2)
    feed_df = make_feed_df(
        spark, [make_feed_row(seq, "FR", at(seq), seq) for seq in range(5)]
    )
    write_landing_records(feed_df.coalesce(1), str(tmp_path), file_format)
    assert len(list((tmp_path / file_format).glob("*.gz"))) == 3
    assert_same_rows(
        read_landing_records(spark, str(tmp_path)).select(*feed_df.columns), feed_df
    )
