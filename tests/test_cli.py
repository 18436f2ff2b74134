"""End-to-end CLI tests, from setting up a store in an empty directory to querying it."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from gridspread import Store
from gridspread.cli import main
from gridspread.plans import signals_sql, zones_sql
from gridspread.sources.landing import write_landing_records
from tests.support import (
    assert_same_rows,
    at,
    make_feed_row,
    make_feed_df,
    make_price_rows,
    records,
    run_sql,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_on_store(*argv):
        main([*map(str, argv), "--store", str(tmp_path / "store")], spark)
        return capsys.readouterr().out

    return run_on_store


def test_setup_then_tick(spark, run, small_dir, tmp_path):
    assert "price_eur_mwh" in run("setup", "--data", small_dir)
    stdout = run(
        "tick",
        "--data",
        small_dir,
        "--as-of",
        "2026-04-13T14:00",
        "--output",
        tmp_path / "report",
    )
    assert "n_offered|n_rejected|n_inserted" in stdout
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")),
        run_sql(signals_sql.SCHEDULED_TICK, small_dir),
    )


def test_loads_files_and_computes_signals_for_selected_zones(spark, run, tmp_path):
    feed_df = make_feed_df(
        spark,
        [make_feed_row(1, "SE_3", at(0), 70.5), make_feed_row(2, "FI", at(0), 20)],
    )
    write_landing_records(feed_df, str(tmp_path / "landing"), "csv")
    zone_args = "--zones", "SE_3", "FI", "--pairs", "SE_3:FI"

    run("load-files", tmp_path / "landing", *zone_args)
    run("signals", *zone_args, "--frame-rows", 8)
    run("zone-stats", *zone_args)
    export_paths = {
        run("export", tmp_path / "series", *zone_args).strip() for _ in range(2)
    }
    assert "prices: 1 files before, 1 after" in run("compact")
    assert "spread_" not in run("alert")
    assert "50.5" in run("spread", "SE_3:FI")
    assert "Buy FI, Sell SE_3|70.5" in run(
        "sql",
        "SELECT trade_direction, daily_max FROM signals JOIN zone_stats USING (timestamp)",
    )
    assert [Path(export_path, "zone=FI").is_dir() for export_path in export_paths] == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    "chosen, expected",
    [(("--pairs", "SE_3:FI"), "SE_3_FI"), (("--zones", "FI", "EE"), "FI_EE")],
)
def test_omitted_zones_or_pairs_option_defaults_to_dataset(
    spark, run, tmp_path, chosen, expected
):
    prices = make_price_rows(SE_3=[1.0], FI=[2.0], EE=[3.0])
    zones = [(zone, None, None) for _, zone, _ in prices]
    data_dir = write_dataset(
        tmp_path,
        zones=zones,
        zone_pairs=[(1, "FI", "EE"), (2, "EE", "SE_3")],
        prices=prices,
    )
    run("setup", "--data", data_dir)
    run("signals", "--data", data_dir, *chosen)
    assert records(spark.table("signals"), "spread_pair") == [(expected,)]


def test_rejects_pair_with_unmonitored_zone(run):
    with pytest.raises(ValueError, match="not monitored: ..SE_3"):
        run("signals", "--pairs", "SE_3:FR")


def test_load_commands_print_summaries(spark, run, small_dir, tmp_path):
    assert "stored" in run(
        "load-range",
        "--data",
        small_dir,
        "--start",
        "2026-04-01",
        "--end",
        "2026-04-10",
    )
    assert "n_inserted" in run(
        "poll", "--data", small_dir, "--as-of", "2026-04-13T12:00Z"
    )
    assert "chunk_start" in run(
        "backfill", "--data", small_dir, "--start", "2026-03-01", "--end", "2026-04-13"
    )
    run("load-reports", "--data", small_dir)
    assert not spark.read.parquet(str(tmp_path / "store" / "link_flows")).isEmpty()


def test_serve_drains_input_directory_and_logs_counts_per_zone(
    spark, run, tmp_path, caplog
):
    zone_prices = [("DE_LU", 30), ("FR", 10), ("NL", "n/a")]
    feed_df = make_feed_df(
        spark,
        [
            make_feed_row(seq, zone, at(0), price)
            for seq, (zone, price) in enumerate(zone_prices)
        ],
    )
    feed_df.write.parquet(str(tmp_path / "inbox"))
    run("serve", tmp_path / "inbox", "--drain")
    signals_df = Store(spark, str(tmp_path / "store")).signals.read()
    assert records(signals_df, "spread_pair", "spread_value") == [("DE_LU_FR", 20)]
    assert "FR: 1 offered, 0 rejected, 1 inserted" in caplog.text
    assert "NL: 0 offered, 1 rejected, 0 inserted" in caplog.text
    assert "|unknown|NL" in run("account")


def test_query_command_runs_built_in_query(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "weekly_zone_stats",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "weeks"),
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "weeks")),
        run_sql(zones_sql.WEEKLY_ZONE_STATS, small_dir),
    )


@pytest.mark.parametrize("as_of, last_price", [((), 2), (("--as-of", "2024-01-02"), 1)])
def test_query_as_of_defaults_to_now_unless_specified(
    spark, tmp_path, as_of, last_price
):
    prices = [(at(0), "FR", 1.0), (datetime.now(UTC) - timedelta(minutes=1), "FR", 2.0)]
    data_dir = write_dataset(tmp_path, zones=[("FR", None, None)], prices=prices)
    main(
        [
            "query",
            "zone_freshness",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
            *as_of,
        ],
        spark,
    )
    assert records(spark.read.parquet(str(tmp_path / "result")), "last_price") == [
        (last_price,)
    ]
