"""Tests for stored tables and the shared scratch directory, including recovery from interrupted runs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.classic.dataframe import DataFrame

from gridspread import Market
from gridspread.functions.times import Span
from gridspread.jobs.measurements import MeasurementTable, load_intraday_prices
from gridspread.jobs.publish import export_zone_series, publish_report, read_zone_series
from gridspread.jobs.setup import compact_table
from gridspread.operators.fundamentals import FLOWS
from gridspread.sources import files, schemas, tables
from gridspread.sources.archive import Archive
from gridspread.sources.scratch import materialize, scratch_scope, get_shared_root
from gridspread.sources.store import PRICES
from gridspread.sources.tables import InsertOnlyTable, SnapshotTable
from tests.support import (
    NAN,
    at,
    columns,
    make_noon_prices_df,
    make_prices_df,
    records,
    count_rows_per_file,
    table,
)


@pytest.mark.parametrize("row", [(None, "FR", 1.0), (at(0), None, 1.0)])
def test_null_key_fails_entire_write(spark, store, row):
    with pytest.raises(SparkRuntimeException, match="cannot be null"):
        store.prices.insert_absent(
            table(spark, [(at(1), "FR", 1.0), row], schemas.PRICES)
        )
    assert records(store.prices.read()) == []


def test_task_files_from_interrupted_write_are_never_committed(spark, store, tmp_path):
    prices = make_prices_df(spark, FR=[1.0, 2.0])
    task_output = InsertOnlyTable(spark, str(tmp_path), PRICES)
    task_output.insert_absent(prices)
    shutil.copytree(
        task_output.path,
        f"{store.prices.path}/_temporary/0/task_202401010000_0001_m_000000",
    )

    store.prices.insert_absent(prices)
    assert records(store.prices.read()) == records(prices)


def test_table_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="was created as"):
        InsertOnlyTable(
            spark, store.location, replace(PRICES, schema=schemas.INTRADAY_PRICES)
        )


def test_compaction_merges_files_preserves_rows_and_skips_compact_partitions(
    spark, store
):
    store.expose()
    store.prices.insert_absent(table(spark, [(at(-1), "FR", 1.0)], schemas.PRICES))
    (december_file,) = store.prices.read().inputFiles()
    for n_prices in (1, 2, 3):
        store.prices.insert_absent(make_prices_df(spark, FR=[1.0] * n_prices))
    rows_before = records(store.prices.read())

    result = compact_table(spark, store.location, "prices")
    assert result == ("prices", 4, 2, [f"{store.prices.path}/utc_month=2024-01-01"])
    assert records(spark.table("prices")) == rows_before
    assert (
        december_file in spark.table("prices").inputFiles()
        and len(spark.table("prices").inputFiles()) == 2
    )
    assert compact_table(spark, store.location, "prices") == ("prices", 2, 2, [])

    store.prices.insert_absent(
        table(spark, [(at(step), "FR", 2.0) for step in range(-2, 4)], schemas.PRICES)
    )
    assert compact_table(spark, store.location, "prices")[1:3] == (4, 2)
    assert columns(spark.table("prices"))[schemas.PRICE] == [2, 1, 1, 1, 1, 2]


def test_interrupted_compaction_leaves_table_unchanged(spark, store, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    for n_prices in (1, 2):
        store.prices.insert_absent(make_prices_df(spark, FR=[1.0] * n_prices))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files.Journal, "append", interrupt)
        store.prices.compact()
    assert compact_table(spark, store.location, "prices")[1:3] == (2, 1)
    assert records(store.prices.read()) == [(at(0), "FR", 1), (at(1), "FR", 1)]


def test_compaction_aborts_on_concurrent_write(spark, store, monkeypatch):
    def sort_with_concurrent_write(
        df, *columns, original_sort=DataFrame.sortWithinPartitions
    ):
        store.prices.insert_absent(make_prices_df(spark, FR=[1.0] * 3))
        return original_sort(df, *columns)

    for n_prices in (1, 2):
        store.prices.insert_absent(make_prices_df(spark, FR=[1.0] * n_prices))
    monkeypatch.setattr(DataFrame, "sortWithinPartitions", sort_with_concurrent_write)
    with pytest.raises(RuntimeError, match="abandoned"):
        store.prices.compact()
    assert store.prices.read().count() == 3


def test_large_partition_is_compacted_into_multiple_files_once(spark, store):
    for zone_index in range(8):
        store.prices.insert_absent(
            make_prices_df(
                spark,
                **{
                    f"ZONE_{zone_index}": [
                        step / 7 + zone_index for step in range(2000)
                    ]
                },
            )
        )
    target_file_bytes = files.get_file_count_and_size(spark, store.prices.path)[1] // 3
    assert store.prices.compact(target_file_bytes) and not store.prices.compact(
        target_file_bytes
    )
    assert 1 < store.prices.count_files() < 8 and store.prices.read().count() == 16_000


def test_archive_rows_count_as_existing_and_archive_appends_do_not_duplicate_keys(
    spark, tmp_path
):
    archive_path = str(tmp_path / "history")
    make_prices_df(spark, FR=[1.0]).write.parquet(archive_path)
    prices = InsertOnlyTable(
        spark, str(tmp_path), PRICES, start_from=Archive.of_files(spark, archive_path)
    )
    load = prices.insert_absent(make_prices_df(spark, FR=[8.0, 9.0]))
    assert records(prices.read_marked([load])) == [
        (at(0), "FR", 1, False),
        (at(1), "FR", 9, True),
    ]
    assert records(prices.read(Span.between(at(0), at(1)))) == [(at(0), "FR", 1)]

    make_prices_df(spark, FR=[..., 2.0, 3.0]).write.parquet(archive_path, mode="append")
    assert columns(prices.read())[schemas.PRICE] == [1, 9, 3]


def test_covering_span_skips_days_without_rows(spark, store):
    store.prices.insert_absent(make_noon_prices_df(spark, range(1, 31)))
    span = Span.covering(make_noon_prices_df(spark, [2, 3, 20, 29]))
    assert columns(store.prices.read(span))[schemas.PRICE] == [2, 3, 20, 29]


def test_sql_view_reflects_later_writes(spark, store):
    store.expose()
    store.prices.insert_absent(make_prices_df(spark, FR=[1.0, 2.0]))
    assert records(spark.sql("SELECT sum(price_eur_mwh) FROM prices")) == [(3,)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_measurement_table_returns_latest_report_regardless_of_load_order(
    spark, tmp_path, order
):
    loads = [
        [(1, at(0), "FR", "BE", 10.0), (4, at(1), "FR", "BE", 40.0)],
        [(3, at(0), "FR", "BE", NAN), (2, at(1), "FR", "BE", 20.0)],
    ]
    flows = MeasurementTable(spark, str(tmp_path), FLOWS)
    for index in order:
        flows.load(table(spark, loads[index] * 2, FLOWS.schema))
    assert records(flows.read(), "timestamp", "flow_mw") == [(at(0), None), (at(1), 40)]
    assert spark.read.parquet(flows.path).count() == 3


def test_intraday_load_keeps_first_report(spark, tmp_path):
    for reports in (
        [(2, at(0), "FR", 2.0), (1, at(0), "FR", NAN)],
        [(3, at(0), "FR", 3.0)],
    ):
        intraday_table = load_intraday_prices(
            spark, str(tmp_path), table(spark, reports, schemas.INTRADAY_PRICES)
        )
    assert records(intraday_table.read()) == [(at(0), "FR", None)]


def test_readers_skip_uncommitted_snapshot(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), PRICES)
    assert records(snapshots.read()) == []
    snapshots.replace(make_prices_df(spark, FR=[1.0]), edition=9)
    snapshots.replace(make_prices_df(spark, FR=[2.0]))
    with pytest.raises(SparkRuntimeException):
        snapshots.replace(
            table(spark, [(at(0), None, 3.0)], schemas.PRICES).repartition(2)
        )

    assert records(snapshots.read()) == [(at(0), "FR", 2)]
    assert records(snapshots.read(before=10)) == [(at(0), "FR", 1)]


def test_latest_snapshot_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    snapshots = SnapshotTable(spark, str(tmp_path), PRICES)
    probed_paths = []
    (journal_dir := Path(snapshots.path, "_journal")).mkdir()
    for version in range(5000):
        (journal_dir / f"{version}.json").write_text(
            json.dumps({"edition": version, "folder": "expired"})
        )
    snapshots.replace(make_prices_df(spark, FR=[1.0]))

    monkeypatch.delattr(files, "list_names")
    monkeypatch.setattr(
        files,
        "exists",
        lambda _, path: probed_paths.append(path) or Path(path).exists(),
    )
    assert records(snapshots.read(before=5001)) == [(at(0), "FR", 1)]
    assert len(probed_paths) < 30


def test_republishing_report_replaces_previous_version(spark, tmp_path):
    for prices in ([1.0, 2.0], [3.0]):
        publish_report(
            make_prices_df(spark, FR=prices),
            str(tmp_path),
            "some_report",
            ("timestamp",),
        )
    assert records(spark.table("some_report")) == [(at(0), "FR", 3)]


def test_export_replaces_previous_version_and_writes_time_sorted_zone_partitions(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    long_history = [float(step) for step in range(3000)]
    prices = make_prices_df(
        spark, **{"FR": long_history, "007": [1.0], "": [2.0], "UNLISTED": [3.0]}
    )
    market = Market.of(spark, ["FR", "007", "", "NL"])
    export_zone_series(make_prices_df(spark, NL=[5.0]), market, str(export_dir))
    snapshot_path = export_zone_series(prices, market, str(export_dir))

    part_files = sorted(Path(snapshot_path, "zone=FR").glob("*.parquet"))
    assert [
        price
        for part_file in part_files
        for price in pq.read_table(part_file)[schemas.PRICE].to_pylist()
    ] == long_history
    assert records(read_zone_series(spark, str(export_dir), "007")) == [
        ("007", 1, at(0), 1, None)
    ]
    assert records(
        read_zone_series(spark, str(export_dir)).select("zone").distinct()
    ) == [("",), ("007",), ("FR",)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_to_file(df):
        return Path(materialize(df, "test").inputFiles()[0].removeprefix("file:"))

    unscoped_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(1))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, **conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_root(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_root(make_fake_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_root(make_fake_session(master))


def test_compaction_limits_rows_per_task_regardless_of_compression(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "FILE_ROWS", 2000)
    for zone_index in range(6):
        store.prices.insert_absent(
            make_prices_df(spark, **{f"ZONE_{zone_index}": [1.0] * 1000})
        )
    assert store.prices.compact() and not store.prices.compact()
    row_counts = count_rows_per_file(store.prices.read())
    assert len(row_counts) == 3 and sum(row_counts) == 6000 and max(row_counts) < 3000
