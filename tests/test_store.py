"""Tests for a store shared by multiple jobs and Spark sessions."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridspread import Store
from gridspread.jobs.derive import derive_from_table
from gridspread.plans import ingest, ingest_sql, signals, signals_sql, zones
from gridspread.sources.schemas import PRICE
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_price_rows,
    make_prices_df,
    records,
    count_rows_per_file,
    run_sql,
    write_dataset,
)


def test_jobs_on_initialized_store_keep_keys_unique_and_views_current(
    spark, small_dir, tmp_path
):
    location = str(tmp_path)
    reader_session = spark.newSession()
    ingest.store_setup(spark, small_dir, location)
    Store(reader_session, f"file://{location}/").expose()

    tick_result = signals.scheduled_tick(spark, small_dir, location=location)
    assert_same_rows(tick_result, run_sql(signals_sql.SCHEDULED_TICK, small_dir))
    derived_counts = {
        "signals": signals.signals_batch(spark, small_dir, location=location).count(),
        "zone_stats": zones.zone_stats_batch(
            spark, small_dir, location=location
        ).count(),
    }
    ingest_result = ingest.ingest_recent(spark, small_dir, location=location)
    assert_same_rows(
        ingest_result.drop("inserted"),
        run_sql(ingest_sql.INGEST_RECENT, small_dir).drop_columns("inserted"),
    )

    for table in Store(spark, location).tables:
        name = table.spec.name
        n_keys = table.read().select(*table.spec.key).distinct().count()
        assert (
            n_keys
            == derived_counts.get(name, n_keys)
            == spark.table(name).count()
            == reader_session.table(name).count()
            > 0
        )


def test_candidates_join_only_matching_facts_and_preserve_nulls(spark, tmp_path):
    flat_prices = [50.0] * 10
    data_dir = write_dataset(
        tmp_path,
        zones=[(zone, None, None) for zone in ("DE_LU", "FR", "NL", "BE")],
        zone_pairs=[
            (0, "DE_LU", "FR"),
            (1, "NL", "DE_LU"),
            (2, "DE_LU", "FR"),
            (3, "DE_LU", "BE"),
            (4, "FR", None),
        ],
        prices=make_price_rows(
            DE_LU=[*flat_prices, 150.0],
            FR=[*flat_prices, 50.0],
            NL=[*flat_prices, 40.0],
            BE=[*flat_prices, None],
        ),
    )
    result = signals.shared_store_sql(spark, data_dir)
    assert records(
        result,
        "timestamp",
        "spread_pair",
        "price_a",
        "price_b",
        "rank_a",
        "rank_b",
        "weekly_mean_a",
    ) == [
        (at(10), "DE_LU_FR", 150, 50, pytest.approx(1000 / 11), 0, None),
        (at(10), "NL_DE_LU", 40, 150, 0, pytest.approx(1000 / 11), None),
    ]
    n_candidates, n_facts = 2, 3
    assert sum(count_rows_per_file(result)) == n_candidates + n_facts


def test_store_seeded_from_archive_can_be_reopened_by_location(
    spark, small_dir, tmp_path
):
    merged = (
        ingest.append_prices(spark, small_dir, str(tmp_path)).drop("inserted").toArrow()
    )
    assert_same_rows(Store(spark.newSession(), str(tmp_path)).prices.read(), merged)
    ingest.store_setup(spark, small_dir, str(tmp_path))
    assert_same_rows(spark.table("prices"), merged)


def test_catalog_table_is_read_in_place_including_appended_rows(
    spark, market, tmp_path
):
    def append_to_source(session, **series):
        df = make_prices_df(session, **series).select(
            F.lit("x").alias("note"), PRICE, "zone", "timestamp"
        )
        df.write.saveAsTable(
            "own_prices", "orc", "append", path=str(tmp_path / "source")
        )

    location = str(tmp_path / "store")
    append_to_source(
        spark, DE_LU=[30.0, NAN], FR=[10.0, 10.0], UNLISTED=[..., ..., 1.0]
    )
    derive_from_table(spark, "own_prices", market, location)
    append_to_source(
        spark.newSession(), DE_LU=[*[...] * 3, 90.0], FR=[*[...] * 3, 10.0]
    )
    store = derive_from_table(spark, "own_prices", market, location)

    assert records(store.signals.read(), "timestamp", "spread_value") == [
        (at(0), 20),
        (at(1), None),
        (at(3), 80),
    ]
    assert records(store.zone_stats.read().filter("zone = 'DE_LU'"), "daily_max") == [
        (30,),
        (30,),
        (90,),
    ]
    assert not store.prices.has_files()
    assert Store(spark.newSession(), location).prices.read().count() == 7


def test_invalid_source_fails_before_any_write(spark, store, market, tmp_path):
    location = tmp_path / "untouched"
    make_prices_df(spark, FR=[1.0]).drop("zone").createOrReplaceTempView("zoneless")
    make_prices_df(spark, FR=[1.0]).createOrReplaceTempView("other_prices")
    with pytest.raises(AnalysisException):
        derive_from_table(spark, "no_such_table", market, str(location))
    with pytest.raises(ValueError, match="lacks the columns"):
        derive_from_table(spark, "zoneless", market, str(location))
    assert not location.exists()
    with pytest.raises(ValueError, match="does not take its prices"):
        derive_from_table(spark, "other_prices", market, store.location)
