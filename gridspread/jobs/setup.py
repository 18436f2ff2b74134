"""Jobs that initialize, compact and profile a store."""

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions.times import utc_day
from gridspread.operators.prices import nullify_non_finite_prices
from gridspread.sources.archive import Archive
from gridspread.sources.schemas import PRICES
from gridspread.sources.store import Store
from gridspread.sources.tables import Table


def set_up_store(spark: SparkSession, location: str, price_history: DataFrame) -> Store:
    """Create missing tables, insert prices with new keys and expose the tables to SQL."""
    store = Store(spark, location)
    store.prices.insert_absent(nullify_non_finite_prices(price_history))
    store.expose()
    return store


def open_store_from_table(spark: SparkSession, location: str, table_name: str) -> Store:
    """Open or create a store that reads its prices from a catalog table without copying or modifying it."""
    source = Archive.of_table(spark, table_name)
    if missing_cols := set(PRICES.names) - {
        name.lower() for name in spark.table(source.table).columns
    }:
        raise ValueError(f"{table_name} lacks the columns {sorted(missing_cols)}")
    store = Store(spark, location, start_from=source)
    if store.prices.archive != source:
        raise ValueError(
            f"the store at {location} does not take its prices from {table_name}"
        )
    return store


class CompactionResult(NamedTuple):
    """A table's data file counts before and after compaction, and the directories that can now be expired."""

    table_name: str
    files_before: int
    files_after: int
    unused_folders: list[str]


def compact_table(
    spark: SparkSession, location: str, table_name: str
) -> CompactionResult:
    """Compact a table's small files without changing its rows. Months that are already compact are skipped."""
    store = Store(spark, location)
    tables = {table.spec.name: table for table in (*store.tables, store.quarantine)}
    if table_name not in tables:
        raise ValueError(f"expected one of {list(tables)}, got {table_name!r}")
    table = tables[table_name]
    files_before = table.count_files()
    unused_folders = table.compact()
    return CompactionResult(
        table_name, files_before, table.count_files(), unused_folders
    )


def _describe(table: Table) -> DataFrame:
    df = table.read()
    column_stats = (
        F.struct(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in table.spec.key).alias("is_key"),
            F.count("*").alias("n_rows"),
            F.count(field.name).alias("n_values"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def describe_store(store: Store) -> DataFrame:
    """Return the data type, row count and non-null count for each column of each table."""
    return functools.reduce(DataFrame.unionByName, map(_describe, store.tables))


def summarize_derived_by_day(store: Store) -> DataFrame:
    """Return the row count and one rolling metric's count and mean per derived table, series and UTC day."""
    signals, zone_stats = (
        table.read().select(
            F.lit(table.spec.name), table.spec.key[1], utc_day(), metric_col
        )
        for table, metric_col in (
            (store.signals, "roll_std"),
            (store.zone_stats, "price_percentile_rank"),
        )
    )
    return (
        signals.union(zone_stats)
        .toDF("table_name", "series", "day", "value")
        .groupBy("table_name", "series", "day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
        )
    )
