"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import os
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspread.sources import schemas

DATASET_SCHEMAS = {
    "zones": schemas.ZONES,
    "zone_pairs": schemas.ZONE_PAIRS,
    "prices": schemas.PRICES,
    "price_feed": schemas.PRICE_FEED,
    "feed_requests": schemas.FEED_REQUESTS,
    "intraday_prices": schemas.INTRADAY_PRICES,
    "link_flows": schemas.LINK_FLOWS,
    "link_capacity": schemas.LINK_CAPACITY,
    "zone_generation": schemas.ZONE_GENERATION,
}
MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
QUARTER_HOUR = timedelta(minutes=15)
NAN, INF = float("nan"), float("inf")


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(step: float) -> datetime:
    """Return the timestamp ``step`` 15-minute intervals after midnight UTC on Monday, 1 January 2024."""
    return MONDAY + step * QUARTER_HOUR


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_price_rows(**prices_by_zone: list) -> list[tuple]:
    """Build price rows at 15-minute intervals for each zone. Use ``...`` to omit a row."""
    rows = (
        (at(step), zone, price)
        for zone, prices in prices_by_zone.items()
        for step, price in enumerate(prices)
    )
    return [row for row in rows if row[-1] is not ...]


def make_prices_df(spark: SparkSession, **prices_by_zone: list) -> DataFrame:
    return table(spark, make_price_rows(**prices_by_zone), schemas.PRICES)


def make_noon_prices_df(spark: SparkSession, days: Iterable[int]) -> DataFrame:
    """Build one FR row at noon UTC for each given day of January 2024, using the day of the month as the price."""
    return table(
        spark,
        [(MONDAY.replace(day=day, hour=12), "FR", float(day)) for day in days],
        schemas.PRICES,
    )


def make_feed_row(
    seq: int,
    zone: str | None,
    start: datetime | str | None,
    price: object,
    request_id: int | None = 1,
    received: datetime | None = None,
) -> tuple:
    start_text = start.isoformat() if isinstance(start, datetime) else start
    return (
        seq,
        request_id,
        received,
        zone,
        start_text,
        None if price is None else str(price),
    )


def make_feed_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, schemas.PRICE_FEED)


def records(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps, sorted by columns left to right, nulls last."""
    rows = [
        tuple(row.values())
        for row in df.select(*column_names or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def columns(df: DataFrame) -> dict[str, list]:
    """Map each column name to its values, in the same row order as ``records``."""
    return dict(zip(df.columns, map(list, zip(*records(df))), strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(data: DataFrame | pa.Table) -> tuple[list, pd.DataFrame]:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in data.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    data = data.cast(pa.schema(fields)).sort_by(sort_keys)
    pdf = data.to_pandas()
    assert pdf.isna().sum().tolist() == [
        column.null_count for column in data.columns
    ], "NaN in place of null"
    return fields, pdf


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    (actual_fields, actual_pdf), (expected_fields, expected_pdf) = (
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
    )
    assert actual_fields == expected_fields
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-9, atol=1e-8)


def corrupt_month_partition(table_path: str, month: str) -> None:
    """Write an invalid Parquet file to a month partition so that any job reading the partition fails."""
    partition_dir = Path(table_path, f"utc_month={month}-01")
    partition_dir.mkdir(exist_ok=True)
    (partition_dir / "garbage.parquet").write_text("not Parquet")


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", names)) for names in exchange_inputs]


def count_rows_per_file(df: DataFrame) -> list[int]:
    """Return the row count of each Parquet input file of ``df``."""
    return [pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()]
