"""Jobs that publish reports and exports for downstream consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.market import Market
from gridspread.operators.prices import number_zone_rows
from gridspread.sources.files import Journal
from gridspread.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from gridspread.sources.tables import SnapshotTable, TableSpec

_SERIES_SCHEMA = schema(
    zone=STRING,
    row_no=BIGINT,
    timestamp=TIMESTAMP,
    price_eur_mwh=DOUBLE,
    step_minutes=BIGINT,
)


def publish_report(
    report: DataFrame, location: str, name: str, key_cols: tuple[str, ...]
) -> DataFrame:
    """Replace the report's previous snapshot, expose it to SQL as ``name`` and return the stored rows."""
    table = SnapshotTable(
        report.sparkSession, location, TableSpec(name, report.schema, key_cols)
    )
    table.replace(report)
    table.expose()
    return table.read()


def export_zone_series(prices: DataFrame, market: Market, export_dir: str) -> str:
    """Write a new export version under ``export_dir``, partitioned by monitored zone, and return its path.

    A long history is split across several files. File names and row numbers both sort chronologically.
    """
    version = f"edition-{uuid.uuid4().hex}"
    series = number_zone_rows(market.monitored(prices)).repartitionByRange(
        "zone", "row_no"
    )
    series.sortWithinPartitions("zone", "row_no").write.partitionBy("zone").parquet(
        f"{export_dir}/{version}"
    )
    Journal(prices.sparkSession, f"{export_dir}/_journal").append(folder=version)
    return f"{export_dir}/{version}"


def read_zone_series(
    spark: SparkSession, export_dir: str, zone: str | None = None
) -> DataFrame:
    """Read the latest complete export, optionally limited to one zone's partition."""
    if not (latest := Journal(spark, f"{export_dir}/_journal").newest()):
        raise FileNotFoundError(f"{export_dir} holds no complete export")
    df = (
        spark.read.schema(_SERIES_SCHEMA)
        .parquet(f"{export_dir}/{latest['folder']}")
        .select(*_SERIES_SCHEMA.names)
    )
    # Spark reads an empty-string partition value back as null.
    df = df.fillna({"zone": ""})
    return df if zone is None else df.filter(F.col("zone") == zone)
