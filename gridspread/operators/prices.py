"""Cleaning, selecting and reshaping ``(timestamp, zone, price_eur_mwh)`` rows, one per timestamp and zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.functions.numeric import finite_or_null
from gridspread.functions.times import (
    MINUTE,
    hour_start,
    to_micros,
    minute_of_hour,
    utc_day,
    whole_minutes_between,
)
from gridspread.operators.series import look_back
from gridspread.sources.schemas import PRICE


def nullify_non_finite_prices(prices: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, keeping every row."""
    return prices.withColumn(PRICE, finite_or_null(PRICE))


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Keep only the rows with a finite price."""
    return prices.filter(finite_or_null(PRICE).isNotNull())


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum price per zone and UTC hour, which aligns mixed resolutions."""
    return (
        filter_finite_prices(prices)
        .groupBy(hour_start().alias("hour_start"), "zone")
        .agg(
            F.avg(PRICE).alias("mean_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
        )
    )


def upsample_to_quarter_hours(prices: DataFrame) -> DataFrame:
    """Repeat hourly and half-hourly prices for each quarter hour that they cover. Gaps are not filled.

    Resolution is inferred per zone and UTC day as the coarsest of 60, 30 and 15 minutes that all rows align to.
    Rows that are not aligned to a quarter hour are dropped.
    """
    minute = minute_of_hour()
    row_resolution = F.when(minute == 0, 60).when(minute == 30, 30).otherwise(15)
    return (
        nullify_non_finite_prices(prices)
        .filter(F.unix_micros("timestamp") % to_micros(15 * MINUTE) == 0)
        .withColumn(
            "resolution_minutes",
            F.min(row_resolution).over(Window.partitionBy("zone", utc_day())),
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(0), F.col("resolution_minutes") - 15, F.lit(15))
            ),
        )
        .select(
            F.timestamp_seconds(
                F.unix_seconds("timestamp") + 60 * F.col("offset")
            ).alias("timestamp"),
            "zone",
            PRICE,
            F.col("timestamp").alias("source_timestamp"),
            "resolution_minutes",
        )
    )


def number_zone_rows(prices: DataFrame) -> DataFrame:
    """Number each zone's rows from 1 in timestamp order and add the minutes since the previous row."""
    return look_back(
        nullify_non_finite_prices(prices), ["zone"], {"previous": F.col("timestamp")}
    ).select(
        "zone",
        (F.col("rows_before") + 1).alias("row_no"),
        "timestamp",
        PRICE,
        whole_minutes_between("previous", "timestamp").alias("step_minutes"),
    )


def _zone_column(zone: str) -> Column:
    return F.col("`" + zone.lower().replace("`", "``") + "`")


def pivot_prices(prices: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Pivot to one lower-case column per zone, with a row for each timestamp present in any of the zones."""
    if len({zone.lower() for zone in zones}) != len(zones):
        raise ValueError(f"zones must be distinct, whatever their case: {list(zones)}")
    return (
        nullify_non_finite_prices(prices)
        .filter(F.col("zone").isin(*zones))
        .groupBy("timestamp")
        .agg(
            *(
                F.max(F.when(F.col("zone") == zone, F.col(PRICE))).alias(zone.lower())
                for zone in zones
            )
        )
    )


def unpivot_prices(wide_prices: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Unpivot a table with one column per zone into price rows, keeping null prices."""
    return wide_prices.unpivot(
        "timestamp", [_zone_column(zone).alias(zone) for zone in zones], "zone", PRICE
    )


def two_zone_spread(prices: DataFrame, zone_a: str, zone_b: str) -> DataFrame:
    """Return both zones' prices and their spread, ``<a>_minus_<b>``, at every timestamp where either has a row."""
    spread = _zone_column(zone_a) - _zone_column(zone_b)
    return pivot_prices(prices, [zone_a, zone_b]).withColumn(
        f"{zone_a}_minus_{zone_b}".lower(), spread
    )


def get_latest_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recent rows, oldest first."""
    return df.orderBy(F.desc("timestamp")).limit(n).orderBy("timestamp")
