"""Check stored prices for completeness, freshness and the resolution that window frames assume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspread.config import POLL_LOOKBACK
from gridspread.functions.times import (
    ALL_TIME,
    MINUTE,
    epoch_micros,
    utc_day,
    whole_minutes_between,
)
from gridspread.market import Market
from gridspread.operators.prices import filter_finite_prices
from gridspread.operators.series import look_back
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize


def zone_freshness(
    prices: DataFrame,
    market: Market,
    as_of: datetime,
    lookback: timedelta = POLL_LOOKBACK,
) -> DataFrame:
    """Return each monitored zone's latest price up to ``as_of``, and its age.

    A zone is ``current`` if the next poll can still fill its gap, ``stale`` if it needs a
    backfill, and ``silent`` if it has never had a price.
    """
    latest_prices = (
        filter_finite_prices(market.monitored(prices))
        .filter(ALL_TIME.through(as_of).holds())
        .groupBy("zone")
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            F.max_by(PRICE, "timestamp").alias("last_price"),
        )
        .withColumn(
            "age_minutes",
            whole_minutes_between(
                "last_timestamp", F.timestamp_micros(F.lit(epoch_micros(as_of)))
            ),
        )
    )
    age = F.col("age_minutes")
    status = (
        F.when(age <= lookback // MINUTE, "current")
        .when(age.isNotNull(), "stale")
        .otherwise("silent")
    )
    return (
        market.zones.select("zone")
        .join(market.per_zone(latest_prices), "zone", "left")
        .withColumn("status", status)
    )


def resolution_history(prices: DataFrame) -> DataFrame:
    """Return each zone's date ranges of constant ``step_minutes``, the most common interval between a day's rows.

    Window frames are row-based, so the resolution determines how much time a rolling statistic covers.
    Days with a single row have no interval and are skipped.
    """
    intraday_window = Window.partitionBy("zone", "day").orderBy("timestamp")
    zone_window = Window.partitionBy("zone").orderBy("day")
    return (
        prices.withColumn("day", utc_day())
        .withColumn(
            "step",
            whole_minutes_between(
                F.lag("timestamp").over(intraday_window), "timestamp"
            ),
        )
        .filter(F.col("step").isNotNull())
        .groupBy("zone", "day", "step")
        .count()
        .groupBy("zone", "day")
        .agg(F.max_by("step", F.struct("count", -F.col("step"))).alias("step_minutes"))
        .withColumn(
            "changed", F.col("step_minutes") != F.lag("step_minutes").over(zone_window)
        )
        .withColumn("stretch", F.count_if("changed").over(zone_window))
        .groupBy("zone", "stretch", "step_minutes")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
        )
        .drop("stretch")
    )


def build_refetch_plan(requests: DataFrame) -> DataFrame:
    """Return each zone's merged, end-exclusive delivery ranges that are covered only by failed requests."""
    is_failed = F.col("error_text").isNotNull()
    delta = F.when(F.col("edge") == 0, 1).otherwise(-1)
    endpoints = (
        requests.filter(F.col("range_start") < F.col("range_end"))
        .select(
            "zone",
            "error_text",
            F.posexplode(F.array("range_start", "range_end")).alias(
                "edge", "timestamp"
            ),
        )
        .groupBy("zone", "timestamp")
        .agg(
            F.sum(delta).alias("asked"),
            F.sum(F.when(is_failed, 0).otherwise(delta)).alias("answered"),
        )
    )
    # Sweep line: running totals per zone give the number of open ranges just before and after each endpoint.
    open_counts = look_back(
        endpoints,
        ["zone"],
        totals={"open_asked": F.col("asked"), "open_answered": F.col("answered")},
    )
    gap_before = (F.col("open_asked") > 0) & (F.col("open_answered") == 0)
    gap_after = (F.col("open_asked") + F.col("asked") > 0) & (
        F.col("open_answered") + F.col("answered") == 0
    )
    gap_bounds = open_counts.filter(gap_before != gap_after).select(
        "zone", "timestamp", gap_before.alias("is_end")
    )
    return (
        look_back(
            materialize(gap_bounds, "lost-ranges"),
            ["zone"],
            {"range_start": F.col("timestamp")},
        )
        .filter("is_end")
        .select("zone", "range_start", F.col("timestamp").alias("range_end"))
    )
