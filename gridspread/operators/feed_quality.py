"""Data quality reports for the price feed: ingestion results, completeness and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import POLL_LOOKBACK, REFRESH_LOOKBACK
from gridspread.functions.numeric import finite_or_null
from gridspread.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    month_start,
    period_number,
    utc_day,
    whole_minutes_between,
)
from gridspread.market import Market
from gridspread.operators.feed import (
    PRICE_KEY,
    VALID,
    filter_valid,
    deduplicate_records,
    get_valid_records,
    validate_feed,
    with_load_kind,
)
from gridspread.operators.prices import filter_finite_prices
from gridspread.operators.series import look_back
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

# 2^14 HyperLogLog registers keep the standard error of a distinct count near 0.8%.
_SKETCH_PRECISION = 14


def build_ingest_report(
    feed: DataFrame, requests: DataFrame, stored: DataFrame, market: Market
) -> DataFrame:
    """Report each request's status and its counts of records received, rejected and to be inserted into ``stored``."""
    records = materialize(
        validate_feed(feed, market).select(
            "arrival_seq", "request_id", *PRICE_KEY, "status"
        ),
        "validated",
    )
    received_counts = (
        deduplicate_records(
            records.filter(F.col("request_id").isNotNull()), "request_id", "status"
        )
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("status") != VALID).alias("n_rejected"),
        )
    )
    insert_counts = (
        filter_valid(records)
        .groupBy(*PRICE_KEY)
        .agg(F.min_by("request_id", "arrival_seq").alias("request_id"))
        .join(stored, PRICE_KEY, "left_anti")
        .groupBy("request_id")
        .agg(F.count("*").alias("n_inserted"))
    )
    count_cols = ["n_records", "n_rejected", "n_inserted"]
    status = (
        F.when(F.col("error_text").isNotNull(), "failed")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("n_rejected") > 0, "partial")
        .otherwise("ok")
    )
    return (
        requests.join(received_counts, "request_id", "left")
        .join(insert_counts, "request_id", "left")
        .fillna(0, count_cols)
        .select("request_id", "zone", "load_kind", status.alias("status"), *count_cols)
    )


def union_feeds(feed: DataFrame, requests: DataFrame, market: Market) -> DataFrame:
    """Return the first price per key across all load kinds, with its kind and the number of deliveries and kinds."""
    records = deduplicate_records(
        get_valid_records(feed, market), *PRICE_KEY, PRICE, "request_id"
    )
    return (
        with_load_kind(records, requests, feed)
        .groupBy(*PRICE_KEY)
        .agg(
            F.min_by(PRICE, "arrival_seq").alias(PRICE),
            F.min_by("load_kind", "arrival_seq").alias("first_kind"),
            F.count("*").alias("n_deliveries"),
            F.size(F.collect_set("load_kind")).cast("long").alias("n_kinds"),
        )
    )


def find_price_corrections(
    feed: DataFrame, stored: DataFrame, market: Market
) -> DataFrame:
    """Return the keys whose latest feed price differs from the price retained by first-write-wins storage."""
    non_null_price_seq = F.when(F.col(PRICE).isNotNull(), F.col("arrival_seq"))
    feed_prices = (
        get_valid_records(feed, market)
        .groupBy(*PRICE_KEY)
        .agg(
            F.min_by(PRICE, "arrival_seq").alias("first_price"),
            F.max_by(PRICE, non_null_price_seq).alias("latest_price"),
            F.max(non_null_price_seq).alias("latest_seq"),
        )
    )
    existing = stored.select(
        *PRICE_KEY,
        finite_or_null(PRICE).alias("stored_price"),
        F.lit(True).alias("is_stored")
    )
    retained_price = F.col("kept_price")
    latest_price = F.col("latest_price")
    return (
        feed_prices.join(existing, PRICE_KEY, "left")
        .withColumn(
            "kept_price",
            F.when(F.col("is_stored"), F.col("stored_price")).otherwise(
                F.col("first_price")
            ),
        )
        .filter(latest_price.isNotNull() & ~latest_price.eqNullSafe(retained_price))
        .select(
            *PRICE_KEY,
            retained_price,
            latest_price,
            "latest_seq",
            (latest_price - retained_price).alias("difference")
        )
    )


def find_price_gaps(
    stored: DataFrame, feed: DataFrame, market: Market, max_interval: timedelta = HOUR
) -> DataFrame:
    """Find gaps in each zone's stored prices, counting null or non-finite rows and prices recoverable from the feed."""
    gaps = (
        look_back(
            filter_finite_prices(stored).select("zone", "timestamp"),
            ["zone"],
            {"last_before": F.col("timestamp")},
        )
        .select("zone", "last_before", F.col("timestamp").alias("first_after"))
        .filter(micros_between("last_before", "first_after") > to_micros(max_interval))
    )
    blank_keys = stored.filter(finite_or_null(PRICE).isNull()).select(
        *PRICE_KEY, F.lit(True).alias("is_blank")
    )
    feed_keys = (
        filter_finite_prices(get_valid_records(feed, market))
        .select(*PRICE_KEY, F.lit(False).alias("is_blank"))
        .distinct()
    )

    # Binning by day turns the range join into an equi-join in which each key covers one zone and day.
    day_bins = F.explode(
        F.sequence(period_number("last_before", DAY), period_number("first_after", DAY))
    )
    join_condition = (
        (F.col("zone") == F.col("filler_zone"))
        & (F.col("day") == period_number("timestamp", DAY))
        & (F.col("timestamp") > F.col("last_before"))
        & (F.col("timestamp") < F.col("first_after"))
    )
    return (
        gaps.withColumn("day", day_bins)
        .join(
            blank_keys.unionByName(feed_keys).withColumnRenamed("zone", "filler_zone"),
            join_condition,
            "left",
        )
        .groupBy("zone", "last_before", "first_after")
        .agg(
            whole_minutes_between("last_before", "first_after").alias("gap_minutes"),
            F.count_if("is_blank").alias("n_blank"),
            F.count_if(~F.col("is_blank")).alias("n_recoverable"),
        )
    )


def feed_latency(feed: DataFrame, market: Market) -> DataFrame:
    """Summarize the latency in seconds from delivery start to each price's first arrival, per zone and day."""
    latencies = (
        filter_finite_prices(
            get_valid_records(feed.filter(F.col("received_at").isNotNull()), market)
        )
        .groupBy(*PRICE_KEY)
        .agg((micros_between("timestamp", F.min("received_at")) / 1e6).alias("lag"))
    )

    def quantile(percent: int) -> Column:
        return F.element_at(
            "lags", F.ceil(F.col("n_prices") * percent / 100).cast("int")
        )

    # Feed timestamps have one-second precision, which bounds the size of the list collected per zone and day.
    daily_stats = latencies.groupBy("zone", utc_day().alias("day")).agg(
        F.count("*").alias("n_prices"),
        F.sort_array(F.collect_list("lag")).alias("lags"),
        F.count_if(F.col("lag") > POLL_LOOKBACK.total_seconds()).alias("n_over_2h"),
        F.count_if(F.col("lag") > REFRESH_LOOKBACK.total_seconds()).alias("n_over_48h"),
    )
    return daily_stats.select(
        "zone",
        "day",
        "n_prices",
        quantile(50).alias("median_lag_s"),
        quantile(95).alias("p95_lag_s"),
        quantile(100).alias("max_lag_s"),
        "n_over_2h",
        "n_over_48h",
    )


def feed_redundancy(feed: DataFrame, market: Market) -> DataFrame:
    """Return records per distinct price key by zone and month, with ``'*'`` for totals. Key counts are approximate."""
    sketch = F.hll_sketch_agg(F.unix_seconds("timestamp"), _SKETCH_PRECISION)
    monthly_counts = (
        deduplicate_records(get_valid_records(feed, market), *PRICE_KEY)
        .groupBy("zone", month_start().alias("month"))
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_estimate(sketch).alias("n_keys"),
        )
        .withColumns(
            {
                "month": F.date_format("month", "yyyy-MM"),
                "n_keys": F.least("n_keys", "n_records"),
            }
        )
    )
    # Each key belongs to exactly one zone and month, so the distinct count estimates are additive.
    return (
        monthly_counts.cube("zone", "month")
        .agg(F.sum("n_records").alias("n_records"), F.sum("n_keys").alias("n_keys"))
        .fillna("*")
        .withColumn("redundancy", F.col("n_records") / F.col("n_keys"))
    )
