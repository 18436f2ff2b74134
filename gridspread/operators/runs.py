"""Runs of consecutive events: negative prices and failed polls.

Both operators can continue from the runs that were still open at the end of earlier data, so a
stream gives the same runs as one batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import finite_or_null, false_if_null
from gridspread.functions.times import to_micros, micros_between, period_number
from gridspread.operators.series import look_back
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

OUTAGE_GAP = timedelta(minutes=20)


def find_negative_price_runs(
    prices: DataFrame, open_runs: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of consecutive negative prices in a zone.

    Any other row ends a run and sets its ``closed_at``; missing timestamps don't. ``open_runs``
    are earlier results with a null ``closed_at``, and must precede ``prices`` in time.
    """
    negative_price = F.when(finite_or_null(PRICE) < 0, F.col(PRICE))
    segments = prices.select(
        "zone",
        F.col("timestamp").alias("start_timestamp"),
        F.col("timestamp").alias("end_timestamp"),
        F.lit(1).cast("long").alias("n_rows"),
        negative_price.alias("min_price"),
        negative_price.alias("mean_price"),
    )
    if open_runs is not None:
        segments = segments.unionByName(open_runs.select(*segments.columns))

    # A run and its closing row share the same preceding non-negative row, which serves as the group key.
    in_run = F.col("min_price").isNotNull()
    end_timestamp = F.col("end_timestamp")
    lookback_cols = {
        "last_break": F.when(~in_run, end_timestamp),
        "follows_run": in_run,
    }
    n_rows = F.sum(F.when(in_run, F.col("n_rows")))
    return (
        look_back(segments, ["zone"], lookback_cols, time="end_timestamp")
        .filter(in_run | F.col("follows_run"))
        .groupBy("zone", "last_break")
        .agg(
            F.min("start_timestamp").alias("start_timestamp"),
            F.max(F.when(in_run, end_timestamp)).alias("end_timestamp"),
            n_rows.alias("n_rows"),
            F.min("min_price").alias("min_price"),
            (F.sum(F.col("mean_price") * F.col("n_rows")) / n_rows).alias("mean_price"),
            F.max(F.when(~in_run, end_timestamp)).alias("closed_at"),
        )
        .drop("last_break")
    )


def find_poll_outages(
    requests: DataFrame,
    prior_outages: DataFrame | None = None,
    max_gap: timedelta = OUTAGE_GAP,
) -> DataFrame:
    """Sessionize each zone's failed polls into one row per outage, with at most ``max_gap`` between failures.

    ``prior_outages`` holds each zone's latest outage from before ``requests``.
    """
    segments = requests.filter(
        (F.col("load_kind") == "poll") & F.col("error_text").isNotNull()
    ).select(
        "zone",
        F.col("requested_at").alias("first_failure"),
        F.col("requested_at").alias("last_failure"),
        F.lit(1).cast("long").alias("n_failures"),
        F.col("error_text").alias("first_error"),
        F.col("request_id").alias("first_request_id"),
    )
    if prior_outages is not None:
        segments = segments.unionByName(prior_outages.select(*segments.columns))

    sort_key = F.struct("first_failure", "first_request_id")
    aggregations = (
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("n_failures").alias("n_failures"),
        F.min_by("first_error", sort_key).alias("first_error"),
        F.min_by("first_request_id", sort_key).alias("first_request_id"),
    )
    # Failures in the same ``max_gap`` time bucket always share an outage, so pre-aggregate each bucket to one row.
    buckets = segments.groupBy(
        "zone", period_number("last_failure", max_gap).alias("period")
    ).agg(*aggregations)
    lagged = look_back(
        materialize(buckets, "failures"),
        ["zone"],
        {"previous": F.col("last_failure")},
        "last_failure",
    )
    is_same_outage = false_if_null(
        micros_between("previous", "first_failure") <= to_micros(max_gap)
    )
    with_starts = lagged.select(
        *segments.columns,
        F.when(~is_same_outage, F.col("first_failure")).alias("start")
    )
    return (
        look_back(with_starts, ["zone"], {"last_start": F.col("start")}, "last_failure")
        .groupBy("zone", F.coalesce("start", "last_start").alias("outage"))
        .agg(*aggregations)
        .drop("outage")
    )
