"""Validation and deduplication of raw price feed records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import TICK_INTERVAL
from gridspread.functions.numeric import finite_or_null
from gridspread.functions.parsing import (
    is_missing_price,
    parse_decimal,
    parse_timestamp,
)
from gridspread.functions.times import ALL_TIME, DAY, MICROSECOND, Span, period_start
from gridspread.market import Market
from gridspread.operators.joins import salted_lookup
from gridspread.sources.schemas import PRICE

PRICE_KEY = ["timestamp", "zone"]
VALID = "valid"
BAD_ZONE = "bad_zone"
BAD_TIME = "bad_time"
BAD_PRICE = "bad_price"
_RAW_FIELDS = ("request_id", "received_at", "delivery_start", "price")


def validate_feed(
    feed: DataFrame, market: Market, timestamp_expr: Column | None = None
) -> DataFrame:
    """Add the parsed ``timestamp`` and ``price_eur_mwh``, and a ``status`` naming the first validation error.

    The timestamp is parsed from ``delivery_start`` unless ``timestamp_expr`` is given. A missing price is
    valid and becomes null. Exact duplicates are retained.
    """
    timestamp_expr = (
        parse_timestamp(F.col("delivery_start"))
        if timestamp_expr is None
        else timestamp_expr
    )
    parsed = F.struct(
        timestamp_expr.alias("timestamp"), parse_decimal(F.col("price")).alias(PRICE)
    )
    status = (
        F.when(F.col("listed").isNull(), BAD_ZONE)
        .when(F.col("timestamp").isNull(), BAD_TIME)
        .when(F.col(PRICE).isNull() & ~is_missing_price(F.col("price")), BAD_PRICE)
        .otherwise(VALID)
    )
    # The single-row generator makes Spark parse once; a projection would be inlined into every downstream filter.
    return (
        feed.select("*", F.inline(F.array(parsed)))
        .withColumn(PRICE, finite_or_null(PRICE))
        .join(market.zones.select("zone", F.lit(True).alias("listed")), "zone", "left")
        .select(*feed.columns, "timestamp", PRICE, status.alias("status"))
    )


def span_prefilter(span: Span) -> Column:
    """Build a coarse predicate on the raw ``delivery_start`` that matches every record in the span.

    Well-formed timestamps sort lexicographically and have UTC offsets of less than a day. The string
    comparison is pushed down to the file scan, which avoids reading and parsing most other records.
    """
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    condition = F.lit(True)
    if span.start is not None:
        condition &= (
            F.col("delivery_start")
            >= (epoch + span.start * MICROSECOND - DAY).date().isoformat()
        )
    if span.end is not None:
        condition &= (
            F.col("delivery_start")
            < (epoch + span.end * MICROSECOND + 2 * DAY).date().isoformat()
        )
    return condition


def validate_span(feed: DataFrame, market: Market, span: Span) -> DataFrame:
    """Apply ``validate_feed`` to the records whose delivery time falls within the span."""
    return validate_feed(feed.filter(span_prefilter(span)), market).filter(span.holds())


def validate_poll_window(feed: DataFrame, market: Market, span: Span) -> DataFrame:
    """Like ``validate_span``, but also include records received in the span with no parseable delivery time."""
    candidates = feed.filter(span_prefilter(span) | span.holds("received_at"))
    return validate_feed(candidates, market).filter(
        span.holds(F.coalesce("timestamp", "received_at"))
    )


def filed_at() -> Column:
    """Return the run timestamp assigned to a validated record and its duplicates, based on arrival time if known."""
    return period_start(
        F.coalesce("received_at", "timestamp", F.timestamp_seconds(F.lit(0))),
        TICK_INTERVAL,
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == VALID)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the distinct records that failed validation."""
    return validated.filter(F.col("status") != VALID).distinct()


def get_valid_records(
    feed: DataFrame, market: Market, span: Span = ALL_TIME
) -> DataFrame:
    return filter_valid(validate_span(feed, market, span))


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``arrival_seq`` and the given columns, dropping duplicate rows."""
    return records.select("arrival_seq", *columns).distinct()


def get_first_arrivals(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the price, ``arrival_seq`` and ``passthrough_cols`` of the first record per timestamp and zone.

    The first record to arrive is used even if its price is null.
    """
    first_values = (
        F.min_by(name, "arrival_seq").alias(name) for name in (PRICE, *passthrough_cols)
    )
    return records.groupBy(*PRICE_KEY).agg(
        F.min("arrival_seq").alias("arrival_seq"), *first_values
    )


def deduplicate_for_load(validated: DataFrame) -> DataFrame:
    """Keep each distinct rejected record in full, and the first of the ``n_records`` valid records per key."""
    rejected_payload = F.when(
        F.col("status") != VALID, F.struct("arrival_seq", *_RAW_FIELDS)
    )
    return (
        deduplicate_records(
            validated.withColumn("fault", rejected_payload),
            *PRICE_KEY,
            PRICE,
            "status",
            "fault"
        )
        .groupBy(*PRICE_KEY, "status", "fault")
        .agg(
            F.min("arrival_seq").alias("arrival_seq"),
            F.min_by(PRICE, "arrival_seq").alias(PRICE),
            F.count("*").alias("n_records"),
        )
        .withColumns({name: F.col("fault")[name] for name in _RAW_FIELDS})
        .drop("fault")
    )


def with_load_kind(
    records: DataFrame, requests: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the ``load_kind`` of each record's request, or ``'unknown'``. ``records`` must come from ``feed``."""
    load_kinds = requests.select("request_id", "load_kind")
    enriched = salted_lookup(
        records,
        load_kinds,
        "request_id",
        scatter_by=F.col("arrival_seq"),
        key_source=feed,
    )
    return enriched.fillna({"load_kind": "unknown"})
