"""Jobs that ingest raw feed records into the prices table. The first write of a key always wins."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import POLL_LOOKBACK
from gridspread.functions.numeric import false_if_null
from gridspread.functions.times import ALL_TIME, EMPTY_SPAN, Span
from gridspread.market import Market
from gridspread.operators.feed import (
    BAD_ZONE,
    PRICE_KEY,
    VALID,
    filter_valid,
    deduplicate_for_load,
    deduplicate_records,
    filed_at,
    get_first_arrivals,
    get_rejected_records,
    validate_feed,
    validate_poll_window,
    validate_span,
)
from gridspread.sources import schemas
from gridspread.sources.landing import UNREADABLE, read_landing_records
from gridspread.sources.responses import (
    point_timestamp,
    read_responses,
    parse_response_points,
)
from gridspread.sources.schemas import BIGINT, PRICE, STRING
from gridspread.sources.scratch import materialize, scratch_scope
from gridspread.sources.store import Store
from gridspread.sources.tables import InsertOnlyTable, TableSpec

FEED_RECORDS = TableSpec(
    "feed_records",
    schemas.extend_schema(schemas.PRICES, arrival_seq=BIGINT),
    ("arrival_seq",),
    time="timestamp",
)
UNREADABLE_LINES = TableSpec(
    "unreadable_lines",
    schemas.schema(source_format=STRING, text=STRING),
    ("source_format", "text"),
)
_RAW_POINT_COLUMNS = ("zone", "start", "resolution", "position", "price")
REJECTED_POINTS = TableSpec(
    "rejected_points",
    schemas.schema(
        request_id=BIGINT, **dict.fromkeys(_RAW_POINT_COLUMNS, STRING), status=STRING
    ),
    ("request_id", *_RAW_POINT_COLUMNS),
)


@dataclass(frozen=True)
class IngestionResult:
    """Result of a load: the deduplicated ``records`` for a span and the load IDs of the resulting writes."""

    store: Store
    records: DataFrame
    span: Span
    loads: tuple[str, ...]

    def stored(self) -> DataFrame:
        """Return the span's stored prices, with ``inserted`` true for rows added by this load."""
        return self.store.prices.read_marked(self.loads, self.span)

    def report(self, **dimensions: Column) -> DataFrame:
        """Count valid, rejected, inserted and stored rows by zone and ``dimensions``, for known zones with records."""
        is_valid = F.col("status") == VALID
        group_keys = ["zone", *dimensions]
        input_counts = (
            self.records.filter(F.col("status") != BAD_ZONE)
            .withColumns(dimensions)
            .groupBy(*group_keys)
            .agg(
                F.sum(F.when(is_valid, F.col("n_records")).otherwise(0)).alias(
                    "n_offered"
                ),
                F.count_if(~is_valid).alias("n_rejected"),
            )
        )
        stored_stats = (
            self.stored()
            .withColumns(dimensions)
            .groupBy(*group_keys)
            .agg(
                F.count_if("inserted").alias("n_inserted"),
                F.count("*").alias("n_stored"),
                F.avg(PRICE).alias("mean_price"),
            )
        )
        return input_counts.join(stored_stats, group_keys, "left").fillna(
            0, ["n_inserted", "n_stored"]
        )


def store_prices(store: Store, records: DataFrame, span: Span = ALL_TIME) -> str:
    """Insert the first valid record per new key from the validated ``records`` and return the load ID."""
    return store.prices.insert_absent(get_first_arrivals(filter_valid(records)), span)


def quarantine(store: Store, records: DataFrame) -> None:
    """Quarantine ``records`` that failed validation, deduplicating only against rows filed on the same days."""
    rejected = get_rejected_records(
        records.withColumn("filed_at", filed_at()).select(
            *store.quarantine.spec.schema.names
        )
    )
    span = Span.covering(
        records.filter(F.col("status") != VALID).select(filed_at().alias("timestamp"))
    )
    if span is not None:
        store.quarantine.insert_absent(rejected, span)


def append_prices(
    store: Store, feed: DataFrame, market: Market, span: Span = ALL_TIME
) -> str:
    """Merge valid feed records in the span (all time by default) into the prices table and return the load ID."""
    return store_prices(store, validate_span(feed, market, span), span)


def ingest_recent(
    store: Store,
    feed: DataFrame,
    market: Market,
    as_of: datetime,
    lookback: timedelta = POLL_LOOKBACK,
) -> IngestionResult:
    """Ingest prices in the ``lookback`` window ending at ``as_of`` (inclusive) and quarantine invalid records."""
    span = Span.looking_back(as_of, lookback).through(as_of)
    records = materialize(
        deduplicate_for_load(validate_poll_window(feed, market, span)), "polled"
    )
    quarantine(store, records)
    return IngestionResult(
        store, records, span, (store.prices.insert_absent(filter_valid(records), span),)
    )


def validate_and_quarantine_feed(
    store: Store, feed: DataFrame, market: Market
) -> DataFrame:
    """Validate the feed once, quarantine invalid records and return all records."""
    is_invalid = F.col("status") != VALID
    raw_if_invalid = {
        name: F.when(is_invalid, F.col(name)) for name in ("delivery_start", "price")
    }
    records = materialize(
        validate_feed(feed, market).withColumns(raw_if_invalid), "validated"
    )
    quarantine(store, records)
    return records


def normalize_feed(store: Store, feed: DataFrame, market: Market) -> DataFrame:
    """Store each record once, typed in ``feed_records`` or raw in quarantine, and return their union with a status."""
    records_table = InsertOnlyTable(store.spark, store.location, FEED_RECORDS)
    with scratch_scope(store.spark):
        records_table.insert_absent(
            deduplicate_records(
                filter_valid(validate_and_quarantine_feed(store, feed, market)),
                *PRICE_KEY,
                PRICE
            )
        )
    valid = records_table.read().select(
        "arrival_seq", *PRICE_KEY, PRICE, F.lit(VALID).alias("status")
    )
    return valid.union(store.quarantine.read().select(*valid.columns))


def load_landed_files(store: Store, landing_dir: str, market: Market) -> DataFrame:
    """Load a landing directory and return the stored price for each of its keys, joined to the first-arriving record.

    Invalid records are quarantined, and malformed lines are written to ``unreadable_lines``.
    """
    raw_records = materialize(read_landing_records(store.spark, landing_dir), "landed")
    is_readable = F.col(UNREADABLE).isNull() & F.col("arrival_seq").isNotNull()
    raw_text = F.coalesce(UNREADABLE, F.to_json(F.struct(*schemas.PRICE_FEED.names)))
    unreadable = (
        raw_records.filter(~is_readable)
        .select("source_format", raw_text.alias("text"))
        .distinct()
    )
    InsertOnlyTable(store.spark, store.location, UNREADABLE_LINES).insert_absent(
        unreadable
    )

    valid = filter_valid(
        validate_and_quarantine_feed(store, raw_records.filter(is_readable), market)
    )
    # Use a boolean flag: aggregating a string column would force a sort aggregate instead of a hash aggregate.
    earliest = get_first_arrivals(
        valid.withColumn("is_csv", F.col("source_format") == "csv"), "is_csv"
    )
    source_format = F.when(F.col("is_csv"), "csv").otherwise("json")
    earliest = materialize(
        earliest.withColumn("source_format", source_format).drop("is_csv"),
        "first-arrivals",
    )
    store.prices.insert_absent(earliest)
    return store.prices.read().join(earliest.drop(PRICE), PRICE_KEY)


def load_responses(store: Store, landing_dir: str, market: Market) -> DataFrame:
    """Load XML responses from a landing directory, keeping the valid point with the lowest request ID per new key.

    Returns one row per point with its status and an ``inserted`` flag. Malformed documents are written to
    ``unreadable_lines``, and invalid points with their raw text to ``rejected_points``.
    """
    spark = store.spark
    raw_points = parse_response_points(read_responses(store.spark, landing_dir))
    validated = materialize(
        validate_feed(raw_points, market, point_timestamp()), "points"
    )
    unreadable = validated.select(
        F.lit("xml").alias("source_format"), F.col(UNREADABLE).alias("text")
    ).dropna()
    InsertOnlyTable(spark, store.location, UNREADABLE_LINES).insert_absent(
        unreadable.distinct()
    )
    points = validated.filter(F.isnull(UNREADABLE))
    InsertOnlyTable(spark, store.location, REJECTED_POINTS).insert_absent(
        get_rejected_records(points.fillna("", _RAW_POINT_COLUMNS))
    )

    # Break ties between duplicate points in a request by lowest price, nulls last.
    min_point = F.min(
        F.struct("request_id", F.isnull(PRICE).alias("is_missing"), PRICE)
    ).alias("lowest")
    deduped = (
        filter_valid(points)
        .groupBy(*PRICE_KEY)
        .agg(min_point)
        .select(*PRICE_KEY, "lowest.*")
        .drop("is_missing")
    )
    existing_keys = store.prices.stored_keys(
        Span.covering(filter_valid(points)) or EMPTY_SPAN
    )
    new_points = materialize(
        deduped.join(existing_keys, PRICE_KEY, "left_anti"), "new-points"
    )
    store.prices.insert_absent(new_points, Span.covering(new_points) or EMPTY_SPAN)

    insert_markers = new_points.withColumns(
        {"status": F.lit(VALID), "wins": F.lit(True)}
    )
    return (
        points.unionByName(insert_markers, allowMissingColumns=True)
        .groupBy("request_id", "zone", "timestamp", "status")
        .agg(
            F.min(PRICE).alias(PRICE),
            false_if_null(F.bool_or("wins")).alias("inserted"),
        )
        .select("request_id", "zone", "timestamp", PRICE, "status", "inserted")
    )
