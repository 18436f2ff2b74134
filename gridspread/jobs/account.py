"""Persisted metrics for live runs: per-zone counts of requests and of offered, rejected and inserted records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import TICK_INTERVAL
from gridspread.functions.times import ALL_TIME, Span, period_start, format_utc_minute
from gridspread.operators.feed import (
    BAD_ZONE,
    PRICE_KEY,
    filter_valid,
    deduplicate_records,
    filed_at,
    get_first_arrivals,
)
from gridspread.sources.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from gridspread.sources.store import Store
from gridspread.sources.tables import InsertOnlyTable, UpsertTable, TableSpec

UNKNOWN_RUN = "unknown"
UNMONITORED_ZONE = "*"

_RUN_KEY_SCHEMA = schema(filed_at=TIMESTAMP, run=STRING, zone=STRING)
_COUNT_COLUMNS = ("n_requests", "n_failed", "n_offered", "n_rejected", "n_inserted")
OFFERS = TableSpec(
    "offers",
    extend_schema(_RUN_KEY_SCHEMA, arrival_seq=BIGINT, inserted=BOOLEAN),
    ("arrival_seq",),
    time="filed_at",
)
RUN_RECORDS = TableSpec(
    "run_records",
    extend_schema(
        _RUN_KEY_SCHEMA,
        n_records=BIGINT,
        n_offered=BIGINT,
        n_rejected=BIGINT,
        n_inserted=BIGINT,
    ),
    tuple(_RUN_KEY_SCHEMA.names),
    time="filed_at",
)
RUN_REQUESTS = TableSpec(
    "run_requests",
    extend_schema(_RUN_KEY_SCHEMA, n_requests=BIGINT, n_failed=BIGINT),
    tuple(_RUN_KEY_SCHEMA.names),
    time="filed_at",
)


def _run_name(time_col: str) -> Column:
    return F.coalesce(
        format_utc_minute(period_start(time_col, TICK_INTERVAL)), F.lit(UNKNOWN_RUN)
    ).alias("run")


class RunAccount:
    """Counts per run and zone. A run is the 15-minute UTC window in which a request was sent or a record arrived.

    Each valid record is stored once in a narrow table, and each invalid one in the quarantine table. Runs affected
    by a batch are recomputed from these two tables, so duplicates and replays are never double-counted.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._offers = InsertOnlyTable(store.spark, store.location, OFFERS)
        self._records = UpsertTable(
            store.spark, store.location, RUN_RECORDS, version="n_records"
        )
        self._requests = UpsertTable(
            store.spark, store.location, RUN_REQUESTS, version="n_requests"
        )

    def enter_requests(self, requests_df: DataFrame) -> None:
        """Upsert request counts from the request log, or from any subset that contains only complete runs."""
        run_start = period_start("requested_at", TICK_INTERVAL).alias("filed_at")
        counts_df = requests_df.groupBy(run_start, "zone").agg(
            F.count("*").alias("n_requests"), F.count("error_text").alias("n_failed")
        )
        self._requests.upsert(counts_df.withColumn("run", _run_name("filed_at")))

    def enter_records(
        self, records_df: DataFrame, valid_span: Span | None
    ) -> Span | None:
        """Upsert counts for a validated batch. Call after quarantining invalid records and before storing prices.

        ``valid_span`` is the span of the valid records. Returns the span of the affected runs.
        """
        records_df = records_df.withColumns(
            {"filed_at": filed_at(), "run": _run_name("received_at")}
        )
        affected_span = Span.covering(records_df, "filed_at")
        if affected_span is None:
            return None
        if valid_span is not None:
            new_prices_df = get_first_arrivals(filter_valid(records_df)).join(
                self.store.prices.read(valid_span), PRICE_KEY, "left_anti"
            )
            inserted_df = new_prices_df.select(
                "arrival_seq", F.lit(True).alias("inserted")
            )
            offers_df = deduplicate_records(
                filter_valid(records_df), *_RUN_KEY_SCHEMA.names
            ).join(inserted_df, "arrival_seq", "left")
            self._offers.insert_absent(
                offers_df.fillna({"inserted": False}), affected_span
            )

        zone = (
            F.when(F.col("status") == BAD_ZONE, UNMONITORED_ZONE)
            .otherwise(F.col("zone"))
            .alias("zone")
        )
        rejected_df = self.store.quarantine.read(affected_span).select(
            "filed_at", _run_name("received_at"), zone, "status"
        )
        counts_df = (
            self._offers.read(affected_span)
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(*_RUN_KEY_SCHEMA.names)
            .agg(
                F.count("*").alias("n_records"),
                F.count("inserted").alias("n_offered"),
                F.count("status").alias("n_rejected"),
                F.count_if("inserted").alias("n_inserted"),
            )
        )
        self._records.upsert(counts_df, affected_span)
        return affected_span

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        """Return one row per run and zone with any requests or records. Records from unmonitored zones count under ``*``."""
        counts_df = self._requests.read(span).unionByName(
            self._records.read(span), allowMissingColumns=True
        )
        return (
            counts_df.groupBy("run", "zone")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .fillna(0)
        )
