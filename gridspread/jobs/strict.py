"""Fixed-range load with all-or-nothing semantics for each zone's batch.

A load stages its batches and their key conflicts in the store before appending prices. If it is interrupted
in between, the next strict load completes it from the staged data before running its own conflict checks.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.times import Span
from gridspread.market import Market
from gridspread.operators.feed import (
    PRICE_KEY,
    deduplicate_records,
    span_prefilter,
    get_valid_records,
    with_load_kind,
)
from gridspread.sources.files import Journal
from gridspread.sources.schemas import BIGINT, BOOLEAN, PRICE, PRICES, extend_schema
from gridspread.sources.store import Store

_BATCH_KEYS_SCHEMA = extend_schema(PRICES, n_records=BIGINT, taken=BOOLEAN)


def strict_load(
    store: Store,
    feed: DataFrame,
    requests: DataFrame,
    market: Market,
    start: datetime,
    end: datetime,
    load_kind: str = "trial",
) -> DataFrame:
    """Load each zone's batch for a range, rejecting the whole batch if a timestamp already exists or is duplicated.

    A zone's batch is its valid records from requests of the given kind. Returns one row per batch. Rerunning
    an interrupted load completes it and returns the report the original run would have produced.
    """
    span = Span.between(start, end)
    staging_dir = f"{store.location}/strict_loads"
    journal = Journal(store.spark, f"{staging_dir}/_journal")
    load_params = [span.start, span.end, load_kind]

    def commit_load(load_id: str, load_span: Span) -> DataFrame:
        batch_keys = store.spark.read.schema(_BATCH_KEYS_SCHEMA).parquet(
            f"{staging_dir}/{load_id}"
        )
        batches = _validate_batches(batch_keys)
        valid_batches = market.per_zone(batches.filter(F.col("n_conflicts") == 0))
        store.prices.insert_absent(
            batch_keys.join(valid_batches, "zone", "left_semi"), load_span, load_id
        )
        journal.append(finished=load_id)
        stored_by_zone = store.prices.read_marked([load_id]).groupBy("zone")
        counts = stored_by_zone.agg(
            F.count_if("inserted").alias("n_inserted"), F.count("*").alias("n_stored")
        )
        return batches.join(counts, "zone", "left").fillna(
            0, ["n_inserted", "n_stored"]
        )

    if "begun" in (last_entry := journal.newest()):
        report = commit_load(last_entry["begun"], Span(*last_entry["asked"][:2]))
        if last_entry["asked"] == load_params:
            return report

    load_id = uuid.uuid4().hex
    _get_batch_keys(store, feed, requests, market, span, load_kind).write.parquet(
        f"{staging_dir}/{load_id}"
    )
    journal.append(begun=load_id, asked=load_params)
    return commit_load(load_id, span)


def _get_batch_keys(
    store: Store,
    feed: DataFrame,
    requests: DataFrame,
    market: Market,
    span: Span,
    load_kind: str,
) -> DataFrame:
    """Return each batch key with its price, record count and a ``taken`` flag set if the key already exists."""
    records = deduplicate_records(
        get_valid_records(feed, market, span), *PRICE_KEY, PRICE, "request_id"
    )
    existing_keys = store.prices.read(span).select(
        *PRICE_KEY, F.lit(True).alias("taken")
    )
    return (
        with_load_kind(
            records,
            requests.filter(F.col("load_kind") == load_kind),
            feed.filter(span_prefilter(span)),
        )
        .filter(F.col("load_kind") == load_kind)
        .groupBy(*PRICE_KEY)
        .agg(F.count("*").alias("n_records"), F.min(PRICE).alias(PRICE))
        .join(existing_keys, PRICE_KEY, "left")
    )


def _validate_batches(batch_keys: DataFrame) -> DataFrame:
    is_conflict = F.col("taken").isNotNull() | (F.col("n_records") > 1)
    return (
        batch_keys.groupBy("zone")
        .agg(
            F.sum("n_records").alias("n_offered"),
            F.count_if(is_conflict).alias("n_conflicts"),
        )
        .withColumn(
            "status", F.when(F.col("n_conflicts") == 0, "stored").otherwise("failed")
        )
    )
