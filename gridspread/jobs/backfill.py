"""Backfill price history in chunks of one local calendar month."""

import itertools
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.config import MARKET_TIME_ZONE
from gridspread.functions.times import Span, epoch_micros, utc_day, to_local_time
from gridspread.jobs.ingest import IngestionResult, quarantine
from gridspread.market import Market
from gridspread.operators.feed import filter_valid, deduplicate_for_load, validate_span
from gridspread.sources.scratch import materialize
from gridspread.sources.store import Store


def month_bounds(
    start: datetime, end: datetime, time_zone: str = MARKET_TIME_ZONE
) -> list[datetime]:
    """Return the chunk boundaries: ``start``, each local month start strictly inside the range, and ``end``."""
    if epoch_micros(start) >= epoch_micros(end):
        raise ValueError(f"the range from {start} to {end} is empty")
    bounds = [start.astimezone(ZoneInfo(time_zone))]
    while bounds[-1] < end:
        year_offset, month = divmod(bounds[-1].month, 12)
        bounds.append(
            datetime(
                bounds[-1].year + year_offset, month + 1, 1, tzinfo=ZoneInfo(time_zone)
            )
        )
    return [*bounds[:-1], end]


def backfill(
    store: Store,
    feed_df: DataFrame,
    market: Market,
    start: datetime,
    end: datetime,
    time_zone: str = MARKET_TIME_ZONE,
    chunks_per_commit: int = 12,
) -> DataFrame:
    """Load prices in ``[start, end)`` and return a report for each zone and chunk that had records.

    The feed is parsed once and invalid records are quarantined. Chunks within a commit are loaded in
    parallel. An interruption loses at most the in-progress commit, and a rerun inserts only missing rows.
    """
    bounds = month_bounds(start, end, time_zone)
    span = Span.between(start, end)
    records_df = materialize(
        deduplicate_for_load(validate_span(feed_df, market, span)), "backfill"
    )
    quarantine(store, records_df)
    commit_ranges = itertools.pairwise([*bounds[:-1][::chunks_per_commit], end])
    load_results = tuple(
        store.prices.insert_absent(
            filter_valid(records_df), Span.between(*commit_range)
        )
        for commit_range in commit_ranges
    )

    local_date = utc_day(to_local_time("timestamp", time_zone))
    chunk_index = (
        (F.year(local_date) - bounds[0].year) * 12
        + F.month(local_date)
        - bounds[0].month
    )
    report_df = IngestionResult(store, records_df, span, load_results).report(
        chunk=chunk_index
    )
    chunk_bounds = F.array(
        *(F.timestamp_micros(F.lit(epoch_micros(bound))) for bound in bounds)
    )
    return report_df.select(
        "zone",
        chunk_bounds[F.col("chunk")].alias("chunk_start"),
        chunk_bounds[F.col("chunk") + 1].alias("chunk_end"),
        *report_df.drop("zone", "chunk").columns,
    )
