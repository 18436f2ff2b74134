"""Jobs that derive the stored signals and zone statistics from the stored prices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.config import (
    POLL_LOOKBACK,
    REFRESH_LOOKBACK,
    SignalSettings,
    ZoneStatsSettings,
)
from gridspread.functions.times import ALL_TIME, EMPTY_SPAN, Span
from gridspread.jobs.ingest import IngestionResult, ingest_recent
from gridspread.jobs.setup import open_store_from_table
from gridspread.market import Market
from gridspread.operators.signals import signals
from gridspread.operators.spine import Spine, extend_span_with_lookback
from gridspread.operators.zone_stats import load_price_history, zone_stats
from gridspread.sources.schemas import BIGINT, PRICE, TIMESTAMP, schema
from gridspread.sources.scratch import scratch_scope
from gridspread.sources.store import SIGNALS, Store
from gridspread.sources.tables import SnapshotTable, TableSpec

logger = logging.getLogger(__name__)

# The column used to summarize each table's inserted rows in a tick's report.
_SUMMARY_COLUMN_BY_TABLE = {
    "prices": PRICE,
    "signals": "roll_std",
    "zone_stats": "daily_range",
}
# Per timestamp, a hash of the prices, zones, market and settings used by the last batch run or repair of its signals.
SIGNAL_INPUTS = TableSpec(
    "signal_inputs", schema(timestamp=TIMESTAMP, fingerprint=BIGINT), ("timestamp",)
)


def _signal_row_hash() -> Column:
    """Hash the value columns of a signals row. Null flags are included because xxhash64 skips nulls."""
    return F.xxhash64(*SIGNALS.values, *map(F.isnull, SIGNALS.values))


class TickResult(NamedTuple):
    """Result of a scheduled run: the poll result and a summary of inserted rows per table and series."""

    polled: IngestionResult
    gains: DataFrame


@dataclass(frozen=True)
class Derivation:
    """Keeps a store's ``signals`` and ``zone_stats`` in sync with its prices.

    All methods except ``repair_signals`` are insert-only, so a row keeps the values computed
    when it was first written.

    A refresh reads only the prices in its span, which is cheap but truncates window frames, days and
    weeks. With ``full_history`` it also reads the earlier prices needed to match a batch run.
    """

    store: Store
    market: Market
    signal_settings: SignalSettings = SignalSettings()
    stats_settings: ZoneStatsSettings = ZoneStatsSettings()
    full_history: bool = False

    def _spine(self, span: Span, full_history: bool) -> Spine:
        prices = self.store.prices
        settings = self.signal_settings
        read_span = (
            extend_span_with_lookback(prices.read, self.market, span, settings)
            if full_history
            else span
        )
        return Spine(
            prices.read(read_span), self.market, settings, store_zones=span == ALL_TIME
        )

    def _signal_inputs(self) -> SnapshotTable:
        return SnapshotTable(self.store.spark, self.store.location, SIGNAL_INPUTS)

    def _fingerprints(self, spine: Spine) -> DataFrame:
        # A zone's first price adds rows for its pairs at every timestamp, so it must invalidate every fingerprint.
        context = F.lit(
            f"{self.signal_settings} {self.market.checksum} {spine.zones_checksum}"
        )
        return spine.timestamps.withColumn(
            "fingerprint", F.xxhash64("checksum", context)
        )

    def store_signals(self, span: Span = ALL_TIME) -> str:
        """Compute signals for the span, insert rows with new keys and return the load ID."""
        with scratch_scope(self.store.spark):
            spine = self._spine(span, self.full_history)
            table = self.store.signals
            if span != ALL_TIME:
                return table.insert_absent(signals(spine), span)
            if table.has_files():
                # Send existing keys to the tasks that compute their rows to avoid joining the full history.
                flagged = signals(
                    spine, table.stored_keys().withColumn("note", F.lit(True))
                )
                return table.insert_new(flagged.filter(F.isnull("note")))
            load_id = table.insert_new(signals(spine))
            self._signal_inputs().replace(self._fingerprints(spine))
            return load_id

    def store_zone_stats(self, span: Span = ALL_TIME) -> str:
        """Compute zone statistics for the span, insert rows with new keys and return the load ID."""
        with scratch_scope(self.store.spark):
            if self.full_history:
                prices = load_price_history(
                    self.store.prices.read, self.market, span, self.stats_settings
                )
            else:
                prices = self.market.monitored(self.store.prices.read(span))
            compute_stats = partial(zone_stats, prices, self.stats_settings, span)
            # A full run skips existing keys during computation. A refresh is coalesced into a few files instead.
            return self.store.zone_stats.insert_absent(
                compute_stats if span == ALL_TIME else compute_stats(), span
            )

    def refresh_signals(
        self, as_of: datetime, lookback: timedelta = REFRESH_LOOKBACK
    ) -> str:
        return self.store_signals(Span.looking_back(as_of, lookback))

    def refresh_zone_stats(
        self, as_of: datetime, lookback: timedelta = REFRESH_LOOKBACK
    ) -> str:
        return self.store_zone_stats(Span.looking_back(as_of, lookback))

    def refresh(self, span: Span) -> dict[str, str]:
        """Refresh signals, then zone statistics, and return the load IDs by table.

        A failed step is logged and does not block the other; all errors are raised together at the end.
        """
        load_ids, errors = {}, []
        for table_name, step in (
            ("signals", self.store_signals),
            ("zone_stats", self.store_zone_stats),
        ):
            try:
                load_ids[table_name] = step(span)
            except Exception as exc:
                logger.exception("refreshing %s failed", table_name)
                errors.append(exc)
        if errors:
            raise ExceptionGroup("the refresh is incomplete", errors)
        return load_ids

    def tick(
        self,
        feed: DataFrame,
        as_of: datetime,
        poll_lookback: timedelta = POLL_LOOKBACK,
        refresh_lookback: timedelta = REFRESH_LOOKBACK,
    ) -> TickResult:
        """Execute one scheduled run: poll the feed, then refresh the derived tables."""
        poll_result = ingest_recent(self.store, feed, self.market, as_of, poll_lookback)
        load_ids = [
            *poll_result.loads,
            *self.refresh(Span.looking_back(as_of, refresh_lookback)).values(),
        ]

        write_span = Span.looking_back(as_of, max(poll_lookback, refresh_lookback))
        new_prices, new_signals, new_stats = (
            table.read_marked(load_ids, write_span)
            .filter("inserted")
            .select(
                F.lit(table.spec.name),
                *table.spec.key,
                _SUMMARY_COLUMN_BY_TABLE[table.spec.name],
            )
            .toDF("table_name", "timestamp", "series", "value")
            for table in self.store.tables
        )
        insert_summary = (
            new_prices.union(new_signals)
            .union(new_stats)
            .groupBy("table_name", "series")
            .agg(
                F.count("*").alias("n_inserted"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
                F.count("value").alias("n_values"),
                F.avg("value").alias("mean_value"),
            )
        )
        return TickResult(poll_result, insert_summary)

    def repair_signals(
        self, span: Span | None = None, shown: Sequence[str] = tuple(SIGNALS.values)
    ) -> DataFrame:
        """Update signals to match a batch run over all stored prices, as required after a backfill.

        By default, only rows affected by prices added since the last batch run or repair are recomputed.
        If ``span`` is given, all of its rows are recomputed. Returns the written rows, with the previous values
        of the ``shown`` columns in the ``before`` struct, which is null for a new key.
        """
        inputs_table = self._signal_inputs()
        if span is not None:
            inputs_table.replace(inputs_table.read().filter(~span.holds()))
            return self._overwrite(
                self._beside_stored(self._spine(span, full_history=True), span, shown),
                span,
            )
        full_spine = self._spine(ALL_TIME, full_history=False)
        changes = self._overwrite(*self._recompute_stale(full_spine, shown))
        inputs_table.replace(self._fingerprints(full_spine))
        return changes

    def _beside_stored(
        self, spine: Spine, span: Span, shown: Sequence[str]
    ) -> DataFrame:
        """Compute signals, adding a ``note`` with the stored ``shown`` values and ``digest`` for keys in the span."""
        stored_values = F.struct(*shown, _signal_row_hash().alias("digest")).alias(
            "note"
        )
        return signals(
            spine, self.store.signals.read(span).select(*SIGNALS.key, stored_values)
        )

    def _recompute_stale(
        self, spine: Spine, shown: Sequence[str]
    ) -> tuple[DataFrame, Span]:
        """Recompute rows of the full spine affected by changed timestamps, and return them with a covering span."""
        changed = self._fingerprints(spine).join(
            self._signal_inputs().read(), SIGNAL_INPUTS.schema.names, "left_anti"
        )
        if changed.count() == spine.length:
            return self._beside_stored(spine, ALL_TIME, shown), ALL_TIME

        lookback_rows = self.signal_settings.history_rows
        required_timestamps = spine.timestamps_near(
            changed, lookback_rows, lookback_rows
        )
        span = Span.covering(required_timestamps) or EMPTY_SPAN
        prices = self.store.prices.read(span).join(
            required_timestamps, "timestamp", "left_semi"
        )
        subset = self._beside_stored(
            Spine(prices, self.market, self.signal_settings, zones=spine.zones),
            span,
            shown,
        )
        return (
            subset.join(
                spine.timestamps_near(changed, 0, lookback_rows),
                "timestamp",
                "left_semi",
            ),
            span,
        )

    def _overwrite(self, recomputed: DataFrame, span: Span) -> DataFrame:
        updates = recomputed.filter(
            ~_signal_row_hash().eqNullSafe(F.col("note.digest"))
        )
        before = F.col("note").dropFields("digest").alias("before")
        changes = self.store.signals.replace(
            updates.select(*SIGNALS.schema.names, before), span
        )
        # New keys are already visible to readers; insert them so later refreshes do not treat them as missing.
        self.store.signals.insert_new(changes.filter(F.isnull("before")))
        return changes


def derive_from_table(
    spark: SparkSession, table_name: str, market: Market, location: str
) -> Store:
    """Derive missing signals and zone statistics from a catalog prices table, reading it in place.

    The table is validated before anything is written. Later runs pick up any rows added to it.
    """
    job = Derivation(open_store_from_table(spark, location, table_name), market)
    job.store_signals()
    job.store_zone_stats()
    return job.store
