"""Streaming ingestion of the raw feed, and the live service built on it."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridspread.config import REFRESH_LOOKBACK
from gridspread.functions.numeric import zero_if_null
from gridspread.functions.times import EMPTY_SPAN, Span, to_micros
from gridspread.jobs.account import RunAccount
from gridspread.jobs.derive import Derivation
from gridspread.jobs.ingest import validate_and_quarantine_feed, store_prices
from gridspread.market import Market
from gridspread.operators.feed import PRICE_KEY, filter_valid
from gridspread.operators.joins import side
from gridspread.sources.files import Journal
from gridspread.sources.schemas import PRICE
from gridspread.sources.store import Store
from gridspread.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class FeedIngest(StreamJob):
    """Stores the first valid record per key, however late it arrives, and quarantines invalid records.

    Expects raw feed records in arrival order. If ``account`` is set, updates its run metrics and logs per-zone counts.
    """

    def __init__(
        self, store: Store, market: Market, account: RunAccount | None = None
    ) -> None:
        super().__init__(store.spark, store.location)
        self.store = store
        self.market = market
        self.account = account

    def ingest(self, batch_df: DataFrame) -> Span | None:
        """Ingest a micro-batch and return the time span of its valid records, or None if there are none."""
        records = validate_and_quarantine_feed(self.store, batch_df, self.market)
        span = Span.covering(filter_valid(records))
        runs = self.account and self.account.enter_records(records, span)
        if span is not None:
            store_prices(self.store, records, span)
        if runs and logger.isEnabledFor(logging.INFO):
            zone_counts = (
                self.account.read(runs)
                .groupBy("zone")
                .sum("n_offered", "n_rejected", "n_inserted")
            )
            for counts in zone_counts.orderBy("zone").toLocalIterator():
                logger.info("%s: %d offered, %d rejected, %d inserted", *counts)
        return span

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest(batch_df)

    def result(self) -> DataFrame:
        return self.store.prices.read()


class LiveService(FeedIngest):
    """Ingests each micro-batch, then refreshes signals and zone statistics up to the latest stored price.

    Using event time instead of processing time makes replays deterministic. The span of a failed
    refresh is persisted in the store and retried with every micro-batch until it succeeds.
    """

    def __init__(
        self,
        derivation: Derivation,
        lookback: timedelta = REFRESH_LOOKBACK,
        account: RunAccount | None = None,
    ) -> None:
        super().__init__(derivation.store, derivation.market, account)
        self.derivation = derivation
        self.lookback = lookback
        self._failures = Journal(self.spark, f"{self.location}/failed_refreshes")
        self._keeps_running = False
        self._newest: int | None = None

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query. With ``every`` set, a failed refresh is logged and retried; otherwise the query fails."""
        self._keeps_running = every is not None
        return super().start(stream, every)

    def _refresh_span(self, batch_span: Span | None = None) -> Span | None:
        """Return the lookback window ending at the latest stored price, scanning only from the high-water mark on."""
        known_timestamps = [
            ts
            for ts in (self._newest, batch_span and batch_span.end - 1)
            if ts is not None
        ]
        stored_span = Span.covering(
            self.store.prices.read(Span(max(known_timestamps, default=None)))
        )
        if stored_span is None:
            return None
        self._newest = stored_span.end - 1
        return Span(self._newest - to_micros(self.lookback), stored_span.end)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        current_span = self._refresh_span(self.ingest(batch_df))
        if current_span is None:
            return
        pending_retry = self._failures.newest()
        errors = {}
        for span in dict.fromkeys(
            [Span(**pending_retry), current_span] if pending_retry else [current_span]
        ):
            try:
                self.derivation.refresh(span)
            except ExceptionGroup as error:
                errors[span] = error
        if errors:
            self._failures.append(
                start=min(span.start for span in errors),
                end=max(span.end for span in errors),
            )
            if not self._keeps_running:
                raise ExceptionGroup(
                    "the delivery's refresh failed", list(errors.values())
                )
        elif pending_retry:
            self._failures.append()

    def result(self) -> DataFrame:
        """Return signals in the latest refresh window, with each pair's current prices and zone statistics count."""
        span = self._refresh_span() or EMPTY_SPAN
        prices = self.store.prices.read(span).withColumnRenamed(PRICE, "price")
        has_stats = self.store.zone_stats.read(span).select(
            *PRICE_KEY, F.lit(1).cast("long").alias("stats")
        )
        zone_data = prices.join(has_stats, PRICE_KEY, "full")
        monitored_zones = self.market.per_zone(
            self.market.monitored(prices.select("zone").distinct())
        )

        signals = self.store.signals.read(span).join(self.market.pairs, "spread_pair")
        for suffix in "ab":
            signals = signals.join(
                side(monitored_zones, suffix, [], []), f"zone_{suffix}", "left_semi"
            )
            signals = signals.join(
                side(zone_data, suffix, ["timestamp"], ["price", "stats"]),
                ["timestamp", f"zone_{suffix}"],
                "left",
            )
        n_zone_stats = (zero_if_null("stats_a") + zero_if_null("stats_b")).alias(
            "n_zone_stats"
        )
        return signals.select(
            "timestamp",
            "spread_pair",
            "price_a",
            "price_b",
            n_zone_stats,
            "spread_value",
            "z_score",
        )
