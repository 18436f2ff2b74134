"""Streaming jobs that append each alert exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.config import WIDE_SPREAD_THRESHOLD, SignalSettings
from gridspread.functions.labels import trade_direction
from gridspread.functions.times import Span
from gridspread.market import Market
from gridspread.operators.signals import screen_pairs
from gridspread.operators.spine import Spine
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    PRICES,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from gridspread.sources.tables import InsertOnlyTable, SnapshotTable, TableSpec
from gridspread.streaming.first_prices import DeduplicatedPrices
from gridspread.streaming.job import StreamJob

_KEY = ("timestamp", "spread_pair")
_SPREAD_SCHEMA = schema(timestamp=TIMESTAMP, spread_pair=STRING, spread_value=DOUBLE)

CANDIDATES = TableSpec(
    "arbitrage_candidates",
    extend_schema(
        _SPREAD_SCHEMA, z_score=DOUBLE, persistent=BOOLEAN, trade_direction=STRING
    ),
    _KEY,
    time="timestamp",
)
FRAME_PRICES = TableSpec("frame_prices", PRICES, ("timestamp", "zone"))
ALERTS = TableSpec(
    "spread_alerts",
    extend_schema(_SPREAD_SCHEMA, trade_direction=STRING, trigger_seq=BIGINT),
    _KEY,
    time="timestamp",
)


class ArbitrageCandidates(StreamJob):
    """Appends the same arbitrage candidates that batch screening produces.

    Expects prices in time order, with all prices for a timestamp in one micro-batch. Prices for the last few
    timestamps are kept as state, so rolling windows and persistence checks work across micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        market: Market,
        settings: SignalSettings = SignalSettings(),
    ) -> None:
        super().__init__(spark, location)
        self.market = market
        self.settings = settings
        self.candidates = InsertOnlyTable(spark, location, CANDIDATES)
        self._carried = SnapshotTable(spark, location, FRAME_PRICES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        span = Span.covering(batch_df)
        if span is None:
            return
        spine = Spine(
            self._carried.read(before=batch_id).unionByName(batch_df),
            self.market,
            self.settings,
        )
        candidates_df = (
            screen_pairs(spine)
            .filter("arb_candidate")
            .withColumn("trade_direction", trade_direction())
        )
        self.candidates.insert_absent(candidates_df, span)

        lookback_df = spine.timestamps.filter(
            F.col("slot") >= spine.length - self.settings.history_rows
        )
        self._carried.replace(
            spine.prices.join(spine.per_slot(lookback_df), "timestamp", "left_semi"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.candidates.read()


class ThresholdAlerts(StreamJob):
    """Alerts on a spread exceeding the threshold as soon as both prices arrive, regardless of the delay between them.

    Expects raw feed records in arrival order. Duplicates and corrections neither trigger nor retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        market: Market,
        threshold: float = WIDE_SPREAD_THRESHOLD,
    ) -> None:
        super().__init__(spark, location)
        self.market = market
        self.threshold = threshold
        self.alerts = InsertOnlyTable(spark, location, ALERTS)
        self._prices = DeduplicatedPrices(spark, location, "alert_prices", market)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df, span = self._prices.absorb(batch_df)
        if span is None:
            return
        affected_df = self._prices.read(span).join(
            deduped_df.select("timestamp").distinct(), "timestamp", "left_semi"
        )
        alerts_df = compute_pair_spreads(
            affected_df, self.market, ["arrival_seq"]
        ).filter(F.abs("spread_value") > self.threshold)
        alert_cols = {
            "trade_direction": trade_direction(),
            "trigger_seq": F.greatest("arrival_seq_a", "arrival_seq_b"),
        }
        self.alerts.insert_absent(alerts_df.withColumns(alert_cols), span)

    def result(self) -> DataFrame:
        return self.alerts.read()
