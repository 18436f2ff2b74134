"""Streaming jobs that incrementally update summary tables, recomputing only the keys a micro-batch affects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions.numeric import value_range
from gridspread.functions.times import (
    DAY,
    HOUR,
    Span,
    hour_start,
    shift_timestamp,
    utc_day,
)
from gridspread.jobs.measurements import MeasurementTable
from gridspread.market import Market
from gridspread.operators.fundamentals import CAPACITY, FLOWS, LINK, hourly_utilisation
from gridspread.operators.prices import nullify_non_finite_prices, filter_finite_prices
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PRICE,
    PRICES,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from gridspread.sources.scratch import materialize
from gridspread.sources.tables import (
    InsertOnlyTable,
    UpsertTable,
    SnapshotTable,
    TableSpec,
)
from gridspread.streaming.first_prices import DeduplicatedPrices
from gridspread.streaming.job import StreamJob

DAILY_PRICES = TableSpec(
    "daily_prices",
    schema(
        zone=STRING,
        day=DATE,
        n_prices=BIGINT,
        daily_min=DOUBLE,
        daily_max=DOUBLE,
        daily_range=DOUBLE,
        daily_mean=DOUBLE,
        n_negative=BIGINT,
        revision=BIGINT,
    ),
    ("zone", "day"),
    time="day",
)
UTILISATION = TableSpec(
    "hourly_utilisation",
    schema(
        from_zone=STRING,
        to_zone=STRING,
        hour_start=TIMESTAMP,
        n_flows=BIGINT,
        mean_flow_mw=DOUBLE,
        capacity_mw=DOUBLE,
        utilisation=DOUBLE,
        revision=BIGINT,
    ),
    (*LINK, "hour_start"),
    time="hour_start",
)

_QUOTE_SCHEMA = schema(
    spread_pair=STRING,
    timestamp=TIMESTAMP,
    price_a=DOUBLE,
    price_b=DOUBLE,
    spread_value=DOUBLE,
)
BOARD = TableSpec(
    "spread_board",
    extend_schema(_QUOTE_SCHEMA, n_spreads_24h=BIGINT, low_24h=DOUBLE, high_24h=DOUBLE),
    ("spread_pair",),
)
BOARD_PRICES = TableSpec(
    "board_prices", PRICES, ("timestamp", "zone"), time="timestamp"
)


class DailyPrices(StreamJob):
    """Maintains daily price summaries per zone from raw feed records in arrival order. Late prices update their day."""

    def __init__(self, spark: SparkSession, location: str, market: Market) -> None:
        super().__init__(spark, location)
        self.days = UpsertTable(spark, location, DAILY_PRICES)
        self._prices = DeduplicatedPrices(spark, location, "summarised_prices", market)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df, span = self._prices.absorb(batch_df)
        if span is None:
            return
        span = span.widened_to(DAY)
        join_keys = list(DAILY_PRICES.key)
        affected_keys = deduped_df.select("zone", utc_day().alias("day")).distinct()
        summary_df = (
            filter_finite_prices(self._prices.read(span))
            .groupBy("zone", utc_day().alias("day"))
            .agg(
                F.count("*").alias("n_prices"),
                F.min(PRICE).alias("daily_min"),
                F.max(PRICE).alias("daily_max"),
                value_range(PRICE).alias("daily_range"),
                F.avg(PRICE).alias("daily_mean"),
                F.count_if(F.col(PRICE) < 0).alias("n_negative"),
            )
        )
        self.days.upsert(
            summary_df.join(affected_keys, join_keys).withColumn(
                "revision", F.lit(batch_id)
            ),
            span,
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("revision")


class LinkUtilisation(StreamJob):
    """Maintains hourly utilisation per link from flow and capacity reports that arrive and are revised in any order."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.hours = UpsertTable(spark, location, UTILISATION)
        self._flows = MeasurementTable(spark, location, FLOWS)
        self._capacity = MeasurementTable(spark, location, CAPACITY)

    @staticmethod
    def combine(flows_df: DataFrame, capacity_df: DataFrame) -> DataFrame:
        """Union the flow and capacity streams into this job's single input, so they share a checkpoint."""
        tagged_df = capacity_df.withColumn("dataset", F.lit(CAPACITY.name))
        return flows_df.withColumn("dataset", F.lit(FLOWS.name)).unionByName(
            tagged_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        span = Span.covering(batch_df)
        if span is None:
            return
        span = span.widened_to(HOUR)
        for table in (self._flows, self._capacity):
            table.load(batch_df.filter(F.col("dataset") == table.spec.name), span)

        # An hour with no remaining flows is written with null metrics, as a tombstone for its previous row.
        affected_keys = batch_df.select(
            *LINK, hour_start().alias("hour_start")
        ).distinct()
        utilisation_df = hourly_utilisation(
            self._flows.read(span), self._capacity.read(span)
        )
        updates_df = affected_keys.join(utilisation_df, list(UTILISATION.key), "left")
        self.hours.upsert(updates_df.withColumn("revision", F.lit(batch_id)), span)

    def result(self) -> DataFrame:
        return self.hours.read().filter(F.col("n_flows").isNotNull()).drop("revision")


def _find_pairs_to_refresh(
    batch_spreads_df: DataFrame, board_df: DataFrame
) -> DataFrame:
    """Return the pairs with an incoming spread in their latest 24-hour window, bounded by ``since`` and ``newest``."""
    return (
        batch_spreads_df.groupBy("spread_pair")
        .agg(F.max("timestamp").alias("delivered"))
        .join(board_df, "spread_pair", "left")
        .withColumn("newest", F.greatest("delivered", "timestamp"))
        .withColumn("since", shift_timestamp("newest", -DAY))
        .filter(F.col("delivered") > F.col("since"))
        .select("spread_pair", "since", "newest")
    )


def _build_board_rows(spreads_df: DataFrame) -> DataFrame:
    """Aggregate spreads into one board row per pair, over the window given by the ``since`` and ``newest`` columns."""
    return (
        spreads_df.filter(
            (F.col("timestamp") > F.col("since"))
            & (F.col("timestamp") <= F.col("newest"))
        )
        .groupBy("spread_pair")
        .agg(
            *(
                F.max_by(name, "timestamp").alias(name)
                for name in _QUOTE_SCHEMA.names
                if name != "spread_pair"
            ),
            F.count("*").alias("n_spreads_24h"),
            F.min("spread_value").alias("low_24h"),
            F.max("spread_value").alias("high_24h"),
        )
    )


class SpreadBoard(StreamJob):
    """Maintains each pair's latest spread and 24-hour low and high, queryable in SQL as ``spread_board``.

    Accepts out-of-order prices. A late, older price can change the low and high but not the latest spread.
    """

    def __init__(self, spark: SparkSession, location: str, market: Market) -> None:
        super().__init__(spark, location)
        self.market = market
        self.board = SnapshotTable(spark, location, BOARD)
        self.board.expose()
        self._prices = InsertOnlyTable(spark, location, BOARD_PRICES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        span = Span.covering(batch_df)
        if span is None:
            return
        self._prices.insert_absent(nullify_non_finite_prices(batch_df), span)
        affected_df = self._prices.read(span).join(
            batch_df.select("timestamp").distinct(), "timestamp", "left_semi"
        )
        board_df = self.board.read(before=batch_id)
        stale_pairs_df = materialize(
            _find_pairs_to_refresh(
                compute_pair_spreads(affected_df, self.market), board_df
            ),
            "due-pairs",
        )

        refresh_span = Span.covering(
            stale_pairs_df.select(
                F.explode(F.array("since", "newest")).alias("timestamp")
            )
        )
        if refresh_span is not None:
            stale_pairs_df = self.market.per_pair(stale_pairs_df)
            spreads_df = compute_pair_spreads(
                self._prices.read(refresh_span), self.market
            ).join(stale_pairs_df, "spread_pair")
            self.board.replace(
                board_df.join(stale_pairs_df, "spread_pair", "left_anti").unionByName(
                    _build_board_rows(spreads_df)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.board.read()
