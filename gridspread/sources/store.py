"""The data store: the prices table, its two derived tables, and a quarantine table for invalid feed records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridspread.functions.times import ALL_TIME, Span
from gridspread.sources import schemas, views
from gridspread.sources.archive import Archive
from gridspread.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, extend_schema
from gridspread.sources.tables import (
    FILE_BYTES,
    InsertOnlyTable,
    UpsertTable,
    TableSpec,
)

PRICES = TableSpec("prices", schemas.PRICES, ("timestamp", "zone"), time="timestamp")
SIGNALS = TableSpec(
    "signals", schemas.SIGNALS, ("timestamp", "spread_pair"), time="timestamp"
)
ZONE_STATS = TableSpec(
    "zone_stats", schemas.ZONE_STATS, ("timestamp", "zone"), time="timestamp"
)
SIGNAL_REPAIRS = TableSpec(
    "signal_repairs",
    extend_schema(schemas.SIGNALS, revision=BIGINT),
    SIGNALS.key,
    SIGNALS.time,
)
QUARANTINE = TableSpec(
    "feed_quarantine",
    extend_schema(
        schemas.PRICE_FEED,
        timestamp=TIMESTAMP,
        price_eur_mwh=DOUBLE,
        status=STRING,
        filed_at=TIMESTAMP,
    ),
    ("arrival_seq",),
    time="filed_at",
)


class SignalsTable(InsertOnlyTable):
    """The signals table. A refresh never updates existing rows, but an explicit repair can override them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, SIGNALS)
        self._repairs = UpsertTable(spark, location, SIGNAL_REPAIRS)

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        original_df = super().read(span)
        if not self._repairs.has_files():
            return original_df
        repairs_df = self._repairs.read(span).drop("revision")
        return original_df.join(repairs_df, list(SIGNALS.key), "left_anti").unionByName(
            repairs_df
        )

    def replace(self, rows: DataFrame, span: Span = ALL_TIME) -> DataFrame:
        """Upsert the ``rows`` within ``span`` as repairs and return the written rows."""
        written_df = self._repairs.supersede(rows, span)
        views.refresh(self.spark, self.path)
        return written_df

    def count_files(self) -> int:
        return super().count_files() + self._repairs.count_files()

    def compact(self, target_file_bytes: int = FILE_BYTES) -> list[str]:
        obsolete_folders = super().compact(target_file_bytes) + self._repairs.compact(
            target_file_bytes
        )
        views.refresh(self.spark, self.path)
        return obsolete_folders


class Store:
    """The tables under one location. Opening a store creates missing tables and leaves existing ones unchanged.

    A new store can seed its prices from the ``start_from`` archive, which is read in place rather than copied.
    The archive is recorded in the table metadata, so the location alone is enough to reopen the store.
    """

    def __init__(
        self, spark: SparkSession, location: str, start_from: Archive | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.prices = InsertOnlyTable(spark, location, PRICES, start_from)
        self.signals = SignalsTable(spark, location)
        self.zone_stats = InsertOnlyTable(spark, location, ZONE_STATS)

    @property
    def tables(self) -> tuple[InsertOnlyTable, ...]:
        return self.prices, self.signals, self.zone_stats

    @cached_property
    def quarantine(self) -> InsertOnlyTable:
        """Rejected feed records with their raw text and the rejection reason in ``status``."""
        return InsertOnlyTable(self.spark, self.location, QUARANTINE)

    def expose(self) -> None:
        """Register ``prices``, ``signals`` and ``zone_stats`` as temporary views in this session."""
        for table in self.tables:
            table.expose()
