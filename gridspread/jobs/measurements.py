"""Stored tables of intraday prices, flows, capacity and generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions.times import ALL_TIME, Span
from gridspread.operators.feed import get_first_arrivals
from gridspread.operators.fundamentals import Measurement
from gridspread.operators.prices import nullify_non_finite_prices
from gridspread.sources import schemas
from gridspread.sources.tables import InsertOnlyTable, UpsertTable, TableSpec

INTRADAY_PRICES = TableSpec(
    "intraday_prices", schemas.PRICES, ("timestamp", "zone"), time="timestamp"
)


def load_intraday_prices(
    spark: SparkSession, location: str, reports: DataFrame
) -> InsertOnlyTable:
    """Insert intraday prices with new keys. As with day-ahead prices, the first report wins."""
    table = InsertOnlyTable(spark, location, INTRADAY_PRICES)
    table.insert_absent(get_first_arrivals(nullify_non_finite_prices(reports)))
    return table


class MeasurementTable(UpsertTable):
    """The latest report per key for one dataset. Loads are idempotent and order-independent."""

    def __init__(
        self, spark: SparkSession, location: str, measurement: Measurement
    ) -> None:
        spec = TableSpec(
            measurement.name,
            measurement.schema,
            ("timestamp", *measurement.series),
            time="timestamp",
        )
        super().__init__(spark, location, spec, version="arrival_seq")
        self.measurement = measurement

    def load(self, reports: DataFrame, span: Span = ALL_TIME) -> None:
        """Upsert reports by key; an older report never replaces a newer one."""
        self.upsert(self.measurement.current(reports), span)

    def summary(self, reports: DataFrame) -> DataFrame:
        """Return the number of input ``reports`` and statistics on the stored rows for each series."""
        series_cols = list(self.measurement.series)
        value_col = self.measurement.value
        counts = reports.groupBy(*series_cols).agg(
            F.count_distinct("arrival_seq").alias("n_reports")
        )
        stored_stats = (
            self.read()
            .groupBy(*series_cols)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(value_col)).alias("n_null"),
                F.sum(value_col).alias("sum_mw"),
                F.max("timestamp").alias("last_timestamp"),
            )
        )
        joined = counts.join(stored_stats, series_cols).withColumnsRenamed(
            dict(zip(series_cols, ("zone", "detail")))
        )
        return joined.select(F.lit(self.spec.name).alias("dataset"), "*")
