"""Per-job state for deduplicating prices across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from gridspread.functions.times import Span
from gridspread.market import Market
from gridspread.operators.feed import get_first_arrivals, get_valid_records
from gridspread.sources.schemas import BIGINT, PRICES, extend_schema
from gridspread.sources.scratch import materialize
from gridspread.sources.tables import InsertOnlyTable, TableSpec


class DeduplicatedPrices(InsertOnlyTable):
    """Stores the first valid feed record for each timestamp and zone, with its ``arrival_seq``."""

    def __init__(
        self, spark: SparkSession, location: str, name: str, market: Market
    ) -> None:
        spec = TableSpec(
            name,
            extend_schema(PRICES, arrival_seq=BIGINT),
            ("timestamp", "zone"),
            time="timestamp",
        )
        super().__init__(spark, location, spec)
        self._market = market

    def absorb(self, batch_df: DataFrame) -> tuple[DataFrame, Span | None]:
        """Validate and deduplicate raw records, then insert those with new keys.

        Returns all deduplicated records, including those with existing keys, and their time span.
        """
        deduped_df = materialize(
            get_first_arrivals(get_valid_records(batch_df, self._market)), "delivery"
        )
        span = Span.covering(deduped_df)
        if span is not None:
            self.insert_absent(deduped_df, span)
        return deduped_df, span
