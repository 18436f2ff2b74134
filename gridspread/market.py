"""The zones and pairs that a job monitors."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspread.config import DEFAULT_PAIRS, DEFAULT_ZONES
from gridspread.functions.labels import pair_name
from gridspread.operators.joins import broadcast_if_small
from gridspread.sources import schemas

# Up to this many zone codes are inlined in an IN filter, which is pushed down to the file scan.
_MAX_FILTER_ZONES = 200


def _create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan so reading them starts no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class Market:
    """Monitored zones ``(zone, country, market_area)`` and pairs ``(pair_order, zone_a, zone_b)``.

    Each list is counted on first use and broadcast only if it is small.
    """

    def __init__(self, zones: DataFrame, pairs: DataFrame) -> None:
        self._zones = zones
        self._pairs = pairs

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        zones: Iterable[str] = DEFAULT_ZONES,
        pairs: Iterable[tuple[str, str]] = DEFAULT_PAIRS,
    ) -> "Market":
        """Create a market from plain lists. Earlier pairs take precedence in ties."""
        zone_rows = [
            {"zone": zone, "country": None, "market_area": None}
            for zone in dict.fromkeys(zones)
        ]
        pair_rows = [
            {"pair_order": order, "zone_a": a, "zone_b": b}
            for order, (a, b) in enumerate(pairs)
        ]
        return cls(
            _create_local_dataframe(spark, zone_rows, schemas.ZONES),
            _create_local_dataframe(spark, pair_rows, schemas.ZONE_PAIRS),
        )

    def with_zones(self, zones: DataFrame) -> "Market":
        """Return a market with the given zones and the same pairs."""
        return Market(zones, self._pairs)

    def overridden(
        self, zones: Sequence[str] | None, pairs: Sequence[tuple[str, str]] | None
    ) -> "Market":
        """Return a copy with the zones, pairs or both replaced. Any given pairs must reference monitored zones."""
        overrides = Market.of(self._zones.sparkSession, zones or (), pairs or ())
        market = Market(
            overrides._zones if zones else self._zones,
            overrides._pairs if pairs else self._pairs,
        )
        if pairs:
            pair_zones = {zone for pair in pairs for zone in pair}
            monitored_zones = {
                row.zone
                for row in market._zones.where(F.col("zone").isin(pair_zones)).collect()
            }
            if pair_zones - monitored_zones:
                raise ValueError(
                    f"the pairs name zones that are not monitored: {sorted(pair_zones - monitored_zones)}"
                )
        return market

    @cached_property
    def zones(self) -> DataFrame:
        return self.per_zone(self._zones)

    @cached_property
    def pairs(self) -> DataFrame:
        """The deduplicated pairs with their ``spread_pair`` name. Each keeps its lowest ``pair_order``."""
        pairs, (n_listed, n_distinct, _) = self._pairs, self._pair_summary
        if n_distinct < n_listed:
            pairs = pairs.groupBy("zone_a", "zone_b").agg(
                F.min("pair_order").alias("pair_order")
            )
        return self.per_pair(pairs.withColumn("spread_pair", pair_name()))

    @property
    def n_zones(self) -> int:
        return self._zone_summary.n_listed

    @property
    def checksum(self) -> str:
        """A checksum that changes when zones or pairs are added or removed, or pairs are reordered."""
        return f"{self._zone_summary.checksum} {self._pair_summary.checksum}"

    @cached_property
    def _zone_summary(self) -> Row:
        return self._zones.agg(
            F.count("*").alias("n_listed"),
            F.bit_xor(F.xxhash64("zone")).alias("checksum"),
        ).first()

    @cached_property
    def _pair_summary(self) -> Row:
        checksum = F.bit_xor(F.xxhash64(*schemas.ZONE_PAIRS.names)).alias("checksum")
        return self._pairs.agg(
            F.count("*").alias("n_listed"),
            F.count_distinct("zone_a", "zone_b"),
            checksum,
        ).first()

    @cached_property
    def _zone_codes(self) -> list[str]:
        return [row.zone for row in self._zones.select("zone").collect()]

    def per_zone(self, df: DataFrame) -> DataFrame:
        """Broadcast a narrow table with at most one row per monitored zone, if it is small enough."""
        return broadcast_if_small(df, self.n_zones)

    def per_pair(self, df: DataFrame) -> DataFrame:
        """Broadcast a narrow table with at most one row per pair, if it is small enough."""
        return broadcast_if_small(df, self._pair_summary.n_listed)

    def monitored(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``zone`` exactly matches a monitored zone."""
        if self.n_zones <= _MAX_FILTER_ZONES:
            return df.where(F.col("zone").isin(self._zone_codes))
        return df.join(self.zones.select("zone"), "zone", "left_semi").select(
            *df.columns
        )
