"""Read the input datasets with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridspread.market import Market
from gridspread.sources import schemas


class MarketData:
    """Reader for the datasets in ``folder``, each stored as a Parquet file or directory named ``<name>.parquet``.

    Datasets are loaded lazily, so ``folder`` only needs to contain the ones a job reads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    @cached_property
    def market(self) -> Market:
        return Market(
            self.read("zones", schemas.ZONES),
            self.read("zone_pairs", schemas.ZONE_PAIRS),
        )

    @cached_property
    def prices(self) -> DataFrame:
        return self.read("prices", schemas.PRICES)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read("price_feed", schemas.PRICE_FEED)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("feed_requests", schemas.FEED_REQUESTS)

    @cached_property
    def intraday(self) -> DataFrame:
        return self.read("intraday_prices", schemas.INTRADAY_PRICES)

    @cached_property
    def flows(self) -> DataFrame:
        return self.read("link_flows", schemas.LINK_FLOWS)

    @cached_property
    def capacity(self) -> DataFrame:
        return self.read("link_capacity", schemas.LINK_CAPACITY)

    @cached_property
    def generation(self) -> DataFrame:
        return self.read("zone_generation", schemas.ZONE_GENERATION)
