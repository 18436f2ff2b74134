"""External historical data that a stored table references without copying."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspread.functions.numeric import finite_or_null
from gridspread.sources import files
from gridspread.sources.schemas import DOUBLE


class Archive(NamedTuple):
    """A reference to a catalog ``table``, or to a Parquet ``path`` with its file count and size at registration."""

    table: str | None = None
    path: str | None = None
    n_files: int = 0
    n_bytes: int = 0

    @classmethod
    def of_table(cls, spark: SparkSession, name: str) -> "Archive":
        table_info = spark.catalog.getTable(name)
        parts = (table_info.catalog, *(table_info.namespace or ()), table_info.name)
        return cls(table=".".join(f"`{part}`" for part in parts if part))

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> "Archive":
        return cls(
            None,
            files.qualify_path(spark, path),
            *files.get_file_count_and_size(spark, path),
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the current data, cast it to ``schema`` by column name and replace non-finite values with null."""
        if self.table:
            spark.catalog.refreshTable(self.table)
        df = (
            spark.table(self.table)
            if self.table
            else spark.read.schema(schema).parquet(self.path)
        )
        typed_df = df.select(
            *(
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )
        return typed_df.withColumns(
            {
                field.name: finite_or_null(field.name)
                for field in schema
                if field.dataType == DOUBLE
            }
        )

    def may_have_grown(self, spark: SparkSession) -> bool:
        return bool(self.table) or files.get_file_count_and_size(spark, self.path) != (
            self.n_files,
            self.n_bytes,
        )
