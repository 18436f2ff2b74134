"""Parquet file stream sources, and replay of archived tables through them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspread.sources import files
from gridspread.sources.scratch import new_location, scratch_scope
from gridspread.streaming.job import StreamJob

REPLAY_DELIVERIES = 3
FILE_RECORDS = 250_000


class Inbox:
    """A landing directory read as a Parquet stream. Each trigger processes all new files."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        files.make_folder(spark, str(folder))
        self.folder = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, rows: DataFrame) -> None:
        """Append rows, capping records per file so that reads stay parallel even when few tasks wrote the data."""
        rows.write.option("maxRecordsPerFile", FILE_RECORDS).parquet(
            self.folder, mode="append"
        )


def split_into_deliveries(
    rows: DataFrame, order_by: str, n_batches: int = REPLAY_DELIVERIES
) -> list[DataFrame]:
    """Split rows into similar-sized batches by ascending ranges of a non-null integer or timestamp column."""
    sort_key = F.col(order_by).cast("long")
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = (
        rows.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
        or [0] * n_batches
    )
    batches = []
    for upper_bound in upper_bounds[:-1]:
        batches.append(rows.filter(sort_key <= upper_bound))
        rows = rows.filter(sort_key > upper_bound)
    return [*batches, rows]


def replay(
    job: StreamJob,
    archive: DataFrame,
    order_by: str,
    n_batches: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Run a streaming job over an archived table, resuming it for each batch, and return its result."""
    with scratch_scope(job.spark):
        inbox = Inbox(job.spark, new_location(job.spark, "inbox"), archive.schema)
        for batch_df in split_into_deliveries(archive, order_by, n_batches):
            inbox.deliver(batch_df)
            job.drain(inbox.stream)
    return job.result()
