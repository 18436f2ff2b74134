"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridspread.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A job that updates tables under ``location`` after each micro-batch.

    State is kept in those tables rather than in a state store, because data can arrive years late
    and no watermark could safely evict it. ``process`` is idempotent, so a micro-batch that Spark
    replays after a restart causes no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Batch IDs increase monotonically."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        If ``every`` is set, trigger immediately and then at that interval. Otherwise, process the
        available input and stop.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        checkpoint = f"{self.location}/checkpoints/{type(self).__name__}"
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()
