"""Streaming jobs that log runs of consecutive events, extending open runs across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions.times import Span
from gridspread.operators.runs import find_negative_price_runs, find_poll_outages
from gridspread.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from gridspread.sources.scratch import materialize
from gridspread.sources.tables import UpsertTable, SnapshotTable, TableSpec
from gridspread.streaming.job import StreamJob

NEGATIVE_RUNS = TableSpec(
    "negative_price_runs",
    schema(
        zone=STRING,
        start_timestamp=TIMESTAMP,
        end_timestamp=TIMESTAMP,
        n_rows=BIGINT,
        min_price=DOUBLE,
        mean_price=DOUBLE,
        closed_at=TIMESTAMP,
    ),
    ("zone", "start_timestamp"),
    time="start_timestamp",
)
OUTAGES = TableSpec(
    "poll_outages",
    schema(
        zone=STRING,
        first_failure=TIMESTAMP,
        last_failure=TIMESTAMP,
        n_failures=BIGINT,
        first_error=STRING,
        first_request_id=BIGINT,
    ),
    ("zone", "first_failure"),
    time="first_failure",
)


class _RunLog(StreamJob):
    """A run log keyed by zone and start time. Each zone's open run is carried over to the next micro-batch."""

    def __init__(self, spark: SparkSession, location: str, runs: TableSpec) -> None:
        super().__init__(spark, location)
        self.log = UpsertTable(
            spark,
            location,
            TableSpec(
                runs.name,
                extend_schema(runs.schema, revision=BIGINT),
                runs.key,
                runs.time,
            ),
        )
        self._unfinished = SnapshotTable(
            spark,
            location,
            TableSpec(f"unfinished_{runs.name}", runs.schema, ("zone",)),
        )

    def _record(self, runs: DataFrame, open_runs: DataFrame, batch_id: int) -> None:
        span = Span.covering(runs, self.log.spec.time)
        if span is not None:
            self.log.upsert(runs.withColumn("revision", F.lit(batch_id)), span)
            self._unfinished.replace(open_runs, batch_id)

    def result(self) -> DataFrame:
        return self.log.read().drop("revision")


class NegativePriceLog(_RunLog):
    """Runs of negative prices, from prices in time order. A run that is still going on has no ``closed_at``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, NEGATIVE_RUNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        runs = materialize(
            find_negative_price_runs(batch_df, self._unfinished.read(before=batch_id)),
            "runs",
        )
        self._record(runs, runs.filter(F.col("closed_at").isNull()), batch_id)


class FeedHealth(_RunLog):
    """Logs price source outages per zone. Expects the request log in time order."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, OUTAGES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outages = materialize(
            find_poll_outages(batch_df, self._unfinished.read(before=batch_id)),
            "outages",
        )
        latest = outages.groupBy("zone").agg(
            F.max_by(F.struct(*outages.columns), "first_failure").alias("outage")
        )
        self._record(outages, latest.select("outage.*"), batch_id)
