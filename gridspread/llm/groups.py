"""Numbered groups of bounded size, and batched record shuffles between them.

One Spark row per word window is too expensive for operators that process every window. They shuffle
batches instead: a single row (with the PARCEL schema) holds all records sent from one group to another.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gridspread.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    decompress_array,
    run_offsets,
    compress_array,
)

MAX_FAN_OUT = 8192
MAX_TASKS = 1 << 16
PARCEL = "sender int, receiver int, runs binary, records binary"
_PARCEL_FIELDS = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "runs": pa.binary(),
        "records": pa.binary(),
    }
)
_RUN = np.dtype([("sender", "<i4"), ("receiver", "<i4"), ("length", "<i4")])
_GROUPS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_by_bucket(rows: DataFrame, bucket_col: str, n_groups: int) -> GroupedData:
    """Group by a bucket id below ``n_groups``, assigning buckets round-robin to a task count that scales with it."""
    n_tasks = max(
        get_shuffle_partitions(rows.sparkSession),
        min(math.ceil(n_groups / _GROUPS_PER_TASK), MAX_TASKS),
    )
    return rows.repartitionById(min(n_groups, n_tasks), bucket_col).groupBy(bucket_col)


class RecordShuffle(NamedTuple):
    """Shuffles records to ``n_receivers`` groups in compressed batches.

    The first field of a record must be a 32-bit integer. It is delta-encoded, so it compresses well when ascending.

    Each sender emits at most about MAX_FAN_OUT batches; otherwise batches would shrink to single records on a
    large corpus. With more receivers, batches target ranges of receivers and are repartitioned in later stages.
    """

    record: np.dtype
    n_receivers: int

    def send(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Pack records into batches. The records must already be sorted by receiver."""
        offsets = run_offsets(receivers)
        runs = np.empty(len(offsets) - 1, _RUN)
        runs["sender"], runs["receiver"], runs["length"] = (
            sender,
            receivers[offsets[:-1]],
            np.diff(offsets),
        )
        return self._pack(sender, runs, records, self._strides()[0])

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Shuffle the batches from all senders and group them by receiver."""
        for prev_stride, stride in itertools.pairwise(self._strides()):
            rekeyed_batches = batches.withColumn(
                "sender", (F.col("sender") / (prev_stride // stride)).cast("int")
            )
            batches = rekeyed_batches.groupBy("sender", "receiver").applyInArrow(
                self._forwarder(stride), PARCEL
            )
        return group_by_bucket(batches, "receiver", self.n_receivers)

    def open(self, batches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack received batches into parallel arrays of sender ids and records, ordered by sender."""
        runs, records = self._unpack(batches)
        return np.repeat(runs["sender"], runs["length"]), records

    def _strides(self) -> list[int]:
        """Return the number of receivers per batch at each shuffle stage."""
        n_shuffles = next(
            n for n in itertools.count(1) if MAX_FAN_OUT**n >= self.n_receivers
        )
        return [
            math.ceil(self.n_receivers ** (1 / n_shuffles)) ** n_remaining
            for n_remaining in reversed(range(n_shuffles))
        ]

    def _forwarder(self, stride: int):
        def repack_batches(batches: pa.Table) -> pa.Table:
            runs, records = self._unpack(batches)
            order = np.argsort(runs["receiver"], kind="stable")
            records = records[
                concat_ranges(
                    lengths_to_offsets(runs["length"])[order], runs["length"][order]
                )
            ]
            return self._pack(
                batches["sender"][0].as_py(), runs[order], records, stride
            )

        return repack_batches

    def _pack(
        self, sender: int, runs: np.ndarray, records: np.ndarray, stride: int
    ) -> pa.Table:
        destinations = runs["receiver"] // stride
        offsets = lengths_to_offsets(runs["length"])
        delta_field = self.record.names[0]
        batches = []
        for start, stop in itertools.pairwise(run_offsets(destinations)):
            encoded_records = records[offsets[start] : offsets[stop]].copy()
            encoded_records[delta_field][1:] = np.diff(encoded_records[delta_field])
            batches.append(
                (
                    sender,
                    destinations[start],
                    compress_array(runs[start:stop]),
                    compress_array(encoded_records),
                )
            )
        return pa.Table.from_pylist(
            [dict(zip(_PARCEL_FIELDS.names, batch)) for batch in batches],
            _PARCEL_FIELDS,
        )

    def _unpack(self, batches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs = [np.empty(0, _RUN)]
        records = [np.empty(0, self.record)]
        delta_field = self.record.names[0]
        for batch in batches.sort_by("sender").to_pylist():
            runs.append(decompress_array(batch["runs"], _RUN))
            records.append(decompress_array(batch["records"], self.record))
            records[-1][delta_field] = np.cumsum(
                records[-1][delta_field], dtype=np.uint32
            )
        return np.concatenate(runs), np.concatenate(records)
