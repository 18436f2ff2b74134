"""Best-fit-decreasing packing of token ids into training sequences (Ding et al., 2024)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.arrays import (
    to_list_array,
    to_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
)
from gridspread.llm.rows import annotate, limit_arrow_batch_size
from gridspread.llm.text import iter_batch_slices

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, row_id: long, first_token: long>>"
)


class CapacityTree:
    """Max segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, remaining: int, sequence_id: int) -> None:
        self._sequences.setdefault(remaining, []).append(sequence_id)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as (remaining capacity, sequence id), or return None if nothing fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._n_leaves
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return remaining, sequence_id

    def _set(self, remaining: int, value: int) -> None:
        node = self._n_leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's sequence index using best-fit-decreasing bin packing. Ties keep their input order."""
    tree = CapacityTree(capacity)
    assignments = [0] * len(sizes)
    n_sequences = 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        remaining, assignments[item] = tree.take_tightest(sizes[item]) or (
            capacity,
            n_sequences,
        )
        n_sequences = max(n_sequences, assignments[item] + 1)
        if remaining > sizes[item]:
            tree.add(remaining - sizes[item], assignments[item])
    return assignments


class SequencePacker(NamedTuple):
    """Packs documents (doc_id, ids) into sequences of ``sequence_length`` token ids below ``vocabulary_size``.

    Each partition is packed independently in pools of about ``pool_tokens`` tokens, which avoids a shuffle and
    bounds memory use. Which documents share a sequence depends on the input partitioning and order; no tokens
    are dropped.
    """

    vocabulary_size: int
    sequence_length: int = 2048
    pad_id: int = 0
    pool_tokens: int = 4 << 20

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(
            "<u2" if max(self.vocabulary_size - 1, self.pad_id) < 2**16 else "<u4"
        )

    @property
    def position_type(self) -> np.dtype:
        return np.dtype("<u2" if self.sequence_length <= 2**16 else "<u4")

    def pack(self, encoded_df: DataFrame) -> DataFrame:
        """Pack tokenised documents and return one row per sequence.

        ``input_ids`` and ``position_ids`` are binary matrix rows of ``id_type`` and ``position_type``. Positions
        restart at zero for each segment and are zero in the padding after ``n_tokens``. ``cu_seqlens``
        holds the cumulative segment lengths starting at zero, and ``segments`` records each segment's source.

        Only documents longer than a sequence are split, into full sequences plus a remainder. Rows with null or
        empty ``ids`` are skipped. ``row_id`` distinguishes rows with a duplicate or null ``doc_id``. Other
        columns are ignored.
        """
        limit_arrow_batch_size(encoded_df.sparkSession)
        tokens_df = encoded_df.select(
            F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
        )
        return tokens_df.mapInArrow(
            lambda batches: self._pack_partition(batches), SEQUENCE_SCHEMA
        )

    def write(self, encoded_df: DataFrame, path: str) -> DataFrame:
        """Write the packed sequences to a new Parquet directory and read them back."""
        sequences_df = self.pack(encoded_df)
        write_options = {
            "parquet.enable.dictionary": "false",
            "parquet.block.size": str(32 << 20),
        }
        sequences_df.write.options(**write_options).parquet(path, compression="zstd")
        return encoded_df.sparkSession.read.schema(sequences_df.schema).parquet(path)

    def matrices(self, sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Convert packed sequences, such as one row group, to token id and position matrices for training."""
        return tuple(
            np.frombuffer(b"".join(sequences[name].to_pylist()), dtype).reshape(
                -1, self.sequence_length
            )
            for name, dtype in (
                ("input_ids", self.id_type),
                ("position_ids", self.position_type),
            )
        )

    def unpack(self, sequences_df: DataFrame) -> DataFrame:
        """Reconstruct the documents (doc_id, ids) from packed sequences."""

        def deserialize_ids(binary_rows: pa.Array) -> list:
            ids = np.frombuffer(b"".join(binary_rows.to_pylist()), self.id_type).astype(
                np.int32
            )
            return [
                to_list_array(
                    np.arange(len(binary_rows) + 1) * self.sequence_length, ids
                )
            ]

        def with_segment_ids(segment, index):
            start = F.col("cu_seqlens")[index]
            stop = F.col("cu_seqlens")[index + 1]
            return segment.withField("ids", F.slice("ids", start + 1, stop - start))

        tokens_df = annotate(
            sequences_df, F.col("input_ids"), "ids array<int>", lambda: deserialize_ids
        )
        segments_df = tokens_df.select(
            F.inline(F.transform("segments", with_segment_ids))
        )
        sorted_segments = F.array_sort(F.collect_list(F.struct("first_token", "ids")))
        return (
            segments_df.groupBy("row_id", "doc_id")
            .agg(F.flatten(sorted_segments["ids"]).alias("ids"))
            .drop("row_id")
        )

    def _pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_row_id = next_sequence_id = TaskContext.get().partitionId() << 33
        for pool in self._pools(batches):
            sequences = self._pack_pool(pool, next_row_id, next_sequence_id)
            next_row_id = next_row_id + len(pool)
            next_sequence_id = next_sequence_id + len(sequences)
            yield sequences

    def _pools(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_tokens = [], 0
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["ids"], self.pool_tokens // 8):
                buffer.append(batch[batch_slice])
                n_tokens += len(buffer[-1]) + len(buffer[-1]["ids"].flatten())
                if n_tokens >= self.pool_tokens:
                    yield pa.concat_batches(buffer)
                    buffer, n_tokens = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def _pack_pool(
        self, pool: pa.RecordBatch, first_row_id: int, first_sequence_id: int
    ) -> pa.RecordBatch:
        seq_len = self.sequence_length
        offsets, ids = from_list_array(pool["ids"])
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.vocabulary_size:
            raise ValueError("a token id is null or outside the vocabulary")
        n_segments = -(-np.diff(offsets) // seq_len)
        row_indices = lengths_to_row_indices(n_segments)
        first_tokens = concat_ranges(np.zeros_like(n_segments), n_segments) * seq_len
        sizes = np.minimum(np.diff(offsets)[row_indices] - first_tokens, seq_len)
        assignments = np.array(best_fit_decreasing(sizes.tolist(), seq_len), np.int64)

        order = np.lexsort((-sizes, assignments))
        row_indices = row_indices[order]
        first_tokens = first_tokens[order]
        sizes = sizes[order]
        assignments = assignments[order]
        seq_offsets = run_offsets(assignments)
        token_offsets = lengths_to_offsets(sizes)
        n_sequences = len(seq_offsets) - 1
        stops = token_offsets[1:] - token_offsets[seq_offsets[assignments]]
        input_ids = np.full((n_sequences, seq_len), self.pad_id, self.id_type)
        position_ids = np.zeros((n_sequences, seq_len), self.position_type)
        positions = np.arange(seq_len)
        for seq_index, stop, size, source_start in zip(
            assignments, stops, sizes, offsets[row_indices] + first_tokens
        ):
            input_ids[seq_index, stop - size : stop] = ids[
                source_start : source_start + size
            ]
            position_ids[seq_index, stop - size : stop] = positions[:size]

        seq_indices = np.arange(n_sequences + 1)
        segments = {
            "doc_id": pool["doc_id"].take(row_indices),
            "row_id": first_row_id + row_indices,
            "first_token": first_tokens,
        }
        return pa.record_batch(
            {
                "sequence_id": first_sequence_id + seq_indices[:-1],
                "n_tokens": np.diff(token_offsets[seq_offsets]).astype(np.int32),
                "input_ids": to_binary_array(
                    input_ids, seq_indices * seq_len * input_ids.itemsize
                ).cast(pa.binary()),
                "position_ids": to_binary_array(
                    position_ids, seq_indices * seq_len * position_ids.itemsize
                ).cast(pa.binary()),
                "cu_seqlens": to_list_array(
                    seq_offsets + seq_indices,
                    np.insert(stops, seq_offsets[:-1], 0).astype(np.int32),
                ),
                "segments": to_list_array(
                    seq_offsets, pa.record_batch(segments).to_struct_array()
                ),
            }
        )
