"""A count-min sketch that stays distributed because its width grows with the corpus.

Each block builds a sparse sketch of its own keys. Every sketch row is split into shards; one task per
shard sums the blocks' sketches and sends each block the totals for its cells whose count exceeds one.
Nothing is collected or broadcast.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from gridspread.llm.arrays import hash_to_bucket, mix64, lookup_indices, run_offsets
from gridspread.llm.blocks import Blocks
from gridspread.llm.groups import PARCEL, RecordShuffle

MAX_COUNT = 2**16 - 1
MAX_SHARD_BITS = 24
_CELL_DTYPE = np.dtype([("cell", "<u4"), ("count", "<u2")])


class CountMin(NamedTuple):
    """Sketch layout for ``n_blocks`` blocks: ``depth`` rows of ``n_shards`` shards of ``2 ** shard_bits`` counters."""

    n_blocks: int
    depth: int
    n_shards: int
    shard_bits: int

    @classmethod
    def sized(
        cls, blocks: Blocks, depth: int, cells_per_byte: float, min_shards: int = 4
    ) -> "CountMin":
        width = blocks.n_bytes * cells_per_byte
        shard_bits = min(MAX_SHARD_BITS, int(math.log2(max(1, width / min_shards))))
        return cls(
            blocks.n_blocks, depth, max(1, math.ceil(width / 2**shard_bits)), shard_bits
        )

    @property
    def _to_shards(self) -> RecordShuffle:
        return RecordShuffle(_CELL_DTYPE, self.depth * self.n_shards)

    @property
    def _to_blocks(self) -> RecordShuffle:
        return RecordShuffle(_CELL_DTYPE, self.n_blocks)

    def merged(
        self, blocks: Blocks, key_fn: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Count 64-bit keys across all blocks and return the messages for ``estimate``, grouped by block."""
        sketches = self._to_shards.deliver(
            blocks.apply(lambda block, rows: self._sketch(block, key_fn(rows)), PARCEL)
        )
        return self._to_blocks.deliver(
            sketches.applyInArrow(lambda messages: self._merge(messages), PARCEL)
        )

    def estimate(self, keys: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Estimate corpus counts for a block's keys: upper bounds capped at MAX_COUNT, consistent across blocks."""
        shards, counters = self._to_blocks.open(messages)
        cells = shards.astype(np.int64) << self.shard_bits | counters["cell"]
        estimates = np.full(len(keys), MAX_COUNT, np.uint16)
        active_indices = np.arange(len(keys))
        for row in range(self.depth):
            row_slice = slice(
                *np.searchsorted(
                    shards, [row * self.n_shards, (row + 1) * self.n_shards]
                )
            )
            counts = np.append(counters["count"][row_slice], np.uint16(1))
            row_estimates = counts[
                lookup_indices(self._cells(keys[active_indices], row), cells[row_slice])
            ]
            estimates[active_indices] = np.minimum(
                estimates[active_indices], row_estimates
            )
            active_indices = active_indices[row_estimates > 1]
        return estimates

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = mix64(keys, row)
        shards = hash_to_bucket(hashes, self.n_shards) + row * self.n_shards
        return (
            shards << self.shard_bits
            | hashes.view(np.int64) & (1 << self.shard_bits) - 1
        )

    def _sketch(self, block_id: int, keys: np.ndarray) -> pa.Table:
        messages = []
        for row in range(self.depth):
            sorted_cells = np.sort(self._cells(keys, row))
            offsets = run_offsets(sorted_cells)
            cells = sorted_cells[offsets[:-1]]
            counters = _build_counters(
                cells & (1 << self.shard_bits) - 1, np.diff(offsets)
            )
            messages.append(
                self._to_shards.send(block_id, cells >> self.shard_bits, counters)
            )
        return pa.concat_tables(messages)

    def _merge(self, messages: pa.Table) -> pa.Table:
        block_ids, partial_counters = self._to_shards.open(messages)
        # Accumulate in float32, which avoids overflow and stays exact well beyond MAX_COUNT.
        cells = partial_counters["cell"].astype(np.intp)
        shard_counts = np.zeros(1 << self.shard_bits, np.float32)
        np.add.at(shard_counts, cells, partial_counters["count"].astype(np.float32))
        totals = shard_counts[cells]
        repeated_indices = np.flatnonzero(totals > 1)
        counters = _build_counters(cells[repeated_indices], totals[repeated_indices])
        return self._to_blocks.send(
            messages["receiver"][0].as_py(), block_ids[repeated_indices], counters
        )


def _build_counters(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    counters = np.empty(len(counts), _CELL_DTYPE)
    counters["cell"], counters["count"] = cells, np.minimum(counts, MAX_COUNT)
    return counters
