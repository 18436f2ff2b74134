"""Exact comparison of shingle sets in size-banded tiles, pre-filtered by a bitmap bound on their overlap.

Band ``b`` covers set sizes with bit length ``b``. A set is also replicated to the lower bands that cover
sizes it could match, and each pair is evaluated in the band of its smaller set. A link (matching pair) is
counted in the first pool that contains both sets.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.llm.arrays import (
    iter_bounded_slices,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from gridspread.llm.rows import materialize_small
from gridspread.operators.joins import broadcast_if_small, salted_lookup

LINKS = "pool long, set_id long, root long, n_links long"
_TILE_SHINGLES = 1 << 20
_BITS_PER_SHINGLE = 4


class Tiling(NamedTuple):
    """Tiled set comparison, configured by the minimum similarity of a link and the target maximum sets per tile."""

    threshold: Fraction
    tile_sets: int

    def seats(self, sets: DataFrame) -> DataFrame:
        """Explode sets (set_id, n_shingles, weight, pools) to one row per set and ``cell``, a (pool, band) pair."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        bands = F.sequence(
            F.length(F.bin(min_match_size)), F.length(F.bin("n_shingles"))
        )
        return (
            sets.select("*", F.posexplode("pools").alias("n_earlier", "pool"))
            .withColumns(
                {
                    "pools": F.slice("pools", 1, F.col("n_earlier") + 1),
                    "band": F.explode(bands),
                }
            )
            .withColumn("cell", F.col("pool") * 64 + F.col("band"))
        )

    def capacity(self) -> Column:
        """Return the number of sets per tile for the row's cell, which is smaller for bands of long texts."""
        max_sets_by_size = F.expr(f"shiftright({_TILE_SHINGLES}L, int(cell % 64))")
        return F.greatest(F.least(max_sets_by_size, F.lit(self.tile_sets)), F.lit(1))

    def compare(
        self, assignments: DataFrame, sets: DataFrame, count_links: bool
    ) -> DataFrame:
        """Compare the sets assigned to each cell, skipping pairs where both are ``passive``.

        Returns one row per task and matched set, with a ``root`` it is connected to and, if ``count_links``,
        the total weight of its matches in that task. Each task holds two tiles, regardless of cell size.
        """
        is_passive = F.col("passive")
        tile_counts = assignments.groupBy("cell").agg(
            F.ceil(F.count_if(~is_passive) / self.capacity()).alias("n_active"),
            F.ceil(F.count_if(is_passive) / self.capacity()).alias("n_passive"),
        )
        n_active = F.col("n_active")
        n_passive = F.col("n_passive")
        tile_hash = F.xxhash64("set_id", "cell")
        tile_id = F.when(is_passive, n_active + F.pmod(tile_hash, n_passive)).otherwise(
            F.pmod(tile_hash, n_active)
        )
        n_partners = (
            F.when(is_passive, n_active)
            .otherwise(n_active + n_passive)
            .alias("n_partners")
        )
        tile_assignments = materialize_small(
            salted_lookup(assignments, tile_counts, "cell", F.col("set_id"))
            .filter(n_active > 0)
            .select(
                "cell",
                "set_id",
                "weight",
                *["pools"] * count_links,
                tile_id.alias("tile"),
                n_partners,
            ),
            "tiles",
        )
        tile_pair_rows = (
            sets.select("set_id", "shingles")
            .join(
                (
                    tile_assignments
                    if count_links
                    else broadcast_if_small(tile_assignments, tile_assignments.count())
                ),
                "set_id",
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
            )
            .withColumns(
                {
                    "low_tile": F.least("tile", "partner"),
                    "high_tile": F.greatest("tile", "partner"),
                }
            )
            .drop("partner", "n_partners")
        )
        threshold = self.threshold
        return tile_pair_rows.groupBy("cell", "low_tile", "high_tile").applyInArrow(
            lambda key, rows: _meet(key, rows, threshold, count_links), LINKS
        )


def _meet(
    key: tuple, rows: pa.Table, threshold: Fraction, count_links: bool
) -> pa.Table:
    """Compare sets pairwise across two tiles, or within a single tile."""
    cell, low_tile, high_tile = (part.as_py() for part in key)
    rows = rows.sort_by([("tile", "ascending"), ("set_id", "ascending")])
    size_limit = 1 << cell % 64
    sets = ShingleSets.of(rows["shingles"].to_pylist(), size_limit * _BITS_PER_SHINGLE)
    weights = rows["weight"].to_numpy()
    pool_prefixes = (
        from_list_array(rows["pools"].combine_chunks()) if count_links else None
    )
    n_low = np.count_nonzero(rows["tile"].to_numpy() == low_tile)
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for probe in range(n_low):
        candidates = np.arange(probe + 1 if low_tile == high_tile else n_low, len(rows))
        if not count_links:
            candidates = candidates[roots[candidates] != roots[probe]]
        candidates = candidates[
            np.minimum(sets.sizes[probe], sets.sizes[candidates]) < size_limit
        ]
        for overlap_fn in (sets.size_bound, sets.bitmap_bound, sets.intersection):
            if len(candidates):
                overlaps = overlap_fn(probe, candidates)
                union_sizes = sets.sizes[probe] + sets.sizes[candidates] - overlaps
                candidates = candidates[
                    overlaps * threshold.denominator
                    >= union_sizes * threshold.numerator
                ]
        if count_links and len(candidates):
            candidates = candidates[
                _intersection_sizes(*pool_prefixes, probe, candidates) == 1
            ]
        if len(candidates):
            n_links[probe] += weights[candidates].sum()
            n_links[candidates] += weights[probe]
            roots_to_merge = np.append(roots[candidates], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    set_ids = rows["set_id"].to_numpy()
    links = {
        "pool": np.full(len(rows), cell // 64),
        "set_id": set_ids,
        "root": set_ids[roots],
        "n_links": n_links,
    }
    return pa.table(links).filter(n_links > 0)


class ShingleSets(NamedTuple):
    """Non-empty sorted arrays of shingle hashes, with two successively tighter overlap bounds and an exact count."""

    shingles: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, serialized_sets: list[bytes], n_bits: int) -> "ShingleSets":
        shingles = np.frombuffer(b"".join(serialized_sets), "<u8")
        sizes = np.array([len(buffer) // 8 for buffer in serialized_sets])
        n_lanes = max(1, n_bits // 64)
        bitmaps = np.zeros(len(serialized_sets) * n_lanes, np.uint64)
        lanes = (
            lengths_to_row_indices(sizes) * n_lanes
            + (shingles >> 6).view(np.int64) % n_lanes
        )
        np.bitwise_xor.at(bitmaps, lanes, np.uint64(1) << (shingles & 63))
        return cls(
            shingles, lengths_to_offsets(sizes), sizes, bitmaps.reshape(-1, n_lanes)
        )

    def size_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return np.minimum(self.sizes[probe], self.sizes[candidates])

    def bitmap_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap from the Hamming distance between bitmaps.

        Every shingle flips one bit, so each differing bit implies a shingle present in only one set.
        """
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return (self.sizes[probe] + self.sizes[candidates] - hamming_distances) // 2

    def intersection(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return _intersection_sizes(self.offsets, self.shingles, probe, candidates)


def _intersection_sizes(
    offsets: np.ndarray, values: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the values that row ``probe`` of a ragged array shares with each candidate row.

    Rows must be sorted and non-empty.
    """
    probe_values = values[offsets[probe] : offsets[probe + 1]]
    sizes = offsets[candidates + 1] - offsets[candidates]
    overlaps = np.empty(len(candidates), np.int64)
    for chunk in iter_bounded_slices(sizes, _TILE_SHINGLES // 8):
        candidate_values = values[
            concat_ranges(offsets[candidates[chunk]], sizes[chunk])
        ]
        is_shared = (
            probe_values.take(
                np.searchsorted(probe_values, candidate_values), mode="clip"
            )
            == candidate_values
        )
        overlaps[chunk] = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[chunk])[:-1], dtype=np.int64
        )
    return overlaps
