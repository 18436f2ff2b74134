"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed to one representative.
2. Two sets can only match if they share one of their rarest shingles (prefix filtering). All sets containing such
   a shingle go to one candidate pool, keyed by their smallest set id. Most documents share none and are pruned here.
3. Each pool is compared in size-banded tiles; see ``jaccard_tiles``.
4. The resulting links (matching pairs) are merged into connected components. No step emits a row per pair.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from gridspread.llm.blocks import BLOCK_BYTES, Blocks
from gridspread.llm.components import connected_components
from gridspread.llm.count_min import CountMin
from gridspread.llm.jaccard_tiles import Tiling
from gridspread.llm.rows import (
    repartition_for_write,
    filter_by_verdicts,
    materialize_job_result,
    materialize_small,
)
from gridspread.llm.text import FOLDED_WORDS, Words, hash_word_windows
from gridspread.operators.joins import salted_lookup
from gridspread.sources.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, row_id long, digest binary, n_shingles long, "
    "n_unshared long, shingles binary, prefix array<long>"
)
_SKETCH_CELLS_PER_BYTE = 2
_N_PIVOTS = 16


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    tile_sets: int = 1024,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``shingle_words`` words is a single shingle; a text that is null or has no words
    has no shingles and matches nothing. Other columns are ignored.

    Returns one row per input row: doc_id, text_hash, n_shingles, component_id (the component's smallest
    doc_id), component_size, kept (true for exactly one row per component, which has that id) and n_links,
    the number of other rows it matches directly. Counting links requires comparing all pairs of distinct
    near-duplicates. With ``count_links=False`` that column is omitted and pairs already known to be connected
    are skipped, making the cost roughly linear in the component size rather than quadratic.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    tiling = Tiling(Fraction(threshold).limit_denominator(10**6), tile_sets)

    def run_join() -> DataFrame:
        profiles = materialize(
            _build_profiles(
                Blocks.of(docs, block_bytes), shingle_words, tiling.threshold
            ),
            "shingles",
        )
        classes = materialize_small(
            _build_equivalence_classes(profiles), "shingle-classes"
        )
        sets = profiles.filter(F.size("prefix") > 0).withColumnRenamed(
            "row_id", "set_id"
        )
        links = _find_similarity_links(
            _assign_candidate_pools(classes, sets, tiling), sets, tiling, count_links
        )
        return repartition_for_write(
            _build_document_results(profiles, classes, links, count_links)
        )

    return materialize_job_result(docs.sparkSession, run_join, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one document per ``jaccard_join`` component, preserving all columns."""
    return filter_by_verdicts(
        docs, jaccard_join(docs, shingle_words, threshold, count_links=False)
    )


def _shingle_sets(texts, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, FOLDED_WORDS)
    word_hashes = words.hashes()
    shingles = hash_word_windows(word_hashes, shingle_words)
    sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            sets.append(doc_shingles[run_offsets(doc_shingles)[:-1]])
        else:
            short_doc_shingles = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:stop].tobytes())]
                if stop > start
                else []
            )
            sets.append(np.array(short_doc_shingles, np.uint64))
    return sets


def _build_profiles(
    blocks: Blocks, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build one profile per document. Shingles are stored only for match candidates, once per block and digest."""
    sketch = CountMin.sized(blocks, 1, _SKETCH_CELLS_PER_BYTE)

    def profile_block(block_id: int, rows: pa.Table, counters: pa.Table) -> pa.Table:
        sets = _shingle_sets(rows["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        frequencies = np.split(
            sketch.estimate(np.concatenate(sets), counters),
            lengths_to_offsets(sizes)[1:-1],
        )
        row_ids = block_id << 32 | np.arange(len(rows))
        digests, prefixes, seen = [], [], set()
        for row_id, shingles, frequency in zip(row_ids, sets, frequencies):
            digest = (
                xxhash.xxh3_128_digest(shingles.tobytes())
                if len(shingles)
                else row_id.tobytes()
            )
            prefixes.append(
                shingles[:0]
                if digest in seen
                else _shared_prefix(shingles, frequency, threshold)
            )
            digests.append(digest)
            seen.add(digest)
        candidate_shingles = [
            shingles.tobytes() if len(prefix) else None
            for shingles, prefix in zip(sets, prefixes)
        ]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "row_id": row_ids,
                "digest": digests,
                "n_shingles": sizes,
                "n_unshared": [
                    np.count_nonzero(frequency == 1) for frequency in frequencies
                ],
                "shingles": pa.array(candidate_shingles, pa.binary()),
                "prefix": to_list_array(
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    np.concatenate(prefixes).view(np.int64),
                ),
            }
        )

    counters = sketch.merged(
        blocks, lambda rows: np.concatenate(_shingle_sets(rows["text"], shingle_words))
    )
    return blocks.apply_with(counters, profile_block, _PROFILE_SCHEMA)


def _shared_prefix(
    shingles: np.ndarray, frequency: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Take the rarest shingles, one more than a matching set can miss, then drop those unique to this document."""
    max_missing = (
        len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    prefix_indices = np.argsort(frequency, kind="stable")[: max_missing + 1]
    return shingles[prefix_indices[frequency[prefix_indices] > 1]]


def _build_equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its representative row id, row count and first document."""
    return profiles.groupBy("digest").agg(
        F.min("row_id").alias("set_id"),
        F.min("n_shingles").alias("n_shingles"),
        F.min("n_unshared").alias("n_unshared"),
        F.count("*").alias("weight"),
        F.min(
            F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "row_id")
        ).alias("first"),
    )


def _assign_candidate_pools(
    classes: DataFrame, sets: DataFrame, tiling: Tiling
) -> DataFrame:
    """Return the candidate classes with their sorted ``pools``. Every matching pair shares at least one pool."""
    postings = (
        sets.select("set_id", "n_shingles", "n_unshared", "prefix")
        .join(classes, "set_id", "left_semi")
        .select(
            "set_id",
            "n_shingles",
            "n_unshared",
            F.posexplode("prefix").alias("place", "shingle"),
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        F.min("set_id").alias("host"),
        F.min("n_shingles").alias("least_size"),
    )
    # Positional filter: if this is a pair's rarest shared shingle, only it and later shingles can overlap.
    numerator, denominator = tiling.threshold.as_integer_ratio()
    max_overlap = F.col("n_shingles") - F.col("n_unshared") - F.col("place")
    # Depends only on the shingle, so all its postings go to the same pool regardless of each set's other shingles.
    is_hot_key = (F.col("n_holders") > tiling.tile_sets // 4).alias("is_crowd")
    assignments = materialize_small(
        salted_lookup(
            postings, shingle_stats.filter("n_holders > 1"), "shingle", F.col("set_id")
        )
        .filter(
            max_overlap * (numerator + denominator)
            >= (F.col("n_shingles") + F.col("least_size")) * numerator
        )
        .select("set_id", "host", is_hot_key)
        .distinct(),
        "visits",
    )
    # Small candidate groups are hashed into shared pools of about one tile; a large group gets a dedicated pool.
    n_assignments = assignments.count()
    host_hash = F.shiftrightunsigned(F.xxhash64("host"), 8)
    pool_id = F.when(F.col("is_crowd"), host_hash).otherwise(
        host_hash % max(1, math.ceil(n_assignments / tiling.tile_sets))
    )
    pools = assignments.groupBy("set_id").agg(
        F.sort_array(F.collect_set(pool_id)).alias("pools")
    )
    return materialize_small(
        classes.drop("digest", "first").join(pools, "set_id"), "pools"
    )


def _find_similarity_links(
    candidates: DataFrame, sets: DataFrame, tiling: Tiling, count_links: bool
) -> DataFrame:
    assignments = tiling.seats(candidates)
    if count_links:
        return materialize_small(
            tiling.compare(
                assignments.withColumn("passive", F.lit(False)), sets, count_links
            ),
            "links",
        )

    # In multi-tile cells, first compare every set with a few pivots, including the set with the fewest unshared
    # shingles. Each pool's largest resulting component is its core, whose members need no further mutual comparison.
    central_set_id = F.min_by("set_id", F.struct("n_unshared", "set_id")).alias(
        "typical"
    )
    cell_stats = assignments.groupBy("cell").agg(
        F.count("*").alias("n_seats"), central_set_id
    )
    large_cell_rows = salted_lookup(
        assignments, cell_stats, "cell", F.col("set_id")
    ).filter(F.col("n_seats") > tiling.capacity())
    is_pivot = (F.pmod(F.xxhash64("set_id"), F.col("n_seats")) < _N_PIVOTS) | (
        F.col("set_id") == F.col("typical")
    )
    pivot_links = materialize_small(
        tiling.compare(
            large_cell_rows.withColumn("passive", ~is_pivot), sets, count_links
        ),
        "links",
    )
    core_roots = pivot_links.groupBy("pool").agg(
        F.mode("root", deterministic=True).alias("core_root")
    )
    core_links = salted_lookup(pivot_links, core_roots, "pool", F.col("set_id")).filter(
        "root = core_root"
    )
    core_members = core_links.select(
        "pool", "set_id", F.lit(True).alias("passive")
    ).distinct()
    assignments = assignments.join(core_members, ["pool", "set_id"], "left").fillna(
        False
    )
    return pivot_links.union(
        materialize_small(tiling.compare(assignments, sets, count_links), "links")
    )


def _build_document_results(
    profiles: DataFrame, classes: DataFrame, links: DataFrame, count_links: bool
) -> DataFrame:
    components = connected_components(
        links.select("set_id", "root").toDF("node", "other")
    )
    classes = classes.join(components.toDF("set_id", "component"), "set_id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_id"))
    component_stats = classes.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("weight").alias("component_size")
    )
    columns = [
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
        (F.col("row_id") == F.col("keeper.row_id")).alias("kept"),
    ]
    if count_links:
        classes = classes.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        columns.append(
            (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
        )
    enriched_classes = salted_lookup(
        classes, component_stats, "component", F.col("set_id")
    )
    rows = profiles.select("doc_id", "text_hash", "row_id", "digest")
    return salted_lookup(rows, enriched_classes, "digest", F.col("row_id")).select(
        "doc_id", "text_hash", *columns
    )
