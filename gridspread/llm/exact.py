"""Sort-based exact deduplication using only DataFrame operations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.llm.blocks import ROW_OVERHEAD_BYTES, corpus_bytes
from gridspread.llm.groups import get_shuffle_partitions
from gridspread.llm.rows import select_with_text_hash, filter_by_verdicts
from gridspread.operators.joins import broadcast_if_small
from gridspread.sources.scratch import materialize

MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 128
_MAX_SAMPLES = 1 << 19
_LEADING_BYTES = 16


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces, the common case."""
    return F.regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def find_exact_duplicates(docs: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Sampled bounds range-partition the texts into partitions of about ``range_bytes`` (larger once
    MAX_RANGES is reached). Spark's external sort orders each partition, and every text is compared in full
    with the previous one. Bounds may fall inside a duplicate group, which spreads a skewed group over many
    tasks; runs at partition boundaries are then merged, again by full text. Texts are shuffled once.

    Returns one row per input row: doc_id, keep_id (the group's smallest id), group_size, kept, text_sha256
    (of the normalised text) and text_hash. Exactly one row per group is kept, even among identical rows.
    A null text is treated as empty, a null id sorts last, and other columns are ignored.
    """
    rows = select_with_text_hash(docs)
    n_bytes = corpus_bytes(rows)
    n_ranges = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / range_bytes)
    )
    bounds = _sample_range_bounds(rows, n_bytes, min(n_ranges, MAX_RANGES))
    keyed_rows = _with_content_key(rows).withColumn(
        "range_id", _range_partition_id(_split_key(), bounds)
    )
    runs = materialize(
        _mark_duplicate_runs(keyed_rows.repartitionById(len(bounds) + 1, "range_id")),
        "runs",
    )

    content_window = Window.partitionBy("edge_content")
    boundary_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        "range_id",
        "run",
        F.min("keep_id").over(content_window).alias("whole_keep_id"),
        F.sum("group_size").over(content_window).alias("whole_size"),
        (
            F.row_number().over(
                content_window.orderBy(F.asc_nulls_last("doc_id"), "text_hash")
            )
            == 1
        ).alias("leads"),
    )
    return runs.join(
        broadcast_if_small(boundary_runs, 2 * len(bounds) + 2),
        ["range_id", "run"],
        "left",
    ).select(
        "doc_id",
        F.coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("is_head") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per ``find_exact_duplicates`` group, preserving all columns and the original text."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def _with_content_key(rows: DataFrame) -> DataFrame:
    """Replace text with its normalised bytes and a short sort key: their prefix, then a hash to break ties."""
    normalized_rows = rows.select(
        "doc_id",
        "text_hash",
        collapse_whitespace(F.coalesce("text", F.lit("")))
        .cast("binary")
        .alias("content"),
    )
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"
    )
    return normalized_rows.withColumn(
        "content_key", F.concat(prefix, _hex_hash("content"))
    )


def _split_key() -> Column:
    return F.concat("content_key", _hex_hash("doc_id", "text_hash"))


def _hex_hash(*columns: str) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def _sample_range_bounds(rows: DataFrame, n_bytes: int, n_ranges: int) -> list[str]:
    """Return evenly spaced partition bounds from a bounded sample weighted by row size."""
    n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample_hash = F.pmod(
        F.xxhash64("text_hash", "doc_id"), F.lit(n_bytes // n_samples + 1)
    )
    sample = rows.filter(
        sample_hash < F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES
    )
    keys = (
        _with_content_key(sample)
        .select(_split_key().alias("key"))
        .distinct()
        .orderBy("key")
        .limit(2 * n_samples)
        .collect()
    )
    return (
        sorted({keys[len(keys) * i // n_ranges].key for i in range(1, n_ranges)})
        if keys
        else []
    )


def _range_partition_id(key: Column, bounds: list[str]) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search over a constant array."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_search)


def _mark_duplicate_runs(keyed_rows: DataFrame) -> DataFrame:
    """Label runs of consecutive duplicates. Only the first row of a run at a partition boundary keeps its content."""
    range_window = Window.partitionBy("range_id")
    ordered_window = range_window.orderBy(
        "content_key", "content", F.asc_nulls_last("doc_id"), "text_hash"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_rows = keyed_rows.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "is_head": ~F.col("content").eqNullSafe(
                F.lag("content").over(ordered_window)
            ),
            "first_key": F.first("content_key").over(unbounded_window),
            "last_key": F.last("content_key").over(unbounded_window),
        }
    )
    is_boundary = F.col("content_key").isin(F.col("first_key"), F.col("last_key"))
    projected_rows = flagged_rows.select(
        "doc_id",
        "text_hash",
        "range_id",
        "place",
        "is_head",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("is_head") & is_boundary, F.col("content")).alias("edge_content"),
    )
    run_window = Window.partitionBy("range_id", "run")
    return (
        projected_rows.withColumn(
            "run", F.count_if("is_head").over(range_window.orderBy("place"))
        )
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
        .drop("place")
    )
