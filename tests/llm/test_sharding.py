"""Tests for shard lookup table balance and stability, and for sharded writes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridspread.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import records


@pytest.mark.parametrize(
    "n_shards, n_slots", [(1, 2), (7, 7), (3, 101), (100, TABLE_SLOTS)]
)
def test_slot_counts_differ_by_at_most_one(n_shards, n_slots):
    slots_per_shard = Counter(build_lookup_table(range(n_shards), n_slots))
    assert sorted(slots_per_shard) == list(range(n_shards))
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(shard for shard in reversed(range(50)) if shard != 17)
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after))
        < 0.01 * TABLE_SLOTS
    )


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), (range(8), 7), ([0], 1), ([0], 49)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    assignments_df = assign_shards(
        spark.range(40_000).select(
            F.col("id").alias("doc_id"), F.lit("same").alias("text")
        ),
        8,
    )
    assert (
        "Exchange hashpartitioning"
        not in assignments_df._jdf.queryExecution().executedPlan().toString()
    )
    assert all(
        4700 < n_docs < 5300
        for (n_docs,) in records(build_shard_manifest(assignments_df), "n_docs")
    )


def test_every_row_is_written_once_to_its_assigned_shard(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    lookup_table = build_lookup_table([3, 5, 9], 101)
    stored_df = write_shards(docs_df, str(tmp_path / "shards"), [3, 5, 9], 101)
    assert sorted(stored_df.columns) == sorted(docs_df.columns)
    assert records(stored_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert all(
        shard == lookup_table[slot]
        for slot, shard in records(stored_df, "slot", "shard")
    )
    reassigned_df = assign_shards(docs_df.repartition(2), [9, 5, 3], 101)
    assert records(build_shard_manifest(stored_df)) == records(
        build_shard_manifest(reassigned_df)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 4).collect() == []
    )
