"""Tests for sequence packing: best fit against a linear search, and lossless round trips through Parquet."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gridspread.llm.packing import SequencePacker, best_fit_decreasing
from gridspread.llm.pieces import PieceModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import records


def make_encoded_df(spark, rows):
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "ids": [ids for _, ids in rows],
    }
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    return spark.createDataFrame(pa.table(columns, schema)).coalesce(2)


@settings(deadline=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        np.bincount(np.array(best_fit_decreasing(sizes, capacity), int), sizes)
    ) == sorted(loads)


@pytest.mark.parametrize("vocabulary_size", [2**16, 200_000])
def test_documents_round_trip_through_written_matrices(
    spark, tmp_path, vocabulary_size
):
    rng = random.Random(0)
    lengths = [*(rng.randint(1, 40) for _ in range(600)), 63, 64, 65, 128, 20_000]
    rows = [
        (doc_id, rng.choices(range(vocabulary_size), k=length))
        for doc_id, length in enumerate(lengths)
    ]
    rows += [rows[0], (0, [0, 0]), (None, [vocabulary_size - 1])]
    packer = SequencePacker(
        vocabulary_size, sequence_length=64, pad_id=7, pool_tokens=4000
    )
    sequences = packer.write(
        make_encoded_df(spark, [*rows, (900, []), (901, None)]),
        str(tmp_path / "packed"),
    )
    assert records(packer.unpack(sequences)) == sort_rows(rows)

    table = pq.read_table(tmp_path / "packed")
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
    assert sum(map(len, table["segments"].to_pylist())) == sum(
        -(-len(ids) // 64) for _, ids in rows
    )
    assert sum(table["n_tokens"].to_pylist()) > 0.98 * 64 * len(table)
    for ids, positions, bounds in zip(
        *packer.matrices(table), table["cu_seqlens"].to_pylist()
    ):
        expected_positions = [
            position for length in np.diff(bounds) for position in range(length)
        ]
        assert positions.tolist() == expected_positions + [0] * (64 - bounds[-1])
        assert set(ids[bounds[-1] :].tolist()) <= {7}


def test_encoded_edge_case_texts_round_trip_through_packing(spark):
    model = PieceModel()
    packer = SequencePacker(model.vocabulary_size)
    tokens = model.encode(documents(spark, EDGE_CASE_ROWS))
    assert records(packer.unpack(packer.pack(tokens))) == records(
        tokens, "doc_id", "ids"
    )


@pytest.mark.parametrize("rows", [[], [(1, []), (2, None)]])
def test_input_without_tokens_returns_no_sequences(spark, tmp_path, rows):
    assert (
        SequencePacker(10)
        .write(make_encoded_df(spark, rows), str(tmp_path / "packed"))
        .collect()
        == []
    )


@pytest.mark.parametrize("ids", [[70_000], [1, None]])
def test_rejects_out_of_range_or_null_token_ids(spark, ids):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        SequencePacker(32_000).pack(make_encoded_df(spark, [(1, ids)])).collect()
