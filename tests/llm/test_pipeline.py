"""Tests for the corpus pipeline using injected cases. Toxic terms are made-up placeholder words."""

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from gridspread.llm.queries import read_dataset
from gridspread.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    labels,
    generate_text,
)
from tests.support import records

LEAKED_TEXT = generate_text(-2, 30)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(10, 130)]
TOXIC_ROWS = [
    (doc_id, f"zorkwit {generate_text(doc_id, 120)} quux quux")
    for doc_id in range(200, 240)
]
INJECTED_ROWS = [
    (300, CLEAN_ROWS[0][1].replace(" ", "\n ")),
    (301, replace_random_words(CLEAN_ROWS[1][1], 1, 2)),
    (302, f"{generate_text(302, 100)} {LEAKED_TEXT.replace(' ', ', ')}"),
    # A clean near-duplicate of a toxic document. It is kept because the original is dropped before deduplication.
    (303, generate_text(200, 120)),
]


def write_datasets(spark, output_dir, rows):
    label_rows = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS[:100]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:30]
    ]
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels(spark, "toxic", label_rows).write.parquet(f"{output_dir}/labels.parquet")
    documents(spark, [(1, LEAKED_TEXT)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_datasets(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_ROWS, *TOXIC_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS],
    )


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, data_dir):
    expected_dropped_ids = {
        "toxicity": [doc_id for doc_id, _ in TOXIC_ROWS],
        "exact_dedup": [300, 9002, 9007, 9007, None, None],
        "jaccard_join": [301],
        "decontamination": [302],
    }
    docs_df = read_dataset(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert [
            doc_id
            for (doc_id,) in records(
                materialize(docs_df.exceptAll(filtered_df), name), "doc_id"
            )
        ] == expected_dropped_ids[name]
        assert filtered_df.count() == docs_df.count() - len(expected_dropped_ids[name])
        docs_df = filtered_df


def test_run_tokenizes_documents_that_pass_all_stages(spark, data_dir):
    result = records(
        corpus_pipeline.run(spark, data_dir), "doc_id", "round_trips", "n_tokens"
    )
    expected_ids = [
        -(2**63),
        *(doc_id for doc_id, _ in CLEAN_ROWS),
        303,
        9001,
        9003,
        9004,
        9005,
        9006,
        9007,
        9008,
        9008,
    ]
    assert [row[:2] for row in result] == [
        (doc_id, doc_id != 9006) for doc_id in expected_ids
    ]
    assert (9001, True, 1) in result


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_datasets(spark, tmp_path, [])).collect() == []
    )


def test_cli_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def select_injected_rows(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id BETWEEN 300 AND 399")

    def fail(spark, docs_df, sf_dir):
        return docs_df.filter("raise_error('disk full') IS NULL")

    argv = ["--data", data_dir, "--output", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", select_injected_rows), ("second", fail)]
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        corpus_pipeline.main(argv, spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail), ("second", corpus_pipeline.tokenize)],
    )
    corpus_pipeline.main(argv, spark)
    assert f"second: {len(INJECTED_ROWS)} documents" in capsys.readouterr().out
