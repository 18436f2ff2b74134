"""Tests for the built-in corpus queries on sample data: parity with reference SQL or held-out accuracy."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridspread.llm import queries, queries_sql
from gridspread.llm.labelled import held_out
from gridspread.llm.packing import SequencePacker
from gridspread.llm.pieces import PieceModel
from gridspread.llm.queries import read_dataset
from tests.support import assert_same_rows, records


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "near_duplicate_groups",
        "near_duplicate_links",
        "repeated_passages",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for dataset in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {dataset} AS FROM read_parquet('{medium_dir}/{dataset}.parquet')"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_fold(spark, medium_dir, query, label):
    scored_df = query(spark, medium_dir).join(
        read_dataset(spark, medium_dir, "labels"), "doc_id"
    )
    rows = records(scored_df, "doc_id", "held_out", label, "predicted")
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2) for row in rows)
    for class_label in (0, 1):
        is_correct = [
            predicted == class_label
            for _, is_held_out, actual, predicted in rows
            if is_held_out and actual == class_label
        ]
        assert sum(is_correct) >= 0.8 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    read_dataset(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_dataset(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert records(queries.toxicity_scores(spark, tmp_path)) == records(
        queries.toxicity_scores(spark, small_dir)
    )


def test_language_predictions_are_accurate_on_held_out_fold(spark, medium_dir):
    predictions_df = queries.predict_languages(spark, medium_dir).filter("held_out")
    rows = records(
        predictions_df.join(read_dataset(spark, medium_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(actual == predicted for actual, predicted in rows) >= 0.97 * len(rows) > 0
    )


def test_round_trip_digests_match_sentencepiece(spark, small_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=PieceModel().proto
    )

    def compute_digests(text):
        token_ids = reference_tokenizer.encode(text, add_eos=True)
        payloads = " ".join(map(str, token_ids)), reference_tokenizer.decode(token_ids)
        return len(token_ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    docs = records(read_dataset(spark, small_dir, "documents"), "doc_id", "text")
    assert records(queries.piece_round_trip(spark, small_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]


def test_packed_sequences_decode_to_original_corpus(spark, small_dir):
    model = PieceModel()
    decoded_df = model.decode(
        SequencePacker(model.vocabulary_size).unpack(
            queries.build_packed_sequences(spark, small_dir)
        )
    )
    docs_df = read_dataset(spark, small_dir, "documents")
    assert records(decoded_df, "doc_id", "decoded") == records(
        docs_df, "doc_id", "text"
    )


def test_every_document_is_assigned_to_one_shard(spark, small_dir):
    assignments_df = queries.shard_placement(spark, small_dir)
    assert records(assignments_df, "doc_id") == records(
        read_dataset(spark, small_dir, "documents"), "doc_id"
    )
