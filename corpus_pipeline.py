"""Corpus preprocessing: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory, and processes the full
output of the previous stage. All but the last only filter rows. A null or empty text is scored like any
text with no informative terms; such texts are duplicates of each other, so one is kept and encoded as
just the EOS token id. Duplicate rows are reduced to one. Empty input produces empty output.
"""

import argparse
import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.llm.decontamination import drop_contaminated
from gridspread.llm.exact import drop_exact_duplicates
from gridspread.llm.jaccard import drop_near_duplicates
from gridspread.llm.pieces import PieceModel
from gridspread.llm.queries import (
    TOXICITY_THRESHOLD,
    read_dataset,
    read_training_labels,
)
from gridspread.llm.rows import materialize_job_result
from gridspread.llm.toxicity import drop_toxic, fit_toxicity_model
from gridspread.session import build_session
from gridspread.sources.files import Journal
from gridspread.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled documents in ``sf_dir``."""
    model = fit_toxicity_model(
        read_dataset(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates (five-word-shingle Jaccard similarity >= 0.75)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's doc_id, SentencePiece ids, token count, and whether decoding restores its text."""
    encoded_df = PieceModel().encode(
        docs.withColumn("text", F.coalesce("text", F.lit(""))), and_decode=True
    )
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_job_result(
            spark, functools.partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write each stage's output to its own directory and print its document count. Reruns skip completed stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the datasets documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    docs = read_dataset(spark, args.data, "documents")
    for name, stage in STAGES:
        journal = Journal(spark, f"{args.output}/{name}/_journal")
        if not journal.newest():
            version_dir = f"edition-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, args.data).write.parquet(
                    f"{args.output}/{name}/{version_dir}"
                )
            journal.append(folder=version_dir)
        path = f"{args.output}/{name}/{journal.newest()['folder']}"
        docs = spark.read.parquet(path)
        print(f"{name}: {docs.count()} documents in {path}")


if __name__ == "__main__":
    main()
