"""Predefined corpus queries. Each runs one operator with its default settings on a directory of datasets.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text), each as a Parquet file or directory named ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.llm.decontamination import PositionalIndex
from gridspread.llm.exact import find_exact_duplicates, collapse_whitespace
from gridspread.llm.jaccard import jaccard_join
from gridspread.llm.labelled import held_out
from gridspread.llm.language import fit_language_model
from gridspread.llm.packing import SequencePacker
from gridspread.llm.pieces import PieceModel
from gridspread.llm.quality import fit_rule_ensemble
from gridspread.llm.sharding import write_shards
from gridspread.llm.substrings import remove_repeated_passages
from gridspread.llm.toxicity import fit_toxicity_model
from gridspread.sources.scratch import new_location

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_dataset(spark, data_dir, "labels").filter(~held_out())


def build_packed_sequences(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token training sequences, write them to ``location`` and read them back."""
    model = PieceModel()
    encoded_df = model.encode(read_dataset(spark, data_dir, "documents"))
    return SequencePacker(model.vocabulary_size).write(
        encoded_df, location or new_location(spark, "sequences")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard_join(
        read_dataset(spark, data_dir, "documents"), count_links=False
    ).drop("text_hash")


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same groups as ``near_duplicate_groups``, plus each document's number of direct links."""
    return jaccard_join(read_dataset(spark, data_dir, "documents")).drop("text_hash")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = PieceModel().encode(
        read_dataset(spark, data_dir, "documents"), and_decode=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    return remove_repeated_passages(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(collapse_whitespace(F.col("kept_text"))), 256).alias(
            "kept_sha256"
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and which document to keep."""
    return find_exact_duplicates(read_dataset(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the rules that fired."""
    docs_df = read_dataset(spark, data_dir, "documents")
    scored_df = fit_rule_ensemble(docs_df, read_training_labels(spark, data_dir)).score(
        docs_df
    )
    return _apply_threshold(scored_df, QUALITY_THRESHOLD, "fired_rules")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out fold."""
    docs_df = read_dataset(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs_df.filter(~held_out())).predict(docs_df)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its most informative terms and the training examples that voted."""
    docs_df = read_dataset(spark, data_dir, "documents")
    scored_df = fit_toxicity_model(
        docs_df, read_training_labels(spark, data_dir)
    ).score(docs_df)
    return _apply_threshold(scored_df, TOXICITY_THRESHOLD, "terms", "evidence")


def shard_placement(
    spark: SparkSession, data_dir: str, location: str | None = None, n_shards: int = 64
) -> DataFrame:
    """Write the corpus to ``location`` in shards and return each document's slot and shard assignment."""
    docs_df = read_dataset(spark, data_dir, "documents")
    return write_shards(
        docs_df, location or new_location(spark, "shards"), n_shards
    ).select("doc_id", "slot", "shard")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    index = PositionalIndex.build(read_dataset(spark, data_dir, "documents"))
    return index.contamination(read_dataset(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def _apply_threshold(
    scored_df: DataFrame, threshold: float, *explanation_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *explanation_cols,
    )
