"""Training data sampling and the holdout split used to evaluate model-based operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.llm.rows import select_with_text_hash, materialize_small
from gridspread.operators.joins import broadcast_if_small


def held_out() -> Column:
    """Return whether the row is in the holdout set (the 25% of ids excluded from training); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most ``max_examples`` documents, sampled by a hash of their id.

    Null labels are ignored, and a document labelled both 0 and 1 counts as 1. Each id yields one example,
    using its lexicographically greatest text.
    """
    rows = select_with_text_hash(docs)
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
    )
    doc_labels = materialize_small(
        doc_labels.join(rows.select("doc_id").distinct(), "doc_id"), "labels"
    )
    sample_hash = F.xxhash64("doc_id")
    candidates = doc_labels.filter(
        F.pmod(sample_hash, F.lit(doc_labels.count() + 1)) < 2 * max_examples
    )
    sampled_labels = broadcast_if_small(
        candidates.orderBy(sample_hash, "doc_id").limit(max_examples), max_examples
    )
    return (
        rows.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
