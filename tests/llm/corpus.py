"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' intermediate and output column names, plus one name that needs quoting.
COLLIDING_COLUMN_NAMES = "row block text_hash content count draw label kept score ids slot shard terms word_count a.b".split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnoé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x" * 70_000),
    (9005, generate_text(-1, 60_000)),
    (9006, "nul\x00inside, no break, ▁marker, 漢字 and 😀"),
    *[(9007, generate_text(9007, 70))] * 3,
    (9008, generate_text(9008, 60)),
    (9008, generate_text(9009, 60)),
    (None, generate_text(9008, 60)),
    (None, None),
    (-(2**63), "12345 !!!"),
]


def documents(
    spark: SparkSession, rows: list[tuple], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra string columns and colliding names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    colliding_columns = {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(3)
        .withColumns(colliding_columns)
    )


def labels(spark: SparkSession, label_col: str, rows: list[tuple]) -> DataFrame:
    doc_ids, values = ([row[index] for row in rows] for index in range(2))
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                label_col: pa.array(values, pa.int32()),
            }
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, matching ``tests.support.records``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
