"""A corpus hash-partitioned into bounded-size blocks, for operators that make multiple passes over the documents.

Texts are compressed and shuffled once. Block assignment and row order depend only on the data, so every
pass, and every task retry after an executor failure, sees the same blocks.
"""

import math
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridspread.llm.groups import group_by_bucket
from gridspread.llm.rows import select_with_text_hash, limit_arrow_batch_size
from gridspread.llm.text import iter_batch_slices, to_utf8_bytes

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 32


class Blocks(NamedTuple):
    """Blocks of (doc_id, text_hash, text) rows, each sorted by doc_id and text_hash. Null text is treated as empty."""

    groups: GroupedData
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        limit_arrow_batch_size(docs.sparkSession)
        df = select_with_text_hash(docs)
        n_bytes = corpus_bytes(df)
        n_blocks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_bytes / block_bytes),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks)).cast(
            "int"
        )
        df = df.withColumns(
            {"block": block_id, "text": F.arrow_udf(_compress_texts, "binary")("text")}
        )
        return cls(group_by_bucket(df, "block", n_blocks), n_blocks, n_bytes)

    def apply(self, func, schema: str) -> DataFrame:
        """Call ``func(block_id, rows)`` for each block."""
        return self.groups.applyInArrow(
            lambda key, rows: func(key[0].as_py(), _decompress_rows(rows)), schema
        )

    def apply_with(self, other_groups: GroupedData, func, schema: str) -> DataFrame:
        """Cogroup with ``other_groups`` by block ID and call ``func(block_id, rows, other)`` for each block."""
        cogroups = self.groups.cogroup(other_groups)
        return cogroups.applyInArrow(
            lambda key, rows, other: func(
                key[0].as_py(), _decompress_rows(rows), other
            ),
            schema,
        )


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a fixed overhead per row."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.concat_arrays(
        pa.array(map(compress, to_utf8_bytes(texts[batch])), pa.binary())
        for batch in iter_batch_slices(texts)
    )


def _decompress_rows(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, to_utf8_bytes(rows["text"])),
        pa.binary(),
    )
    return rows.select(["doc_id", "text_hash"]).append_column(
        "text", texts.view(pa.string())
    )
