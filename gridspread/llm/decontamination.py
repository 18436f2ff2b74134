"""Benchmark contamination detection using a persisted positional inverted index.

The index is partitioned by document. Each row is a segment: a few megabytes of concatenated documents,
with the positions of each term. This spreads frequent terms across all segments, so neither indexing nor
searching shuffles postings. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased; a null text has no words.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from gridspread.llm.blocks import corpus_bytes
from gridspread.llm.phrases import Phrases, Postings
from gridspread.llm.rows import (
    IDENTITY_COLUMNS,
    broadcast_model,
    select_with_text_hash,
    filter_by_verdicts,
    limit_arrow_batch_size,
)
from gridspread.llm.text import ALPHANUMERIC_WORDS, Words, iter_batch_slices
from gridspread.sources.scratch import materialize, new_location

SEGMENT_SCHEMA = (
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>, "
    "terms array<string>, positions array<array<int>>"
)
# Each segment is several megabytes, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class PositionalIndex:
    """A positional inverted index stored at ``path``, reusable across benchmarks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        limit_arrow_batch_size(spark)
        self.segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> "PositionalIndex":
        """Index every word of ``docs`` into a new directory, by default in the cluster's shared scratch storage."""
        limit_arrow_batch_size(docs.sparkSession)
        path = path or new_location(docs.sparkSession, "index")

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_segment(batch[chunk])
                for batch in batches
                for chunk in iter_batch_slices(batch["text"], segment_bytes)
            )

        select_with_text_hash(docs).mapInArrow(
            build_segments, SEGMENT_SCHEMA
        ).write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def matches(
        self,
        benchmark: DataFrame,
        window_words: int = 10,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return (doc_id, text_hash, item_id, first_word, n_words) for each span matching a benchmark window.

        A window is ``window_words`` consecutive words of an item (item_id, text), or the whole item if it is
        shorter. It matches where its words appear in order with at most ``slop`` intervening words in total;
        zero requires an exact phrase match. Overlapping matches of the same item are merged. Items are
        broadcast sequentially in blocks of about ``block_bytes``.
        """
        items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
        n_blocks = max(1, math.ceil(corpus_bytes(items) / block_bytes))
        item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_matches = (
            self._search(items.filter(item_block_id == block_id), window_words, slop)
            for block_id in range(n_blocks)
        )
        return functools.reduce(DataFrame.union, block_matches)

    def contamination(
        self, benchmark: DataFrame, window_words: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return doc_id, text_hash, n_words, n_hit, item_ids and contaminated for each indexed row.

        ``n_hit`` counts the words covered by any span from ``matches``, and ``item_ids`` holds the sorted,
        distinct ids of the matched items. An item with a null id counts toward ``n_hit`` but is not listed.
        """
        span = F.struct(
            F.col("first_word").alias("start"),
            (F.col("first_word") + F.col("n_words")).alias("stop"),
        )

        def accumulate_coverage(acc, span):
            max_stop = F.greatest(acc["reach"], span["stop"])
            n_new_words = max_stop - F.greatest(acc["reach"], span["start"])
            return F.struct(
                (acc["total"] + n_new_words).alias("total"), max_stop.alias("reach")
            )

        initial_coverage = F.struct(
            F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach")
        )
        join_key = F.struct(*IDENTITY_COLUMNS).alias("row")
        hits = (
            self.matches(benchmark, window_words, slop)
            .groupBy(join_key)
            .agg(
                F.aggregate(
                    F.array_sort(F.collect_set(span)),
                    initial_coverage,
                    accumulate_coverage,
                )["total"].alias("n_hit"),
                F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        documents = self.segments.select(F.inline("documents")).select(
            join_key, "n_words"
        )
        return documents.join(hits, "row", "left").select(
            "row.*",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )

    def _search(self, items: DataFrame, window_words: int, slop: int) -> DataFrame:
        items_table = items.toArrow()
        get_queries = broadcast_model(
            items.sparkSession,
            (
                items_table["item_id"].combine_chunks(),
                Phrases.of(items_table["text"], window_words),
            ),
        )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, phrases = get_queries()
            for batch in batches:
                for documents, terms, positions in zip(*batch.columns):
                    doc_ids, text_hashes, lengths = documents.values.flatten()
                    offsets = lengths_to_offsets(lengths.to_numpy())
                    item_indices, starts, stops = phrases.find(
                        terms.values, Postings.of(positions.values), offsets, slop
                    )
                    doc_indices = np.searchsorted(offsets, starts, "right") - 1
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.take(doc_indices),
                            "text_hash": text_hashes.take(doc_indices),
                            "item_id": item_ids.take(item_indices),
                            "first_word": starts - offsets[doc_indices],
                            "n_words": stops - starts,
                        }
                    )

        schema = f"doc_id long, text_hash long, item_id {dict(items.dtypes)['item_id']}, first_word long, n_words long"
        return materialize(self.segments.mapInArrow(search_segments, schema), "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match a window of any benchmark item, preserving all columns."""
    matches = PositionalIndex.build(docs).matches(benchmark, window_words, slop)
    return filter_by_verdicts(docs, matches.withColumn("kept", F.lit(False)))


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(docs["text"], ALPHANUMERIC_WORDS)
    encoded_words = words.spellings()
    postings = np.sort(
        encoded_words.indices.to_numpy().astype(np.int64) << 32
        | np.arange(len(encoded_words))
    )
    columns = {
        "documents": docs.select(IDENTITY_COLUMNS)
        .append_column("n_words", words.counts)
        .to_struct_array(),
        "terms": encoded_words.dictionary.cast(pa.string()),
        "positions": to_list_array(
            run_offsets(postings >> 32), postings.astype(np.int32)
        ),
    }
    return pa.record_batch(
        {
            name: to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )
