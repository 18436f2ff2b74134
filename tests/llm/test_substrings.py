"""Tests for the count-min sketch and repeated passage removal against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridspread.llm import groups
from gridspread.llm.blocks import Blocks
from gridspread.llm.count_min import MAX_COUNT, CountMin
from gridspread.llm.substrings import remove_repeated_passages
from gridspread.llm.text import VERBATIM_WORDS, Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    id_order,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import records


def brute_force(rows, width):
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized_rows, key=lambda row: id_order(row[0])):
        for start in range(len(words) - width + 1):
            first_doc_by_window.setdefault(
                tuple(words[start : start + width]), id_order(doc_id)
            )
    for doc_id, words in tokenized_rows:
        removed_indices = set()
        for start in range(len(words) - width + 1):
            if first_doc_by_window[tuple(words[start : start + width])] < id_order(
                doc_id
            ):
                removed_indices.update(range(start, start + width))
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    "depth, cells_per_byte, fan_out", [(2, 1.0, 100), (3, 0.0, 100), (2, 1.0, 3)]
)
def test_matches_brute_force_regardless_of_sketch_size_and_fan_out(
    spark, monkeypatch, depth, cells_per_byte, fan_out
):
    monkeypatch.setattr(groups, "MAX_FAN_OUT", fan_out)
    passage = generate_text(1, 120)
    repetitive_text = "again " * 200
    rows = [
        *(
            (
                seed,
                f"{generate_text(seed, seed % 60)}\n{replace_random_words(passage, seed, seed % 3)}",
            )
            for seed in range(99, 9, -1)
        ),
        (200, repetitive_text),
        (201, repetitive_text),
        (202, " ".join(passage.split()[:49])),
        (203, passage.upper()),
        *EDGE_CASE_ROWS,
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), 50, depth, cells_per_byte, block_bytes=50_000
    )
    actual = [
        (*row[:3], split_words(row[3]))
        for row in records(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, 50))


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta  b\nc d\ny\n\nb c d"),
        (3, "b c d"),
        (4, "p q r p q r "),
        (5, None),
    ]
    assert records(
        remove_repeated_passages(documents(spark, rows), 3),
        "doc_id",
        "kept_text",
        "removed_spans",
    ) == [
        (1, "a b c d", []),
        (
            2,
            " x\ty\n\n",
            [{"first_word": 1, "n_words": 4}, {"first_word": 6, "n_words": 3}],
        ),
        (3, "", [{"first_word": 0, "n_words": 3}]),
        (4, "p q r p q r ", []),
        (5, "", []),
    ]


def test_three_passes_reuse_one_document_shuffle(spark, small_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .count("FileScan")
        == 1
    )


def test_shuffle_batch_count_is_bounded_with_millions_of_destinations():
    shuffle = groups.RecordShuffle(np.dtype([("value", "<u4")]), 25_000_000)
    destinations = np.arange(0, 25_000_000, 50)
    batches = shuffle.send(
        7, destinations, destinations.astype(np.uint32).view(shuffle.record)
    )
    assert len(batches) == 5000
    assert shuffle.open(batches)[1]["value"].tolist() == destinations.tolist()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_merged_sketch_never_underestimates_and_is_exact_for_most_singletons(spark):
    rows = [
        (doc_id, generate_text(doc_id, 300) + " hot" * 2000) for doc_id in range(40)
    ]
    blocks = Blocks.of(documents(spark, rows))
    sketch = CountMin.sized(blocks, depth=2, cells_per_byte=100_000 / blocks.n_bytes)

    def estimate_word_counts(block, block_docs, counters):
        words = Words.of(block_docs["text"], VERBATIM_WORDS)
        estimates = sketch.estimate(words.hashes(), counters).astype(np.int64)
        return pa.table(
            {"word": words.spellings().cast(pa.string()), "estimate": estimates}
        )

    counters = sketch.merged(
        blocks, lambda block_docs: Words.of(block_docs["text"], VERBATIM_WORDS).hashes()
    )
    word_estimates = records(
        blocks.apply_with(
            counters, estimate_word_counts, "word string, estimate long"
        ).distinct()
    )
    exact_counts = Counter(word for _, text in rows for word in text.split())
    assert len(word_estimates) == len(exact_counts)
    assert all(
        estimate >= min(exact_counts[word], MAX_COUNT)
        for word, estimate in word_estimates
    )
    assert (
        np.mean(
            [
                estimate == 1
                for word, estimate in word_estimates
                if exact_counts[word] == 1
            ]
        )
        > 0.95
    )
