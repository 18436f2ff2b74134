"""Tests for phrase and proximity search in the positional index, against a brute-force reference."""

import random
import re

import pytest

from gridspread.llm.decontamination import PositionalIndex, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    sort_rows,
    generate_text,
)
from tests.support import records


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_positions(words, start, ngram, slop):
    """Return positions from ``start`` to the end of the earliest in-order match, or () if none fits within ``slop``."""
    positions = iter(range(start, min(len(words), start + len(ngram) + slop)))
    matched = [
        next((pos for pos in positions if words[pos] == term), None) for term in ngram
    ]
    return range(start, matched[-1] + 1) if None not in matched else ()


def brute_force(rows, items, width, slop):
    ngrams_by_first_term = {}
    for item_id, terms in ((item_id, extract_terms(text)) for item_id, text in items):
        for start in range(max(len(terms) - width + 1, bool(terms))):
            ngrams_by_first_term.setdefault(terms[start], []).append(
                (item_id, terms[start : start + width])
            )
    for doc_id, words in ((doc_id, extract_terms(text)) for doc_id, text in rows):
        hits = {
            (item_id, pos)
            for start, word in enumerate(words)
            for item_id, ngram in ngrams_by_first_term.get(word, [])
            for pos in find_match_positions(words, start, ngram, slop)
        }
        item_ids = sorted({item_id for item_id, _ in hits} - {None})
        yield doc_id, len(words), len({pos for _, pos in hits}), item_ids, bool(hits)


@pytest.mark.parametrize("width, slop", [(10, 0), (4, 0), (6, 2)])
def test_contamination_matches_brute_force(spark, width, slop):
    rng = random.Random(width)

    def random_text(n_words):
        return "".join(
            rng.choice("aabBcdé7") + rng.choice([" ", ", ", "\n_"])
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 16))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, items[0][1]),
        items[1],
        (2, "漢字"),
        (None, generate_text(9008, 12)),
        (23, "z " * 30),
    ]
    rows = [
        (
            doc_id,
            random_text(doc_id) + rng.choice(items[:12])[1] + random_text(doc_id % 3),
        )
        for doc_id in range(60)
    ]
    rows += [(70, "z " * 500), (71, "z " * 3), *EDGE_CASE_ROWS]

    index = PositionalIndex.build(documents(spark, rows), segment_bytes=2000)
    actual = index.contamination(benchmark(spark, items), width, slop).drop("text_hash")
    assert records(actual) == sort_rows(brute_force(rows, items, width, slop))


def test_persisted_index_matches_item_blocks_within_document_boundaries(
    spark, tmp_path
):
    rows = [
        (1, "so one two"),
        (2, "three four"),
        (3, "One, two; three four! And one odd two three."),
    ]
    PositionalIndex.build(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    items = spark.createDataFrame(
        [("count", "one two three four"), ("short", "so")],
        "item_id string, text string",
    )

    exact_matches = [(1, "short", 0, 1), (3, "count", 0, 4)]
    assert (
        records(index.matches(items, 3, block_bytes=30).drop("text_hash"))
        == exact_matches
    )
    assert records(index.matches(items, 3, slop=1).drop("text_hash")) == [
        *exact_matches,
        (3, "count", 5, 4),
    ]


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 30)
    nine_words = " ".join(item.split()[:9])
    docs = documents(
        spark, [(1, f"Intro. {item}"), (1, nine_words), (2, None), (2, None)]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_docs.columns == docs.columns
    assert records(clean_docs, "doc_id", "text") == [
        (1, nine_words),
        (2, None),
        (2, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        PositionalIndex.build(documents(spark, []))
        .contamination(benchmark(spark, [(1, "a")]))
        .collect()
        == []
    )
    result = PositionalIndex.build(documents(spark, [(1, "a"), (2, "")])).contamination(
        benchmark(spark, [])
    )
    assert records(result.drop("text_hash")) == [
        (1, 1, 0, [], False),
        (2, 0, 0, [], False),
    ]
