"""Tests for the Jaccard similarity join and its helpers, against a brute-force reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspread.llm import jaccard_tiles
from gridspread.llm.components import connected_components
from gridspread.llm.jaccard import drop_near_duplicates, jaccard_join
from gridspread.llm.jaccard_tiles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    ascii_lower,
    id_order,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import records


def brute_force(rows, width, percent):
    """Compute (doc_id, n_shingles, component_id, component_size, n_links) by comparing all pairs."""
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = [{row} for row in range(len(rows))]
    n_links = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links.update([left, right])
            for row in (merged := groups[left] | groups[right]):
                groups[row] = merged
    return sort_rows(
        (
            doc_id,
            len(shingles[row]),
            min((rows[member][0] for member in group), key=id_order),
            len(group),
            n_links[row],
        )
        for row, ((doc_id, _), group) in enumerate(zip(rows, groups))
    )


def make_varied_rows():
    """Build rows with near duplicates, chained overlaps, sizes near a band boundary, shared headers and short texts."""
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 700).split()
    header = generate_text(3, 60)
    texts = [
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(90)),
        *(" ".join(long_text[start : start + 104]) for start in range(0, 240, 12)),
        *(
            " ".join(long_text[400 : 404 + size])
            for size in (35, 47, 48, 64, 86, 115, 154)
        ),
        *(f"{header} {generate_text(seed, seed % 25)}" for seed in range(100, 130)),
        *("a b", "A\tB", "b a", "É", "é", "a a a a a a", "a a a a a", "a a a a"),
    ]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    return [*zip(doc_ids, texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "width, percent, count_links", [(5, 75, True), (5, 75, False), (2, 30, True)]
)
def test_join_matches_brute_force_with_small_tiles_and_blocks(
    spark, width, percent, count_links
):
    rows = make_varied_rows()
    result = jaccard_join(
        documents(spark, rows),
        width,
        percent / 100,
        count_links,
        tile_sets=16,
        block_bytes=60_000,
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        *["n_links"] * count_links,
    ]
    actual = records(result, *columns, "kept")
    assert [row[:-1] for row in actual] == [
        row[: len(columns)] for row in brute_force(rows, width, percent)
    ]
    representatives = [row for row in actual if row[-1]]
    assert all(
        doc_id == component_id for doc_id, _, component_id, *_ in representatives
    )
    assert sum(row[3] for row in representatives) == len(rows)


@pytest.mark.parametrize("count_links", [True, False])
def test_clustered_text_matches_near_duplicate_outside_cluster(spark, count_links):
    """Only the short texts have the template among their rarest shingles, and one of them represents that cluster."""
    short_texts = [
        f"{generate_text(1, 84)} {generate_text(seed, 10)}"
        for seed in range(1000, 1300)
    ]
    rows = list(
        enumerate(
            [
                *short_texts,
                *(
                    f"{text} {generate_text(seed, 20)}"
                    for seed, text in enumerate(short_texts, 2000)
                ),
            ]
        )
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        *["n_links"] * count_links,
    ]
    actual = records(
        jaccard_join(documents(spark, rows), count_links=count_links), *columns
    )
    assert actual == [row[: len(columns)] for row in brute_force(rows, 5, 75)]


LONG_TEXT = generate_text(1, 10_100).split()
TEMPLATE = generate_text(2, 124)
CLUSTER_CASES = {
    "a chain of overlaps": (
        [" ".join(LONG_TEXT[start : start + 104]) for start in range(0, 10_000, 10)],
        1,
    ),
    "a crowd of near copies": (
        [replace_random_words(TEMPLATE, seed, 1) for seed in range(1000)],
        1,
    ),
    "a template that falls short": (
        [f"{TEMPLATE} {generate_text(seed, 30)}" for seed in range(10, 1010)],
        1000,
    ),
    "a template that links them all": (
        [
            TEMPLATE,
            *(f"{TEMPLATE} {generate_text(seed, 30)}" for seed in range(10, 1009)),
        ],
        1,
    ),
}


@pytest.mark.parametrize("shape", CLUSTER_CASES)
def test_similar_texts_avoid_all_pairs_tile_comparison(spark, monkeypatch, shape):
    (texts, n_components), n_shuffled = CLUSTER_CASES[
        shape
    ], spark.sparkContext.accumulator(0)

    def count_and_compare(key, rows, *args, compare=jaccard_tiles._meet):
        n_shuffled.add(len(rows))
        return compare(key, rows, *args)

    monkeypatch.setattr(jaccard_tiles, "_meet", count_and_compare)
    groups = jaccard_join(
        documents(spark, list(enumerate(texts))), count_links=False, tile_sets=16
    )
    assert groups.filter("kept").count() == n_components
    assert n_shuffled.value < 0.3 * len(texts) ** 2 / 16


def test_keeps_one_unmodified_row_per_near_duplicate_group(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 1, 1)),
            (2, replace_random_words(text, 1, 1)),
            (4, None),
            (5, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert records(deduplicated, "doc_id", "kept") == [
        (2, "kept"),
        (4, "kept"),
        (5, "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, []), count_links=False).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 400), min_size=1), min_size=2, max_size=5),
    st.sampled_from([1, 64, 256]),
)
def test_bitmap_bound_never_underestimates_intersection(sets, n_bits):
    tile = ShingleSets.of(
        [np.array(sorted(shingles), np.uint64).tobytes() for shingles in sets], n_bits
    )
    candidates = np.arange(1, len(sets))
    assert tile.intersection(0, candidates).tolist() == [
        len(sets[0] & other) for other in sets[1:]
    ]
    assert (tile.bitmap_bound(0, candidates) >= tile.intersection(0, candidates)).all()


def test_connected_components_of_long_path_and_star_centered_on_max_node(spark):
    path = [(node, node + 1) for node in range(32)]
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = spark.createDataFrame(
        [*path, *star, *star, (500, 500)], "node long, other long"
    )
    expected = [(node, 0) for node in range(33)] + [
        (node, 100) for node in range(100, 200)
    ]
    assert records(connected_components(edges)) == expected
