"""Tests for sort-based exact deduplication."""

import hashlib
import re
from collections import defaultdict

import pytest

from gridspread.llm import exact
from gridspread.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    sort_rows,
    generate_text,
)
from tests.support import records

COMMON_PREFIX = "The same forty characters open all of these: "
ROWS = [
    *(
        (doc_id, "a  hot\ttext" if doc_id % 2 else "a hot\r\n text")
        for doc_id in range(1000, 4000)
    ),
    *(
        (doc_id, COMMON_PREFIX + generate_text(doc_id % 150, 20))
        for doc_id in range(400)
    ),
    *enumerate(
        [
            "a b",
            " a b",
            "\ta b",
            "a b ",
            "A b",
            "a\xa0b",
            "a\x0bb",
            "a \x0c b",
            "a\x1cb",
        ],
        500,
    ),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("range_bytes", [1 << 30, 20_000])
def test_duplicate_groups_are_independent_of_range_boundaries(spark, range_bytes):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, min(doc_ids, key=id_order), len(doc_ids), rank == 0, digest)
        for digest, doc_ids in groups.items()
        for rank, doc_id in enumerate(sorted(doc_ids, key=id_order))
    ]
    assert records(
        find_exact_duplicates(documents(spark, ROWS), range_bytes).drop("text_hash")
    ) == sort_rows(expected)


def test_shuffles_text_once_without_python_udfs_and_splits_hot_key(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        exact, "materialize", lambda df, label: materialized.append(df) or df
    )
    find_exact_duplicates(documents(spark, ROWS), range_bytes=20_000)

    plan = materialized[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    sizes = [
        size
        for _, size in materialized[0]
        .where("doc_id BETWEEN 1000 AND 3999")
        .groupBy("range_id")
        .count()
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (2, "a  b"),
        (2, "a  b"),
        (3, "a b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, rows, source=list("qprstuvw"))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "a  b", "p"), (3, "c", "s"), (7, None, "v"), (None, "d", "t")]
    assert records(deduplicated, "doc_id", "text", "source") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
