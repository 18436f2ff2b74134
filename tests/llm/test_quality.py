"""Tests for the quality rule ensemble on synthetic clean and corrupted texts."""

import math

import pytest

from gridspread.llm.labelled import held_out, sample_labelled_docs
from gridspread.llm.quality import STATISTICS, fit_rule_ensemble, with_text_statistics
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import records

CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:20] * 30,
)


def make_example_text(doc_id):
    text = generate_text(doc_id, 20 + doc_id % 90).capitalize() + "."
    return CORRUPTIONS[doc_id % 9](text) if doc_id % 9 < 3 else text


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_example_text(doc_id)) for doc_id in range(400)]
    label_rows = [
        *((doc_id, int(doc_id % 9 >= 3)) for doc_id in range(400)),
        (9001, None),
        (None, 1),
        (9007, 1),
        (9007, 1),
    ]
    return fit_rule_ensemble(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels(spark, "quality", label_rows)
    )


def test_sparse_ensemble_classifies_unseen_texts(spark, model):
    unseen_df = documents(
        spark, [(doc_id, make_example_text(doc_id)) for doc_id in range(1000, 1300)]
    )
    is_correct = [
        (score >= 0.7) == (doc_id % 9 >= 3)
        for doc_id, score in records(model.score(unseen_df), "doc_id", "score")
    ]
    assert sum(is_correct) >= 0.98 * 300
    assert 0 < len(model.rules) < 50


def test_edge_case_scores_match_fired_rules(spark, model):
    scored_rows = records(
        model.score(documents(spark, EDGE_CASE_ROWS)), "score", "fired_rules"
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for score, fired_rules in scored_rows:
        log_odds = model.intercept + sum(
            model.rules[rule_index].weight for rule_index in fired_rules
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
    assert model.score(documents(spark, [])).collect() == []


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = with_text_statistics(
        documents(spark, [(1, None), (2, "Éa a a a\nB1 #,\nB1 #,\n")])
    )
    null_text_row, example_row = records(stats_df, "doc_id", *STATISTICS)
    assert null_text_row[1:] == (0,) * len(STATISTICS)
    char_ratios = [count / 21 for count in (5, 2, 2, 2, 2, 8)]
    assert example_row[1:] == pytest.approx(
        (*char_ratios, 8, 13 / 8, 8 / 3, 1 / 3, 4 / 8, 2 / 8, 0, 0)
    )


@pytest.mark.parametrize(
    "marks, expected",
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)],
)
def test_scores_fall_back_to_base_rate_without_training_signal(spark, marks, expected):
    docs_df = documents(spark, [(1, "same"), (2, "same")])
    scored_df = fit_rule_ensemble(docs_df, labels(spark, "quality", marks)).score(
        docs_df
    )
    assert (
        records(scored_df, "score", "fired_rules")
        == [(pytest.approx(expected), [])] * 2
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(500)])
    labels_df = labels(
        spark, "quality", [(doc_id, 1) for doc_id in range(2000)]
    ).filter(~held_out())
    sample_df = sample_labelled_docs(docs_df, labels_df, "quality", 40)
    assert records(sample_df.groupBy(held_out()).count()) == [(False, 40)]
    assert records(sample_df) == records(
        sample_labelled_docs(docs_df.repartition(5), labels_df, "quality", 40)
    )
