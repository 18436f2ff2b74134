"""Tests for cross-parsing against substring search, and for language identification on synthetic languages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspread.llm.language import Automaton, fit_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import records

ALPHABETS = {
    "soft": "aaeeilmnrs",
    "hard": "aekkpttrs",
    "greek": "αβγδεκλ",
    "han": "的一是不了人我在有他",
}


@pytest.fixture(scope="module")
def model(spark):
    languages = [*ALPHABETS] * 40
    rows = [
        (doc_id, generate_text(doc_id, 60, ALPHABETS[language]))
        for doc_id, language in enumerate(languages)
    ]
    edge_case_labels = ["unlearnable"] * 3 + [None] * (len(EDGE_CASE_ROWS) - 3)
    return fit_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS], lang=languages + edge_case_labels)
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=200),
    st.text("abcd", min_size=1, max_size=80),
    st.integers(1, 40),
)
def test_automaton_splits_text_into_longest_matches(sample, pattern, n_repeats):
    text = pattern * n_repeats
    starts = []
    phrase_start = 0
    for pos in range(len(text)):
        phrase_start = phrase_start if text[phrase_start : pos + 1] in sample else pos
        starts.append(int(phrase_start == pos))
    assert Automaton.of(sample.encode()).phrase_starts(
        f"{text}\0{text}".encode()
    ).tolist() == [*starts, 0, *starts]


def test_predicts_language_of_unseen_texts_ignoring_case_and_lang_column(spark, model):
    languages = [*ALPHABETS] * 25
    rows = [
        (doc_id, generate_text(-doc_id - 500, 25, ALPHABETS[language]).upper())
        for doc_id, language in enumerate(languages)
    ]
    predicted = records(
        model.predict(documents(spark, rows, lang=["han"] * 100)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in predicted] == languages
    assert all(0.5 < row[2] <= 1 for row in predicted)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, ALPHABETS['soft'])} {generate_text(2, 9000, ALPHABETS['hard'])}"
    assert records(model.predict(documents(spark, [(1, text)])), "lang_pred") == [
        ("hard",)
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert sorted(model.automata) == sorted(ALPHABETS)
    predicted = records(
        model.predict(documents(spark, [*EDGE_CASE_ROWS, (1, "① € 😀")])),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predicted) == len(EDGE_CASE_ROWS) + 1
    for text, language, score in predicted:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in ALPHABETS and score > 0)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words"), (2, "same words")], lang=["y", "x"])
    assert (
        records(fit_language_model(docs).predict(docs), "lang_pred", "score")
        == [("x", 0.5)] * 2
    )


def test_sample_budget_is_shared_across_all_languages(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 60)) for doc_id in range(300)],
        lang=list(map(str, range(300))),
    )
    automata = fit_language_model(docs, total_bytes=15_000).automata
    assert (
        len(automata) == 300
        and sum(len(automaton.moves) for automaton in automata.values()) <= 2 * 15_000
    )


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_docs = documents(spark, [], lang=[])
    assert records(
        fit_language_model(empty_docs).predict(documents(spark, [(1, "word")])),
        "lang_pred",
    ) == [("und",)]
    assert model.predict(empty_docs).collect() == []
