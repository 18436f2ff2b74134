"""Tests for nearest-neighbour toxicity scoring. Toxic terms are made-up placeholder words."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gridspread.llm.block_max import BlockMaxIndex
from gridspread.llm.terms import select_discriminative_terms
from gridspread.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import records

INSULTS = ["zorkwit", "zorkface", "quux", "vytwurst", "wyrmtus"]
VOCABULARY = generate_text(0, 400).split()


def make_example_text(doc_id):
    """Generate a text of benign words, adding three insults to every sixth document."""
    rng = random.Random(doc_id)
    words = rng.choices(VOCABULARY, k=150) + rng.choices(
        INSULTS, k=3 * (doc_id % 6 == 0)
    )
    rng.shuffle(words)
    return " ".join(words)


ROWS = [(doc_id, make_example_text(doc_id)) for doc_id in range(900)]
DUPLICATE_ROWS = [
    (doc_id, f"{make_example_text(0)} turnip") for doc_id in range(2000, 2100)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in DUPLICATE_ROWS
    ]
    label_rows += [(9001, 0), (9002, None), (9007, 0), (9007, 0), (None, 1)]
    return fit_toxicity_model(
        documents(spark, [*ROWS, *DUPLICATE_ROWS, *EDGE_CASE_ROWS]),
        labels(spark, "toxic", label_rows),
    )


def test_classifies_unlabelled_texts_with_calibrated_scores(spark, model):
    scores = records(model.score(documents(spark, ROWS[600:])), "doc_id", "score")
    assert all((score >= 0.3) == (doc_id % 6 == 0) for doc_id, score in scores)
    assert (
        np.mean([(score - (doc_id % 6 == 0)) ** 2 for doc_id, score in scores]) < 0.01
    )


def test_evidence_matches_exact_cosine_similarity_with_corpus_wide_idf(spark, model):
    def count_terms(text):
        words = (text or "").split()
        terms = [
            *words,
            *(
                f"{word[:length]}*"
                for word in words
                for length in range(4, min(len(word), 8) + 1)
            ),
        ]
        return Counter(term for term in terms if term in model_terms)

    def build_tfidf_vector(text):
        idf = {
            term: math.log((1 + len(corpus)) / (1 + doc_frequencies[term])) + 1
            for term in model_terms
        }
        weights = [
            (1 + math.log(n)) * idf[term] if (n := count_terms(text)[term]) else 0
            for term in model_terms
        ]
        weights = np.append(weights, 1 + math.log(1 + len((text or "").split())))
        return weights / np.linalg.norm(weights)

    model_terms = model.terms.to_pylist()
    corpus = [*ROWS, *DUPLICATE_ROWS, *EDGE_CASE_ROWS]
    doc_frequencies = Counter(term for _, text in corpus for term in count_terms(text))
    similarities = {
        doc_id: build_tfidf_vector(dict(corpus)[doc_id])
        @ build_tfidf_vector(make_example_text(606))
        for doc_id in model.doc_ids
    }
    ((evidence, terms),) = records(
        model.score(documents(spark, [ROWS[606]])), "evidence", "terms"
    )
    assert set(terms) == set(count_terms(make_example_text(606)))
    assert [neighbour["similarity"] for neighbour in evidence] == pytest.approx(
        sorted(similarities.values(), reverse=True)[:15]
    )
    assert all(
        neighbour["similarity"] == pytest.approx(similarities[neighbour["doc_id"]])
        for neighbour in evidence
    )


def test_benign_words_in_duplicated_toxic_text_are_not_selected(model):
    assert "turnip" not in model.terms.to_pylist()


def test_benign_words_in_frequently_quoted_toxic_passage_are_not_selected(spark):
    passage = f"{' '.join(VOCABULARY[:8])} turnip quux"
    quoting_rows = [
        (doc_id, f"{make_example_text(6 * doc_id + 1)} {passage}")
        for doc_id in range(3000, 3300)
    ]
    label_rows = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 3000))
        for doc_id, _ in ROWS + quoting_rows
    ]
    terms = fit_toxicity_model(
        documents(spark, ROWS + quoting_rows), labels(spark, "toxic", label_rows)
    ).terms.to_pylist()
    assert sorted(terms) == ["quux", "vytwurst", "wyrmtus", "zork*"]


def test_detects_rare_insult_despite_benign_jargon_from_toxic_source(spark):
    jargon = generate_text(1, 1600).split()
    jargon_rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(jargon, len(jargon))))
        for doc_id in range(3000, 3060)
    ]
    rare_insult_rows = [
        (doc_id, f"{make_example_text(6 * doc_id + 1)} sprutz sprutz")
        for doc_id in range(4000, 4021)
    ]
    label_rows = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 3000))
        for doc_id, _ in ROWS + jargon_rows + rare_insult_rows[:-1]
    ]
    model = fit_toxicity_model(
        documents(spark, ROWS + jargon_rows + rare_insult_rows),
        labels(spark, "toxic", label_rows),
    )
    assert records(
        drop_toxic(documents(spark, [ROWS[1], rare_insult_rows[-1]]), model), "doc_id"
    ) == [(1,)]


def test_term_selection_is_independent_of_batch_size(spark, monkeypatch):
    rows = [
        (doc_id, text.replace("quux", "quux turnip", 1), int(doc_id % 6 == 0))
        for doc_id, text in ROWS
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, text string, label int"
    ).repartition(2)
    single_pass_terms = select_discriminative_terms(examples_df).to_pylist()
    assert sorted(single_pass_terms) == ["quux", "vytwurst", "wyrmtus", "zork*"]
    monkeypatch.setattr("gridspread.llm.terms.CANDIDATES_PER_PASS", 500)
    monkeypatch.setattr("gridspread.llm.terms.POSTINGS_PER_PASS", 100)
    assert select_discriminative_terms(examples_df).to_pylist() == single_pass_terms


def test_stem_matches_unseen_forms_but_not_benign_words_with_similar_prefix(spark):
    def make_text(doc_id):
        suffix = generate_text(doc_id, 1)
        return f"{make_example_text(6 * doc_id + 1)} {'zorkvy' if doc_id % 4 == 0 else 'zorkus'}{suffix}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    assert model.terms.to_pylist() == ["zorkvy*"]
    non_toxic_rows = records(drop_toxic(documents(spark, rows[300:]), model), "doc_id")
    assert non_toxic_rows == [(doc_id,) for doc_id in range(300, 400) if doc_id % 4]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insult(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{' '.join(VOCABULARY * 100)} ZORKWIT, quux!")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert records(filtered_df) == records(documents(spark, EDGE_CASE_ROWS))
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, "toxic", []))
    assert records(
        model.score(documents(spark, [(1, "word")])), "score", "evidence"
    ) == [(pytest.approx(0.5), [])]


@pytest.mark.parametrize("block_size", [1, 16, 1000])
def test_block_max_index_matches_full_scan_including_ties(block_size):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 5, (700, 30)) * (rng.random((700, 30)) < 0.1) / 4
    matrix[:, -1] = rng.integers(1, 5, 700) / 4
    index = BlockMaxIndex.of(*np.nonzero(matrix), matrix[matrix > 0], 30, block_size)
    for query in matrix[:80]:
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")
            if matrix[row, :-1] @ query[:-1]
        ][:10]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )
