"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled documents.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few words can make a long text toxic,
so neighbours over the full vocabulary would merely share its topic. Only discriminative terms (see ``terms``)
get their own dimension, and one catch-all dimension counts all words so that vectors reflect term density.
An example must share a discriminative term with a text to be its neighbour.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from gridspread.llm.block_max import BlockMaxIndex
from gridspread.llm.labelled import sample_labelled_docs
from gridspread.llm.rows import annotate, broadcast_model, materialize_small
from gridspread.llm.terms import (
    select_discriminative_terms,
    term_counts,
    with_term_counts,
)
from gridspread.llm.text import ALPHANUMERIC_WORDS, Words, hash_word_windows
from gridspread.sources.scratch import scratch_scope

_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>, terms array<string>"
_CALIBRATION_FOLDS = 8
# Vote weight is (cosine similarity / cosine distance) ** 2, with the distance smoothed so an exact match weighs 100.
_DISTANCE_SMOOTHING = 0.1
_PRIOR_WEIGHT = 10


class ToxicityModel(NamedTuple):
    """Discriminative terms with their IDF, an index of the examples containing them, and calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    prior: float
    calibration: tuple[float, float] = (1.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1), ``evidence`` (the nearest examples) and ``terms``.

        A text without discriminative terms, such as a null or empty one, has no evidence and gets the same score
        as examples without any. Existing columns with these names are replaced; all others are preserved.
        """
        get_model = broadcast_model(docs.sparkSession, self)
        return annotate(
            docs,
            F.col("text").cast("string"),
            _PREDICTION_SCHEMA,
            lambda: get_model()._score,
        )

    def _score(self, texts: pa.Array) -> list:
        offsets, term_ids, counts = term_counts(texts, self.terms)
        weights = _normalized_tfidf_weights(offsets, term_ids, counts, self.idf)
        raw_scores = np.full(len(texts), self.prior)
        neighbour_counts = np.zeros(len(texts), np.int64)
        all_neighbours = [np.empty(0, np.int64)]
        all_similarities = [np.empty(0)]
        for row in np.flatnonzero(np.diff(offsets) > 1):
            row_slice = slice(offsets[row], offsets[row + 1])
            neighbours, similarities = self.index.nearest(
                term_ids[row_slice], weights[row_slice], self.n_neighbours
            )
            raw_scores[row], neighbour_counts[row] = self._vote(
                neighbours, similarities
            ), len(neighbours)
            all_neighbours.append(neighbours)
            all_similarities.append(similarities)
        all_neighbours = np.concatenate(all_neighbours)
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids[all_neighbours],
                self.labels[all_neighbours],
                np.concatenate(all_similarities),
            ],
            ["doc_id", "label", "similarity"],
        )
        slope, intercept = self.calibration
        return [
            _sigmoid(slope * _logit(raw_scores) + intercept),
            to_list_array(lengths_to_offsets(neighbour_counts), evidence),
            to_list_array(
                offsets - np.arange(len(offsets)),
                self.terms.take(term_ids[term_ids < len(self.terms)]),
            ),
        ]

    def _vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of toxic votes. The prior dominates when all neighbours are distant."""
        weights = (similarities / (1 - similarities + _DISTANCE_SMOOTHING)) ** 2
        return (weights @ self.labels[neighbours] + _PRIOR_WEIGHT * self.prior) / (
            weights.sum() + _PRIOR_WEIGHT
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 40_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Index a sample of at most ``max_examples`` labelled documents over all their discriminative terms.

    Sampling bounds the data collected and broadcast. Document frequencies come from all of ``docs``. One
    eighth of the examples is held out from term selection, and their leave-one-out scores are used for
    calibration. With no examples, every text scores 0.5.
    """
    is_calibration = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(_CALIBRATION_FOLDS))
        == 0
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize_small(
            _deduplicate_examples(
                sample_labelled_docs(docs, labels, label, max_examples)
            ),
            "examples",
        )
        terms = select_discriminative_terms(sample.filter(~is_calibration))
        vectors = (
            with_term_counts(sample, terms)
            .drop("text")
            .withColumn("calibrates", is_calibration)
        )
        # Sorting groups similar examples, tightening the block-max bounds. Those without discriminative terms sort last.
        examples = (
            vectors.orderBy("term_ids", "counts", "doc_id")
            .limit(max_examples)
            .toArrow()
        )
    idf = _compute_idf(docs, terms)
    offsets, term_ids = from_list_array(examples["term_ids"].combine_chunks())
    weights = _normalized_tfidf_weights(
        offsets, term_ids, from_list_array(examples["counts"].combine_chunks())[1], idf
    )
    example_labels = examples["label"].to_numpy()
    sizes = np.diff(offsets)
    indexed = slice(sizes[sizes > 1].sum())
    index = BlockMaxIndex.of(
        lengths_to_row_indices(sizes)[indexed],
        term_ids[indexed],
        weights[indexed],
        len(idf),
    )
    prior = (example_labels[sizes == 1].sum() + 1) / (np.count_nonzero(sizes == 1) + 2)
    model = ToxicityModel(
        terms,
        idf,
        index,
        examples["doc_id"].to_numpy(),
        example_labels,
        n_neighbours,
        prior,
    )

    calibration_mask = examples["calibrates"].to_numpy()
    raw_scores = np.full(len(example_labels), prior)
    for row in np.flatnonzero(calibration_mask & (sizes > 1)):
        row_slice = slice(offsets[row], offsets[row + 1])
        neighbours, similarities = index.nearest(
            term_ids[row_slice], weights[row_slice], n_neighbours + 1
        )
        non_self = np.flatnonzero(neighbours != row)[:n_neighbours]
        raw_scores[row] = model._vote(neighbours[non_self], similarities[non_self])
    return model._replace(
        calibration=_fit_platt_scaling(
            _logit(raw_scores[calibration_mask]), example_labels[calibration_mask]
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all input columns."""
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored.filter(F.col("score") < threshold).select("row.*")


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and shingle MinHash, so that heavily duplicated texts do not bias term selection."""

    def compute_min_hashes(texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC_WORDS)
        counts, first_words = words.windows(5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            lengths_to_row_indices(counts),
            hash_word_windows(words.hashes(), 5)[first_words].view(np.int64),
        )
        return [pa.array(min_hashes, mask=counts == 0)]

    hashed = annotate(
        sample, F.col("text"), "least_hash long", lambda: compute_min_hashes
    )
    duplicate_groups = hashed.groupBy(
        "label", F.coalesce("least_hash", F.xxhash64("text"))
    )
    return duplicate_groups.agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    ).select("first.*", "label")


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. The last term is the catch-all, which occurs in every document."""
    doc_terms = with_term_counts(docs.select("text"), terms).select(
        F.explode("term_ids").alias("term_id")
    )
    doc_counts = doc_terms.groupBy("term_id").count()
    frequencies = np.zeros(len(terms) + 1)
    for term_id, count in doc_counts.collect():
        frequencies[term_id] = count
    return np.log((1 + frequencies[-1]) / (1 + frequencies)) + 1


def _normalized_tfidf_weights(
    offsets: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[term_ids]
    rows = lengths_to_row_indices(np.diff(offsets))
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept, regularized towards the identity so small samples have little effect."""
    features = np.column_stack([logits, np.ones(len(logits))])
    identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ params)).sum()
            + ((params - identity) ** 2).sum() / 2
        )

    params = identity
    for _ in range(30):
        predicted = _sigmoid(features @ params)
        hessian = features.T * (predicted * (1 - predicted)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (predicted - labels) + params - identity
        )
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
