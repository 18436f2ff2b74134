"""Term counting and selection of discriminative terms for a binary label.

A term is a lowercased word, or a word prefix with a trailing ``*``. Prefixes act as a language-agnostic
stemmer: they match inflections and compounds that do not appear in the examples.
"""

import functools
import math
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridspread.llm.arrays import (
    to_list_array,
    from_list_array,
    lookup_indices,
    lengths_to_row_indices,
    run_offsets,
)
from gridspread.llm.rows import annotate, broadcast_model, materialize_small
from gridspread.llm.text import ALPHANUMERIC_WORDS, Words, iter_batch_slices

STEM_LENGTHS = range(4, 9)
CANDIDATES_PER_PASS = 200_000
POSTINGS_PER_PASS = 1_000_000
MAX_TERM_CHARACTERS = 64
_MIN_ODDS_RATIO = 4
_MIN_EXAMPLES_PER_TERM = 2
_MAX_MENTIONS_PER_EXAMPLE = 3
_G_TEST_CRITICAL_VALUE = 10.83
_IMPLIED_SHARE = 0.9


def term_counts(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse term-count vectors in CSR form: offsets, term ids and counts.

    Every vector ends with a catch-all term with id ``len(terms)``, whose count is the word count plus one.
    """
    words = Words.of(texts, ALPHANUMERIC_WORDS)
    encoded = words.spellings()
    vocabulary = pc.utf8_lower(encoded.dictionary).cast(pa.string())
    codes = encoded.indices.to_numpy()
    may_match = lookup_indices(
        _shortest_stems(vocabulary), _shortest_stems(terms)
    ) < len(terms)
    positions = np.flatnonzero(may_match[codes])
    rows = lengths_to_row_indices(words.counts)[positions]
    codes = (may_match.cumsum() - 1)[codes[positions]]
    keys = []
    for code_to_term_id in np.split(
        lookup_indices(_expand_with_stems(vocabulary.filter(may_match)), terms),
        1 + len(STEM_LENGTHS),
    ):
        matched = np.flatnonzero(code_to_term_id[codes] < len(terms))
        keys.append(rows[matched] << 32 | code_to_term_id[codes[matched]])
    keys = np.sort(np.concatenate([*keys, np.arange(len(texts)) << 32 | len(terms)]))
    runs = run_offsets(keys)
    term_ids = keys[runs[:-1]] & 0xFFFFFFFF
    counts = np.diff(runs)
    catch_all_indices = np.flatnonzero(term_ids == len(terms))
    counts[catch_all_indices] += words.counts
    return np.append(0, catch_all_indices + 1), term_ids, counts


def with_term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Add ``term_ids`` and ``counts`` columns computed by ``term_counts``."""

    def vectorize(texts: pa.Array) -> list:
        offsets, term_ids, counts = term_counts(texts, terms)
        return [to_list_array(offsets, term_ids), to_list_array(offsets, counts)]

    return annotate(
        docs,
        F.col("text").cast("string"),
        "term_ids array<long>, counts array<long>",
        lambda: vectorize,
    )


def select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Select the terms that are significantly overrepresented in positive examples (label 1).

    ``examples`` has the columns doc_id (unique), text and label. Candidates are terms that occur in multiple
    positive examples. A term is discriminative if its G statistic exceeds the maximum expected by chance over all
    terms in the positive examples, measured either on all examples or on those not covered by stronger terms.
    Among terms that can match the same word, only the strongest is kept. Every candidate is evaluated; more
    candidates only require more passes over the examples.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    positive_rate = examples.agg(
        F.greatest(
            F.avg("label"), F.try_divide(F.sum(size * F.col("label")), F.sum(size))
        )
    ).first()[0]
    if not positive_rate or positive_rate == 1:
        return pa.array([], pa.string())
    positive_terms = materialize_small(
        _count_term_mentions(examples.filter("label = 1")), "mentions"
    )
    candidates = positive_terms.filter(
        (F.col("n_examples") >= _MIN_EXAMPLES_PER_TERM)
        & (F.length("term") <= MAX_TERM_CHARACTERS)
    )
    n_passes = candidates.count() // CANDIDATES_PER_PASS + 1
    buckets = (
        candidates.filter(F.pmod(F.xxhash64("term"), F.lit(n_passes)) == bucket)
        for bucket in range(n_passes)
    )
    mention_counts = (
        _count_term_mentions(
            examples, bucket.select("term").toArrow()["term"].combine_chunks()
        )
        for bucket in buckets
    )

    def g_contribution(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (F.col("total") * expected_share)),
        ).otherwise(0.0)

    positive, total = F.col("marked"), F.col("total")
    statistic = g_contribution(positive, positive_rate) + g_contribution(
        total - positive, 1 - positive_rate
    )
    has_high_odds_ratio = (
        positive * (1 - positive_rate)
        > _MIN_ODDS_RATIO * (total - positive) * positive_rate
    )
    ranked_terms = (
        functools.reduce(DataFrame.union, mention_counts)
        .withColumn("statistic", statistic)
        .filter(has_high_odds_ratio & (statistic > _G_TEST_CRITICAL_VALUE))
        .orderBy(
            F.desc("statistic"),
            F.col("term").endswith("*"),
            F.length("term").desc(),
            "term",
        )
    )
    labels = (
        examples.select("doc_id", "label")
        .toArrow()
        .sort_by("doc_id")["label"]
        .to_numpy()
    )
    postings = _iter_postings(
        examples,
        _drop_overlapping_terms(ranked_terms.toLocalIterator(prefetchPartitions=True)),
    )
    return pa.array(
        list(
            _select_covering_terms(
                labels, postings, 2 * math.log1p(positive_terms.count())
            )
        ),
        pa.string(),
    )


def _drop_overlapping_terms(ranked_terms: Iterable[Row]) -> Iterator[Row]:
    """Yield terms in order, skipping any that can match the same word as a term already yielded."""
    seen_patterns, seen_prefixes = set(), set()
    for row in ranked_terms:
        pattern = row.term[:-1] if row.term.endswith("*") else f"{row.term} "
        prefixes = {pattern[:length] for length in STEM_LENGTHS}
        if pattern not in seen_prefixes and seen_patterns.isdisjoint(prefixes):
            seen_patterns.add(pattern)
            seen_prefixes |= prefixes
            yield row


def _iter_term_batches(ranked_terms: Iterable[Row]) -> Iterator[list[Row]]:
    """Batch consecutive terms up to POSTINGS_PER_PASS postings; a term over the limit gets its own batch."""
    batch, n_postings = [], 0
    for row in ranked_terms:
        if batch and n_postings + row.n_examples > POSTINGS_PER_PASS:
            yield batch
            batch, n_postings = [], 0
        batch.append(row)
        n_postings += row.n_examples
    if batch:
        yield batch


def _iter_postings(
    examples: DataFrame, ranked_terms: Iterable[Row]
) -> Iterator[tuple[Row, np.ndarray, np.ndarray]]:
    """Yield each term with its postings: example indices (in doc_id order) and the term's count in each."""
    for batch in _iter_term_batches(ranked_terms):
        vectors = with_term_counts(
            examples, pa.array([row.term for row in batch], pa.string())
        )
        table = (
            vectors.select("doc_id", "term_ids", "counts").toArrow().sort_by("doc_id")
        )
        (offsets, term_ids), (_, counts) = (
            from_list_array(table[name].combine_chunks())
            for name in ("term_ids", "counts")
        )
        example_indices = lengths_to_row_indices(np.diff(offsets))
        for row, positions in zip(
            batch,
            np.split(
                np.argsort(term_ids, kind="stable"), np.bincount(term_ids).cumsum()
            ),
        ):
            yield row, example_indices[positions], counts[positions]


def _select_covering_terms(
    labels: np.ndarray,
    postings: Iterable[tuple[Row, np.ndarray, np.ndarray]],
    chance_threshold: float,
) -> Iterator[str]:
    """Greedily select terms, strongest first, testing each on the examples no selected term covers yet.

    This finds insults in rare languages, which are not significant against the overall toxic rate. It also rejects
    terms that merely co-occur with stronger ones, such as ordinary words in a frequently quoted toxic passage.
    A term that is significant overall must also be significant on the uncovered examples, unless it occurs in
    no uncovered negative example and is not implied by a selected term.
    """
    is_uncovered = np.ones(len(labels), bool)
    selected_by_example = [array("i") for _ in labels]

    def is_implied(example_indices: np.ndarray) -> bool:
        stronger_ranks = np.frombuffer(
            b"".join(selected_by_example[index] for index in example_indices), np.intc
        )
        return (
            np.bincount(stronger_ranks).max(initial=0) / len(example_indices)
            >= _IMPLIED_SHARE
        )

    for rank, (row, example_indices, counts) in enumerate(postings):
        uncovered_mask = is_uncovered[example_indices]
        positive_rate = (labels[is_uncovered].sum() + 1) / (
            np.count_nonzero(is_uncovered) + 2
        )
        uncovered_labels = labels[example_indices[uncovered_mask]]
        label_counts = np.bincount(uncovered_labels, minlength=2)
        if row.statistic > chance_threshold:
            needs_retest = label_counts[0] or is_implied(example_indices)
            is_selected = (
                not needs_retest
                or _one_sided_g_statistic(label_counts, positive_rate)
                > _G_TEST_CRITICAL_VALUE
            )
        else:
            mentions = np.bincount(
                uncovered_labels,
                np.minimum(counts[uncovered_mask], _MAX_MENTIONS_PER_EXAMPLE),
                minlength=2,
            )
            is_selected = (
                label_counts[1] >= _MIN_EXAMPLES_PER_TERM
                and _one_sided_g_statistic(mentions, positive_rate) > chance_threshold
            )
        if is_selected:
            for index in example_indices:
                selected_by_example[index].append(rank)
            is_uncovered[example_indices] = False
            yield row.term


def _one_sided_g_statistic(counts: np.ndarray, positive_rate: float) -> float:
    """Return the G statistic of the counts for labels 0 and 1, or zero unless label 1 is overrepresented."""
    expected = counts.sum() * np.array([1 - positive_rate, positive_rate])
    if counts[1] <= expected[1]:
        return 0.0
    return 2 * sum(
        count * math.log(count / mean) for count, mean in zip(counts, expected) if count
    )


def _shortest_stems(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0])


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes of each stem length, with nulls where a word is too short."""
    forms, lengths = [words], pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    vocabulary = Words.of(texts, ALPHANUMERIC_WORDS).spellings().dictionary
    return (
        _expand_with_stems(pc.utf8_lower(vocabulary).cast(pa.string()))
        .drop_null()
        .unique()
    )


def _count_term_mentions(
    examples: DataFrame, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return each term's document frequency and its positive and total mentions, limited to ``vocabulary`` if given."""
    get_vocabulary = broadcast_model(examples.sparkSession, vocabulary)
    metric_columns = ("n_examples", "marked", "total")

    def count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed_terms = get_vocabulary()
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            terms = (
                _extract_distinct_terms(batch["text"])
                if fixed_terms is None
                else fixed_terms
            )
            offsets, term_ids, counts = term_counts(batch["text"], terms)
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            mentions = np.minimum(counts, _MAX_MENTIONS_PER_EXAMPLE)
            sums = [
                np.bincount(term_ids, values)[:-1]
                for values in (counts > 0, labels * mentions, mentions)
            ]
            yield pa.record_batch([terms, *sums], ["term", *metric_columns]).filter(
                sums[0] > 0
            )

    schema = "term string, n_examples double, marked double, total double"
    partial_counts = examples.select("text", "label").mapInArrow(count_mentions, schema)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
