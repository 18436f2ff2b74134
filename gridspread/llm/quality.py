"""An interpretable quality classifier: a sparse rule ensemble over text statistics (after Friedman and Popescu, 2008)."""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.llm.arrays import lengths_to_row_indices, run_offsets
from gridspread.llm.labelled import sample_labelled_docs
from gridspread.llm.rows import annotate, materialize_small
from gridspread.llm.text import FOLDED_WORDS, Words, to_utf8_bytes, hash_word_windows
from gridspread.sources.scratch import materialize, scratch_scope

_PUNCTUATION = ".,;:?'\"()-"
# Byte values counted for each character class. Non-ASCII characters are counted by their UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "lower_share": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ).encode(),
    "space_share": string.whitespace.encode(),
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "word_count",
    "mean_word_length",
    "words_per_line",
    "repeated_line_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
)


class Rule(NamedTuple):
    """A SQL conjunction of thresholds on text statistics, and the weight added to the log-odds when it is true."""

    condition: str
    weight: float


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]

    def probability(self) -> Column:
        """Return the predicted probability as a single expression over the ``with_text_statistics`` columns."""
        terms = (
            F.when(F.expr(rule.condition), rule.weight).otherwise(0.0)
            for rule in self.rules
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add the text statistics, ``score`` (the probability of label 1) and ``fired_rules`` (indices into ``rules``).

        Each row is scored independently on its full text, and null text is treated as empty. Other columns pass
        through unless an added column has the same name.
        """
        fired_rules = (
            F.when(F.expr(rule.condition), index)
            for index, rule in enumerate(self.rules)
        )
        new_columns = {
            "score": self.probability(),
            "fired_rules": F.array_compact(F.array(*fired_rules).cast("array<int>")),
        }
        return with_text_statistics(docs_df).withColumns(new_columns)


def with_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the columns named in STATISTICS. All are zero for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return annotate(
        docs_df, F.col("text").cast("string"), schema, lambda: _compute_statistics
    )


def fit_rule_ensemble(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_conditions: int = 3,
    lasso_penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a random forest, convert each root-to-node path to a rule, then select and weight the rules with a lasso.

    Training uses a sample of at most ``max_examples`` labelled documents. If either class is missing, the
    model has no rules and always predicts the smoothed prior of label 1 (0.5 if there are no examples).
    """
    with scratch_scope(docs_df.sparkSession):
        sample_df = materialize_small(
            with_text_statistics(
                sample_labelled_docs(docs_df, labels_df, label_col, max_examples)
            ).drop("text"),
            "sample",
        )
        # The sample is small, so use one sorted partition to make the seeded fit independent of input partitioning.
        train_df = materialize(
            sample_df.coalesce(1).sortWithinPartitions("doc_id"), "examples"
        )
        return _fit(train_df, n_trees, max_conditions, lasso_penalty)


def _fit(
    train_df: DataFrame, n_trees: int, max_conditions: int, lasso_penalty: float
) -> RuleEnsemble:
    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    intercept_only_model = RuleEnsemble(
        math.log((n_positive + 1) / (n_examples - n_positive + 1)), ()
    )
    if n_positive in (0, n_examples):
        return intercept_only_model

    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_conditions, maxBins=256, seed=0
    )
    trees = forest.fit(_build_features(train_df, STATISTICS)).trees
    conditions = sorted(
        {
            " AND ".join(sorted(path))
            for tree in trees
            for path in _iter_tree_paths(tree._call_java("rootNode"))
        }
    )
    if not conditions:
        return intercept_only_model
    lasso = LogisticRegression(
        regParam=lasso_penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    )
    lasso_model = lasso.fit(_build_features(train_df, conditions))
    rules = [
        Rule(*pair)
        for pair in zip(conditions, lasso_model.coefficients.toArray().tolist())
        if pair[1]
    ]
    return RuleEnsemble(
        lasso_model.intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _build_features(train_df: DataFrame, expressions) -> DataFrame:
    feature_array = F.expr(
        "array("
        + ", ".join(f"double({expression})" for expression in expressions)
        + ")"
    )
    return train_df.select("label", array_to_vector(feature_array).alias("features"))


def _iter_tree_paths(node, prefix: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Yield the split conditions along the path to each descendant of a Spark ML tree node."""
    if node.numDescendants():
        statistic = STATISTICS[node.split().featureIndex()]
        threshold = node.split().threshold()
        for child, comparison in ((node.leftChild(), "<="), (node.rightChild(), ">")):
            path = (*prefix, f"{statistic} {comparison} {threshold!r}D")
            yield path
            yield from _iter_tree_paths(child, path)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    utf8_texts = to_utf8_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in utf8_texts
        ]
    )
    n_characters = byte_counts.sum(axis=1) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    stats = {
        name: _safe_ratio(byte_counts[:, list(class_bytes)].sum(axis=1), n_characters)
        for name, class_bytes in _CHARACTER_CLASSES.items()
    }
    lines_by_text = [
        [line for line in text.splitlines() if line] for text in utf8_texts
    ]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    words = Words.of(texts, FOLDED_WORDS)
    word_hashes = words.hashes()
    n_trigrams, trigram_starts = words.windows(3)
    stats["word_count"] = words.counts.astype(float)
    stats["mean_word_length"] = _safe_ratio(
        n_characters * (1 - stats["space_share"]), words.counts
    )
    stats["words_per_line"] = _safe_ratio(words.counts, n_lines)
    stats["repeated_line_share"] = _safe_ratio(
        n_lines - [len(set(lines)) for lines in lines_by_text], n_lines
    )
    stats["repeated_word_share"], stats["top_word_share"] = _repetition_shares(
        word_hashes, words.counts
    )
    trigram_hashes = hash_word_windows(word_hashes, 3)[trigram_starts]
    stats["repeated_trigram_share"], stats["top_trigram_share"] = _repetition_shares(
        trigram_hashes, n_trigrams
    )
    return [stats[name] for name in STATISTICS]


def _repetition_shares(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and that duplicate the most frequent one."""
    row_bits = len(counts).bit_length() + 1
    keys = np.sort(
        lengths_to_row_indices(counts) << 64 - row_bits
        | (hashes >> row_bits).view(np.int64)
    )
    run_bounds = run_offsets(keys)
    row_indices = keys[run_bounds[:-1]] >> 64 - row_bits
    n_repeats = np.diff(run_bounds) - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, row_indices, n_repeats)
    return _safe_ratio(
        np.bincount(row_indices, n_repeats, len(counts)), counts
    ), _safe_ratio(max_repeats, counts)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
