"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample text. The fewer phrases
required, the lower the text's cross-entropy under that language.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspread.llm.arrays import lengths_to_offsets
from gridspread.llm.rows import annotate, broadcast_model
from gridspread.llm.text import ALPHABETIC_WORDS, to_utf8_bytes
from gridspread.operators.joins import broadcast_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_EXCERPT_CHARACTERS = 128
_STRIP_BYTES = 512
_SEPARATOR, _UNSEEN = 0, 1


class Automaton(NamedTuple):
    """The suffix automaton of a sample, in which a missing transition starts a new phrase.

    ``moves`` is the transition table. Each entry is twice the next state, plus one if the symbol starts a
    phrase. The last state is the idle state, in which nothing has been matched yet.
    """

    symbols: np.ndarray
    moves: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> "Automaton":
        alphabet = sorted(set(sample))
        symbols = np.full(256, _UNSEEN, np.uint8)
        symbols[0], symbols[alphabet] = _SEPARATOR, np.arange(len(alphabet)) + 2
        transitions = _build_suffix_automaton(symbols[list(sample)].tolist())
        idle_state = len(transitions)
        fallbacks = [
            2 * transitions[0].get(symbol, idle_state) + 1
            for symbol in range(len(alphabet) + 2)
        ]
        fallbacks[_SEPARATOR] = 2 * idle_state
        transition_table = np.tile(
            np.array(fallbacks, np.min_scalar_type(2 * idle_state + 1)),
            (idle_state + 1, 1),
        )
        for state, state_transitions in enumerate(transitions):
            for symbol, target in state_transitions.items():
                transition_table[state, symbol] = 2 * target
        return cls(symbols, transition_table, math.log2(len(sample) + 1))

    def phrase_starts(self, data: bytes) -> np.ndarray:
        """Return 1 for each byte that starts a longest match and 0 otherwise. Texts are separated by a zero byte.

        Chunks of the data are scanned in lockstep, each as if it started a text. Each chunk is then rescanned
        from its true initial state until the two scans converge, which usually takes a few phrases.
        """
        n_states, n_symbols = self.moves.shape
        transition_table = self.moves.ravel()
        symbols = (data + bytes(-len(data) % _STRIP_BYTES)).translate(self.symbols)
        chunks = np.frombuffer(symbols, np.uint8).reshape(-1, _STRIP_BYTES).T.copy()
        steps = np.empty(chunks.shape, transition_table.dtype)
        states = np.full(chunks.shape[1], n_states - 1, transition_table.dtype)
        for step_symbols, step in zip(chunks, steps):
            step[:] = transition_table.take(
                np.multiply(states, n_symbols, dtype=np.intp) + step_symbols
            )
            states = step >> 1

        trace = memoryview(steps.T.flatten())
        transition_table = memoryview(transition_table)
        for start in range(_STRIP_BYTES, len(symbols), _STRIP_BYTES):
            for position in range(start, start + _STRIP_BYTES):
                step = transition_table[
                    (trace[position - 1] >> 1) * n_symbols + symbols[position]
                ]
                if step == trace[position]:
                    break
                trace[position] = step
        return np.asarray(trace)[: len(data)] & 1


class LanguageModel(NamedTuple):
    automata: dict[str, Automaton]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its confidence ``score`` and the text's cross-entropy ``bits_per_byte``.

        Texts are parsed in full, without truncation. Ties go to the first language by name. The result is
        ``und`` with zero scores if the text is null or has no letters, or if the model has no languages.
        Input columns are preserved unless they share a name with an output column.
        """
        get_model = broadcast_model(docs.sparkSession, self)
        return annotate(
            docs,
            F.col("text").cast("string"),
            _PREDICTION_SCHEMA,
            lambda: get_model()._predict,
        )

    def _predict(self, texts: pa.Array) -> list:
        if not self.automata:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        normalized_texts = normalize_texts(texts)
        lengths = np.array([len(text) for text in normalized_texts])
        data = b"\0".join([*normalized_texts, b""])
        starts = lengths_to_offsets(lengths + 1)[:-1]
        phrase_counts = np.array(
            [
                np.add.reduceat(automaton.phrase_starts(data), starts)
                for automaton in self.automata.values()
            ]
        )
        bits_per_phrase = np.array(
            [automaton.bits_per_phrase for automaton in self.automata.values()]
        )
        bits = phrase_counts * bits_per_phrase[:, None]
        min_bits = bits.min(axis=0)
        # Softmax: each extra phrase relative to the best language reduces the likelihood by a factor of e.
        confidence = 1 / np.exp((min_bits - bits) / bits_per_phrase.mean()).sum(axis=0)
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.array(list(self.automata), object)[bits.argmin(axis=0)]
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            confidence * has_letter,
            min_bits / np.maximum(lengths, 1) * has_letter,
        ]


def fit_language_model(
    docs: DataFrame, sample_bytes: int = 16_000, total_bytes: int = 1 << 20
) -> LanguageModel:
    """Fit one automaton per non-null ``lang`` value, using the texts that contain at least one letter.

    Each language's sample is at most ``sample_bytes`` of short excerpts from hash-sampled documents, reduced
    if the combined samples would exceed ``total_bytes``. This bounds the size of the broadcast model.
    Raises ValueError if ``lang`` has more than MAX_LANGUAGES distinct values.
    """
    excerpt_start = F.greatest(
        ((F.length("text") - _EXCERPT_CHARACTERS) / 2).cast("int"), F.lit(1)
    )
    excerpts = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        F.xxhash64("doc_id", "text").alias("draw"),
        F.substring("text", excerpt_start, _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    lang_counts = excerpts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel({})
    sample_bytes = min(sample_bytes, total_bytes // len(lang_counts))
    n_excerpts = 2 * math.ceil(sample_bytes / _EXCERPT_CHARACTERS)
    sampled_excerpts = (
        excerpts.join(
            broadcast_if_small(
                docs.sparkSession.createDataFrame(lang_counts), len(lang_counts)
            ),
            "lang",
        )
        .filter(F.pmod("draw", "count") < 2 * n_excerpts)
        .groupBy("lang", "excerpt")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(F.col("place") <= n_excerpts)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    samples: dict[str, list[bytes]] = {}
    for language, excerpt in zip(
        sampled_excerpts["lang"].to_pylist(),
        normalize_texts(sampled_excerpts["excerpt"]),
    ):
        samples.setdefault(language, []).append(excerpt)
    return LanguageModel(
        {
            lang: Automaton.of(b" ".join(parts)[:sample_bytes])
            for lang, parts in samples.items()
        }
    )


def normalize_texts(texts) -> list[bytes]:
    """Lowercase each text, replace each run of ASCII non-letters with one space, and trim the result."""
    return [
        b" ".join(text.translate(ALPHABETIC_WORDS).split())
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _build_suffix_automaton(sample: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the sample's suffix automaton, which matches every substring from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last_state = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(depths) - 1

    for symbol in sample:
        state = last_state
        last_state = add_state({}, 0, depths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
