"""Tests for word tokenization against reference regular expressions, and for word hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspread.llm.arrays import iter_bounded_slices
from gridspread.llm.text import (
    ALPHANUMERIC_WORDS,
    FOLDED_WORDS,
    VERBATIM_WORDS,
    Words,
    hash_word_windows,
)
from tests.llm.corpus import ascii_lower, split_words

TEXTS = st.lists(
    st.none() | st.text("aAzZ09 \t\n\x0b\x0c\r\x00\x1c\x85\xa0.[`{É漢", max_size=50),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_each_tokenization_rule_matches_reference_regex(texts):
    expected = {
        VERBATIM_WORDS: [split_words(text) for text in texts],
        FOLDED_WORDS: [split_words(ascii_lower(text)) for text in texts],
        ALPHANUMERIC_WORDS: [
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
            for text in texts
        ],
    }
    for rule, expected_tokens in expected.items():
        words = Words.of(pa.array(texts, pa.string()), rule)
        tokens = words.spellings().to_pylist()
        assert [
            tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
        ] == expected_tokens


def test_word_hash_depends_on_every_byte_at_any_length():
    variants = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
        for char in "ab\x00"
    }
    hashes = (
        Words.of(pa.array([" ".join(variants), "\n".join(variants)]), VERBATIM_WORDS)
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(variants)
    assert hashes[: len(variants)] == hashes[len(variants) :]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=120), st.integers(1, 50))
def test_window_hashes_match_iff_windows_are_equal(words, width):
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    hashes = hash_word_windows(np.array(words, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_oversized_row_gets_its_own_slice():
    assert list(iter_bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
