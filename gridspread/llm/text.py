"""Batch tokenization of UTF-8 texts, and hashing of words and word windows."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridspread.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SLICE_SIZE = 2 << 20
_SPACE_BYTE = ord(" ")
_LANE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII separators to spaces and optionally lowercases A to Z."""
    table = bytes(
        _SPACE_BYTE if chr(byte) in separators else byte for byte in range(256)
    )
    return table.lower() if fold_case else table


_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
VERBATIM_WORDS = build_translation_table(string.whitespace, fold_case=False)
FOLDED_WORDS = build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_WORDS = build_translation_table(_NOT_ALPHANUMERIC, fold_case=True)
ALPHABETIC_WORDS = build_translation_table(
    _NOT_ALPHANUMERIC + string.digits, fold_case=True
)


def to_utf8_bytes(texts) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_batch_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a batch of texts or lists at row boundaries to keep each slice's intermediate arrays small."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return iter_bounded_slices(lengths.fill_null(0).to_numpy(), size)


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts, translation_table: bytes) -> "Words":
        raw = to_utf8_bytes(texts)
        # Space padding ends words at text boundaries and keeps eight-byte reads in bounds.
        data = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE_BYTE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in raw]) + 1
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def starts(self) -> np.ndarray:
        """The byte offset of each word in ``data``."""
        return self.edges[::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return (
            words_and_gaps.take(np.arange(0, len(self.edges), 2))
            .view(pa.large_string())
            .dictionary_encode()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.edges[1::2] - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word windows per text and the index of each window's first word."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts, concat_ranges(self.offsets[:-1], counts)


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges to 64 bits, reading eight bytes at a time. ``data`` must end with eight padding bytes."""
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (lanes[starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (lanes[starts[pending] + offset] & _LANE_MASKS[np.minimum(remaining, 8)])
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_word_windows(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` words by repeatedly doubling the covered length."""
    hashes, covered = mix64(word_hashes, seed), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:], seed)
        covered += step
    return hashes
