"""Cross-document substring deduplication with a count-min sketch prefilter."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridspread.llm.arrays import (
    to_binary_keys,
    to_list_array,
    hash_to_bucket,
    lengths_to_offsets,
    lookup_indices,
)
from gridspread.llm.blocks import BLOCK_BYTES, Blocks
from gridspread.llm.count_min import CountMin
from gridspread.llm.groups import PARCEL, RecordShuffle
from gridspread.llm.text import VERBATIM_WORDS, Words, to_utf8_bytes, hash_word_windows

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<first_word: long, n_words: long>>, kept_text string"
)
_MAX_DOC_ID = np.iinfo(np.int64).max
# The fourth 32-bit part of a fingerprint determines the group, so it is omitted from the shuffled record.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("window", "<u4"),
        ("fingerprint", "<u4", 3),
        ("doc_id", "<i8"),
        ("contested", "?"),
    ]
)
_WINDOW_OWNER_DTYPE = np.dtype([("window", "<u4"), ("owner", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    sketch_depth: int = 2,
    sketch_cells_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a word window that also occurs in a document with a smaller id.

    The first pass builds a sketch of each block's windows and merges the sketches. The second groups only
    the windows estimated to repeat by a 128-bit fingerprint, and finds the smallest id for each. The sketch
    never underestimates, so its size affects the cost but not the result. Each block shuffles one record
    per distinct window, regardless of how many of its documents contain it.

    Returns one row per input row: doc_id, n_words, n_removed, removed_spans and kept_text. Words are split
    on ASCII whitespace and removed together with their trailing whitespace. All windows are matched against
    the original input. Repeats within a document, or between rows with the same id, are kept. A null text
    is treated as empty, a null id as the largest id, and other columns are ignored.
    """
    blocks = Blocks.of(docs, block_bytes)
    sketch = CountMin.sized(blocks, sketch_depth, sketch_cells_per_byte)
    occurrence_shuffle = RecordShuffle(_OCCURRENCE_DTYPE, blocks.n_blocks // 2 + 1)
    owner_shuffle = RecordShuffle(_WINDOW_OWNER_DTYPE, blocks.n_blocks)

    def emit_occurrences(block_id: int, rows: pa.Table, counters: pa.Table) -> pa.Table:
        windows = _Windows.of(rows, window_words)
        candidates = np.flatnonzero(sketch.estimate(windows.keys, counters) > 1)
        return occurrence_shuffle.send(
            block_id,
            *_find_first_occurrences(
                windows, candidates, occurrence_shuffle.n_receivers
            )
        )

    def resolve_owners(key: tuple, payloads: pa.Table) -> pa.Table:
        return owner_shuffle.send(
            key[0].as_py(), *_resolve_window_owners(*occurrence_shuffle.open(payloads))
        )

    def deduplicate_block(_: int, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        return _remove_duplicate_spans(
            _Windows.of(rows, window_words), owner_shuffle.open(payloads)[1]
        )

    counters = sketch.merged(blocks, lambda rows: _Windows.of(rows, window_words).keys)
    occurrences = occurrence_shuffle.deliver(
        blocks.apply_with(counters, emit_occurrences, PARCEL)
    )
    return blocks.apply_with(
        owner_shuffle.deliver(occurrences.applyInArrow(resolve_owners, PARCEL)),
        deduplicate_block,
        RESULT_SCHEMA,
    )


class _Windows(NamedTuple):
    """A block's word windows, ordered by doc_id. Indices are deterministic across passes and task retries."""

    rows: pa.Table
    width: int
    words: Words
    word_hashes: np.ndarray
    first_words: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "_Windows":
        words = Words.of(rows["text"], VERBATIM_WORDS)
        hashes = words.hashes()
        counts, first_words = words.windows(width)
        doc_ids = np.repeat(rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), counts)
        return cls(
            rows,
            width,
            words,
            hashes,
            first_words,
            doc_ids,
            hash_word_windows(hashes, width)[first_words],
        )

    def fingerprints(self, indices: np.ndarray) -> np.ndarray:
        second_keys = hash_word_windows(self.word_hashes, self.width, seed=1)
        return np.column_stack(
            [self.keys[indices], second_keys[self.first_words[indices]]]
        )


def _find_first_occurrences(
    windows: _Windows, candidates: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shuffle group and first occurrence in the block for each distinct candidate window.

    ``contested`` is set if the window also occurs under another doc_id in the same block.
    """
    fingerprints = windows.fingerprints(candidates)
    doc_ids = windows.doc_ids[candidates]
    first_indices = _first_equal_row_indices(fingerprints)
    in_multiple_docs = np.zeros(len(candidates), bool)
    in_multiple_docs[first_indices[doc_ids != doc_ids[first_indices]]] = True
    groups = hash_to_bucket(fingerprints[:, 1], n_groups)
    distinct = np.flatnonzero(first_indices == np.arange(len(candidates)))
    distinct = distinct[np.argsort(groups[distinct], kind="stable")]
    occurrences = np.empty(len(distinct), _OCCURRENCE_DTYPE)
    occurrences["fingerprint"] = fingerprints[distinct].view("<u4")[:, :3]
    occurrences["doc_id"], occurrences["window"], occurrences["contested"] = (
        doc_ids[distinct],
        candidates[distinct],
        in_multiple_docs[distinct],
    )
    return groups[distinct], occurrences


def _resolve_window_owners(
    block_ids: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocks with a duplicate to remove, paired with the window's owner (its smallest doc_id)."""
    first_indices = _first_equal_row_indices(occurrences["fingerprint"])
    owners = occurrences["doc_id"].copy()
    np.minimum.at(owners, first_indices, owners.copy())
    duplicates = np.flatnonzero(
        occurrences["contested"] | (occurrences["doc_id"] > owners[first_indices])
    )
    window_owners = np.empty(len(duplicates), _WINDOW_OWNER_DTYPE)
    window_owners["window"], window_owners["owner"] = (
        occurrences["window"][duplicates],
        owners[first_indices[duplicates]],
    )
    return block_ids[duplicates], window_owners


def _first_equal_row_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row in a matrix."""
    codes = to_binary_keys(fingerprints).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _remove_duplicate_spans(windows: _Windows, window_owners: np.ndarray) -> pa.Table:
    fingerprints = windows.fingerprints(np.arange(len(windows.keys)))
    owner_indices = lookup_indices(
        to_binary_keys(fingerprints),
        to_binary_keys(fingerprints[window_owners["window"]]),
    )
    duplicate_starts = windows.first_words[
        windows.doc_ids > np.append(window_owners["owner"], _MAX_DOC_ID)[owner_indices]
    ]

    words = windows.words
    duplicate_rows = np.searchsorted(words.offsets, duplicate_starts, "right") - 1
    is_boundary = np.ones(len(duplicate_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(duplicate_starts) > windows.width) | (
        np.diff(duplicate_rows) > 0
    )
    rows = duplicate_rows[is_boundary[:-1]]
    span_starts = duplicate_starts[is_boundary[:-1]]
    span_stops = duplicate_starts[is_boundary[1:]] + windows.width

    word_starts = np.append(words.starts, len(words.data))
    byte_ranges = (
        np.column_stack([word_starts[span_starts], word_starts[span_stops]])
        - words.text_starts[rows, None]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(windows.rows) + 1))
    kept_texts = []
    for text, start, stop in zip(
        to_utf8_bytes(windows.rows["text"]), span_offsets, span_offsets[1:]
    ):
        bounds = [0, *byte_ranges[start:stop].ravel().tolist(), len(text)]
        kept_texts.append(
            b"".join(text[low:high] for low, high in zip(bounds[::2], bounds[1::2]))
        )

    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[rows], span_stops - span_starts],
        ["first_word", "n_words"],
    )
    return pa.table(
        {
            "doc_id": windows.rows["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(span_stops - span_starts)[span_offsets]
            ),
            "removed_spans": to_list_array(span_offsets, spans),
            "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
        }
    )
