"""Phrase and proximity search in one segment of a positional index."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridspread.llm.arrays import (
    to_binary_keys,
    iter_bounded_slices,
    from_list_array,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    lengths_to_row_indices,
)
from gridspread.llm.text import ALPHANUMERIC_WORDS, Words

_CANDIDATE_BATCH_SIZE = 1 << 20
_LOW_32_BITS_MASK = (1 << 32) - 1


class Postings(NamedTuple):
    """Posting lists stored as sorted ``term << 32 | position`` keys, plus a sentinel term with an empty list."""

    offsets: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, positions: pa.Array) -> "Postings":
        offsets, values = from_list_array(positions)
        keys = lengths_to_row_indices(np.diff(offsets)) << 32 | values
        return cls(
            np.append(offsets, offsets[-1]), np.append(keys, np.iinfo(np.int64).max)
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after its minimum, or a value far past the segment if there is none."""
        return self.keys[
            np.searchsorted(self.keys, (term_ids << 32) + min_positions)
        ] - (term_ids << 32)


class Phrases(NamedTuple):
    """Distinct n-grams of benchmark items, stored as rows of term codes, and the items containing each n-gram.

    Items shorter than the n-gram width are padded by repeating their last term.
    """

    terms: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts, width: int) -> "Phrases":
        words = Words.of(texts, ALPHANUMERIC_WORDS)
        encoded_words = words.spellings()
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        item_indices = lengths_to_row_indices(n_windows)
        lengths = np.minimum(words.counts, width)[item_indices]
        word_indices = concat_ranges(words.offsets[:-1], n_windows)[
            :, None
        ] + np.minimum(np.arange(width), lengths[:, None] - 1)
        codes = encoded_words.indices.to_numpy()[word_indices]
        keys = to_binary_keys(np.column_stack([codes, lengths.astype(codes.dtype)]))
        phrase_item_pairs = np.unique(
            lookup_indices(keys, keys).astype(np.int64) << 32 | item_indices
        )
        distinct_indices, n_items = np.unique(
            phrase_item_pairs >> 32, return_counts=True
        )
        terms = encoded_words.dictionary.cast(pa.string())
        return cls(
            terms,
            codes[distinct_indices],
            lengths[distinct_indices],
            lengths_to_offsets(n_items),
            phrase_item_pairs & _LOW_32_BITS_MASK,
        )

    def find(
        self, terms: pa.Array, postings: Postings, doc_offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return (item, start, stop) for all matches within document boundaries, merging overlaps per item."""
        segment_term_ids = lookup_indices(self.terms, terms).astype(np.int64)
        frequencies = np.diff(postings.offsets)[segment_term_ids]
        candidate_ids = np.arange(len(self.codes))
        for column in self.codes.T:
            candidate_ids = candidate_ids[frequencies[column[candidate_ids]] > 0]
        n_items = np.diff(self.item_offsets)
        costs = (
            frequencies[self.codes[candidate_ids]].min(axis=1)
            * n_items[candidate_ids]
            * (slop + 1)
        )
        starts = stops = np.empty(0, np.int64)
        for batch_slice in iter_bounded_slices(
            costs + self.codes.shape[1], _CANDIDATE_BATCH_SIZE
        ):
            batch_ids = candidate_ids[batch_slice]
            matched_ids, start, stop = _intersect_postings(
                segment_term_ids[self.codes[batch_ids]],
                self.lengths[batch_ids],
                postings,
                slop,
            )
            within_doc = (
                stop <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            matched_ids = batch_ids[matched_ids[within_doc]]
            start = start[within_doc]
            stop = stop[within_doc]
            item_prefixes = (
                self.items[
                    concat_ranges(self.item_offsets[matched_ids], n_items[matched_ids])
                ]
                << 32
            )
            starts = np.append(
                starts, item_prefixes | np.repeat(start, n_items[matched_ids])
            )
            starts, stops = _merge_intervals(
                starts,
                np.append(stops, item_prefixes | np.repeat(stop, n_items[matched_ids])),
            )
        return starts >> 32, starts & _LOW_32_BITS_MASK, stops & _LOW_32_BITS_MASK


def _intersect_postings(
    term_ids: np.ndarray, lengths: np.ndarray, postings: Postings, slop: int
) -> tuple[np.ndarray, ...]:
    """Return (phrase, start, stop) wherever a phrase's terms occur in order with at most ``slop`` intervening words.

    Candidate starts are the rarest term's positions minus its offset in the phrase. They are then filtered
    against the other posting lists in ascending order of term frequency.
    """
    frequencies = np.diff(postings.offsets)[term_ids]
    frequency_order = np.minimum(np.argsort(frequencies, axis=1), lengths[:, None] - 1)
    rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
    n_positions = frequencies.min(axis=1)
    phrase_ids = lengths_to_row_indices(n_positions)
    start = (
        postings.keys[concat_ranges(postings.offsets[rarest_terms], n_positions)]
        & _LOW_32_BITS_MASK
    ) - frequency_order[phrase_ids, 0]
    candidate_starts = start[:, None] - np.arange(slop + 1)
    candidates = (phrase_ids[:, None] << 32 | candidate_starts)[candidate_starts >= 0]
    candidates = np.unique(candidates) if slop else candidates
    phrase_ids = candidates >> 32
    start = candidates & _LOW_32_BITS_MASK

    for offsets in frequency_order.T[0 if slop else 1 :]:
        offset = offsets[phrase_ids]
        expected = start + offset
        is_match = postings.next_position(
            term_ids[phrase_ids, offset], expected
        ) <= expected + slop * (offset > 0)
        phrase_ids = phrase_ids[is_match]
        start = start[is_match]
    if not slop:
        return phrase_ids, start, start + lengths[phrase_ids]

    last_pos = start
    for offset in range(1, term_ids.shape[1]):
        last_pos = np.where(
            offset < lengths[phrase_ids],
            postings.next_position(term_ids[phrase_ids, offset], last_pos + 1),
            last_pos,
        )
        within_slop = last_pos < start + lengths[phrase_ids] + slop
        phrase_ids = phrase_ids[within_slop]
        start = start[within_slop]
        last_pos = last_pos[within_slop]
    return phrase_ids, start, last_pos + 1


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals. Adjacent intervals are not merged."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]
