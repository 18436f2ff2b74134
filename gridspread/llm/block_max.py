"""Exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from gridspread.llm.arrays import lengths_to_offsets, concat_ranges

_DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Inverted index of positive sparse vectors, with a posting list and maximum weight per term and block.

    Every vector and query must end with the last term, which contributes to scores but never matches a row on its own.
    """

    block_size: int
    maxima: np.ndarray
    offsets: np.ndarray
    members: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 128,
    ) -> "BlockMaxIndex":
        n_blocks = int(rows.max(initial=0)) // block_size + 1
        list_ids = terms * n_blocks + rows // block_size
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, list_ids, weights)
        order = np.argsort(list_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(list_ids, minlength=len(maxima)))
        return cls(
            block_size,
            maxima.reshape(n_terms, n_blocks),
            offsets,
            rows[order] % block_size,
            weights[order],
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by dot product and their scores, breaking ties by lowest row index.

        Blocks are scored in descending order of their upper bound until none can reach the current k-th best score.
        """
        upper_bounds = weights[:-1] @ self.maxima[terms[:-1]]
        upper_bounds += (upper_bounds > 0) * weights[-1] * self.maxima[-1]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            new_rows, new_scores = self._products(
                terms, weights, pending_blocks[:batch_size]
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10**-_DECIMALS
                ]
            batch_size *= 4
        return rows, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_blocks, terms = self.maxima.shape[1], terms[:-1]
        list_ids = (blocks[:, None] + terms * n_blocks).ravel()
        lengths = self.offsets[list_ids + 1] - self.offsets[list_ids]
        postings = concat_ranges(self.offsets[list_ids], lengths)
        block_indices, term_indices = np.divmod(
            np.repeat(np.arange(len(list_ids)), lengths), len(terms)
        )
        score_indices = block_indices * self.block_size + self.members[postings]
        scores = np.bincount(
            score_indices, self.weights[postings] * weights[term_indices]
        )
        matches = np.flatnonzero(scores)
        rows = (
            blocks[matches // self.block_size] * self.block_size
            + matches % self.block_size
        )
        shared_term_scores = (
            weights[-1] * self.weights[self.offsets[-1 - n_blocks] + rows]
        )
        return rows, (scores[matches] + shared_term_scores).round(_DECIMALS)
