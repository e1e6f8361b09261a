"""Exact top-k dot product search over sparse vectors, using a block-max inverted index.

Indexed vectors are split into blocks, and each term's posting list stores its maximum weight per
block (Ding and Suel 2011). This gives an upper bound on the score of any vector in a block. A query
scans blocks in descending order of upper bound and stops when none can beat its k-th best score
(Mallia et al. 2024). These steps are vectorized across all queries in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tremorwatch.llm.batches import counts_to_offsets, concat_ranges

# Limit on the total number of terms per query batch. A single query may exceed it.
_STEP_TERMS = 8192


@dataclass(frozen=True)
class SparseRows:
    """CSR vectors with positive weights. Row ``i`` is stored at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, row_ids: np.ndarray) -> SparseRows:
        counts = self.bounds[row_ids + 1] - self.bounds[row_ids]
        entry_idx = concat_ranges(self.bounds[row_ids], counts)
        return SparseRows(
            counts_to_offsets(counts), self.terms[entry_idx], self.weights[entry_idx]
        )


class BlockMaxIndex:
    """A block-max index over ``vectors``. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: SparseRows, num_terms: int, block_rows: int = 128
    ) -> None:
        self.block_rows = block_rows
        self.blocks = -(-len(vectors) // block_rows)
        block_ids, row_in_block = np.divmod(vectors.owners, block_rows)
        term_block_keys = vectors.terms.astype(np.int64) * self.blocks + block_ids
        order = np.argsort(term_block_keys, kind="stable")
        self.rows = row_in_block[order].astype(np.int16)
        self.weights = vectors.weights[order]
        num_keys = num_terms * self.blocks
        self.starts = counts_to_offsets(
            np.bincount(term_block_keys, minlength=num_keys)
        ).astype(np.int32)
        self.maxima = np.zeros((num_terms, self.blocks))
        np.maximum.at(self.maxima.reshape(-1), term_block_keys, vectors.weights)

    def _scores(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query ``i`` with the vectors in ``block_ids[i]``."""
        query_ids = queries.owners
        term_block_keys = queries.terms * self.blocks + block_ids[query_ids]
        counts = self.starts[term_block_keys + 1] - self.starts[term_block_keys]
        postings = concat_ranges(self.starts[term_block_keys], counts)
        score_idx = np.repeat(query_ids * self.block_rows, counts) + self.rows[postings]
        products = np.repeat(queries.weights, counts) * self.weights[postings]
        scores = np.bincount(score_idx, products, len(queries) * self.block_rows)
        return scores.reshape(len(queries), self.block_rows)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = np.zeros((len(queries), self.blocks))
        np.add.at(
            upper_bounds,
            queries.owners,
            self.maxima[queries.terms] * queries.weights[:, None],
        )
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            active = active[
                upper_bounds[active, next_blocks[active]] > scores[active, -1]
            ]
            if not len(active):
                break
            block_ids = next_blocks[active]
            block_row_ids = block_ids[:, None] * self.block_rows + np.arange(
                self.block_rows
            )
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries.take(active), block_ids)]
            )
            top_k = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :k]
            rows[active] = np.take_along_axis(
                np.hstack([rows[active], block_row_ids]), top_k, axis=1
            )
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and dot products of each query's top ``k`` vectors, best first.

        Ties are broken by scan order. If fewer than ``k`` vectors share a term with the query,
        the result is padded with row -1 and score 0.
        """
        boundaries = np.flatnonzero(np.diff(queries.bounds[1:] // _STEP_TERMS)) + 1
        results = [
            self._search(queries.take(batch), k)
            for batch in np.split(np.arange(len(queries)), boundaries)
        ]
        return np.vstack([rows for rows, _ in results]), np.vstack(
            [scores for _, scores in results]
        )
