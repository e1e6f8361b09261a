"""An LSH index for finding fixed-length passages in text within a small word-level edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over the words. Each
step emits the current word, and a random bit derived from the step and word decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance maps to a small
Hamming distance. A few sampled steps from each walk form the bucket key for one hash table.
"""

from __future__ import annotations

import numpy as np

from tremorwatch.llm.batches import mix64, concat_ranges

MAX_WORDS = 64

# A single 64-bit hash supplies one random bit for each walk.
_WALKS_PER_ROUND = 64
_MAX_ROUNDS = 16
_SAMPLED_STEPS = 3
_TRIAL_COPIES = 256


def _bucket_keys(windows: np.ndarray, seed: int) -> np.ndarray:
    """Compute a bucket key per window and walk for one round. Walks emit 0 past a window's end."""
    num_windows, length = windows.shape
    rng = np.random.default_rng([seed, length])
    num_steps = 2 * length
    is_sampled = (
        rng.random((num_steps, _WALKS_PER_ROUND)).argsort(axis=0) < _SAMPLED_STEPS
    )
    walk_ids = np.arange(_WALKS_PER_ROUND, dtype=np.uint64)[:, None]

    words = np.pad(windows, ((0, 0), (0, 1))).reshape(-1)
    positions = np.tile(np.arange(num_windows) * (length + 1), (_WALKS_PER_ROUND, 1))
    keys = np.tile(walk_ids, (1, num_windows))
    for salt, sampled in zip(
        rng.integers(1 << 64, size=num_steps, dtype=np.uint64), is_sampled
    ):
        keys[sampled] = mix64(keys[sampled] + words[positions[sampled]])
        advance_bits = mix64(words + salt) * (words != 0)
        positions += (advance_bits[positions] >> walk_ids & np.uint64(1)).view(np.int64)
    return keys.T


def _apply_random_edits(
    passages: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return same-length copies of passages with random substitutions, deletions and insertions."""
    num_passages, length = passages.shape
    rows = np.arange(num_passages)
    columns = np.arange(length + num_edits)
    padding = rng.integers(1, 1 << 64, (num_passages, num_edits), np.uint64)
    edited = np.hstack([passages, padding])
    for _ in range(num_edits):
        positions = rng.integers(length, size=num_passages)
        shift = rng.integers(-1, 2, num_passages)
        source_idx = np.clip(
            columns + shift[:, None] * (columns >= positions[:, None]), 0, columns[-1]
        )
        edited = np.take_along_axis(edited, source_idx, axis=1)
        write_mask = shift <= 0
        edited[rows[write_mask], positions[write_mask]] = rng.integers(
            1, 1 << 64, write_mask.sum(), np.uint64
        )
    return edited[:, :length]


def rounds_for_recall(passages: np.ndarray, max_edits: int, recall: float) -> int:
    """Estimate the LSH rounds needed to reach ``recall`` on copies with ``max_edits`` edits."""
    rng = np.random.default_rng(0)
    originals = passages[rng.integers(len(passages), size=_TRIAL_COPIES)]
    edited = _apply_random_edits(originals, max_edits, rng)
    for seed in range(_MAX_ROUNDS):
        is_missed = (_bucket_keys(originals, seed) != _bucket_keys(edited, seed)).all(
            axis=1
        )
        originals = originals[is_missed]
        edited = edited[is_missed]
        if len(edited) <= (1 - recall) * _TRIAL_COPIES:
            return seed + 1
    raise ValueError(
        f"{max_edits} edits in {passages.shape[1]} words can't be found with {recall=}"
    )


def prefix_distances(passages: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the Levenshtein distance from each passage to every prefix of its paired text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int16)
    distances = np.tile(columns, (len(texts), 1))
    for words in passages.T:
        substitution_costs = distances[:, :-1] + (texts != words[:, None])
        distances += 1
        distances[:, 1:] = np.minimum(distances[:, 1:], substitution_costs)
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
    return distances


class PassageIndex:
    """LSH tables over passages, each represented as a row of word hashes."""

    def __init__(self, passages: np.ndarray, max_edits: int, recall: float) -> None:
        self.passages = passages
        self.max_edits = max_edits
        self.length = passages.shape[1]
        self.rounds = []
        for seed in range(rounds_for_recall(passages, max_edits, recall)):
            keys = _bucket_keys(passages, seed).reshape(-1)
            order = np.argsort(keys)
            self.rounds.append(
                (keys[order], (order // _WALKS_PER_ROUND).astype(np.int32))
            )

    def _candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, passage) candidate pairs that share a bucket."""
        pairs = []
        for seed, (table_keys, passage_ids) in enumerate(self.rounds):
            keys = _bucket_keys(windows, seed).reshape(-1)
            bucket_starts = np.searchsorted(table_keys, keys)
            hits = np.flatnonzero(table_keys.take(bucket_starts, mode="clip") == keys)
            counts = (
                np.searchsorted(table_keys, keys[hits], "right") - bucket_starts[hits]
            )
            window_ids = np.repeat(hits // _WALKS_PER_ROUND, counts)
            pairs.append(
                window_ids * len(self.passages)
                + passage_ids[concat_ranges(bucket_starts[hits], counts)]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.passages))

    def search(self, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find rows of ``length + max_edits`` words with a prefix that fuzzy-matches a passage.

        Returns the row index, passage index, exact edit distance and word count of each match.
        """
        row_ids, passage_ids = self._candidates(texts[:, : self.length])
        distances = prefix_distances(self.passages[passage_ids], texts[row_ids])
        edit_counts = distances.min(axis=1)
        lengths = distances.argmin(axis=1)
        return tuple(
            values[edit_counts <= self.max_edits]
            for values in (row_ids, passage_ids, edit_counts, lengths)
        )
