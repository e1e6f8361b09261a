"""A byte-pair encoding (BPE) compiled into a deterministic transducer that counts tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is a valid
encoding (Berglund and van der Merwe 2023). A nondeterministic automaton can therefore propose
candidate tokens and validate adjacent pairs, and the subset construction makes it deterministic.
A state holds the last token of the input so far and the active candidates. Each candidate has the
prefix read, the tokens it can still match and its token count relative to the state's. A transition
emits the token count delta, which is negative when a new character lets earlier tokens merge.

The full state space is too large to precompute, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from operator import or_

import numpy as np

START_STATE = 0
# Symbols 1 to 4 encode the UTF-8 length of an out-of-vocabulary character; each byte is one token.
END_OF_TEXT, _FIRST_CHARACTER = 0, 5

_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A subtoken at one end of a token, with the ranks of the merges that create and consume it.
_Part = tuple[str, float, float]


def _spines(
    token: str, ranks: Mapping[str, float]
) -> tuple[list[_Part], list[_Part]] | None:
    """Return a token's successive leftmost and rightmost subtokens, or None if it never forms."""
    parts, last_rank = list(token), -math.inf
    spines = [(token[0], last_rank)], [(token[-1], last_rank)]
    while len(parts) > 1:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        rank = min(pair_ranks)
        if rank == math.inf:
            return None
        if rank < last_rank:
            raise ValueError(
                f"the merges of {token!r} don't follow the order of their ranks"
            )
        merge_idx = pair_ranks.index(rank)
        last_rank = rank
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        for spine, edge_idx in zip(spines, (0, len(parts) - 1)):
            if merge_idx == edge_idx:
                spine.append((parts[merge_idx], rank))
    left, right = (
        [
            (*part, end_rank)
            for part, end_rank in zip(
                spine, [rank for _, rank in spine[1:]] + [math.inf]
            )
        ]
        for spine in spines
    )
    return left, right


class MergeRules:
    """BPE token adjacency rules. Lower ranks merge first, and ties merge from left to right.

    Sets of tokens with a common prefix are bitmasks over that prefix's range of the sorted tokens.
    """

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self.characters = sorted(token for token in ranks if len(token) == 1)
        if not set("".join(ranks)) <= set(self.characters):
            raise ValueError("every character of a token must be a token itself")
        spines = {
            token: pair for token in sorted(ranks) if (pair := _spines(token, ranks))
        }
        self.right_parts = {token: right for token, (_, right) in spines.items()}

        self.stretches: dict[str, tuple[int, int]] = {}
        tokens_by_left_part = defaultdict(list)
        for token_id, (token, (left, _)) in enumerate(spines.items()):
            for length in range(1, len(token) + 1):
                start, size = self.stretches.get(token[:length], (token_id, 0))
                self.stretches[token[:length]] = start, size + 1
            for part, _, end_rank in left:
                tokens_by_left_part[part].append(
                    (-end_rank, 1 << token_id - self.stretches[part][0])
                )
        lifetime_index = {}
        for part, tokens in tokens_by_left_part.items():
            lifetimes, bits = zip(*sorted(tokens))
            lifetime_index[part] = lifetimes, list(accumulate(bits, or_))

        # Merges that would cross a token boundary, keyed by left subtoken and next character.
        self.crossings = defaultdict(list)
        for token, rank in ranks.items():
            for left, right in (
                (token[:split], token[split:]) for split in range(1, len(token))
            ):
                if left in spines and right in spines:
                    start_ranks = [
                        self.right_parts[part][-1][1] for part in (left, right)
                    ]
                    lifetimes, masks = lifetime_index[right]
                    cutoff = math.nextafter(-max(rank, start_ranks[0]), math.inf)
                    mask = masks[bisect_left(lifetimes, cutoff) - 1]
                    shift = self.stretches[right][0] - self.stretches[right[0]][0]
                    self.crossings[left + right[0]].append(
                        (max(rank, start_ranks[1]), mask, shift)
                    )

    def followers(self, token: str, character: str) -> int:
        """Return a bitmask of the tokens that start with ``character`` and may follow ``token``.

        An empty ``token`` represents the start of the text.
        """
        excluded_mask = 0
        for part, _, end_rank in self.right_parts.get(token, ()):
            for rank, mask, shift in self.crossings.get(part + character, ()):
                if rank < end_rank:
                    excluded_mask |= mask << shift
        return ((1 << self.stretches[character][1]) - 1) & ~excluded_mask


class Transducer:
    """A token-counting transducer with integer state IDs and lazily compiled transitions."""

    def __init__(self, rules: MergeRules) -> None:
        self.rules = rules
        self.width = _FIRST_CHARACTER + len(rules.characters)
        self.symbol_of = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        )
        self.symbol_of = self.symbol_of.astype(np.int32)
        self.symbol_of[[*map(ord, rules.characters)]] = np.arange(
            _FIRST_CHARACTER, self.width
        )
        self.states: list[tuple] = [("", ())]
        self.numbers = {self.states[START_STATE]: START_STATE}
        self.transitions: dict[int, int] = {}
        self._followers: dict[str, int] = {}
        # Cache transitions by key hash so that lookups can be vectorized.
        self._cached_keys = np.full(1 << _CACHE_BITS, -1)
        self._cached = np.zeros(1 << _CACHE_BITS, np.int64)

    def _advance(self, state: tuple, character: str) -> tuple[tuple, int]:
        last_token, candidates = state
        prefix_ranges = self.rules.stretches
        tokens = self.rules.right_parts
        extended = []
        for prefix, mask, count in candidates:
            if span := prefix_ranges.get(prefix + character):
                if (
                    mask := mask >> span[0] - prefix_ranges[prefix][0]
                    & (1 << span[1]) - 1
                ):
                    extended.append((prefix + character, mask, count))
        if (mask := self._followers.get(last_token + character)) is None:
            mask = self._followers[last_token + character] = self.rules.followers(
                last_token, character
            )
        extended.append((character, mask, 0))

        # Exactly one candidate is a complete token: the last token of the extended text.
        last_token, delta = next(
            (p, count + 1) for p, mask, count in extended if mask & 1 and p in tokens
        )
        active_candidates = tuple(
            (prefix, mask, count - delta)
            for prefix, mask, count in extended
            if mask > (prefix == last_token)
        )
        return (last_token, active_candidates), delta

    def _transition(self, key: int) -> int:
        """Return the next state ID packed with the token count delta in the low byte."""
        if (packed := self.transitions.get(key)) is None:
            state_id, symbol = divmod(key, self.width)
            if symbol < _FIRST_CHARACTER:
                return START_STATE << 8 | symbol
            character = self.rules.characters[symbol - _FIRST_CHARACTER]
            state, delta = self._advance(self.states[state_id], character)
            if (state_id := self.numbers.setdefault(state, len(self.states))) == len(
                self.states
            ):
                self.states.append(state)
            packed = self.transitions[key] = state_id << 8 | delta & 0xFF
        return packed

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of symbols from its own state; return final states and count deltas."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states * self.width + symbols
            slots = (
                keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
            ).view(np.int64)
            transitions = self._cached[slots]
            cache_misses = np.flatnonzero(self._cached_keys[slots] != keys)
            if len(cache_misses):
                keys = keys[cache_misses]
                slots = slots[cache_misses]
                transitions[cache_misses] = [*map(self._transition, keys.tolist())]
                self._cached_keys[slots] = keys
                is_cached = self._cached_keys[slots] == keys
                self._cached[slots[is_cached]] = transitions[cache_misses[is_cached]]
            states = transitions >> 8
            counts += transitions.astype(np.int8)
        return states, counts
