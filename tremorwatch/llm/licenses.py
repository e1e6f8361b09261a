"""Detect short license notices with fuzzy matching that tolerates misspellings.

Each phrase is split into ``max_edits + 1`` seeds, so any match contains at least one seed
unchanged. An exact Aho-Corasick search for all seeds therefore finds every candidate position, and
only those are verified with the fuzzy matching of ``regex``.

Texts and phrases are normalized before comparison: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters is collapsed to a single space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tremorwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    as_text,
    make_struct_udf,
    with_struct_fields,
)

_MATCH_TYPE = (
    "struct<start: long, end: long, word: long, label: string, phrase: string, edits: int, "
    "score: double>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with its maximum edit distance in characters."""

    label: str
    phrase: str
    max_edits: int


# Phrases from common license notices. Short phrases, and those one edit away from another notice
# or from ordinary words, require an exact match.
NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0 1 0", 0),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("gfdl", "free documentation license", 3),
    Notice("apache", "apache license", 1),
    Notice("mit", "the mit license", 1),
    Notice("mit", "mit license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
)


class Match(NamedTuple):
    """A notice matched at character offsets ``start:end``, beginning at word index ``word``."""

    start: int
    end: int
    word: int
    label: str
    phrase: str
    edits: int
    score: float


def _normalize_bytes(text: str) -> bytes:
    return text.encode().translate(ALPHANUMERIC_TABLE)


def _normalize_text(text: str) -> str:
    return b" ".join(_normalize_bytes(text).split()).decode()


class NoticeSearch:
    """Match license notices using a seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = [
            Notice(n.label, _normalize_text(n.phrase), n.max_edits) for n in notices
        ]
        if not notices or any(
            not 0 <= n.max_edits < len(n.phrase) for n in self.notices
        ):
            raise ValueError(
                "give at least one notice, each with fewer edits than characters"
            )
        self.patterns = {}
        notices_by_seed = defaultdict(list)
        for notice in self.notices:
            num_seeds, escaped = notice.max_edits + 1, regex.escape(notice.phrase)
            self.patterns[notice] = [
                regex.compile(f"(?:{escaped}){{e<={e}}}") for e in range(num_seeds)
            ]
            bounds = [len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)]
            for start, end in zip(bounds, bounds[1:]):
                notices_by_seed[notice.phrase[start:end]].append((notice, end - 1))
        self.uses = list(notices_by_seed.values())
        self.seeds = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(notices_by_seed):
            self.seeds.add_word(seed, seed_id)
        self.seeds.make_automaton()

    def _candidates(self, normalized: str) -> dict[Notice, set[int]]:
        """Return each notice's candidate start offsets, at word boundaries, from seed matches."""
        starts = defaultdict(set)
        for seed_end, seed_id in self.seeds.iter(normalized):
            for notice, phrase_offset in self.uses[seed_id]:
                expected = seed_end - phrase_offset
                max_edits = notice.max_edits
                window = range(
                    max(1, expected - max_edits),
                    min(len(normalized), expected + max_edits + 1),
                )
                starts[notice].update(
                    start for start in window if normalized[start - 1] == " "
                )
        return starts

    def _verified(
        self, normalized: str, notice: Notice, start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for each whole-word span within the notice's edit limit."""
        expected = start + len(notice.phrase)
        max_edits = notice.max_edits
        patterns = self.patterns[notice]
        for end in range(
            expected - max_edits, min(len(normalized), expected + max_edits + 1)
        ):
            candidate = normalized[start:end]
            if normalized[end] == " " and patterns[-1].fullmatch(candidate):
                yield next(
                    e for e, p in enumerate(patterns) if p.fullmatch(candidate)
                ), start, end

    def _best(self, normalized: str) -> Iterator[tuple[Notice, int, int, int]]:
        """Yield all exact matches, and fuzzy ones that overlap no better match of their notice."""
        for notice, starts in self._candidates(normalized).items():
            covered: set[int] = set()
            matches = (
                match
                for start in starts
                for match in self._verified(normalized, notice, start)
            )
            for edits, start, end in sorted(matches):
                if not edits or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield notice, edits, start, end

    def scan(self, text: str) -> tuple[int, list[Match]]:
        """Return the text's word count and its notice matches, sorted by position."""
        words = _normalize_bytes(text).split()
        normalized = b" ".join([b"", *words, b""]).decode()
        if not (best_matches := list(self._best(normalized))):
            return len(words), []
        spans = [
            word.span()
            for word in regex.finditer("[^ ]+", _normalize_bytes(text).decode())
        ]
        word_idx = {
            space.end(): n for n, space in enumerate(regex.finditer(" ", normalized))
        }
        matches = []
        for notice, edits, start, end in best_matches:
            first = word_idx[start]
            last = word_idx[end + 1] - 1
            score = 1 - edits / len(notice.phrase)
            span = spans[first][0], spans[last][1]
            matches.append(
                Match(*span, first, notice.label, notice.phrase, edits, score)
            )
        return len(words), sorted(matches)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of :class:`Match` structs sorted by position.

    Matches align to word boundaries and are scored as ``1 - edits / len(phrase)``. Ties between
    overlapping matches are broken by earliest start. Null text is treated as empty, with no words
    or notices. Each row is scanned in full and independently, including long and duplicate rows.
    """
    matcher = NoticeSearch(notices)

    def scan_batch(texts: pa.Array) -> list:
        return [list(column) for column in zip(*map(matcher.scan, texts.to_pylist()))]

    scan_udf = make_struct_udf(
        scan_batch, f"n_words long, notices array<{_MATCH_TYPE}>"
    )
    return with_struct_fields(docs, scan_udf(as_text(text_column)))
