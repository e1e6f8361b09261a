"""Tests for license detection, using synthetic texts with deliberately misspelled notices."""

import random
import re

import pytest

from tests.helpers import collect_rows
from tests.llm.samples import documents, edit_distances, apply_random_edits
from tremorwatch.llm.licenses import NOTICES, Notice, NoticeSearch, scan_licenses


def test_finds_closest_match_within_max_edit_distance():
    rng = random.Random(10)
    notice = Notice("gpl", "general public license", 3)
    search = NoticeSearch([notice])
    seen_distances = set()
    for _ in range(400):
        text = "".join(
            apply_random_edits(
                rng, f"a {notice.phrase} é", rng.randrange(7), "aeilnsé "
            )
        )
        words = text.split()
        spans = (" ".join(words[m:n]) for n in range(len(words) + 1) for m in range(n))
        min_distance = min(edit_distances(notice.phrase, span)[-1] for span in spans)
        _, matches = search.scan(text)
        assert [match.edits for match in matches] == (
            [min_distance] if min_distance <= 3 else []
        )
        for match in matches:
            matched_text = " ".join(text[match.start : match.end].split())
            assert edit_distances(notice.phrase, matched_text)[-1] == match.edits
        seen_distances.add(min(min_distance, 4))
    assert seen_distances == {0, 1, 2, 3, 4}


def test_finds_all_exact_matches_only_at_word_boundaries():
    rng = random.Random(11)
    search = NoticeSearch([*NOTICES, Notice("twice", "by by", 1)])
    parts = [
        "CC",
        "by",
        "all",
        "Rights",
        "reserved",
        "é",
        " ",
        " ",
        " ",
        "-",
        "\n",
        "_",
    ]
    for _ in range(100):
        text = "".join(
            rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(400)
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        word_count, matches = search.scan(text)
        assert word_count == len(words)
        for phrase in ("cc by", "by by", "all rights reserved"):
            phrase_words = phrase.split()
            assert [m.word for m in matches if m.phrase == phrase and not m.edits] == [
                n
                for n in range(word_count)
                if words[n : n + len(phrase_words)] == phrase_words
            ]


def test_match_offsets_refer_to_original_text_regardless_of_length(spark):
    texts = [
        "naïve " * 300_000 + "GNU Genral  Public-Licence!",
        "Alll rights\nreserved",
        None,
        "",
    ]
    rows = collect_rows(scan_licenses(documents(spark, texts)).orderBy("doc_id"))
    assert [
        (
            word_count,
            [
                (text[n["start"] : n["end"]], n["word"], n["label"], n["edits"])
                for n in notices
            ],
        )
        for _, text, word_count, notices in rows
    ] == [
        (300_004, [("Genral  Public-Licence", 300_001, "gpl", 2)]),
        (3, [("Alll rights\nreserved", 0, "reserved", 1)]),
        (0, []),
        (0, []),
    ]


def test_rejects_phrase_not_longer_than_max_edit_distance():
    with pytest.raises(ValueError):
        NoticeSearch([Notice("short", "mit", 3)])
