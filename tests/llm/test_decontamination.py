"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edit_distances,
    apply_random_edits,
    sample_words,
    vocabulary,
)
from tremorwatch.llm.batches import tokenize_caseless
from tremorwatch.llm.decontamination import (
    BenchmarkIndex,
    LeakRule,
    find_leaks,
    mark_leaks,
    with_item_lines,
    drop_leaked_documents,
)

WORDS = vocabulary(1500)
ITEMS = "item_id long, text string"


@pytest.mark.parametrize("rate", [0.15, 0.25])
def test_search_has_exact_distances_and_high_recall_against_brute_force(rate):
    rng = random.Random(12)
    items = [sample_words(rng, WORDS, length) for length in (8, 14, 14, 27, 40, 64)]
    texts, expected = [], {}
    for doc_id in range(360):
        item = items[doc_id % len(items)]
        variant = apply_random_edits(
            rng, item, rng.choice([0, 1, 1, 1, 2]) * int(rate * len(item)), WORDS
        )
        texts.append(
            sample_words(rng, WORDS, rng.randrange(20))
            + variant
            + sample_words(rng, WORDS, doc_id % 5)
        )
        for item_id, words in enumerate(items):
            edits = min(edit_distances(words, texts[-1], free_start=True))
            if edits <= rate * len(words):
                expected[doc_id, item_id] = edits

    words = tokenize_caseless(pa.array(map(" ".join, items)))
    index = BenchmarkIndex(np.arange(len(items)), words, LeakRule(rate))
    actual = {}
    for text_index, item_id, _, _, start, end, edits in index.search(
        pa.array(map(" ".join, texts))
    ):
        assert edit_distances(items[item_id], texts[text_index][start:end])[-1] == edits
        actual[text_index, item_id] = edits
    assert actual.keys() <= expected.keys() and len(expected) < len(texts)
    assert len(actual) >= 0.98 * len(expected)
    assert all(actual[pair] == 0 for pair, edits in expected.items() if edits == 0)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_find_leaks_handles_case_folding_long_inputs_and_edge_cases(spark, shard_bytes):
    short_text = "Große " + " ".join(WORDS[100:111])
    long_words = WORDS[200:350]
    items = [
        (1, short_text),
        (1, short_text),
        (2, " ".join(long_words)),
        (3, "too short"),
    ]
    items += [(4, None), (None, short_text)]
    halves = short_text.split()[:6], short_text.split()[6:]
    texts = [
        f"It says: {short_text.upper().replace(' ', ', ')}! And again: {short_text}",
        "filler " * 400_000 + " ".join(long_words[100:]),
        *map(" ".join, halves),
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA).coalesce(1)
    leaks = find_leaks(
        docs, create_df(spark, items, ITEMS), LeakRule(shard_bytes=shard_bytes)
    )
    assert sorted(collect_rows(leaks)) == [
        (0, 1, 0, 12, 2, 14, 0),
        (1, 2, 100, 50, 400_000, 400_050, 0),
    ]


def test_mark_and_drop_handle_null_and_duplicate_ids_and_preserve_columns(strained):
    first_line = " ".join(WORDS[:10])
    second_line = " ".join(WORDS[10:20])
    rows = [
        (1, second_line),
        (1, second_line),
        (None, first_line),
        (2, "clean"),
        (3, None),
    ]
    docs = create_df(strained, rows, DOCS_SCHEMA).selectExpr(
        "*", "5 AS item_id", "6 AS contaminated"
    )
    benchmark = create_df(strained, [(1, f"{first_line}\n{second_line}")], ITEMS)
    assert find_leaks(docs, benchmark).isEmpty()
    leaks = find_leaks(docs, with_item_lines(benchmark))
    assert row_multiset(
        mark_leaks(docs, leaks), "doc_id", "item_id", "contaminated"
    ) == {
        (1, 5, True): 2,
        (None, 5, True): 1,
        (2, 5, False): 1,
        (3, 5, False): 1,
    }
    assert sorted(collect_rows(drop_leaked_documents(docs, leaks))) == [
        (2, "clean", 5, 6),
        (3, None, 5, 6),
    ]


def test_empty_input_returns_no_leaks(spark):
    text = " ".join(WORDS[:10])
    assert find_leaks(documents(spark, [text]), create_df(spark, [], ITEMS)).isEmpty()
    assert find_leaks(
        documents(spark, []), create_df(spark, [(1, text)], ITEMS)
    ).isEmpty()
