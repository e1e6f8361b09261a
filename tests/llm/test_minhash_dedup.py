import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_components,
    sample_words,
    vocabulary,
)
from tremorwatch.llm.minhash_dedup import TensoredBands, near_duplicate_documents


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def make_near_duplicate_texts():
    """Generate clusters around the threshold, a large cluster, a shared prefix and an edit chain."""
    rng, words, texts = random.Random(2), vocabulary(3000), []
    cluster_specs = [(60, 6, 6)] * 12 + [(150, 80, 2), (100, 40, 9), (30_000, 2, 50)]
    for length, copies, max_edits in cluster_specs:
        original = sample_words(rng, words, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits), words)
            for _ in range(copies)
        ]
    shared_prefix = sample_words(rng, words, 80)
    texts += [
        shared_prefix + sample_words(rng, words, rng.randint(5, 60)) for _ in range(40)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2, words))
    rng.shuffle(texts)
    return (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A\tb", "a b", "É b", "é b"]
    )


@pytest.mark.parametrize(
    ("session", "size", "block"), [("spark", 5, 1 << 19), ("strained", 2, 9000)]
)
def test_components_match_brute_force(request, session, size, block):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, size) for text in texts]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = reference_components(range(len(texts)), edges)
    docs = documents(request.getfixturevalue(session), texts)
    assert row_multiset(
        near_duplicate_documents(docs, size, block_shingles=block)
    ) == Counter(
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in components.items()
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "a b c"),
        (None, "a b c"),
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS kept", "0 AS halves"
    )
    assert row_multiset(near_duplicate_documents(docs, 1)) == Counter(
        [(1, 5, 1, True), (3, 3, 3, True), (None, 3, None, True)]
        + [(2, 4, 1, False)] * 2
    )


def test_empty_input_returns_empty_result(spark):
    assert not row_multiset(near_duplicate_documents(documents(spark, [])))


@pytest.mark.parametrize("shared", [30, 50, 80])
def test_half_key_collision_rate_matches_theoretical_recall(shared):
    bands = TensoredBands()
    num_exclusive = (100 - shared) // 2
    hashes = np.random.default_rng(3).integers(
        1 << 64, size=(3000, 100), dtype=np.uint64
    )
    collisions = bands.half_keys(list(hashes[:, num_exclusive:])) == bands.half_keys(
        list(hashes[:, :-num_exclusive])
    )
    assert (collisions.sum(axis=1) >= 2).mean() == pytest.approx(
        bands.recall(shared / 100), abs=0.03
    )
