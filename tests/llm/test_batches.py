import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_rows
from tremorwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    slices,
    tokenize_words,
)
from tremorwatch.llm.calibration import fit_isotonic
from tremorwatch.llm.tiles import TILE_KEYS, assign_tiles

TEXTS = st.lists(st.text("aaaabA \t\x00é-", max_size=60), min_size=1, max_size=8)


@settings(database=None, deadline=None)
@given(
    TEXTS,
    st.sampled_from([(WHITESPACE_TABLE, "[^ \t]+"), (ALPHANUMERIC_TABLE, "[abé]+")]),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, tokenizer_spec):
    table, pattern = tokenizer_spec
    expected = [re.findall(pattern, text.lower()) for text in texts]
    words = tokenize_words(pa.array(["skipped", *texts])[1:], table)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    flat_words = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_slices_preserve_texts_and_order():
    texts = ["x" * size for size in (0, 5000, 1, 0, 700, 700, 0)]
    batches = list(slices(pa.array(texts), 1000))
    assert len(batches) > 2 and all(batches)
    assert [text for batch in batches for text in batch.to_pylist()] == texts


def test_isotonic_regression_pools_violators_and_ties():
    scores = np.array([0.0, 1, 2, 3, 3, 4])
    positives = np.array([0, 1, 0, 1, 0, 1])
    calibrator = fit_isotonic(scores, positives, np.ones(6))
    assert calibrator(np.array([-9, 0.5, 1, 2, 3, 9])).tolist() == [
        0,
        0.25,
        0.5,
        0.5,
        0.5,
        1,
    ]


def test_tiles_are_bounded_and_cover_pairs_once_except_within_large_families(strained):
    family_by_id = {n: 0 if n < 300 else 1 if n < 310 else None for n in range(335)}
    members = [(n, int(n >= 330), family_by_id[n]) for n in family_by_id]
    members_df = create_df(strained, members, "id long, bucket long, family long")
    tiled_df = assign_tiles(members_df, F.col("id"), F.lit(1), 10)
    tiles = {}
    for *tile_key, block, member_id in collect_rows(
        tiled_df, *TILE_KEYS, "block", "id"
    ):
        tiles.setdefault(tuple(tile_key), []).append((member_id, block))
    pair_counts = Counter(
        (a, b)
        for (_, low, high), tile_members in tiles.items()
        for (a, a_block), (b, b_block) in combinations(sorted(tile_members), 2)
        if low == high or a_block != b_block
    )
    assert max(map(len, tiles.values())) < 40
    assert pair_counts == Counter(
        (a, b)
        for a, b in combinations(family_by_id, 2)
        if (a >= 330) == (b >= 330) and b >= 300
    )
