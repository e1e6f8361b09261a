import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sample_words,
    vocabulary,
)
from tremorwatch.llm import byte_bpe
from tremorwatch.llm.corpus import tokenizer_file
from tremorwatch.llm.packing import assemble_sequences, pack_documents, plan_slots
from tremorwatch.llm.queries import PACKING_TOKENIZER

TOKENIZER_PATH = tokenizer_file(PACKING_TOKENIZER)
FRAGMENTS = [*"  \n\xa0 \x1c\x00\x01a1é語", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.ByteBpe(byte_bpe.read_definition(TOKENIZER_PATH))


def assert_same_ids(encoder, reference_encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(reference_encode, texts)
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert_same_ids(encoder, ids_of, texts)


def test_token_ids_are_correct_after_word_cache_reset(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMORY_BYTES", 3000)
    for start in range(0, 0x600, 0x40):
        chars = map(chr, range(start, start + 0x40))
        assert_same_ids(
            encoder, ids_of, [f"the a{c}s 1{c}2 {c}{c}! 語 {c} end" for c in chars]
        )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.read_definition(tokenizer_file("word_bpe_49k.json"))


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_slot_plan_matches_naive_best_fit_decreasing(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)

    planned_loads = Counter()
    placed_counts = Counter()
    for slots in plan_slots(histogram, 20):
        assert slots.first_rank == placed_counts[slots.length]
        for i in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(i, slots.per_sequence)
            assert (
                planned_loads[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            planned_loads[slots.first_sequence + sequence_index] += slots.length
            placed_counts[slots.length] += 1
    assert placed_counts == histogram and sorted(planned_loads.values()) == sorted(
        bin_loads
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(8)
    assert (
        len(plan_slots({n: rng.randrange(10**9) for n in range(1, 1025)}, 1024))
        < 10_000
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_documents_round_trip_through_packed_sequences(request, session, ids_of):
    rng, words = random.Random(9), vocabulary(500)
    texts = [" ".join(sample_words(rng, words, rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "x" * 5000,
        " ".join(words * 40),
    ]
    pieces = pack_documents(
        documents(request.getfixturevalue(session), texts), TOKENIZER_PATH, 64, 2
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in collect_rows(assemble_sequences(pieces))
    }
    restored = defaultdict(list)
    starts = defaultdict(list)
    for doc_id, piece_index, start, length, _, sequence_id, offset in sorted(
        collect_rows(pieces)
    ):
        assert piece_index == len(restored[doc_id]) and (
            length == 64 or piece_index == 0
        )
        restored[doc_id].append(sequences[sequence_id][offset : offset + length])
        starts[doc_id].append(start)
    for doc_id, text in enumerate(texts):
        assert sum(restored[doc_id], []) == [*ids_of(text), 2]
        assert starts[doc_id] == [0, *accumulate(map(len, restored[doc_id][:-1]))]
    sizes = [len(ids) for ids in sequences.values()]
    assert sum(sizes) == sum(len(ids_of(text)) + 1 for text in texts)
    assert max(sizes) == 64 and len(sizes) < 1.02 * sum(sizes) / 64


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    docs = create_df(spark, [(1, "a"), (1, "a"), (None, None)], DOCS_SCHEMA).selectExpr(
        "*", "9 AS length"
    )
    pieces = pack_documents(docs, TOKENIZER_PATH, 8, 2)
    assert set(row_multiset(pieces, "doc_id", "length", "sequence_id", "offset")) == {
        (1, 2, 0, 0),
        (1, 2, 0, 2),
        (None, 1, 0, 4),
    }
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, 8, 2).isEmpty()
