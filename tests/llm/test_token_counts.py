import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tremorwatch.llm import token_counts
from tremorwatch.llm.corpus import tokenizer_file
from tremorwatch.llm.queries import COUNTING_MODEL
from tremorwatch.llm.token_counts import TokenCounter, count_tokens
from tremorwatch.llm.transducer import MergeRules


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(COUNTING_MODEL)
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_model(tokenizer_file(COUNTING_MODEL))


def assert_same_counts(counter, tokenizer, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in tokenizer.encode(texts)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text("  ather▁=-\n"), min_size=1, max_size=20))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert_same_counts(counter, library, texts)


def test_counts_match_sentencepiece_for_shuffled_vocabulary(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MOST_TRANSITIONS", 1000)
    pieces = [library.id_to_piece(n) for n in range(len(library))]
    random.Random(7).shuffle(pieces)
    for space in ("", " "):
        texts = [
            "".join(pieces[n : n + 8]).replace("▁", space)
            for n in range(0, len(pieces), 8)
        ]
        assert_same_counts(counter, library, texts)


@pytest.mark.parametrize("chunk_symbols", [1, 7, 128])
def test_counts_long_repeats_across_chunk_boundaries(counter, library, chunk_symbols):
    patterns = ["a", " ", "=", "-", "ab", "ha", "abc", "\n"]
    texts = [
        prefix + pattern * 3001 + "end"
        for pattern in patterns
        for prefix in ("", "x", "xyz ")
    ]
    assert_same_counts(TokenCounter(counter.rules, chunk_symbols), library, texts)


def test_appending_a_character_can_reduce_token_count():
    rules = MergeRules({"cd": 1, "bcd": 2, "abcd": 3, **dict.fromkeys("▁abcd", 9)})
    assert TokenCounter(rules).count(pa.array(["abc", "abcd"])).tolist() == [4, 2]


def test_adds_byte_count_token_count_and_over_limit_flag(spark, counter, library):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095 + "a", "a " * 4096, "é word " * 400_000]
    result = collect_rows(count_tokens(documents(spark, texts), counter).drop("text"))
    counts = [len(library.encode(text or "")) for text in texts]
    assert {4096, 4097} < set(counts)
    assert sorted(result) == [
        (n, len((texts[n] or "").encode()), count, count > 4096)
        for n, count in enumerate(counts)
    ]
