import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sample_words, vocabulary
from tremorwatch.llm.language_id import fit_languages

ORDER = 3
WORDS = {"one": vocabulary(200, "abcdeé"), "two": vocabulary(200, "cdefgß")}
EXAMPLES = [
    (lang, " ".join(sample_words(random.Random(n), words, n)))
    for lang, words in WORDS.items()
    for n in range(40)
]


def context_byte_pairs(text):
    data = b"\xff" * ORDER + text.encode()
    return [(data[n - ORDER : n], data[n]) for n in range(ORDER, len(data))]


def reference_code_length(lang, text):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts, bits = defaultdict(Counter), 0
    for context, byte in (
        x for label, t in EXAMPLES if label == lang for x in context_byte_pairs(t)
    ):
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / (total + len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*EXAMPLES, (None, "unlabelled"), ("one", None), ("textless", None)]
    return create_df(spark, rows, "lang string, text string").repartition(3)


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples, ORDER)


def test_code_lengths_match_reference_implementation(model):
    texts = [" ".join(words[::7]) for words in WORDS.values()] + EDGE_CASE_TEXTS[1:]
    expected = [[reference_code_length(lang, text) for lang in WORDS] for text in texts]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_byte_probabilities_sum_to_one(examples):
    trees = fit_languages(examples, ORDER, max_grams=300).trees
    assert (
        sum(len(level.grams) for tree in trees.values() for level in tree.levels) == 300
    )
    for context, _ in context_byte_pairs(EXAMPLES[30][1]):
        ngrams = int.from_bytes(context, "little") + (np.arange(256) << 8 * ORDER)
        assert np.exp2(
            -trees["one"].code_lengths(ngrams, ORDER)
        ).sum() == pytest.approx(1)


def test_identify_scores_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    mostly_lang_two = " ".join(WORDS["one"] * 100 + WORDS["two"] * 2000)
    docs = documents(spark, [mostly_lang_two, EXAMPLES[20][1], None, "", "12 + 34 €"])
    assert sorted(
        collect_rows(model.identify(docs), "doc_id", "lang_pred", "score")
    ) == [
        (0, "two", 1),
        (1, "one", 1),
        *((n, "und", 0) for n in (2, 3, 4)),
    ]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = create_df(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    assert row_multiset(
        fit_languages(tied_df).identify(tied_df), "lang_pred", "score"
    ) == {("a", 0.5): 2}
    assert row_multiset(
        fit_languages(tied_df.limit(0)).identify(tied_df), "lang_pred"
    ) == {("und",): 2}
