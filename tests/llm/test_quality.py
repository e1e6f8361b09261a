import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.samples import DOCS_SCHEMA, documents, sample_words, vocabulary
from tremorwatch.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality,
    compute_text_statistics,
)

WORDS = vocabulary(2000)


def text(number):
    """Generate synthetic text: prose for odd numbers, low-quality text for even numbers."""
    rng = random.Random(number)
    words = sample_words(rng, WORDS, rng.randint(30, 300))
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 50),
    ]
    return " ".join(words) if number % 2 else rng.choice(low_quality_texts)


def test_text_statistics_match_hand_computed_values():
    _, row = compute_text_statistics(pa.array(["", "Ab ab ab\n7 long|."]))
    actual = {
        n: np.expm1(x) if n.startswith("log") else x * x
        for n, x in zip(STATISTICS, row)
    }
    byte_counts = dict(
        letters=9, capitals=1, digits=1, stops=1, markup=1, spaces=3, line_breaks=1
    )
    word_counts = dict(
        repeated_words=2, commonest_word=2, repeated_word_pairs=1, short_words=3
    )
    word_counts |= dict(commonest_word_pair=1, one_byte_words=1, log_word_length=13)
    assert actual == pytest.approx(
        dict.fromkeys(STATISTICS, 0)
        | {name: count / 17 for name, count in byte_counts.items()}
        | {name: count / 5 for name, count in word_counts.items()}
        | {"log_words": 5}
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(6).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2, 4])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n), n % 2) for n in range(300)]
    rows += [(None, "no id", 1), (300, "no label", None), (301, "odd label", 5)]
    train_df = create_df(spark, rows, f"{DOCS_SCHEMA}, quality int").repartition(5)
    return fit_quality(
        train_df.selectExpr("*", "1 AS label", "1 AS id"), train_df.union(train_df)
    )


def test_distributed_fit_matches_ridge_solution(model):
    features = model.features(compute_text_statistics(pa.array(map(text, range(300)))))
    gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    assert gram @ model.weights == pytest.approx(
        features.T @ (np.arange(300) % 2), abs=1e-8
    )


def test_classifies_unseen_prose_and_low_quality_text(spark, model):
    texts = [*map(text, range(1000, 1100)), text(1) + " the same" * 100_000]
    scored = sorted(
        collect_rows(model.score(documents(spark, texts)), "doc_id", "predicted")
    )
    assert scored == [(n, n % 2) for n in range(101)]


def test_blank_texts_and_untrained_models_score_zero(spark, model):
    docs = documents(spark, [None, "", " \n"])
    assert row_multiset(model.score(docs), "score", "predicted") == {(0, 0): 3}
    untrained = fit_quality(docs, create_df(spark, [], "doc_id long, quality int"))
    assert row_multiset(untrained.score(documents(spark, [text(1)])), "score") == {
        (0,): 1
    }
