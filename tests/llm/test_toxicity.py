"""Tests for toxicity scoring. All toxic words are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.samples import DOCS_SCHEMA, documents, sample_words, vocabulary
from tremorwatch.llm.block_max import BlockMaxIndex, SparseRows
from tremorwatch.llm.toxicity import ToxicitySettings, fit_toxicity

WORDS = vocabulary(2000)
RUDE = vocabulary(12, "wxyz")
LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, is_toxic, length=120):
    rng = random.Random(seed)
    return " ".join(
        sample_words(rng, WORDS, length)
        + rng.choices(RUDE, k=is_toxic * (length // 40))
    )


def to_sparse(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def to_dense(rows, num_terms):
    matrix = np.zeros((len(rows), num_terms))
    matrix[rows.owners, rows.terms] = rows.weights
    return matrix


@pytest.mark.parametrize(
    ("examples", "block_rows"), [(0, 4), (3, 4), (500, 1), (500, 16)]
)
def test_index_returns_exact_top_k_scores(examples, block_rows):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 4, (examples + 4000, 40)) * (
        rng.random((examples + 4000, 40)) < 0.08
    )
    indexed, queries = np.split(matrix.astype(float), [examples])
    neighbors, scores = BlockMaxIndex(to_sparse(indexed), 40, block_rows).nearest(
        to_sparse(queries), 5
    )
    dot_products = np.pad(queries @ indexed.T, ((0, 0), (0, 5)))
    assert (scores == -np.sort(-dot_products)[:, :5]).all()
    assert (np.take_along_axis(dot_products, neighbors, axis=1) == scores).all()
    assert all(
        len(set(indices[indices >= 0])) == (indices >= 0).sum() for indices in neighbors
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse(np.arange(1.0, 1001)[:, None]), 1, 10)
    scored_blocks = []
    score_fn = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda rows, blocks: scored_blocks.extend(blocks) or score_fn(rows, blocks),
    )
    assert index.nearest(to_sparse(np.ones((1, 1))), 3)[0].tolist() == [[999, 998, 997]]
    assert scored_blocks == [99]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on regular examples, many near-duplicates of a toxic one, and edge-case rows."""
    rows = [(n, text(n, n % 6 == 0), int(n % 6 == 0)) for n in range(400)]
    rows += [(n, f"{text(0, True)} {n}", 1) for n in range(400, 700)]
    rows += [
        rows[1],
        (None, "no id", 1),
        (700, None, 0),
        (701, "no label", None),
        (702, "odd", 7),
    ]
    train_df = create_df(spark, rows, f"{DOCS_SCHEMA}, toxic int").repartition(3)
    return fit_toxicity(train_df.selectExpr("*", "1 AS label", "1 AS id"), train_df)


def test_classifies_unseen_texts_using_all_words(spark, model):
    non_toxic_variant = text(0, False)
    texts = [text(1000 + n, n % 2) for n in range(100)]
    texts += [
        non_toxic_variant,
        text(1, True, 50_000),
        f"{text(2, False, 50_000)} {RUDE[0]}",
    ]
    scored = sorted(
        collect_rows(model.score(documents(spark, texts)), "doc_id", "predicted")
    )
    assert scored == [(n, n % 2) for n in range(103)]


def test_evidence_lists_nearest_neighbors(spark, model):
    examples, query = model.examples, text(2000, True)
    regular_ids = [n for n in examples.ids.tolist() if n < 400]
    texts = pa.array([query, *(text(n, n % 6 == 0) for n in regular_ids)])
    vectors = to_dense(examples.vocabulary.vectors(texts), len(examples.vocabulary.idf))
    cosines = dict(zip(regular_ids, vectors[1:] @ vectors[0]))
    ((evidence,),) = collect_rows(model.score(documents(spark, [query])), "evidence")
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert [e["cosine"] for e in evidence] == pytest.approx(
        sorted(cosines.values())[:-11:-1]
    )
    for example_id, cosine, label in map(dict.values, evidence):
        assert (cosine, label) == (
            pytest.approx(cosines[example_id]),
            example_id % 6 == 0,
        )


def test_texts_without_words_and_untrained_models_score_zero(spark, model):
    docs = documents(spark, [None, "", " ?! "])
    assert row_multiset(model.score(docs), "score", "predicted") == {(0, 0): 3}
    untrained = fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
    assert row_multiset(untrained.score(documents(spark, RUDE)), "score") == {
        (0,): len(RUDE)
    }


def test_index_size_is_capped_at_max_examples(spark):
    docs = documents(spark, [text(n, n % 2) for n in range(50)])
    labels = create_df(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    assert (
        len(fit_toxicity(docs, labels, ToxicitySettings(max_examples=20)).examples.ids)
        == 20
    )
