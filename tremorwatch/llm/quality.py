"""Score document quality from text statistics using kernel ridge regression with random features.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a dot product, so
fitting only needs fixed-size normal equations, summed across partitions. Isotonic regression on
each example's leave-one-out score then calibrates the scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    WHITESPACE_TABLE,
    as_text,
    flat_bytes,
    ngram_hashes,
    make_struct_udf,
    with_struct_fields,
    tokenize_words,
)
from tremorwatch.llm.calibration import Calibration, fit_isotonic
from tremorwatch.session import prepare_lookup, stored

# Byte classes whose fractions of the text are used as statistics. Control characters are excluded.
_BYTE_KINDS = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "pauses": b",;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/=@\\^_`~",
    "markup": b"<>[]{}|",
    "spaces": b" \t",
    "line_breaks": b"\n",
}
STATISTICS = (
    *_BYTE_KINDS,
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "commonest_word_pair",
    "one_byte_words",
    "short_words",
    "log_words",
    "log_word_length",
)

_BATCH_ROWS = 4096
# Bin width for calibrating raw scores, and the range in which those scores are discriminative.
_SCORE_STEP, _SCORE_RANGE = 0.001, (-1.0, 2.0)


def _count_repeats(
    hashes: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    """Count each text's duplicate items, in total and for its most frequent item."""
    keys = doc_idx.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
    distinct, counts = np.unique(keys, return_counts=True)
    doc_idx = (distinct >> np.uint64(48)).astype(np.intp)
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, doc_idx, counts - 1)
    return [np.bincount(doc_idx, counts - 1, n_docs), max_repeats]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Fractions are square-root transformed."""
    raw, offsets = flat_bytes(texts)
    sizes, n_docs = np.diff(offsets), len(texts)
    byte_counts = np.bincount(
        np.repeat(256 * np.arange(n_docs), sizes) + raw, minlength=256 * n_docs
    )
    class_counts = [
        byte_counts.reshape(n_docs, 256)[:, [*chars]].sum(axis=1)
        for chars in _BYTE_KINDS.values()
    ]

    words = tokenize_words(texts, WHITESPACE_TABLE)
    doc_idx = words.owners
    word_counts = np.maximum(words.counts, 1)
    is_bigram = doc_idx[1:] == doc_idx[:-1]
    word_stats = [
        *_count_repeats(words.hashes, doc_idx, n_docs),
        *_count_repeats(
            ngram_hashes(words.hashes, 2)[is_bigram], doc_idx[1:][is_bigram], n_docs
        ),
        np.bincount(doc_idx, words.lengths == 1, n_docs),
        np.bincount(doc_idx, (words.lengths == 2) | (words.lengths == 3), n_docs),
    ]
    fractions = np.vstack(
        [class_counts / np.maximum(sizes, 1), word_stats / word_counts]
    )
    mean_word_length = np.bincount(doc_idx, words.lengths, n_docs) / word_counts
    return np.vstack(
        [np.sqrt(fractions), np.log1p(words.counts), np.log1p(mean_word_length)]
    ).T


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a kernel with std. dev. ``length_scales[i]`` in statistic ``i``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def _score(self, texts: pa.Array) -> tuple:
        statistics = compute_text_statistics(texts)
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        scores = self.calibration(self.features(statistics) @ self.weights) * has_words
        return scores, (scores >= 0.5).astype(np.int32)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Texts that are null or have no words score 0, as do all texts if there were no labels.
        Each row is scored independently on its full text, so duplicate rows get identical results.
        """
        score_udf = make_struct_udf(self._score, "score double, predicted int")
        return with_struct_fields(docs, score_udf(as_text(text_column)))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch[start : start + _BATCH_ROWS]
            statistics = rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            yield feature_map(statistics), rows["label"].to_numpy()


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    dim = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for features, labels in _featurize_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, labels])
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch([cells, sums.reshape(-1)[cells]], ["cell", "sum"])

    partial_sums = examples.mapInArrow(sum_partition, "cell long, sum double")
    cells, sums = partial_sums.groupBy("cell").agg(F.sum("sum")).toArrow()
    equations = np.zeros((dim, dim + 1))
    equations.reshape(-1)[cells.to_numpy()] = sums.to_numpy()
    equations[:, :dim] += np.triu(equations[:, :dim], 1).T
    return equations


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> Calibration:
    """Fit an isotonic calibration on the examples' leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _featurize_batches(batches, feature_map):
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            scores = np.clip(
                labels - (labels - features @ weights) / (1 - leverage), *_SCORE_RANGE
            )
            yield pa.record_batch(
                [np.rint(scores / _SCORE_STEP), labels], ["bin", "label"]
            )

    scored = examples.mapInArrow(score_leave_one_out, "bin double, label double")
    bins, positives, counts = (
        scored.groupBy("bin").agg(F.sum("label"), F.count("*")).toArrow()
    )
    return fit_isotonic(
        bins.to_numpy() * _SCORE_STEP, positives.to_numpy(), counts.to_numpy()
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    seed: int = 0,
) -> QualityModel:
    """Fit on all labelled documents. ``bandwidth`` is relative to the spread of their statistics.

    Labels other than 0 and 1 and rows with a null id are ignored. Multiple labels for one id are
    averaged, and duplicate documents count once per occurrence.
    """

    def extract_statistics(texts: pa.Array) -> tuple[list]:
        return (list(compute_text_statistics(texts)),)

    doc_id = F.col(id_column).alias("id")
    label = F.col(label_column).cast("double")
    targets = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(F.avg(label).alias("label"))
    )
    # Compute the statistics before the join to avoid shuffling the text.
    statistics = make_struct_udf(extract_statistics, "statistics array<double>")(
        as_text(text_column)
    )
    doc_stats = docs.select(doc_id, statistics["statistics"].alias("statistics"))
    examples = stored(
        doc_stats.join(prepare_lookup(targets), "id").drop("id"), "statistics"
    )

    stddevs = examples.agg(
        *(F.stddev_pop(F.get("statistics", i)) for i in range(len(STATISTICS)))
    )
    scales = np.array([max(stddev or 0.0, 1e-3) for stddev in stddevs.first()])
    feature_map = FourierFeatures.draw(
        bandwidth * np.sqrt(len(scales)) * scales, feature_count, seed
    )
    equations = _normal_equations(examples, feature_map)
    # Avoid LU factorization, which hangs in some OpenBLAS builds once the process has forked.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map, weights, _calibrate(examples, feature_map, gram_inverse, weights)
    )
