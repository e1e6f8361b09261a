"""Score toxicity from the k nearest labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on only a few words in a text, so similarity over all words would measure topic
instead. The vocabulary is therefore learned: a word or stem is selected as a term if it is
significantly more frequent in toxic examples. One extra background term counts all words, which
makes the similarity sensitive to the density of the selected terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    LARGE_SLICE_BYTES,
    Words,
    as_text,
    tokenize_caseless,
    map_batches,
    slices,
    make_struct_udf,
    with_struct_fields,
)
from tremorwatch.llm.block_max import BlockMaxIndex, SparseRows
from tremorwatch.llm.calibration import Calibration, fit_isotonic
from tremorwatch.llm.minhash_dedup import TensoredBands, shingle_sets
from tremorwatch.session import prepare_lookup, stored

_EVIDENCE_TYPE = "array<struct<example_id: long, cosine: double, label: int>>"
# Added to each neighbour's distance so that an exact match doesn't take all of the vote weight.
_NEAREST_DISTANCE = 0.05
# Longer words are stemmed by truncating them to this many bytes.
_STEM_BYTES = 5
# Examples that share any of these LSH keys are treated as near-duplicates.
_DEDUP_BANDS = TensoredBands(halves=6, rows=3)
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Example and term selection settings. The ``max_*`` limits bound the model sent to tasks."""

    neighbours: int = 10
    max_examples: int = 30_000
    max_terms: int = 2048
    # Minimum ratio of a term's relative document frequency in toxic versus clean examples.
    min_lift: float = 8.0
    # Minimum log-likelihood ratio (G) statistic for that difference.
    min_significance: float = 12.0
    # Weight of the background term, used in place of an IDF.
    background_weight: float = 0.25


def _words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every candidate term (word or stem)."""
    is_long = words.lengths > _STEM_BYTES
    doc_idx = words.owners
    stems = words.heads[is_long] % np.uint64(256**_STEM_BYTES)
    return np.append(words.hashes, stems).view(np.int64), np.append(
        doc_idx, doc_idx[is_long]
    )


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes and their IDF weights. The extra final weight is for the background term."""

    hashes: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized ``sqrt(tf) * idf`` vectors, empty for texts with no words."""
        words = tokenize_caseless(texts)
        n_terms = len(self.idf)
        hashes, doc_idx = _words_and_stems(words)
        term_idx = pc.index_in(hashes, self.hashes).fill_null(-1).to_numpy()
        cells, counts = np.unique(
            (doc_idx * n_terms + term_idx)[term_idx >= 0], return_counts=True
        )
        non_empty = np.flatnonzero(words.counts)
        cells = np.append(cells, (non_empty + 1) * n_terms - 1)
        order = np.argsort(cells)
        doc_idx, terms = np.divmod(cells[order], n_terms)
        weights = (
            np.sqrt(np.append(counts, words.counts[non_empty])[order]) * self.idf[terms]
        )
        weights /= np.sqrt(np.bincount(doc_idx, weights**2))[doc_idx]
        return SparseRows(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)), terms, weights
        )


@dataclass(frozen=True)
class Examples:
    """Labelled examples indexed for nearest-neighbour search."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray

    def nearest(self, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self.index.nearest(self.vocabulary.vectors(texts), k)

    def votes(self, indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the inverse-distance-weighted fraction of toxic neighbours."""
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        weights = (indices >= 0) / (distances + _NEAREST_DISTANCE)
        toxic_weight = (weights * np.append(self.labels, 0)[indices]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


@dataclass(frozen=True)
class ToxicityModel:
    examples: Examples
    neighbours: int
    calibration: Calibration

    def _score(self, texts: pa.Array) -> tuple:
        indices, cosines = self.examples.nearest(texts, self.neighbours)
        found = indices >= 0
        scores = self.calibration(self.examples.votes(indices, cosines)) * found[:, 0]
        evidence = pa.StructArray.from_arrays(
            [
                self.examples.ids[indices[found]],
                cosines[found],
                self.examples.labels[indices[found]],
            ],
            ["example_id", "cosine", "label"],
        )
        offsets = np.append(0, np.cumsum(found.sum(axis=1)))
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            pa.ListArray.from_arrays(offsets, evidence),
        )

    def verdict(self, text_column: str) -> Column:
        """Return the :meth:`score` columns as a single struct, for use in a filter."""
        score_udf = make_struct_udf(
            self._score, f"score double, predicted int, evidence {_EVIDENCE_TYPE}"
        )
        return score_udf(as_text(text_column))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the calibrated ``score``, ``predicted`` (1 if ``score >= 0.5``) and ``evidence``: the
        nearest examples with their cosine similarities and labels, most similar first.

        Texts that are null or have no words get no neighbours and score 0, as do all texts if there
        were no examples. Ties between examples are broken by index traversal order. Each row is
        scored independently on its full text, so duplicate rows get identical results.
        """
        return with_struct_fields(docs, self.verdict(text_column))


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Compute a term's G statistic from ``in_toxic``, ``in_clean`` and the given class sizes."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(hits: Column, total: int) -> Column:
        return x_log_x(hits) + x_log_x(total - hits) - x_log_x(F.lit(total))

    unpooled = log_likelihood(F.col("in_toxic"), n_toxic) + log_likelihood(
        F.col("in_clean"), n_clean
    )
    return 2 * (
        unpooled
        - log_likelihood(F.col("in_toxic") + F.col("in_clean"), n_toxic + n_clean)
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group, so duplicates don't bias term selection."""

    def compute_lsh_keys(texts: pa.Array) -> tuple[list]:
        return (list(_DEDUP_BANDS.half_keys(shingle_sets(texts, 2))),)

    keys = make_struct_udf(compute_lsh_keys, "keys array<long>")("text")["keys"]
    canonical_ids = (
        sample.select("id", "label", F.posexplode(keys).alias("place", "key"))
        .groupBy("label", "place", "key")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
        .filter(F.col("count") == _DEDUP_BANDS.halves)
    )
    return sample.join(prepare_lookup(canonical_ids), "id", "left_semi")


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct candidate terms in ``texts`` and their document frequencies."""
    hashes, doc_idx = _words_and_stems(tokenize_caseless(texts))
    encoded = pc.dictionary_encode(hashes)
    postings = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + doc_idx
    )
    doc_freqs = np.bincount(postings[np.diff(postings, prepend=-1) > 0] // len(texts))
    return encoded.dictionary.to_numpy(), doc_freqs


def _learn_vocabulary(sample: DataFrame, settings: ToxicitySettings) -> Vocabulary:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                class_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for texts in slices(class_texts, LARGE_SLICE_BYTES):
                    term_hashes, doc_freqs = _document_frequencies(texts)
                    columns = [term_hashes, label * doc_freqs, (1 - label) * doc_freqs]
                    yield pa.record_batch(columns, ["word", "in_toxic", "in_clean"])

    n_toxic, n_clean = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    terms = (
        map_batches(sample, count_doc_freqs, "word long, in_toxic long, in_clean long")
        .groupBy("word")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter(
            F.col("in_toxic") * n_clean
            >= settings.min_lift * n_toxic * F.col("in_clean")
        )
        .withColumn("significance", _g_statistic(n_toxic, n_clean))
        .filter(F.col("significance") >= settings.min_significance)
        .orderBy(F.desc("significance"), "word")
        .limit(settings.max_terms)
        .toArrow()
    )
    doc_freqs = terms["in_toxic"].to_numpy() + terms["in_clean"].to_numpy()
    idf = 1 + np.log((1 + n_toxic + n_clean) / (1 + doc_freqs))
    return Vocabulary(
        terms["word"].combine_chunks(), np.append(idf, settings.background_weight)
    )


def _index_examples(sample: DataFrame, settings: ToxicitySettings) -> Examples:
    vocabulary = _learn_vocabulary(sample, settings)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows = vocabulary.vectors(texts)
        return [
            pa.ListArray.from_arrays(rows.bounds, data)
            for data in (rows.terms, rows.weights)
        ]

    vectorize_udf = make_struct_udf(
        vectorize, "terms array<long>, weights array<double>"
    )
    table = with_struct_fields(sample, vectorize_udf("text")).drop("text").toArrow()
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(table["terms"]).to_numpy()))
    vectors = SparseRows(offsets, terms, weights)
    ids = table["id"].to_numpy()
    # Put examples with similar background weight in the same block to tighten block-max bounds.
    is_background = terms == len(vocabulary.hashes)
    background_weights = np.bincount(
        vectors.owners, weights * is_background, len(vectors)
    )
    order = np.lexsort((ids, table["lot"].to_numpy(), -background_weights))
    index = BlockMaxIndex(vectors.take(order), len(vocabulary.idf))
    return Examples(vocabulary, index, ids[order], table["label"].to_numpy()[order])


def _holdout_votes(
    sample: DataFrame, is_holdout: Column, settings: ToxicitySettings
) -> pa.Table:
    """Compute votes for held-out examples, with the vocabulary and index fit only on the rest."""
    train_examples = _index_examples(sample.filter(~is_holdout), settings)

    def compute_votes(texts: pa.Array) -> tuple[np.ndarray]:
        return (
            train_examples.votes(*train_examples.nearest(texts, settings.neighbours)),
        )

    votes = make_struct_udf(compute_votes, "vote double")("text")["vote"]
    return sample.filter(is_holdout).select(votes.alias("vote"), "label").toArrow()


def _calibrate(sample: DataFrame, settings: ToxicitySettings) -> Calibration:
    folds = (
        F.pmod("lot", _CALIBRATION_FOLDS) == fold for fold in range(_CALIBRATION_FOLDS)
    )
    votes, labels = pa.concat_tables(
        _holdout_votes(sample, fold, settings) for fold in folds
    )
    return fit_isotonic(votes.to_numpy(), labels.to_numpy(), np.ones(len(votes)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to ``settings.max_examples`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 and rows with a null id are ignored. An id with both labels is treated
    as toxic. If several documents share an id, the lexicographically smallest text is used.
    """
    doc_id = F.col(id_column).cast("long").alias("id")
    label = F.col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(F.max(label).alias("label"))
        .withColumn("lot", F.xxhash64("id"))
        .orderBy("lot")
        .limit(settings.max_examples)
    )
    sample = docs.select(doc_id, as_text(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    sample = stored(
        sample.groupBy(sampled_labels.columns).agg(F.min("text").alias("text")),
        "examples",
    )
    sample = _drop_near_duplicates(sample)
    examples = _index_examples(sample, settings)
    return ToxicityModel(examples, settings.neighbours, _calibrate(sample, settings))
