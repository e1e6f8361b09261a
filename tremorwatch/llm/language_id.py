"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree would compress it into the fewest bits. Each byte is coded in its longest known context.
If the byte is unseen there, an escape (method C) backs off to the next shorter context, excluding
the bytes already ruled out.

The model is static, so a byte's code length depends only on the few preceding bytes. Each n-gram
is packed into a little-endian integer, with the predicted byte in the most significant position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    as_text,
    eight_byte_views,
    flat_bytes,
    slices,
    make_struct_udf,
    with_struct_fields,
)
from tremorwatch.session import broadcast_if_small, materialize

UNDETERMINED = "und"

# Start-of-text padding that gives the first bytes a context. Never occurs in valid UTF-8.
_START = 0xFF
_START_BYTE = 2 << 20


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the offsets of the text boundaries."""
    raw, offsets = flat_bytes(texts)
    padded = np.insert(raw, np.repeat(offsets[:-1], order), _START)
    ngrams = eight_byte_views(padded.tobytes())[: len(padded) - order][
        padded[order:] != _START
    ]
    return (ngrams & np.uint64((1 << 8 * (order + 1)) - 1)).view(np.int64), offsets


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted, non-empty ``keys`` and return the indices and a match mask."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


@dataclass(frozen=True)
class _ContextLevel:
    """One level of a context tree: sorted contexts of one length and the n-grams extending them.

    ``totals`` and ``symbols`` are each context's total and distinct next-byte counts. ``excluded``
    is the total count of those same distinct bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language. The input must include every n-gram's suffixes."""

    def __init__(
        self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        self.levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(ngrams[rows])]
            contexts, context_idx = np.unique(
                ngrams[rows] % 256**order, return_inverse=True
            )
            suffix_counts = np.zeros(len(rows))
            if order:
                parent = self.levels[-1]
                suffix_counts = parent.counts[
                    np.searchsorted(parent.grams, ngrams[rows] >> 8)
                ]
            sums = (
                np.bincount(context_idx, weights)
                for weights in (counts[rows], None, suffix_counts)
            )
            self.levels.append(
                _ContextLevel(ngrams[rows], counts[rows], contexts, *sums)
            )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed to code each n-gram's last byte given ``order`` context bytes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            suffixes = ngrams[rows] >> 8 * (order - length)
            context_idx, has_context = _lookup_sorted(
                level.contexts, suffixes % 256**length
            )
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_ngram = _lookup_sorted(level.grams, suffixes[has_context])
            escapes = level.symbols[context_idx]
            counts = np.where(has_ngram, level.counts[ngram_idx], escapes)
            probs[rows] *= counts / (
                level.totals[context_idx] - excluded[rows] + escapes
            )
            excluded[rows], is_pending[rows] = level.excluded[context_idx], ~has_ngram
        probs[is_pending] /= 256 - self.levels[0].symbols[0]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        index = encoded.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts), len(self.trees)))
        non_empty = np.diff(offsets) > 0
        for column, tree in enumerate(self.trees.values()):
            bits_per_byte = tree.code_lengths(distinct, self.order)[index]
            bits[non_empty, column] = np.add.reduceat(
                bits_per_byte, offsets[:-1][non_empty]
            )
        return bits

    def _identify(self, texts: pa.Array) -> tuple:
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        byte_lengths = pc.binary_length(texts).to_numpy()
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array([*self.trees], object)[bits.argmin(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, posterior, 0.0),
            pa.array(min_bits / np.maximum(byte_lengths, 1), mask=~has_letter),
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte``.

        Texts that are null or have no letters get ``und``, a score of 0 and null ``bits_per_byte``,
        as do all texts if the model has no languages. Ties are broken alphabetically. Each row is
        scored independently on its full text, so duplicate rows get identical results.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        identify_udf = make_struct_udf(
            self._identify, schema, lambda x: slices(x, _START_BYTE)
        )
        return with_struct_fields(docs, identify_udf(as_text(text_column)))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language for every context length from 0 to ``order``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for texts in slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), 4 << 20
                ):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts, order)[0], return_counts=True
                    )
                    columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("lang", *keys).agg(F.sum("count").alias("count"))

    ngram_counts = sum_counts(
        examples.mapInArrow(count_batches, "lang string, gram long, count long"), "gram"
    )
    suffixes = F.array(
        *(F.shiftright("gram", 8 * shift) for shift in range(order, -1, -1))
    )
    exploded = ngram_counts.select(
        "lang", "count", F.posexplode(suffixes).alias("order", "gram")
    )
    return sum_counts(exploded, "order", "gram")


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on all rows with a text and a language.

    The model is sent to every task, so it is pruned to the ``max_grams`` n-grams with the highest
    relative frequency in their language. Pruned n-grams back off to shorter contexts.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must lie between 1 and 6")
    examples = docs.select(F.col(lang_column).cast("string"), as_text(text_column))
    counts = materialize(_count_ngrams(examples.toDF("lang", "text").dropna(), order))
    if counts.count() > max_grams:
        lang_sizes = (
            counts.filter("order = 0")
            .groupBy("lang")
            .agg(F.sum("count").alias("bytes"))
        )
        relative_freq = F.col("count") / F.col("bytes")
        # An n-gram's suffixes are at least as frequent and sort first, so they are kept with it.
        counts = counts.join(broadcast_if_small(lang_sizes, lang_sizes.count()), "lang")
        counts = counts.orderBy(relative_freq.desc(), "order", "lang", "gram").limit(
            max_grams
        )

    table, trees = counts.toArrow(), {}
    for lang in sorted(pc.unique(table["lang"]).to_pylist()):
        rows = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            *(rows[name].to_numpy() for name in ("order", "gram", "count"))
        )
    return LanguageModel(order, trees)
