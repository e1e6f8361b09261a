"""Detect benchmark contamination in documents, using exact and fuzzy word-level matching.

Every window of an item's length is a candidate leak. A prefilter on the count of shared word
trigrams, which has no false negatives, prunes most windows. The rest go through the embedding and
hash tables of :mod:`.cgk` to retrieve candidate items, which are verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    LARGE_SLICE_BYTES,
    Words,
    as_text,
    tokenize_caseless,
    ngram_hashes,
    map_batches,
    concat_ranges,
    slices,
)
from tremorwatch.llm.cgk import MAX_WORDS, PassageIndex
from tremorwatch.session import broadcast_if_small, prepare_lookup, materialize

_LEAK_FIELDS = ("item_id", "item_start", "item_words", "start", "end", "edits")
_NGRAM_SIZE = 3
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds, target recall and shard size for leak detection."""

    # Maximum fraction of a passage's words that may be substituted, deleted or inserted.
    edit_rate: float = 0.15
    # Shorter items are skipped because they match by chance.
    min_words: int = 8
    # Target recall at the maximum edit distance. Exact matches are always found.
    recall: float = 0.99
    # Benchmark bytes per pass over the corpus. Limits the size of the index sent to each task.
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.25
            and _NGRAM_SIZE <= self.min_words
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "edit_rate must be at most 0.25, min_words 3 or more, recall below 1"
            )


class BenchmarkIndex:
    """Index of benchmark passages, grouped by length. Long items are split evenly into passages."""

    def __init__(self, item_ids: np.ndarray, words: Words, rule: LeakRule) -> None:
        by_length = defaultdict(list)
        for item_id, offset, count in zip(item_ids, words.bounds, words.counts):
            if count >= rule.min_words:
                for chunk in np.array_split(
                    np.arange(count), math.ceil(count / MAX_WORDS)
                ):
                    by_length[len(chunk)].append((item_id, chunk[0], offset + chunk[0]))

        # Maps each trigram hash slot to a bitmask of the passage lengths it occurs in.
        self.lengths_with = np.zeros(
            1 << min(22, len(words.hashes).bit_length() + 4), np.uint64
        )
        self.indexes: list[tuple[PassageIndex, np.ndarray]] = []
        for length, entries in sorted(by_length.items()):
            origins = np.array(entries)
            passages = words.hashes[origins[:, 2:] + np.arange(length)]
            index = PassageIndex(
                passages, int(length * rule.edit_rate + 1e-9), rule.recall
            )
            self.indexes.append((index, origins[:, :2]))
            self.lengths_with[self._slots(passages.T)] |= np.uint64(1 << length - 1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            ngram_hashes(hashes, _NGRAM_SIZE).view(np.int64)
            & len(self.lengths_with) - 1
        )

    @staticmethod
    def _window_starts(
        hits: np.ndarray, index: PassageIndex, num_words: int
    ) -> np.ndarray:
        """Return the starts of windows with enough trigram hits. One edit removes at most three."""
        min_hits = index.length - (_NGRAM_SIZE - 1) - _NGRAM_SIZE * index.max_edits
        if min_hits < 1:
            return np.arange(num_words)
        earliest = np.maximum(hits[min_hits - 1 :] - (index.length - _NGRAM_SIZE), 0)
        latest = hits[: len(earliest)]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))

    def _matches(self, words: Words) -> Iterator[np.ndarray]:
        """Yield arrays with one row per matching window: the text index, then ``_LEAK_FIELDS``."""
        length_masks = self.lengths_with[self._slots(words.hashes)]
        hits = np.flatnonzero(length_masks)
        length_masks = length_masks[hits]
        for index, origins in self.indexes:
            length_hits = hits[length_masks & np.uint64(1 << index.length - 1) > 0]
            windows = self._window_starts(length_hits, index, len(words.hashes))
            for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
                starts = windows[offset : offset + _WINDOW_BATCH_SIZE]
                text_idx = np.searchsorted(words.bounds, starts, "right") - 1
                positions = starts[:, None] + np.arange(index.length + index.max_edits)
                in_text = positions < words.bounds[text_idx + 1, None]
                window_hashes = words.hashes.take(positions, mode="clip") * in_text
                row, passage, edits, size = index.search(window_hashes)
                start = (starts - words.bounds[text_idx])[row]
                item_fields = *origins[passage].T, np.full(len(row), index.length)
                yield np.column_stack(
                    [text_idx[row], *item_fields, start, start + size, edits]
                )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return the closest match for each text and passage, breaking ties by earliest start."""
        empty = np.zeros((0, 1 + len(_LEAK_FIELDS)), np.int64)
        matches = np.vstack([empty, *self._matches(tokenize_caseless(texts))])
        start, edits = (
            matches[:, 1 + _LEAK_FIELDS.index(name)] for name in ("start", "edits")
        )
        matches = matches[np.lexsort((start, edits))]
        return matches[np.unique(matches[:, :3], axis=0, return_index=True)[1]]


def _search_shard(texts: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    words = tokenize_caseless(items["text"].combine_chunks().cast(pa.string()))
    index = BenchmarkIndex(items["item_id"].to_numpy(), words, rule)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in slices(batch["text"], LARGE_SLICE_BYTES):
                text_idx, *fields = index.search(chunk).T
                ids = batch["id"].take(offset + text_idx)
                yield pa.record_batch([ids, *fields], ["id", *_LEAK_FIELDS])
                offset += len(chunk)

    fields = ", ".join(f"{name} long" for name in _LEAK_FIELDS)
    return map_batches(
        texts,
        search_batches,
        f"id {texts.schema['id'].dataType.simpleString()}, {fields}",
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each document and benchmark passage found in it.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. An item of up to 64 words
    is a single passage; longer items are split. Matching ignores case and punctuation. Each output
    row has the document id, ``item_id``, the passage's ``item_start`` and ``item_words``, the
    match's zero-based ``start`` and ``end`` word offsets, and its edit distance, ``edits``. Ties
    are broken by earliest start.

    Null and empty texts never match on either side, and items with a null id are ignored. Each row
    is searched in full and independently, regardless of its id. The whole benchmark is always
    used, with one pass over the corpus per shard. The result is empty if either input is empty.
    """
    texts = docs.select(id_column, as_text(text_column)).toDF("id", "text")
    items = benchmark.select(
        F.col("item_id").cast("long"), as_text("text").alias("text")
    )
    items = materialize(items.dropna().distinct())
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / rule.shard_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), num_shards)
    leaks = (
        _search_shard(texts, items.filter(shard == n).toArrow(), rule)
        for n in range(num_shards)
    )
    return reduce(DataFrame.union, leaks).withColumnRenamed("id", id_column)


def with_item_lines(benchmark: DataFrame) -> DataFrame:
    """Add a row per item line under the same id, to match documents that had lines removed."""
    texts = F.array_prepend(F.split("text", "\n"), F.col("text"))
    return benchmark.select("item_id", F.explode(texts).alias("text"))


def mark_leaks(
    docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted ``leaks`` array, shared by rows with the same id."""
    leaks = materialize(leaks)
    doc_leaks = leaks.groupBy(id_column).agg(
        F.sort_array(F.collect_set(F.struct(*_LEAK_FIELDS))).alias("leaks")
    )
    docs = docs.drop("contaminated", "leaks")
    doc_leaks = broadcast_if_small(doc_leaks, leaks.count())
    return docs.join(
        doc_leaks, docs[id_column].eqNullSafe(doc_leaks[id_column]), "left"
    ).select(
        docs["*"],
        doc_leaks["leaks"].isNotNull().alias("contaminated"),
        F.coalesce(doc_leaks["leaks"], F.array()).alias("leaks"),
    )


def drop_leaked_documents(
    docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id is in ``leaks``. A leak with a null id drops all null-id rows."""
    leaked_ids = prepare_lookup(leaks.select(id_column).distinct())
    return docs.join(
        leaked_ids, docs[id_column].eqNullSafe(leaked_ids[id_column]), "left_anti"
    )
