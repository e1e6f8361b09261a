"""Pack documents into training sequences with best-fit bin packing over a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on their counts
(Krell et al. 2021). The plan size then depends only on the sequence length, not the corpus size.
The plan maps the n-th piece of each length to a slot, and pieces are joined to it on that rank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    LARGE_SLICE_BYTES,
    as_text,
    counts_to_offsets,
    map_batches,
    concat_ranges,
    slices,
)
from tremorwatch.llm.byte_bpe import ByteBpe, read_definition
from tremorwatch.session import prepare_lookup, stored

_ID_BYTES = 4


class Slots(NamedTuple):
    """Slots in consecutive sequences for a rank range of pieces with the same ``length``.

    Each sequence holds ``per_sequence`` pieces, placed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram, tracking runs of equally full sequences."""
    runs_by_free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, next_id = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free = min(
                (n for n, runs in runs_by_free.items() if runs and n >= length),
                default=0,
            )
            # The best-fit sequence remains the best fit until it has no space for this length.
            per_seq = min((free or capacity) // length, count - rank)
            n_seqs = (count - rank) // per_seq
            if free:
                first_id, available = runs_by_free[free].pop()
                n_seqs = min(n_seqs, available)
                if n_seqs < available:
                    runs_by_free[free].append((first_id + n_seqs, available - n_seqs))
            else:
                free = capacity
                first_id = next_id
                next_id = next_id + n_seqs
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + n_seqs * per_seq,
                    first_id,
                    per_seq,
                    capacity - free,
                )
            )
            runs_by_free[free - per_seq * length].append((first_id, n_seqs))
            rank += n_seqs * per_seq
    return plan


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, number, start and length. Piece 0 gets the remainder."""
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(0, counts)
    end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return doc_idx, piece_idx.astype(np.int32), start, end - start


def _assign_ranks(lengths: np.ndarray, next_ranks: np.ndarray) -> np.ndarray:
    """Rank pieces within each length, starting from ``next_ranks``, which is updated in place."""
    counts = np.bincount(lengths, minlength=len(next_ranks))
    ranks = np.empty_like(lengths)
    ranks[np.argsort(lengths, kind="stable")] = concat_ranges(next_ranks, counts)
    next_ranks += counts
    return ranks


def _tokenize_into_pieces(
    texts: DataFrame, definition: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize texts into pieces, each with its partition id (``part``) and rank within it."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(definition)
        next_ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row_offset = 0
            for text_slice in slices(batch["text"], LARGE_SLICE_BYTES):
                ids, offsets = tokenizer.encode(text_slice)
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                doc_idx, piece_idx, start, length = _split_into_pieces(
                    np.diff(offsets).astype(np.int64) + 1, capacity
                )
                buffers = (_ID_BYTES * counts_to_offsets(length)).astype(np.int32), ids
                columns = {
                    "id": batch["id"].take(row_offset + doc_idx),
                    "piece": piece_idx,
                    "start": start,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(piece_idx), [None, *map(pa.py_buffer, buffers)]
                    ),
                    "part": np.full(len(piece_idx), TaskContext.get().partitionId()),
                    "rank": _assign_ranks(length, next_ranks),
                }
                yield pa.record_batch(columns)
                row_offset += len(text_slice)

    fields = "piece int, start long, length long, ids binary, part long, rank long"
    return map_batches(
        texts,
        tokenize_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, {fields}",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into ``capacity``-token sequences.

    Only documents that exceed the capacity are split; all their pieces are full except possibly the
    first. Returns one row per piece: the document id, ``piece``, ``start``, ``length``, ``ids``
    (binary, little-endian 32-bit), ``sequence_id`` and the ``offset`` within that sequence.
    Sequences have no gaps.

    A null or empty text yields one piece containing only ``eos_id``. Rows with a null or duplicate
    id are packed like any other. Pieces of equal length are assigned slots in read order. Other
    columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(id_column, as_text(text_column)).toDF("id", "text")
    # Materialize the pieces so their ranks stay stable if tasks are rerun later.
    pieces = stored(
        _tokenize_into_pieces(texts, read_definition(tokenizer_path), capacity, eos_id),
        "pieces",
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = docs.sparkSession.createDataFrame(pa.table(list(plan.T), Slots._fields))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    partition_counts = pieces.groupBy("part", "length").count()
    rank_offsets = partition_counts.select(
        "part", "length", (running_total - F.col("count")).alias("before")
    )
    ranked = pieces.join(prepare_lookup(rank_offsets), ["part", "length"])
    return (
        ranked.withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            F.col("id").alias(id_column),
            "piece",
            "start",
            "length",
            "ids",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
