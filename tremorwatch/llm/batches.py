"""Utilities for running NumPy code over a partition's texts in size-bounded slices."""

from __future__ import annotations

import ctypes
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# For steps with a fixed cost per slice. A slice's word arrays use about 20x its size in memory.
LARGE_SLICE_BYTES = 2 << 20

# Per-row overhead, so that a slice of empty strings is also bounded.
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


# Tokenization modes: split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def as_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about ``size`` bytes."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // size)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].cast(pa.string())


def _release_memory() -> None:
    """Return unused memory to the OS from Arrow's pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory after each output batch.

    Arrow and NumPy can't reuse each other's freed memory, and Spark reuses Python workers across
    tasks. A worker would otherwise retain their combined peak memory, even while idle.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for batch in func(batches):
            yield batch
            _release_memory()
        _release_memory()

    return df.mapInArrow(apply, schema)


def make_struct_udf(
    func: Callable[[pa.Array], Sequence],
    schema: str,
    split_batch: Callable[[pa.Array], Iterator[pa.Array]] = slices,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input and returns a struct column.

    ``func`` must return one array or list per field in ``schema``.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, arrow_fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(chunk)) for chunk in split_batch(values)]
        )

    # Nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def eight_byte_views(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive word hashes."""
    ngrams = hashes[: max(0, len(hashes) - size + 1)]
    for offset in range(1, size):
        ngrams = mix64(ngrams * _GOLDEN_GAMMA + hashes[offset : offset + len(ngrams)])
    return ngrams


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``heads`` holds the first eight bytes of each word as a little-endian integer.
    """

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def tokenize_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize texts using one of the translation tables above and hash each word to 64 bits."""
    raw_bytes, offsets = flat_bytes(pc.binary_join_element_wise("", texts, " "))
    data = raw_bytes.tobytes().translate(translation_table) + b" "
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = eight_byte_views(data)
    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    if len(long_word_idx):
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            blocks[starts[word_idx] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
        )
        tail_hashes = mix64(
            mix64(tails) + tail_offsets.astype(np.uint64) * _GOLDEN_GAMMA
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
    return Words(mix64(hashes), heads, lengths, np.searchsorted(starts, offsets))


def tokenize_caseless(texts: pa.Array) -> Words:
    """Tokenize texts into words, dropping ASCII punctuation and normalizing Unicode case."""
    return tokenize_words(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), ALPHANUMERIC_TABLE
    )
