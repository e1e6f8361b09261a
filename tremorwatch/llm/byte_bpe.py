"""Byte-level BPE encoding with a per-task cache, so each distinct word is encoded only once.

The byte-level split pattern never joins a non-whitespace character to a following space. Texts can
therefore be split there into words whose concatenated token ids match those of the whole text.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tremorwatch.llm.batches import flat_bytes

# Delimits words encoded in a single call. It contains a split point, so no word can contain it.
_SEPARATOR, _SEPARATOR_ID = "\x00 \x01", 2**31
# Maximum bytes of distinct words cached per task. The cache is cleared once this is exceeded.
_MEMORY_BYTES = 12 << 20
_LONG_WORD_BYTES = 256
# The pre-tokenization regex used by byte-level tokenizers.
_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = char.encode()
        endings[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return endings


def _byte_alphabet() -> dict[int, int]:
    """Map each code point in a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _split_on_separators(ids: np.ndarray) -> pa.ListArray:
    """Split separator-terminated token ids into lists, dropping the separators."""
    separator_idx = np.flatnonzero(ids == _SEPARATOR_ID)
    offsets = np.append(0, separator_idx - np.arange(len(separator_idx)))
    return pa.ListArray.from_arrays(
        offsets, ids[ids != _SEPARATOR_ID].astype(np.uint32)
    )


class ByteBpe:
    """Produces the same ids as ``tokenizers`` for a definition, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        alphabet = _byte_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if token not in special_tokens
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={**special_tokens, _SEPARATOR: _SEPARATOR_ID},
        )
        self._space_endings = _space_endings()
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, words: pa.Array) -> None:
        # tiktoken is several times faster, but may use a different Unicode version and fails on
        # very long words. Use it only for short words in long-stable Unicode blocks.
        needs_fallback = pc.or_(
            pc.match_substring_regex(words, r"[^\x00-\x{024F}\x{0400}-\x{04FF}]"),
            pc.greater(pc.binary_length(words), _LONG_WORD_BYTES),
        )
        fast_words = words.filter(pc.invert(needs_fallback))
        fallback_words = words.filter(needs_fallback).to_pylist()
        joined = _SEPARATOR.join([*fast_words.to_numpy(zero_copy_only=False), ""])
        fast_ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in fallback_words
        ]
        ids = pa.concat_arrays(
            [_split_on_separators(fast_ids), pa.array(fallback_ids, self._ids.type)]
        )
        original_order = pc.sort_indices(pc.sort_indices(needs_fallback))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids.take(original_order)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        raw_bytes, offsets = flat_bytes(texts)
        is_boundary = np.append(raw_bytes == ord(" "), False)
        space_idx = np.flatnonzero(is_boundary)
        is_boundary[space_idx] = ~self._space_endings[
            raw_bytes[np.maximum(space_idx - 2, 0)], raw_bytes[space_idx - 1]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw_bytes)
        )
        words = words.dictionary_encode()

        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        dictionary_idx = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids = self._ids.take(cache_idx).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


def read_definition(path: str) -> str:
    """Return the JSON text of a ``tokenizers`` file, validating that it is plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    required_options = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    spans_word_boundaries = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    is_byte_level_bpe = (
        required_options.items() <= pre_tokenizer.items()
        and config["model"]["type"] == "BPE"
    )
    if config["normalizer"] or spans_word_boundaries or not is_byte_level_bpe:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return definition
