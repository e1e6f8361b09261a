"""Count SentencePiece tokens exactly with a finite-state transducer, without materializing them.

Texts are split into fixed-length chunks, which are processed in parallel. Each chunk defines a map
from its entry state to its exit state and token count. Map composition is associative, so a prefix
scan combines the chunks in a logarithmic number of steps (Hillis and Steele 1986), and a very long
text takes no more steps than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    as_text,
    counts_to_offsets,
    concat_ranges,
    slices,
    make_struct_udf,
    with_struct_fields,
)
from tremorwatch.llm.transducer import END_OF_TEXT, START_STATE, MergeRules, Transducer

_SPACE_MARK = "▁"
# Number of lookback symbols used to predict a chunk's entry state.
_RUN_UP = 16
# Maximum compiled transitions cached per task; the cache is reset above this size.
_MOST_TRANSITIONS = 400_000
# Probe texts that detect normalization, trimming or missing byte fallback in a model.
_PROBES = ["", "a", "  Two  spaces,\ta tab\n", "ﬁ ① Ａ é \U0010fffd", "<s></s>"]


@dataclass(frozen=True)
class StateMaps:
    """State transitions of consecutive chunks, one row per (chunk, entry state), in key order."""

    keys: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    @staticmethod
    def key(chunk_idx: np.ndarray, states: np.ndarray) -> np.ndarray:
        return chunk_idx << 32 | states

    @property
    def next_keys(self) -> np.ndarray:
        return self.key((self.keys >> 32) + 1, self.exits)


def _build_state_maps(transducer: Transducer, chunks: np.ndarray) -> StateMaps:
    """Run each chunk from a predicted entry state and from every exit state of the previous chunk.

    Mispredictions only occur within long repeats. A missing state is added to every chunk with the
    same prediction, to avoid propagating it through the repeat one chunk per iteration.
    """
    predictions, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_RUN_UP:]
    )
    predictions = np.append(START_STATE, predictions)
    maps = StateMaps(*np.zeros((3, 0), np.int64))
    keys = StateMaps.key(np.arange(len(chunks)), predictions)
    while len(keys):
        new_rows = keys, *transducer.run(keys & 0xFFFFFFFF, chunks[keys >> 32])
        rows = np.hstack([(maps.keys, maps.exits, maps.counts), new_rows])
        maps = StateMaps(*rows[:, np.argsort(rows[0])])
        missing_keys = np.setdiff1d(
            maps.next_keys[maps.keys >> 32 < len(chunks) - 1], maps.keys
        )
        errors = set(zip(predictions[missing_keys >> 32], missing_keys & 0xFFFFFFFF))
        propagated = [
            maps.key(np.flatnonzero(predictions == predicted), actual)
            for predicted, actual in errors
        ]
        keys = np.setdiff1d(np.concatenate([missing_keys, *propagated]), maps.keys)
    return maps


def _scan(maps: StateMaps) -> np.ndarray:
    """Count the tokens from each row of ``maps`` to the end, using pointer doubling."""
    end = len(maps.keys)
    successors = np.append(np.searchsorted(maps.keys, maps.next_keys), end)
    counts = np.append(maps.counts, 0)
    while (successors != end).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts


@dataclass
class TokenCounter:
    """Counts the tokens of a SentencePiece BPE model with byte fallback and no normalization."""

    rules: MergeRules
    chunk_symbols: int = 128
    _transducer: Transducer | None = field(default=None, repr=False)

    @classmethod
    def from_model(cls, path: str) -> TokenCounter:
        """Compile the model file at ``path``, which only needs to be readable on the driver."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        rules = MergeRules(
            {model.id_to_piece(i): -model.get_score(i) for i in normal_ids}
        )
        if cls(rules).count(pa.array(_PROBES)).tolist() != [
            len(model.encode(t)) for t in _PROBES
        ]:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        return cls(rules)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if (
            self._transducer is None
            or len(self._transducer.transitions) > _MOST_TRANSITIONS
        ):
            self._transducer = Transducer(self.rules)
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(text) for text in prefixed])
        # Pad every text with at least one END_OF_TEXT symbol, which resets to the start state.
        chunk_offsets = counts_to_offsets(lengths // self.chunk_symbols + 1)
        symbols = np.full(chunk_offsets[-1] * self.chunk_symbols, END_OF_TEXT, np.int32)
        positions = concat_ranges(chunk_offsets[:-1] * self.chunk_symbols, lengths)
        code_points = np.where(code_points == ord(" "), ord(_SPACE_MARK), code_points)
        symbols[positions] = self._transducer.symbol_of[code_points]

        maps = _build_state_maps(
            self._transducer, symbols.reshape(-1, self.chunk_symbols)
        )
        return -np.diff(
            _scan(maps)[
                np.searchsorted(maps.keys, maps.key(chunk_offsets, START_STATE))
            ]
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, limit: int = 4096, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (true if ``n_tokens > limit``).

    BOS and EOS tokens are not counted, and their literal forms are treated as plain text. A null
    text has zero bytes and tokens. Rows are counted independently, with no truncation or
    deduplication.
    """

    def compute_sizes(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), counter.count(texts)

    sizes_udf = make_struct_udf(
        compute_sizes, "n_bytes long, n_tokens long", lambda x: slices(x, 2 << 20)
    )
    counted = with_struct_fields(docs, sizes_udf(as_text(text_column)))
    return counted.drop("over_limit").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
