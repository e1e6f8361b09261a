"""Readers for a corpus directory and its associated tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<name>.parquet``.

    Text rows are large, so this sets a suitable Arrow batch size limit on the session unless
    one is already configured.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if self.spark.conf.get(_BATCH_BYTES_KEY, None) is None:
            self.spark.conf.set(_BATCH_BYTES_KEY, "6m")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0/1) ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (``item_id``, ``text``) that must be excluded from training."""
        return self._read("benchmark")


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Test whether ``crc32(id) % num_folds == fold``, hashing the id as text. False if null."""
    return (
        F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
