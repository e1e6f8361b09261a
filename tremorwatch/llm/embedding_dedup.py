"""Find near-duplicate vectors with random-hyperplane LSH (Charikar 2002) and cosine similarity.

1. Deduplicate identical vectors, keeping a count of each.
2. Compute a signature with one sign bit per random hyperplane. Each band of bits is the vector's
   bucket key in one hash table.
3. Shuffle only the signatures to the buckets. A pair with similar signatures becomes a candidate
   in the first table where it collides.
4. Verify candidates by exact cosine similarity. Each tile returns link counts and a spanning
   forest instead of the pairs, and the forests are merged into connected components.

By the triangle inequality, vectors within half the threshold angle of the same centroid are all
linked. Links in such a cluster (the ``family`` column) are counted without pairwise comparison,
which keeps the cost linear for large groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.llm.batches import make_struct_udf, with_struct_fields
from tremorwatch.llm.links import (
    local_component_ids,
    tile_block_indices,
    with_components,
)
from tremorwatch.llm.tiles import TILE_KEYS, assign_tiles
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.session import materialize, stored

_BUCKET_ROWS = 128
_MIN_BITS = 8
# Sample size for finding cluster centroids. Missing a cluster only affects performance.
_CENTRE_PROBES = 2048


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized values of valid vectors, grouped by dimension."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        values = (
            pc.list_flatten(vectors.take(rows)).cast(pa.float64()).fill_null(math.nan)
        )
        matrix = values.to_numpy().reshape(len(rows), dim)
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
        yield rows[is_valid], matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class SignHashing:
    """LSH tables of ``bits`` hyperplanes each, for cosine similarity of at least ``threshold``."""

    threshold: float
    bits: int
    tables: int
    seed: int

    @classmethod
    def for_recall(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> SignHashing:
        """Choose enough bits for small buckets and enough tables for ``recall`` at the threshold."""
        bits = max(_MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_ROWS)))
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(threshold, bits, math.ceil(math.log(1 - recall, miss_prob)), seed)

    @property
    def family_cosine(self) -> float:
        """Minimum similarity to a centroid: the cosine of just under half the threshold angle."""
        return math.cos(0.499 * math.acos(self.threshold))

    @property
    def most_flips(self) -> float:
        """Maximum signature Hamming distance for a link: six standard deviations above the mean."""
        expected = self.bits * self.tables * math.acos(self.threshold) / math.pi
        return expected + 6 * math.sqrt(expected) + 1

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each hash table."""
        dim = unit_vectors.shape[1]
        planes = np.random.default_rng([self.seed, dim]).normal(
            size=(dim, self.tables * self.bits)
        )
        signs = (unit_vectors @ planes > 0).reshape(
            len(unit_vectors), self.tables, self.bits
        )
        return signs @ (1 << np.arange(self.bits))

    def plausible_pairs(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs with similar signatures and no shared cluster or earlier bucket."""
        keys = pc.list_flatten(tile["keys"]).to_numpy().reshape(-1, self.tables)
        signs = (keys[:, :, None] >> np.arange(self.bits) & 1).reshape(len(keys), -1)
        signs = signs.astype(np.float32) * 2 - 1
        pairs = signs[left] @ signs[right].T >= signs.shape[1] - 2 * self.most_flips
        if np.array_equal(left, right):
            pairs = np.triu(pairs, 1)
        if pairs.any():
            cluster_ids = tile["family"].fill_null(-1).to_numpy()
            pairs &= (cluster_ids[left, None] != cluster_ids[right]) | (
                cluster_ids[right] < 0
            )
            for earlier_keys in keys.T[: tile["table"][0].as_py()]:
                pairs &= earlier_keys[left, None] != earlier_keys[right]
        return pairs


def _find_centroids(vectors: DataFrame, hashing: SignHashing) -> dict[int, np.ndarray]:
    """Return the normalized centroids of dense clusters in a sample, keyed by dimension."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(_CENTRE_PROBES).toArrow()["vector"]
    centroids = {}
    for _, unit_vectors in _unit_vectors(sample.combine_chunks()):
        is_similar = unit_vectors @ unit_vectors.T >= hashing.threshold
        unassigned = np.ones(len(unit_vectors), bool)
        sums = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            members = is_similar[row] & unassigned
            if unassigned[row] and members.sum() > 2:
                sums.append(unit_vectors[members].sum(axis=0))
                unassigned &= ~members
        if sums:
            centroids[unit_vectors.shape[1]] = sums / np.linalg.norm(
                sums, axis=1, keepdims=True
            )
    return centroids


def _compute_signatures(vectors: DataFrame, hashing: SignHashing) -> DataFrame:
    """Return distinct valid vectors with their minimum id, count, bucket keys and cluster id."""
    centroids = _find_centroids(vectors, hashing)

    def hash_batch(batch: pa.Array) -> tuple[list, pa.Array]:
        keys = [None] * len(batch)
        cluster_ids = np.full(len(batch), -1)
        for rows, unit_vectors in _unit_vectors(batch):
            for row, row_keys in zip(rows, hashing.keys(unit_vectors)):
                keys[row] = row_keys
            dim = unit_vectors.shape[1]
            if dim in centroids:
                in_cluster = unit_vectors @ centroids[dim].T >= hashing.family_cosine
                centroid_ids = dim * _CENTRE_PROBES + in_cluster.argmax(axis=1)
                cluster_ids[rows] = np.where(in_cluster.any(axis=1), centroid_ids, -1)
        return keys, pa.array(cluster_ids, mask=cluster_ids < 0)

    def split_batch(batch: pa.Array) -> Iterator[pa.Array]:
        return (batch[start : start + 1024] for start in range(0, len(batch), 1024))

    distinct = vectors.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    signature_udf = make_struct_udf(
        hash_batch, "keys array<long>, family long", split_batch
    )
    return with_struct_fields(distinct, signature_udf("vector")).filter(
        F.col("keys").isNotNull()
    )


def _find_candidate_buckets(
    signatures: DataFrame, hashing: SignHashing, block_rows: int
) -> DataFrame:
    """Return the buckets in which each vector has a candidate pair to verify."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right = tile_block_indices(tile)
        pairs = hashing.plausible_pairs(tile, left, right)
        rows = np.union1d(left[pairs.any(axis=1)], right[pairs.any(axis=0)])
        return tile.select(["digest", "bucket", "table"]).take(rows)

    members = signatures.select(
        "digest", "family", "keys", F.posexplode("keys").alias("table", "key")
    ).withColumn("bucket", F.xxhash64("digest.length", "table", "key"))
    tiled = assign_tiles(members.drop("key"), F.col("digest"), F.lit(1), block_rows)
    schema = members.select("digest", "bucket", "table").schema.toNullable()
    return tiled.groupBy(*TILE_KEYS).applyInArrow(filter_candidates, schema).distinct()


def _verified(
    candidates: DataFrame, hashing: SignHashing, block_rows: int
) -> DataFrame:
    """Return each linked vector's verified link count and minimum reachable id, per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = tile_block_indices(tile)
        _, unit_vectors = next(_unit_vectors(tile["vector"].combine_chunks()))
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= hashing.threshold
        rows, columns = np.nonzero(
            is_similar & hashing.plausible_pairs(tile, left, right)
        )
        left = left[rows]
        right = right[columns]
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(tile)
        )
        root_ids = local_component_ids(tile["id"].to_numpy(), left, right)
        result = {"digest": tile["digest"], "id": tile["id"], "root": root_ids}
        return pa.table({**result, "links": link_counts.astype(np.int64)}).filter(
            link_counts > 0
        )

    schema = candidates.select("digest", "id").schema.toNullable()
    return (
        assign_tiles(candidates, F.col("digest"), F.lit(1), block_rows)
        .groupBy(*TILE_KEYS)
        .applyInArrow(verify_tile, schema.add("root", "long").add("links", "long"))
    )


def _implied_links(signatures: DataFrame) -> DataFrame:
    """Count the links among exact duplicates and within clusters, which need no comparison."""
    clusters = (
        signatures.filter(F.col("family").isNotNull())
        .groupBy("family")
        .agg(F.min("id").alias("eldest"), F.sum("copies").alias("members"))
    )
    return (
        signatures.join(F.broadcast(clusters), "family", "left")
        .select(
            "digest",
            "id",
            F.coalesce("eldest", "id").alias("root"),
            (F.coalesce("members", "copies") - 1).alias("links"),
        )
        .filter("links > 0")
    )


def _digest(vector: Column) -> Column:
    return F.struct(
        F.coalesce(F.size(vector), F.lit(0)).alias("length"),
        F.xxhash64(vector).alias("low"),
        F.xxhash64(F.lit(1), vector).alias("high"),
    )


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.9999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group vectors into connected components by cosine similarity of at least ``threshold``.

    Returns one row per input row with its integer id, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum reachable id) and ``kept``. A pair exactly at the
    threshold is found with probability ``recall`` regardless of input size, and more similar pairs
    with higher probability. Pairs below the threshold are never linked.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked;
    neither are vectors of different dimensions. Rows with a null id have no links or component and
    are kept. Rows with the same id count as separate vectors in the same component. Other columns
    are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    row_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    vectors = df.select(
        row_id.alias("id"),
        vector.alias("vector"),
        F.when(row_id.isNotNull(), _digest(vector)).alias("digest"),
    )
    hashing = SignHashing.for_recall(df.count(), threshold, recall, seed)
    signatures = stored(
        _compute_signatures(vectors.filter(F.col("id").isNotNull()), hashing),
        "signed-vectors",
    )
    candidates = stored(
        _find_candidate_buckets(signatures, hashing, block_rows).join(
            signatures, "digest"
        ),
        "suspects",
    )
    links = materialize(
        _verified(candidates, hashing, block_rows).unionByName(
            _implied_links(signatures)
        )
    )

    totals = links.groupBy("digest").agg(
        F.min("id").alias("first"), F.sum("links").alias("links")
    )
    link_counts = join_lookup(
        vectors.select("id", "digest"),
        totals,
        ["digest"],
        links.count(),
        "left",
        has_copies=False,
    )
    link_counts = materialize(link_counts.drop("digest"))
    edges = links.select("id", "root").union(link_counts.select("id", "first"))
    return with_components(link_counts, edges).select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )
