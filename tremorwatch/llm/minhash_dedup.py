"""Near-duplicate documents, by MinHash with tensored banding and exact Jaccard similarity.

Plain banding needs fresh minhashes for every table. Here a document gets a few *half keys*, and
every pair of them is the key of one table (Andoni and Indyk 2006; Christiani 2019). So 42
minhashes make 91 tables of six, where plain banding would need 546.

1. Documents with equal shingle sets are folded into one.
2. Each document is compared with one likely partner: the one that leads most of its buckets.
   That ties up nearly every group of near copies with one comparison per member.
3. Buckets that still hold several groups are searched in full, tile by tile, so no link that the
   tables can find is lost. Parity bitmaps, which never overstate a difference, name the suspects,
   and only their sets travel. Tiles give back a spanning forest, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tremorwatch.llm.batches import (
    WHITESPACE_TABLE,
    as_text,
    counts_to_offsets,
    ngram_hashes,
    mix64,
    make_struct_udf,
    with_struct_fields,
    tokenize_words,
)
from tremorwatch.llm.links import (
    local_component_ids,
    tile_block_indices,
    with_components,
)
from tremorwatch.llm.tiles import TILE_KEYS, assign_tiles
from tremorwatch.operators.components import connected_components
from tremorwatch.operators.crowds import find_skewed_keys, join_lookup
from tremorwatch.session import (
    broadcast_if_small,
    prepare_lookup,
    materialize,
    release_unused_resources,
    stored,
)

# Added to a document's shingles in a tile, so that a block of tiny documents is bounded too.
_ROW_LOAD = 512
_MATRIX_COLUMNS = 2048
# A bucket's number has its table above this many bits of its key.
_KEY_BITS = 54
# From this many members in a bucket, a family is visited rather than sent there.
_MIN_HOST_MEMBERS = 8
# Crowded buckets are recognised in one document of so many. That shapes only the plan.
_PROBE_STEP = 32


@dataclass(frozen=True)
class TensoredBands:
    """``halves`` half keys of ``rows`` minhashes each; every two of them make a table."""

    halves: int = 14
    rows: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """The chance that two sets agree in at least two half keys, and so share a bucket."""
        agree = similarity**self.rows
        return 1 - (1 - agree) ** (self.halves - 1) * (1 + (self.halves - 1) * agree)

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """The half keys of sets of shingle hashes; zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.zeros((len(sets), self.halves), np.uint64)
        if sizes.any():
            shingles = np.concatenate(sets)
            starts = counts_to_offsets(sizes)[:-1][sizes > 0]
            odd = np.random.default_rng(self.seed).integers(
                1 << 64, size=(self.halves, self.rows), dtype=np.uint64
            ) | np.uint64(1)
            for half, multipliers in enumerate(odd):
                key = np.zeros(len(starts), np.uint64)
                for multiplier in multipliers:
                    key = mix64(
                        key + np.minimum.reduceat(shingles * multiplier, starts)
                    )
                keys[sizes > 0, half] = key
        return keys.view(np.int64)

    @property
    def tables(self) -> list[tuple[int, int]]:
        return list(combinations(range(self.halves), 2))

    def buckets(self, halves: Column) -> Column:
        """A document's bucket in each table."""
        keys = (
            F.xxhash64(halves[first], halves[second]) for first, second in self.tables
        )
        shortened = (F.shiftrightunsigned(key, 64 - _KEY_BITS) for key in keys)
        return F.array(
            *(key + (table << _KEY_BITS) for table, key in enumerate(shortened))
        )

    def earlier_halves(self, bucket: int) -> list[int]:
        """The halves in which two members of a bucket would agree had they met before it."""
        first, second = self.tables[max(bucket >> _KEY_BITS, 0)]
        return [half for half in range(second) if half != first]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted 64-bit hashes."""
    words = tokenize_words(texts, WHITESPACE_TABLE)
    grams, sets = ngram_hashes(words.hashes, size), []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < size:
            sets.append(ngram_hashes(words.hashes[start:end], end - start))
        else:
            shingles = np.sort(grams[start : end - size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def _is_similar(shared, sizes, threshold: Fraction):
    """The Jaccard test in whole numbers, for columns or arrays; ``sizes`` is the sum of both."""
    return shared * threshold.denominator >= (sizes - shared) * threshold.numerator


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    def sign(batch: pa.Array) -> tuple[list, list, list]:
        sets = shingle_sets(batch, shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            digests,
            list(bands.half_keys(sets)),
        )

    signature = make_struct_udf(
        sign, "n_shingles long, digest binary, halves array<long>"
    )
    return with_struct_fields(texts, signature("text")).drop("text")


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Two to four bits per shingle, of which each shingle flips the one that it hashes to."""
    bits = max(64, 2 << len(shingles).bit_length())
    return np.packbits(np.bincount(shingles & bits - 1, minlength=bits) & 1).tobytes()


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    def shingle(batch: pa.Array) -> tuple[list, ...]:
        unsigned = shingle_sets(batch, shingle_words)
        sets = [shingles.view(np.int64) for shingles in unsigned]
        return (
            sets,
            [*map(len, sets)],
            [*map(_parity_bitmap, sets)],
            [*bands.half_keys(unsigned)],
        )

    fields = "shingles array<long>, size long, bitmap binary, halves array<long>"
    return with_struct_fields(texts, make_struct_udf(shingle, fields)("text")).drop(
        "text"
    )


def _summarize_groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )


def _with_leaders(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is among ``groups``, and add their group's ``leader``."""
    return join_lookup(
        rows,
        groups.select(key, "leader"),
        [key],
        groups.count(),
        sizes=groups.select(key, "members"),
        has_copies=False,
    )


def _find_colliding_buckets(
    distinct: DataFrame, bands: TensoredBands, block_load: int
) -> DataFrame:
    """The members of all buckets of more than one, with the least of their ids as ``leader``."""
    doc_id = F.col("leader").alias("id")
    bucket = F.explode(bands.buckets(F.col("halves")))
    members = distinct.select(doc_id, bucket.alias("bucket"))
    probes = members.filter(F.pmod(F.xxhash64("id"), _PROBE_STEP) == 0)
    crowds = find_skewed_keys(
        probes, ["bucket"], block_load // _ROW_LOAD // _PROBE_STEP
    )

    in_bucket = Window.partitionBy("bucket")
    shared = (
        (crowds.outside(members) if crowds else members)
        .withColumns(
            {"leader": F.min("id").over(in_bucket), "last": F.max("id").over(in_bucket)}
        )
        .filter("leader < last")
        .drop("last")
    )
    if not crowds:
        return shared
    crowded = materialize(crowds.inside(members))
    groups = materialize(_summarize_groups(crowded, "bucket"))
    return shared.unionByName(_with_leaders(crowded, groups, "bucket"))


def _verify_leader_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """The confirmed links between documents and the leaders of most of their buckets."""
    guesses = (
        members.filter("id != leader")
        .groupBy("id", "leader")
        .agg((-F.count("*")).alias("rank"))
        .groupBy("id")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("leader"))
    )
    shingle_count = sets.agg(F.sum("size")).first()[0] or 0
    pairs = join_lookup(
        materialize(guesses),
        sets.select("id", "shingles").toDF("leader", "leader_shingles"),
        ["leader"],
        shingle_count,
        has_copies=False,
    ).join(sets, "id")
    shared = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    sizes = F.col("size") + F.size("leader_shingles")
    return pairs.filter(_is_similar(shared, sizes, threshold)).select("id", "leader")


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """The buckets with several families, and as ``host`` the largest of them if it is large."""
    size = F.col("members")
    roll = F.sum(F.xxhash64("id").cast("decimal(20)"))
    largest = F.max(F.when(size >= _MIN_HOST_MEMBERS, F.struct(size, "family")))
    return (
        members.groupBy("bucket", "family")
        .agg(F.count("*").alias("members"), roll.alias("roll"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("families"),
            F.sum(size).alias("members"),
            F.sum("roll").alias("roll"),
            largest["family"].alias("host"),
        )
        .filter("families > 1")
        # Similar documents meet in many tables; the first bucket with the same members is enough.
        .groupBy("members", "roll", "host")
        .agg(F.min("bucket").alias("bucket"))
    )


def _build_comparison_buckets(
    members: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Buckets in which all members of different ``groups`` meet, with theirs as ``family``.

    A large family doesn't travel to each of its many buckets. It gets one of its own, with a
    negative number, where those whom it would have met visit it.
    """
    documents = sets.join(
        broadcast_if_small(groups.toDF("id", "root"), groups.count()), "id", "left"
    )
    family = F.coalesce("root", "id").alias("family")
    documents = materialize(documents.select("id", family, "size"))
    members = members.drop("leader").join(
        broadcast_if_small(documents, documents.count()), "id"
    )
    mixed = materialize(_find_multi_cluster_buckets(members))
    count = mixed.count()
    is_guest = ~F.col("family").eqNullSafe(F.col("host"))
    guests = join_lookup(
        members,
        mixed.select("bucket", "host"),
        ["bucket"],
        count,
        condition=is_guest,
        sizes=mixed.select("bucket", "members"),
        has_copies=False,
    )
    visited = mixed.select("host", F.col("host").alias("family")).distinct()
    hosts = join_lookup(documents, visited, ["family"], count, has_copies=False)
    home = F.when(F.isnotnull("host"), F.xxhash64("host").bitwiseOR(-(2**63)))
    buckets = F.explode(F.array_compact(F.array("bucket", home))).alias("bucket")
    return (
        guests.unionByName(hosts, True).select(*documents.columns, buckets).distinct()
    )


def _group_into_tiles(
    members: DataFrame, payload: DataFrame, block_load: int
) -> GroupedData:
    members = materialize(members)
    wanted = broadcast_if_small(members.select("id").distinct(), members.count())
    tiled = assign_tiles(members, F.col("id"), F.col("size") + _ROW_LOAD, block_load)
    return tiled.join(payload.join(wanted, "id", "left_semi"), "id").groupBy(*TILE_KEYS)


def _difference_lower_bounds(
    bitmaps: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For two lists of rows, the fewest shingles in which each pair's sets can differ.

    A bitmap is folded in half to meet a shorter one. If two are further apart in length than that,
    their lengths alone give the bound.
    """
    lengths = np.array([8 * len(bitmap) for bitmap in bitmaps])
    shorter = np.minimum(lengths[left, None], lengths[right])
    differences = np.maximum(lengths[left, None], lengths[right]) // 4 - shorter // 2
    for length in np.unique(lengths):

        def signs(rows: np.ndarray) -> np.ndarray:
            parts = (
                np.frombuffer(bitmaps[row], np.uint8).reshape(-1, length // 8)
                for row in rows
            )
            folded = np.array([np.bitwise_xor.reduce(part) for part in parts], np.uint8)
            return (
                np.unpackbits(folded).reshape(len(rows), length).astype(np.float32) * 2
                - 1
            )

        fits = (lengths == length) | (lengths == 2 * length)
        pairs = np.ix_(fits[left], fits[right])
        counted = (length - signs(left[fits[left]]) @ signs(right[fits[right]]).T) // 2
        differences[pairs] = np.maximum(differences[pairs], counted)
    return differences


def _find_candidates(
    tiles: GroupedData, bands: TensoredBands, threshold: Fraction
) -> DataFrame:
    """The members that may be similar to one of another family, and meet it here first."""

    def screen(tile: pa.Table) -> pa.Table:
        left, right = tile_block_indices(tile)
        size = tile["size"].to_numpy()
        family = tile["family"].to_numpy()
        sizes = size[left, None] + size[right]
        at_most = (
            sizes - _difference_lower_bounds(tile["bitmap"].to_pylist(), left, right)
        ) // 2
        pairs = _is_similar(at_most, sizes, threshold) & (
            family[left, None] != family[right]
        )
        halves = pc.list_flatten(tile["halves"]).to_numpy().reshape(len(tile), -1)
        for keys in halves.T[bands.earlier_halves(tile["bucket"][0].as_py())]:
            pairs &= keys[left, None] != keys[right]
        rows = np.union1d(left[pairs.any(axis=1)], right[pairs.any(axis=0)])
        return tile.select(["id", "bucket", "family", "size"]).take(rows)

    return tiles.applyInArrow(
        screen, "id long, bucket long, family long, size long"
    ).distinct()


def _count_shared_shingles(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For two lists of rows, what each pair has in common, as a product of incidence matrices."""
    _, shingle, holders = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = holders[shingle] > 1
    row = np.repeat(np.arange(len(sets)), sets.value_lengths())[is_shared]
    part, column = np.divmod(
        (np.cumsum(holders > 1) - 1)[shingle[is_shared]], _MATRIX_COLUMNS
    )
    shared = np.zeros((len(left), len(right)), np.int64)
    for number in np.unique(part):
        incidence = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        incidence[row[part == number], column[part == number]] = 1
        shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return shared


def _verify_candidate_links(tiles: GroupedData, threshold: Fraction) -> DataFrame:
    """Links that connect the same families as all similar pairs of the tiles do."""

    def compare(tile: pa.Table) -> pa.Table:
        left, right = tile_block_indices(tile)
        size = tile["size"].to_numpy()
        family = tile["family"].to_numpy()
        shared = _count_shared_shingles(tile["shingles"].combine_chunks(), left, right)
        rows, columns = np.nonzero(
            _is_similar(shared, size[left, None] + size[right], threshold)
        )
        links = np.unique(
            [family, local_component_ids(family, left[rows], right[columns])], axis=1
        )
        return pa.table(list(links[:, links[0] != links[1]]), ["node", "root"])

    return tiles.applyInArrow(compare, "node long, root long")


def near_duplicate_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    bands: TensoredBands = TensoredBands(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Group documents that are connected by Jaccard similarities of at least ``threshold``.

    Words lie between ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle has its whole word sequence as its one shingle. Each input row gives one row: its
    integer id, ``n_shingles``, ``component_id`` (the least id reachable) and ``kept``. Links are
    confirmed on the full sets; the default bands find a pair at 0.8 with probability 0.999.

    Null and empty texts, and those without words, link with nothing. A row without an id links
    with nothing, has no component and is kept. Rows that repeat an id share a component. Texts of
    any length are used whole. Other columns are ignored; an empty table gives an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    exactly = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col(id_column).cast("long"), as_text(text_column)).toDF(
        "id", "text"
    )
    signatures = stored(_compute_signatures(texts, shingle_words, bands), "minhashes")
    linkable = signatures.filter("n_shingles > 0 AND id IS NOT NULL")
    distinct = stored(_summarize_groups(linkable, "digest", "halves"), "distinct-sets")
    copies = _with_leaders(
        linkable.select("id", "digest"), distinct.filter("members > 1"), "digest"
    )

    members = stored(
        _find_colliding_buckets(distinct, bands, block_shingles), "bucket-members"
    )
    wanted = prepare_lookup(members.select("id").distinct())
    sets = stored(
        _with_shingle_sets(texts.join(wanted, "id", "left_semi"), shingle_words, bands),
        "shingles",
    )
    release_unused_resources(docs.sparkSession)
    groups = connected_components(_verify_leader_links(members, sets, exactly))
    release_unused_resources(docs.sparkSession)
    meetings = _build_comparison_buckets(members, sets, groups)
    outlines = _group_into_tiles(
        meetings, sets.select("id", "bitmap", "halves"), block_shingles
    )
    suspects = _find_candidates(outlines, bands, exactly)
    in_full = _group_into_tiles(suspects, sets.select("id", "shingles"), block_shingles)
    release_unused_resources(docs.sparkSession)
    remaining = _verify_candidate_links(in_full, exactly)

    links = groups.union(remaining).union(copies.select("id", "leader"))
    labelled = with_components(signatures.select("id", "n_shingles"), links)
    return labelled.withColumnRenamed("id", id_column)
