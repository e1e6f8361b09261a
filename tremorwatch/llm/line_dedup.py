"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao et al. 2008) using only DataFrame operations. With tokens sorted by
ascending frequency, two similar lines must share a token within short *prefixes*. Candidate pairs
are pruned by length, token position and parity bitmap (Sandes et al. 2020) filters, none of which
produce false negatives, and are then verified against their full word sets.

One earlier match is enough to remove a line, so verification is staged to exit early:

1. Exact duplicates of an earlier line are removed up front and are not indexed.
2. A self-join on prefix tokens finds the candidates: lines with any partner that passes the
   filters. It keeps one earlier partner per line and token rather than all pairs. Hot keys (tokens
   that are frequent or shared by many near-duplicates) bypass the join and use early lines
   containing the token as partners.
3. Each candidate is verified against those partners. This resolves almost all of a near-duplicate
   cluster with a few comparisons per line.
4. Unresolved candidates that may have more partners are compared with all of them, in tiles of
   bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.arrays import evaluated_once
from tremorwatch.llm.tiles import TILE_KEYS, assign_tiles
from tremorwatch.operators.crowds import SkewedKeys, find_skewed_keys, join_lookup
from tremorwatch.session import (
    broadcast_if_small,
    cached,
    materialize,
    overridden,
    release_unused_resources,
    stored,
)

_PLACE = ("doc", "line_no")
_CONTENT = ("digest", "checksum")
_ENTRY = (*_PLACE, "size", "bits", "high_bits", "position")

# Token frequencies are counted per slot, given by this many leading hash bits, so the frequency
# table has a fixed size. The join is exact under any token ordering.
_SLOT_BITS = 17
_OTHER_BITS = 32 - _SLOT_BITS
# Lines with more distinct words than this get a 128-bit bitmap instead of a 64-bit one.
_SHORT_LINE = 64
# Sample one in this many lines to detect hot prefix tokens. Affects the plan, not the result.
_PROBE_STEP = 32
# Number of low join key bits that hold the octave, floor(log2(size)) of a line.
_OCTAVE_BITS = 6
# Session config overrides for the intermediate stages. None of them affects the result.
_SETTINGS = {
    # Off by default because subqueries can't reference lambda arguments. The mask subquery doesn't.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Fit all slots in the hash aggregate's first-level (fast) hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_SLOT_BITS),
    # These tables are mostly hashes, which don't benefit from dictionary encoding.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "parquet.enable.dictionary": "false",
}


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )


def _words(hash_fn: Callable[[Column], Column]) -> Column:
    """Return the hashes of the distinct lowercased words in the ``line`` column."""
    line = F.col("line")
    # Tabs and carriage returns are rare, and checking for them is cheaper than replacing them.
    has_tab_or_cr = line.contains("\t") | line.contains("\r")
    normalized = F.when(has_tab_or_cr, F.regexp_replace(line, "[\t\r]", " ")).otherwise(
        line
    )
    # A higher-order function's inputs are interpreted, but set operations on its result use codegen.
    hashes = F.transform(F.split(F.lower(normalized), " "), lambda word: hash_fn(word))
    return F.array_except(hashes, F.array(hash_fn(F.lit(""))))


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Compute a 96-bit content fingerprint per line and a 32-bit token per distinct word.

    A token is the integer part of a scaled hash; words are deduplicated before the fraction is
    truncated. Token collisions can therefore only cause false positives in the filters.
    """
    scaled_hashes = _words(lambda word: F.xxhash64(word) * (1 / (2**32 + 1)))
    return lines.select(
        *_PLACE,
        F.xxhash64("line").alias("digest"),
        F.hash("line").alias("checksum"),
        scaled_hashes.cast("array<int>").alias("tokens"),
    ).withColumn("size", F.size("tokens"))


def _rarity_masks(tokenized: DataFrame) -> Column:
    """Return per-slot XOR masks that replace a token's leading bits with its slot's frequency rank.

    The result is a scalar subquery. A literal would add megabytes to every plan description, and
    the session retains those long after the job finishes.
    """
    slots_by_count = (
        tokenized.select(F.explode("tokens").alias("token"))
        .groupBy(F.shiftrightunsigned("token", _OTHER_BITS).alias("slot"))
        .count()
        .agg(F.sort_array(F.collect_list(F.struct("count", "slot")))["slot"])
    )
    masks = [0] * 2**_SLOT_BITS
    for rank, slot in enumerate(slots_by_count.first()[0]):
        masks[slot] = ((rank ^ slot) << _OTHER_BITS) - 2**31
    masks_table = pa.table({"masks": pa.array([masks], pa.list_(pa.int32()))})
    return tokenized.sparkSession.createDataFrame(masks_table).scalar()


def _parity_bitmap(bit_expr: str) -> Column:
    """Build a 64-bit bitmap in which each token toggles the bit it hashes to if ``bit_expr`` is 1."""
    return F.expr(
        f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({bit_expr}, token))"
    )


def _compute_signatures(
    flagged: DataFrame, masks: Column, threshold: Fraction
) -> DataFrame:
    """Replace each line's tokens with its parity bitmaps and prefix."""

    def apply_rank_mask(token: Column) -> Column:
        mask = F.get(masks, F.shiftrightunsigned(token, _OTHER_BITS))
        # Masks are never null; the coalesce tells Spark so, letting it sort tokens without boxing.
        return token.bitwiseXOR(F.coalesce(mask, F.lit(0)))

    size = F.col("size")
    scaled_slack = size.cast("long") * (threshold.denominator - threshold.numerator)
    prefix_size = F.floor(scaled_slack / threshold.denominator).cast("int") + 1
    return flagged.select(
        *_PLACE,
        "is_copy",
        "size",
        _parity_bitmap("1L").alias("bits"),
        F.when(size > _SHORT_LINE, _parity_bitmap("bigint(getbit(token, 6))")).alias(
            "high_bits"
        ),
        F.slice(
            F.sort_array(F.transform("tokens", apply_rank_mask)), 1, prefix_size
        ).alias("prefix"),
    )


def _other_col(name: str) -> Column:
    return F.col(f"other_{name}")


def _alias_as_other(rows: DataFrame, *keys: str) -> DataFrame:
    """Prefix all columns except ``keys`` with ``other_``, for the right side of a self-join."""
    return rows.toDF(
        *(name if name in keys else f"other_{name}" for name in rows.columns)
    )


def _is_similar(overlap: Column, sizes: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold in integer arithmetic; ``sizes`` is the sum of both set sizes."""
    overlap = overlap.cast("long")
    sizes = sizes.cast("long")
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )


def _passes_filters(threshold: Fraction) -> Column:
    """Check whether two lines can be similar, assuming they joined on their rarest shared token."""
    sizes = F.col("size") + _other_col("size")
    xor_bits, xor_high = (
        F.col(name).bitwiseXOR(_other_col(name)) for name in ("bits", "high_bits")
    )
    hamming_128 = F.coalesce(
        F.bit_count(xor_bits.bitwiseXOR(xor_high)) + F.bit_count(xor_high), F.lit(0)
    )
    length_bound = F.least("size", _other_col("size"))
    position_bound = F.least(
        F.col("size") - F.col("position"), _other_col("size") - _other_col("position")
    )
    return (
        _is_similar(F.shiftright(sizes - F.bit_count(xor_bits), 1), sizes, threshold)
        & _is_similar(length_bound, sizes, threshold)
        & _is_similar(position_bound, sizes, threshold)
        & _is_similar(F.shiftright(sizes - hamming_128, 1), sizes, threshold)
    )


def _is_later() -> Column:
    same_doc = F.col("doc") == _other_col("doc")
    return (F.col("doc") > _other_col("doc")) | (
        same_doc & (F.col("line_no") > _other_col("line_no"))
    )


def _is_different_line() -> Column:
    return (F.col("doc") != _other_col("doc")) | (
        F.col("line_no") != _other_col("line_no")
    )


def _find_duplicate_keys(
    rows: DataFrame, keys: tuple[str, ...], first: Column
) -> DataFrame:
    """Return the duplicated ``keys`` with their row count (``lines``) and the ``first`` aggregate."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("lines"), first)
    return materialize(groups.filter("lines > 1"))


def _join_first_occurrence(
    rows: DataFrame, keys: tuple[str, ...], first_lines: DataFrame
) -> DataFrame:
    """Left-join the fields of the ``first`` occurrence onto rows with duplicated ``keys``."""
    return join_lookup(
        rows,
        _alias_as_other(first_lines.select(*keys, "first.*"), *keys),
        keys,
        first_lines.count(),
        "left",
        sizes=first_lines.select(*keys, "lines"),
        has_copies=False,
    )


def _mark_exact_duplicates(tokenized: DataFrame) -> DataFrame:
    """Flag exact duplicates of an earlier line as ``is_copy`` and set their tokens to null."""
    # A min over a struct would sort all lines. Separate mins of doc and line_no avoid the sort.
    duplicates = _find_duplicate_keys(tokenized, _CONTENT, F.min("doc").alias("doc"))
    fingerprints = tokenized.select(*_CONTENT, *_PLACE)
    join_keys = [*_CONTENT, "doc"]
    in_first_doc = join_lookup(
        fingerprints, duplicates, join_keys, duplicates.count(), has_copies=False
    )
    first = F.struct("doc", F.min("line_no").alias("line_no")).alias("first")
    first_lines = materialize(in_first_doc.groupBy(duplicates.columns).agg(first))
    is_duplicate = F.coalesce(_is_later(), F.lit(False))
    return _join_first_occurrence(tokenized, _CONTENT, first_lines).select(
        *_PLACE,
        "size",
        is_duplicate.alias("is_copy"),
        F.when(~is_duplicate, F.col("tokens")).alias("tokens"),
    )


def _explode_prefixes(summaries: DataFrame) -> DataFrame:
    """Explode each prefix into one row per token, with the token as ``bucket``."""
    exploded = summaries.select("*", F.posexplode("prefix").alias("position", "bucket"))
    return exploded.drop("prefix")


def _semi_join(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    return rows.join(broadcast_if_small(keys, key_count), keys.columns, "left_semi")


def _bucket_key(octave: Column) -> Column:
    """Pack a prefix token and an octave into one small positive integer that Spark can radix sort."""
    return F.shiftleft(F.col("bucket") + 2**31, _OCTAVE_BITS) + octave


def _position_tag(col_fn: Callable[[str], Column]) -> Column:
    """Hash ``(doc, line_no)`` so that a partner can be selected without a sort for any id type.

    On a hash collision, all lines with that tag are verified.
    """
    return F.xxhash64(*map(col_fn, _PLACE))


def _find_candidate_pairs(
    unique_lines: DataFrame, hot_keys: SkewedKeys | None, threshold: Fraction
) -> DataFrame:
    """Self-join prefix entries on ``key``, skipping hot keys, and keep pairs that pass the filters.

    The shorter line of a pair needs only about half its prefix. It is indexed under every
    ``octave`` (log2 size bin) that a longer partner could fall into.
    """
    size, (numerator, denominator) = (
        F.col("size").cast("long"),
        threshold.as_integer_ratio(),
    )
    octave = F.floor(F.log2(size))
    octaves = F.explode(
        F.sequence(octave, F.floor(F.log2(F.floor(size * denominator / numerator))))
    )
    half_prefix = (
        F.floor(size * (denominator - numerator) / (denominator + numerator)).cast(
            "int"
        )
        + 1
    )
    prefix_size = F.when(F.col("octave") == octave, F.size("prefix")).otherwise(
        half_prefix
    )
    entries = (
        unique_lines.withColumn("octave", octaves)
        .withColumn("prefix", F.slice("prefix", 1, prefix_size))
        .transform(_explode_prefixes)
        .transform(lambda rows: hot_keys.outside(rows) if hot_keys else rows)
        .select(*_ENTRY, _bucket_key(F.col("octave")).alias("key"))
    )

    def select_join_side(condition: Column) -> DataFrame:
        # Both sides reuse one shuffle exchange, as long as their filters aren't pushed below it.
        flagged = entries.repartition("key").withColumn(
            "belongs", evaluated_once(condition)
        )
        return flagged.filter("belongs").drop("belongs")

    longer = select_join_side(
        F.expr(f"shiftright(bigint(size), int(key & {2**_OCTAVE_BITS - 1})) > 0")
    )
    shorter = _alias_as_other(select_join_side(F.col("position") < half_prefix), "key")
    is_ordered = (size > _other_col("size")) | (
        (size == _other_col("size")) & _is_later()
    )
    return longer.join(shorter.hint("merge"), "key").filter(
        _passes_filters(threshold) & is_ordered
    )


def _paired_entries(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs into one row per entry. Grouping on the join key avoids shuffling the pairs."""

    def build_entry(
        this_col: Callable[[str], Column],
        partner_col: Callable[[str], Column],
        is_later: Column,
    ) -> Column:
        fields = (this_col(name).alias(name) for name in _ENTRY)
        return F.struct(
            *fields, F.when(is_later, _position_tag(partner_col)).alias("tag")
        )

    entries = F.array(
        build_entry(F.col, _other_col, _is_later()),
        build_entry(_other_col, F.col, ~_is_later()),
    )
    return (
        pairs.filter(_is_different_line())
        .select("key", F.inline(entries))
        .groupBy("key", *_ENTRY)
        .agg(
            F.array(F.min("tag")).alias("partners"),
            (F.count("tag") > 1).alias("has_more"),
        )
        .withColumnRenamed("key", "bucket")
    )


def _find_hot_keys(
    unique_lines: DataFrame, threshold: Fraction, block_lines: int
) -> tuple[SkewedKeys | None, DataFrame]:
    """Find prefix tokens that would yield too many pairs: frequent or shared by near-duplicates.

    For the latter, also return a ``leader``: an early line in the near-duplicate cluster.
    """
    sample = _explode_prefixes(
        materialize(unique_lines.filter(F.pmod(F.hash(*_PLACE), _PROBE_STEP) == 0))
    )
    frequent = find_skewed_keys(sample, ["bucket"], block_lines // _PROBE_STEP)
    infrequent = frequent.outside(sample) if frequent else sample
    precedes = (
        (F.col("bucket") == _other_col("bucket")) & _is_different_line() & ~_is_later()
    )
    matched = infrequent.join(
        _alias_as_other(infrequent).hint("merge"),
        _passes_filters(threshold) & precedes,
        "semi",
    )
    leaders = _find_duplicate_keys(
        matched, ("bucket",), F.min(F.struct(*_PLACE)).alias("leader")
    ).drop("lines")
    keys = leaders.select("bucket")
    key_count = leaders.count()
    if frequent:
        keys = keys.union(frequent.keys)
        key_count = key_count + frequent.count
    return SkewedKeys(keys, key_count) if key_count else None, leaders


def _hot_key_candidates(
    entries: DataFrame, leaders: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each entry with its token's first occurrence and leader. ``has_more`` is always true."""
    first_lines = _find_duplicate_keys(
        entries, ("bucket",), F.min(F.struct(*_ENTRY)).alias("first")
    )
    first_with_leader = F.col("first").withField(
        "leader", _position_tag(F.col("leader").getField)
    )
    partner_lookup = first_lines.join(leaders, "bucket", "left").withColumn(
        "first", first_with_leader
    )
    first_tag = F.when(
        _is_later() & _passes_filters(threshold), _position_tag(_other_col)
    )
    return _join_first_occurrence(entries, ("bucket",), partner_lookup).select(
        _bucket_key(F.lit(0)).alias("bucket"),
        *_ENTRY,
        F.array(first_tag, _other_col("leader")).alias("partners"),
        F.lit(True).alias("has_more"),
    )


def _find_candidates(
    unique_lines: DataFrame, threshold: Fraction, block_lines: int
) -> DataFrame:
    """Return the prefix entries that are in a candidate pair, plus all entries with a hot key.

    ``partners`` holds the tags to verify first; ``has_more`` is false if no other partner is earlier.
    """
    hot_keys, leaders = _find_hot_keys(unique_lines, threshold, block_lines)
    release_unused_resources(unique_lines.sparkSession)
    paired = materialize(
        _paired_entries(_find_candidate_pairs(unique_lines, hot_keys, threshold))
    )
    release_unused_resources(unique_lines.sparkSession)
    if not hot_keys:
        return paired
    hot_entries = stored(
        hot_keys.inside(_explode_prefixes(unique_lines)), "line-crowds"
    )
    return paired.unionByName(_hot_key_candidates(hot_entries, leaders, threshold))


def _word_sets(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct words of each candidate line as 64-bit hashes."""
    line_keys = materialize(candidates.select(*_PLACE).distinct())
    line_count = line_keys.count()
    lines = _explode_lines(_semi_join(texts, line_keys.select("doc"), line_count))
    return _semi_join(lines, line_keys, line_count).select(
        *_PLACE, _words(F.xxhash64).alias("words")
    )


def _verified(
    candidates: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of candidate lines that meet the threshold against an earlier ``partner``."""
    pairs = materialize(candidates.select(*_PLACE, "partner").distinct())
    pair_count = pairs.count()
    if not pair_count:
        return pairs.select(*_PLACE)
    candidate_sets = _semi_join(word_sets, pairs.select(*_PLACE), pair_count)
    tagged = _alias_as_other(word_sets).withColumn("partner", _position_tag(_other_col))
    partner_sets = materialize(_semi_join(tagged, pairs.select("partner"), pair_count))
    word_count = partner_sets.agg(F.sum(F.size(_other_col("words")))).first()[0] or 0
    pairs = join_lookup(pairs, partner_sets, ["partner"], word_count, has_copies=False)
    overlap = F.size(F.array_intersect("words", _other_col("words")))
    is_similar = _is_similar(
        overlap, F.size("words") + F.size(_other_col("words")), threshold
    )
    return (
        pairs.join(candidate_sets, list(_PLACE))
        .filter(_is_later() & is_similar)
        .select(*_PLACE)
        .distinct()
    )


def _find_near_duplicates(
    texts: DataFrame, candidates: DataFrame, threshold: Fraction, block_lines: int
) -> DataFrame:
    """Return ``(doc, line_no)`` for each candidate that is similar to an earlier candidate."""
    word_sets = stored(_word_sets(texts, candidates), "line-words")
    initial_pairs = candidates.select(*_PLACE, F.explode("partners").alias("partner"))
    confirmed = materialize(
        _verified(initial_pairs.dropna(subset="partner"), word_sets, threshold)
    )
    release_unused_resources(texts.sparkSession)
    # Confirmed duplicates remain partners for other lines, but needn't be compared with each other.
    confirmed_lookup = broadcast_if_small(
        confirmed.withColumn("family", F.lit(0)), confirmed.count()
    )
    members = candidates.drop("partner").join(confirmed_lookup, list(_PLACE), "left")
    is_unresolved = F.col("has_more") & F.isnull("family")
    buckets = materialize(members.filter(is_unresolved).select("bucket").distinct())
    bucket_count = buckets.count()
    if not bucket_count:
        return confirmed
    members = join_lookup(
        members, buckets, ["bucket"], bucket_count, "left_semi", has_copies=False
    )
    tiled = assign_tiles(
        stored(members, "line-members"), F.struct(*_PLACE), F.lit(1), block_lines
    )
    pairs = (
        tiled.filter(is_unresolved)
        .join(_alias_as_other(tiled, *TILE_KEYS).hint("merge"), list(TILE_KEYS))
        .filter(
            (F.col("block") != _other_col("block"))
            | (F.col("low_block") == F.col("high_block"))
        )
        .filter(_is_later() & _passes_filters(threshold))
    )
    return confirmed.union(
        _verified(
            pairs.withColumn("partner", _position_tag(_other_col)), word_sets, threshold
        )
    )


def _find_repeated_lines(
    texts: DataFrame, threshold: Fraction, min_words: int, block_lines: int
) -> DataFrame:
    """Return ``(doc, line_no)`` for every line that is similar to an earlier line."""
    with cached(_tokenize_lines(_explode_lines(texts))) as tokenized:
        flagged = _mark_exact_duplicates(tokenized.filter(F.col("size") >= min_words))
        signatures = stored(
            _compute_signatures(flagged, _rarity_masks(tokenized), threshold),
            "line-summaries",
        )
    unique_lines = signatures.filter("NOT is_copy").drop("is_copy")
    candidates = stored(
        _find_candidates(unique_lines, threshold, block_lines), "line-suspects"
    )
    release_unused_resources(texts.sparkSession)
    near_duplicates = _find_near_duplicates(texts, candidates, threshold, block_lines)
    return signatures.filter("is_copy").select(*_PLACE).union(near_duplicates)


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    min_words: int = 1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_lines: int = 4096,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an
    earlier line's, even if the earlier line is itself removed.

    Lines are split on line feeds and ordered by document id, then line number. Words are
    lowercased and split on spaces, tabs and carriage returns. Every input row is returned with its
    text rewritten, its original line count (``n_lines``) and the sorted, zero-based indices of the
    lines removed (``removed_lines``).

    Lines with fewer than ``min_words`` distinct words, such as blank lines, and rows with a null id
    are excluded from matching. A null text stays null and has zero lines; a text with all lines
    removed becomes empty. Among rows with the same id, lines with the same line number are not
    matched against each other and are removed together. Lines are never truncated. Empty input
    produces an empty result.
    """
    if not 0 < threshold <= 1 or min_words < 1:
        raise ValueError("threshold must lie in (0, 1], and min_words be at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(id_column, text_column).toDF("doc", "text").dropna()
    with ExitStack() as stack:
        for name, value in _SETTINGS.items():
            stack.enter_context(overridden(docs.sparkSession, name, value))
        duplicate_lines = _find_repeated_lines(
            texts, exact_threshold, min_words, block_lines
        )
    removed = F.sort_array(F.collect_set("line_no")).alias("removed")
    removed_by_doc = materialize(duplicate_lines.groupBy("doc").agg(removed))
    release_unused_resources(docs.sparkSession)
    # For the broadcast size estimate, each line number counts as about an eighth of a narrow row.
    estimated_rows = (
        removed_by_doc.agg(F.sum(1 + F.size("removed") / 8)).first()[0] or 0
    )

    inputs = docs.drop("n_lines", "removed_lines")
    rows = inputs.select(F.col(id_column).alias("doc"), F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    rows = rows.join(
        broadcast_if_small(removed_by_doc, int(estimated_rows)), "doc", "left"
    ).select("row", "removed", F.split(text, "\n").alias("lines"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    rewritten = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    new_text = F.when(F.isnull("removed"), text).otherwise(rewritten)
    return rows.select(
        *(
            (new_text if n == text_column else F.col("row")[n]).alias(n)
            for n in inputs.columns
        ),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )
