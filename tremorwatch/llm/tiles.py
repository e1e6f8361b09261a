"""Split pairwise comparisons within hash buckets into tasks of bounded size.

A skewed bucket is hash-partitioned into blocks, and each pair of blocks forms a *tile*. Members
that need not be compared with each other share a *family*. Blocks of a bucket's largest family are
never paired with each other, so a large cluster of near-duplicates has linear, not quadratic, cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.operators.crowds import join_lookup
from tremorwatch.session import materialize

TILE_KEYS = ("bucket", "low_block", "high_block")


def _plan_block_layouts(
    members: DataFrame, load: Column, target_load: int
) -> DataFrame:
    """Return each skewed bucket's largest family and the block counts for it and for the rest."""
    family_load = F.when(F.col("family").isNotNull(), F.struct("load", "family"))
    core_load = F.coalesce("core.load", F.lit(0))
    return (
        members.groupBy("bucket", "family")
        .agg(F.sum(load).alias("load"), F.count("*").alias("members"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.sum("members").alias("members"),
            F.max(family_load).alias("core"),
        )
        .filter(F.col("load") > target_load)
        .select(
            "bucket",
            "members",
            F.col("core.family").alias("core"),
            F.ceil(core_load / target_load).alias("core_blocks"),
            F.ceil((F.col("load") - core_load) / target_load).alias("loose_blocks"),
        )
    )


def assign_tiles(
    members: DataFrame, member_id: Column, load: Column, target_load: int
) -> DataFrame:
    """Replicate members to their tiles. Requires ``bucket`` and nullable ``family`` columns.

    Adds the member's own ``block`` and the tile's ``low_block`` and ``high_block``. A two-block
    tile covers cross-block pairs, and a single-block tile covers pairs within that block. Any two
    members of a bucket are therefore paired exactly once, unless they share a family. The total
    ``load`` of each block is approximately ``target_load``.
    """
    layouts = materialize(_plan_block_layouts(members, load, target_load))
    n_skewed_buckets = layouts.count()
    if not n_skewed_buckets:
        return members.withColumns(
            dict.fromkeys(("block", *TILE_KEYS[1:]), F.lit(0).cast("long"))
        )

    members_with_layout = join_lookup(
        members,
        layouts.drop("members"),
        ["bucket"],
        n_skewed_buckets,
        "left",
        sizes=layouts.select("bucket", "members"),
        has_copies=False,
    ).fillna({"core_blocks": 0, "loose_blocks": 1})
    is_core = F.col("family") == F.col("core")
    non_core_blocks = F.col("loose_blocks")
    id_hash = F.xxhash64(member_id)
    block = F.when(is_core, non_core_blocks + F.pmod(id_hash, "core_blocks")).otherwise(
        F.pmod(id_hash, non_core_blocks)
    )
    n_partners = F.when(is_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    return (
        members_with_layout.filter(non_core_blocks > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            *members.columns,
            block.alias("block"),
            F.least(block, "partner").alias("low_block"),
            F.greatest(block, "partner").alias("high_block"),
        )
    )
