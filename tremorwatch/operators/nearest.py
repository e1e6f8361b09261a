"""Exact radius and nearest-neighbor searches that stay efficient in dense areas."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions import geo
from tremorwatch.functions.arrays import evaluated_once
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.session import materialize, task_count

# With at most this many locations, scanning a cell is cheaper than subdividing it.
_MAX_LEAF_SIZE = 16
# Cells are never subdivided below about 10 cm.
_MAX_TREE_DEPTH = 16


def explode_search_probes(df: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row into one probe per search cell (``cube``) around its ``place``.

    Probes are small but expensive to process, so the input is repartitioned regardless of its size.
    """
    repartitioned = df.repartition(task_count(df.sparkSession), *df.columns)
    return repartitioned.withColumn(
        "cube", F.explode(geo.neighbor_search_cells(F.col("place"), radius_km))
    )


def compute_tree_depth(sites: DataFrame, keys: Sequence[str], radius_km: float) -> int:
    """Compute the depth needed for each cell's distinct ``other_place`` values to fit in a leaf."""
    locations = sites.select(*keys, "other_place").distinct()
    depth = 0
    while depth < _MAX_TREE_DEPTH:
        cell_counts = locations.groupBy(
            *keys, geo.grid_subcell(F.col("other_place"), radius_km, depth)
        ).count()
        max_count = cell_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= _MAX_LEAF_SIZE:
            break
        depth += math.ceil(math.log(max_count / _MAX_LEAF_SIZE, 4))
    return depth


@dataclass(frozen=True)
class SpatialTree:
    """Hierarchical grid index over materialized sites at ``other_place``, grouped by ``keys``.

    A search accepts cells fully inside its radius and subdivides only those on the boundary, so it
    visits roughly the square root of the number of sites that a brute-force search would.
    """

    sites: DataFrame
    keys: Sequence[str]
    radius_km: float
    depth: int
    size: int

    @classmethod
    def of(cls, sites: DataFrame, keys: Sequence[str], radius_km: float) -> SpatialTree:
        return cls(
            sites,
            keys,
            radius_km,
            compute_tree_depth(sites, keys, radius_km),
            sites.count(),
        )

    def _patch(self, depth: Column | int) -> Column:
        return geo.grid_subcell(F.col("other_place"), self.radius_km, depth)

    def members(self) -> DataFrame:
        """List each site under every cell (``patch``) containing it, to join with :meth:`touched_by`.

        ``other_place`` is null on rows that match as part of a fully contained cell (``is_whole``).
        """
        level = F.col("level")
        is_contained = F.col("level") <= self.depth
        return (
            self.sites.withColumn("level", F.explode(F.lit([*range(self.depth + 2)])))
            .withColumn("patch", self._patch(F.least(level, F.lit(self.depth))))
            .withColumn("is_whole", is_contained)
            .withColumn("other_place", F.when(~is_contained, F.col("other_place")))
            .drop("level")
        )

    def touched_by(self, probes: DataFrame) -> DataFrame:
        """Match each probe to the cells that intersect its search radius.

        Probes must have the key columns and a search ``cube``. Each returned cell (``patch``) is
        either fully inside the radius (``is_whole``) or a leaf cell on the boundary.
        """
        site_location = F.col("other_place")
        matches = probes.withColumnRenamed("cube", "patch").withColumn(
            "is_whole", F.lit(False)
        )
        columns = matches.columns
        parent_cell = geo.search_cell(site_location, self.radius_km)
        containment = geo.box_is_within(F.col("box"), F.col("place"), self.radius_km)
        for depth in range(self.depth + 1):
            child_cells = self.sites.groupBy(
                *self.keys, parent_cell.alias("patch"), self._patch(depth).alias("part")
            ).agg(geo.bounding_box(site_location).alias("box"))
            join_keys = [*self.keys, "patch"]
            needs_split = ~F.col("is_whole")
            matches = (
                join_lookup(
                    matches,
                    child_cells,
                    join_keys,
                    self.size,
                    "left",
                    needs_split,
                    has_copies=False,
                )
                .filter(F.col("is_whole") | F.col("part").isNotNull())
                .withColumn("verdict", evaluated_once(F.col("is_whole") | containment))
                .filter(~F.col("verdict").eqNullSafe(False))
                .withColumn("patch", F.coalesce("part", "patch"))
                .withColumn("is_whole", F.col("verdict").isNotNull())
                .select(columns)
            )
            parent_cell = self._patch(depth)
        return matches


def find_nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radii_km: Sequence[float],
    k: int = 1,
    is_eligible: Column | None = None,
) -> DataFrame:
    """Add ``nearest``, the ``k`` closest sites with matching keys, to distinct probes at ``place``.

    Sites are identified by ``other`` and located at ``other_place``; distance ties are broken by
    ``other``. The search expands through ``radii_km`` only for probes with fewer than ``k`` matches,
    which have few sites nearby. Probes with no site within the last radius are dropped.
    """
    probe_cols, results = probes.columns, []
    distance = geo.great_circle_km(F.col("place"), F.col("other_place"))
    distance_window = Window.partitionBy(*probe_cols).orderBy("distance_km", "other")
    for radius_km in radii_km:
        probes = materialize(probes)
        if not (pending_count := probes.count()) and results:
            break
        indexed_sites = sites.withColumn(
            "cube", geo.search_cell(F.col("other_place"), radius_km)
        )
        probe_cells = explode_search_probes(probes, radius_km)
        join_keys = [*keys, "cube"]
        nearest = materialize(
            join_lookup(
                indexed_sites,
                probe_cells,
                join_keys,
                27 * pending_count,
                "inner",
                is_eligible,
                has_copies=False,
            )
            .withColumn("distance_km", evaluated_once(distance))
            .filter(F.col("distance_km") <= radius_km)
            .withColumn("rank", F.row_number().over(distance_window))
            .filter(F.col("rank") <= k)
            .groupBy(*probe_cols)
            .agg(
                F.sort_array(F.collect_list(F.struct("distance_km", "other"))).alias(
                    "nearest"
                )
            )
        )
        results.append(
            nearest
            if radius_km == radii_km[-1]
            else nearest.filter(F.size("nearest") == k)
        )
        probes = probes.join(results[-1], probe_cols, "left_anti")
    return reduce(DataFrame.unionByName, results)
