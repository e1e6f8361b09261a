"""Spatiotemporal proximity operators: warning confirmation by neighbours and episode clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions import geo
from tremorwatch.functions.times import MINUTE, plus_seconds, time_cell
from tremorwatch.operators.alerts import filter_timed_warnings
from tremorwatch.operators.components import connected_components
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.nearest import SpatialTree, explode_search_probes
from tremorwatch.operators.registry import with_location
from tremorwatch.operators.sessions import sessionize
from tremorwatch.session import materialize
from tremorwatch.settings import HOME_COUNTRY


def _is_within_radius(radius_km: float) -> Column:
    return geo.great_circle_km(F.col("place"), F.col("other_place")) <= radius_km


def _build_warning_spans(located_df: DataFrame, seconds: int) -> DataFrame:
    """Build the time spans in which a device at ``other_place`` has a warning within ``seconds``.

    A span runs from ``since`` to ``until`` and has one row per ``minute`` it overlaps. Only devices
    with several spans in a minute can be double counted, so only their IDs are kept, in
    ``repeater``, for deduplication.
    """
    instants_df = located_df.select(
        "device_id",
        F.col("place").alias("other_place"),
        F.col("warning_time").alias("first_time"),
        F.col("warning_time").alias("last_time"),
    ).distinct()
    minutes = F.sequence(time_cell("since", MINUTE), time_cell("until", MINUTE))
    has_multiple_spans = (
        F.count("*").over(Window.partitionBy("device_id", "minute")) > 1
    )
    return (
        sessionize(instants_df, ["device_id", "other_place"], 2 * seconds, {})
        .withColumn("since", plus_seconds("first_time", -seconds))
        .withColumn("until", plus_seconds("last_time", seconds))
        .withColumn("minute", F.explode(minutes))
        .withColumn("repeater", F.when(has_multiple_spans, F.col("device_id")))
        .select("other_place", "minute", "since", "until", "repeater")
    )


def _count_nearby_devices(
    located_df: DataFrame, radius_km: float, seconds: int
) -> DataFrame:
    """Count the devices that warned nearby, for each distinct location and warning time.

    To avoid pairwise comparisons, devices are pre-aggregated by spatial tree patch. A patch that
    lies entirely within the search radius is counted without per-device distance checks.
    """
    location = F.col("place")
    join_keys = ["minute", "patch", "is_whole"]
    tree = SpatialTree.of(
        materialize(_build_warning_spans(located_df, seconds)), ["minute"], radius_km
    )
    members_df = tree.members()
    patch_counts_df = members_df.groupBy(*members_df.columns).agg(
        F.count("*").alias("devices")
    )
    per_minute = located_df.groupBy(
        location, time_cell("warning_time", MINUTE).alias("minute")
    )
    warning_times = F.sort_array(F.collect_set("warning_time")).alias("times")
    candidate_patches_df = tree.touched_by(
        explode_search_probes(per_minute.agg(warning_times), radius_km)
    )
    return (
        join_lookup(
            candidate_patches_df,
            patch_counts_df,
            join_keys,
            (tree.depth + 2) * tree.size,
            has_copies=False,
        )
        .filter(F.col("is_whole") | _is_within_radius(radius_km))
        .withColumn("warning_time", F.explode("times"))
        .filter(F.col("warning_time").between(F.col("since"), F.col("until")))
        .groupBy(location, "warning_time", "repeater")
        .agg(
            F.when(F.col("repeater").isNull(), F.sum("devices"))
            .otherwise(1)
            .alias("devices")
        )
        .groupBy(location, "warning_time")
        .agg(F.sum("devices").alias("devices"))
    )


def confirm_by_neighbours(
    warnings: DataFrame,
    devices: DataFrame,
    radius_km: float = 30.0,
    seconds: int = 10,
    min_neighbours: int = 2,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """For each stored warning, count the other devices that warned nearby within ``seconds``.

    A warning is confirmed if that count is at least ``min_neighbours``.
    """
    timed_df = filter_timed_warnings(warnings).select("id", "device_id", "warning_time")
    enriched_df = materialize(with_location(timed_df, devices, "warning_time", country))
    nearby_counts_df = _count_nearby_devices(
        enriched_df.filter("place IS NOT NULL"), radius_km, seconds
    )
    neighbour_count = F.col("devices") - 1
    return join_lookup(
        enriched_df,
        nearby_counts_df,
        ["place", "warning_time"],
        enriched_df.count(),
        "left",
    ).select(
        *timed_df.columns,
        neighbour_count.alias("neighbor_count"),
        F.coalesce(neighbour_count >= min_neighbours, F.lit(False)).alias("confirmed"),
    )


def _find_linked_cells(
    located_df: DataFrame, radius_km: float, seconds: int
) -> DataFrame:
    """Return the cell pairs that contain at least one linked pair of episodes.

    Each location is compared with the few occupied cells around it. Checking only the earliest
    episode of each cell resolves most pairs; the remaining pairs get a full search.
    """
    sites_df = materialize(
        located_df.groupBy("cell", "place").agg(
            F.min("episode_start").alias("earliest"),
            F.max("episode_start").alias("latest"),
        )
    )
    time_slot = F.col("cell")[0]
    location = F.col("place")
    first_episode = F.min(F.struct("earliest", location)).alias("first")
    occupied_cells_df = (
        sites_df.groupBy("cell", geo.search_cell(location, radius_km).alias("cube"))
        .agg(geo.bounding_box(location).alias("box"), first_episode)
        .withColumn("slot", F.explode(F.array(time_slot - 1, time_slot)))
        .withColumnRenamed("cell", "other_cell")
    )
    probes_df = explode_search_probes(
        sites_df.select("cell", location, "latest", time_slot.alias("slot")), radius_km
    )
    members_df = sites_df.select(
        F.col("cell").alias("other_cell"),
        F.col("place").alias("other_place"),
        "earliest",
    )
    tree = SpatialTree.of(members_df, ["other_cell"], radius_km)
    pair_keys = ["cell", "other_cell"]
    is_outside_radius = geo.box_is_within(F.col("box"), location, radius_km).eqNullSafe(
        False
    )
    is_candidate = (F.col("cell") < F.col("other_cell")) & ~is_outside_radius
    is_within_time_window = F.col("earliest") <= plus_seconds("latest", seconds)
    candidates_df = (
        join_lookup(
            probes_df,
            occupied_cells_df,
            ["slot", "cube"],
            tree.size,
            "inner",
            is_candidate,
        )
        .withColumns(
            {"earliest": F.col("first.earliest"), "other_place": F.col("first.place")}
        )
        .filter(is_within_time_window)
    )
    resolved_df = materialize(
        candidates_df.filter(_is_within_radius(radius_km)).select(*pair_keys).distinct()
    )
    candidates_df = candidates_df.select(*pair_keys, location, "latest", "cube")
    unresolved_df = materialize(
        join_lookup(
            candidates_df, resolved_df, pair_keys, resolved_df.count(), "left_anti"
        )
    )

    join_keys = ["other_cell", "patch", "is_whole"]
    earliest_df = (
        tree.members()
        .groupBy(*join_keys, "other_place")
        .agg(F.min("earliest").alias("earliest"))
    )
    is_linked = is_within_time_window & (
        F.col("is_whole") | _is_within_radius(radius_km)
    )
    candidate_patches_df = tree.touched_by(unresolved_df)
    lookup_row_count = (tree.depth + 2) * tree.size
    linked_df = join_lookup(
        candidate_patches_df,
        earliest_df,
        join_keys,
        lookup_row_count,
        "left_semi",
        is_linked,
        has_copies=False,
    )
    return resolved_df.union(linked_df.select(*pair_keys))


def cluster_episodes(
    episodes: DataFrame,
    devices: DataFrame,
    radius_km: float = 20.0,
    seconds: int = 10,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Transitively cluster episodes that start close together in space and time.

    Space and time are divided into grid cells small enough that all episodes in a cell are linked.
    Connected components run on cells rather than episodes, so dense groups of devices add no edges.
    Each cluster is identified by its earliest episode. An episode without a location forms a
    singleton cluster.
    """
    location = F.col("place")
    episode_keys = ["device_id", "episode_start"]
    cell = F.concat(
        F.array(time_cell("episode_start", seconds)),
        geo.grid_cell(location, radius_km / 2),
    )
    enriched_df = materialize(
        with_location(episodes.select(*episode_keys), devices, "episode_start", country)
    )
    located_df = enriched_df.filter(location.isNotNull()).withColumn("cell", cell)

    components_df = connected_components(
        _find_linked_cells(located_df, radius_km, seconds)
    )
    members_df = located_df.join(
        components_df, F.col("cell") == F.col("node"), "left"
    ).select(*episode_keys, F.coalesce("root", "cell").alias("cluster"))
    episode = F.struct("episode_start", "device_id")
    clusters_df = members_df.groupBy("cluster").agg(
        F.min(episode).alias("first"), F.count("*").alias("cluster_size")
    )
    singletons_df = enriched_df.filter(location.isNull()).select(
        *episode_keys, episode.alias("first"), F.lit(1).alias("cluster_size")
    )
    return (
        join_lookup(members_df, clusters_df, ["cluster"], enriched_df.count())
        .drop("cluster")
        .unionByName(singletons_df)
        .select(
            *episode_keys,
            F.col("first.episode_start").alias("cluster_start"),
            F.col("first.device_id").alias("cluster_device"),
            "cluster_size",
        )
    )
