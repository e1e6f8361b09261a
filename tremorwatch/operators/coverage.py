"""Network coverage: the distance from each grid point to the devices that would confirm a quake."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions import geo
from tremorwatch.operators.events import S_WAVE_KM_PER_SECOND
from tremorwatch.operators.nearest import find_nearest_sites
from tremorwatch.operators.registry import get_entries_as_of
from tremorwatch.session import materialize
from tremorwatch.settings import LAUNCH_TIME

_CONFIRMING_DEVICES = 3


def _get_active_sites(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return each device (``other``) and its latest active location (``other_place``) by country."""
    return (
        get_entries_as_of(devices, as_of)
        .groupBy("country", F.col("device_id").alias("other"))
        .agg(F.max(F.struct("entry_id", "latitude", "longitude")).alias("entry"))
        .select("country", "other", "entry.*")
        .filter(geo.has_valid_coordinates())
        .select("country", "other", geo.place(F.col("latitude"), F.col("longitude")))
        .toDF("country", "other", "other_place")
    )


def _build_candidate_grid(
    sites: DataFrame, radius_km: float, cells_per_degree: int
) -> DataFrame:
    """Return a superset of the grid points within ``radius_km`` of a site, per country."""
    angle = radius_km / geo.EARTH_RADIUS_KM
    total_columns = 360 * cells_per_degree
    row, column = (
        F.floor(F.col("other_place")[n] * cells_per_degree)
        for n in ("latitude", "longitude")
    )
    cells = sites.select("country", row.alias("row"), column.alias("column")).distinct()

    row_radius = math.ceil(math.degrees(angle) * cells_per_degree)
    # A circle spans more meridians towards a pole, and all of them once it covers the pole.
    span = F.degrees(
        F.asin(math.sin(angle) / F.cos(F.radians(F.col("row") / cells_per_degree)))
    )
    col_radius = F.ceil(F.nanvl(span, F.lit(180.0)) * cells_per_degree)
    row, column = F.col("row"), F.col("column")
    wrapped = (
        F.pmod(column + total_columns // 2, F.lit(total_columns)) - total_columns // 2
    )
    return (
        cells.withColumn(
            "row", F.explode(F.sequence(row - row_radius, row + 1 + row_radius))
        )
        .filter(F.abs(row) < 90 * cells_per_degree)
        .distinct()
        .withColumn(
            "column",
            F.explode(F.sequence(column - col_radius, column + 1 + col_radius)),
        )
        .select(
            "country",
            geo.place(row / cells_per_degree, wrapped / cells_per_degree).alias(
                "place"
            ),
        )
        .distinct()
    )


def build_coverage_map(
    devices: DataFrame,
    as_of: datetime = LAUNCH_TIME,
    radius_km: float = 100.0,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Compute coverage per country and grid point within ``radius_km`` of an active device.

    Returns the distances to the nearest and third-nearest devices, and the S-wave travel time to
    the third in seconds. The third may be any distance away; its values are null in a country with
    fewer than three devices.
    """
    sites = materialize(_get_active_sites(devices, as_of))
    k = _CONFIRMING_DEVICES
    points = _build_candidate_grid(sites, radius_km, cells_per_degree)
    near_matches = find_nearest_sites(points, sites, ["country"], [radius_km], k)
    is_covered = F.size("nearest") == k
    steps = math.ceil(math.log(math.pi * geo.EARTH_RADIUS_KM / radius_km, 4))
    radii = [radius_km * 4**step for step in range(1, steps + 1)]
    far_matches = find_nearest_sites(
        near_matches.filter(~is_covered).drop("nearest"), sites, ["country"], radii, k
    )
    third_km = F.get("nearest.distance_km", k - 1)
    return (
        near_matches.filter(is_covered)
        .unionByName(far_matches)
        .select(
            "country",
            "place.*",
            F.get("nearest.distance_km", 0).alias("nearest_km"),
            third_km.alias("third_km"),
            (third_km / S_WAVE_KM_PER_SECOND).alias("confirm_seconds"),
        )
    )
