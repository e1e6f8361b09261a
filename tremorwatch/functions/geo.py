"""Great-circle distances and a spatial grid index for proximity searches with equi-joins.

A *point* is a struct of ``latitude`` and ``longitude`` in degrees. Grid cells are cubes in
Earth-centred Cartesian space, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Pad the search radius by a metre so that floating-point error never drops a boundary point.
_TOLERANCE_KM = 0.001


def place(latitude: Column, longitude: Column) -> Column:
    """Build a point struct from a latitude and a longitude."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def has_valid_coordinates() -> Column:
    """Return whether the ``latitude`` and ``longitude`` columns are in range; never null."""
    return F.coalesce(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180), F.lit(False)
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance: exactly 0 for equal points, null if either is null."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    cos_lat_product = F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def _to_cartesian(point: Column) -> list[Column]:
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    ]


def grid_cell(point: Column, side_km: Column | float) -> Column:
    """Return the grid cell containing ``point``, as an array of three indexes."""
    return F.array(*(F.floor(coord / side_km) for coord in _to_cartesian(point)))


def grid_subcell(point: Column, radius_km: float, depth: Column | int = 0) -> Column:
    """Return the key of a subcell of :func:`search_cell`, used to group nearby points.

    Each ``depth`` level halves the side length. Keys include the depth, so levels never collide.
    """
    depth = F.lit(depth).cast("long")
    return F.concat(F.array(depth), grid_cell(point, radius_km / 4 / 2**depth))


def bounding_box(point: Column) -> Column:
    """Aggregate points into their ``low`` and ``high`` bounds on each Cartesian axis."""
    bounds = (
        F.struct(F.min(c).alias("low"), F.max(c).alias("high"))
        for c in _to_cartesian(point)
    )
    return F.array(*bounds)


def box_is_within(box: Column, point: Column, radius_km: float) -> Column:
    """Return whether ``box`` is within ``radius_km`` of ``point``; null if it spans the boundary."""
    min_dist_sq, max_dist_sq = F.lit(0.0), F.lit(0.0)
    for axis, coord in enumerate(_to_cartesian(point)):
        below = box[axis].low - coord
        above = coord - box[axis].high
        min_dist_sq += F.greatest(below, above, F.lit(0.0)) ** 2
        max_dist_sq += F.least(below, above) ** 2
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    return F.when(F.sqrt(max_dist_sq) < chord_km - _TOLERANCE_KM, True).when(
        F.sqrt(min_dist_sq) > chord_km + _TOLERANCE_KM, False
    )


def search_cell(point: Column, radius_km: float) -> Column:
    """Return the grid cell used as the join key of ``point`` in searches of ``radius_km``."""
    return grid_cell(point, 2 * radius_km)


def neighbor_search_cells(point: Column, radius_km: float) -> Column:
    """Return the cells, usually eight, that cover everything within ``radius_km`` of ``point``."""
    side_km = 2 * radius_km
    padded_radius_km = radius_km + _TOLERANCE_KM
    xs, ys, zs = (
        F.sequence(
            F.floor((coord - padded_radius_km) / side_km),
            F.floor((coord + padded_radius_km) / side_km),
        )
        for coord in _to_cartesian(point)
    )

    def build_plane_cells(x: Column) -> Column:
        return F.flatten(
            F.transform(ys, lambda y: F.transform(zs, lambda z: F.array(x, y, z)))
        )

    return F.flatten(F.transform(xs, build_plane_cells))
