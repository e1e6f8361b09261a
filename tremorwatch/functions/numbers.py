"""Numeric expressions. Spark sorts NaN above infinity, so a NaN would pass any threshold."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_finite_or_null(value: Column | str) -> Column:
    """Return true for finite numbers and null, and false for NaN and infinities."""
    return F.isnull(value) | is_finite(value)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities in the named column with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def horizontal_magnitude() -> Column:
    """Return a sample's horizontal acceleration magnitude, excluding the vertical axis ``x``."""
    y, z = F.col("y"), F.col("z")
    return F.sqrt(y * y + z * z)


def sample_energy() -> Column:
    """Return the squared magnitude of a sample's acceleration over all three axes."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return x * x + y * y + z * z
