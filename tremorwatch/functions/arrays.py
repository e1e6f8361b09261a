"""Array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream operators do not re-evaluate it.

    Catalyst inlines a regular column's expression into every filter on it, but not a generator's.
    """
    return F.explode(F.array(value))
