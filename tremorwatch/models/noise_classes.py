"""Cluster devices by background noise, using k-means with deterministic initialization.

MLlib's k-means initializes randomly, so its clusters can change with the partitioning. This version
starts from equal-sized bins of devices sorted by noise, so it is reproducible and never fits worse
than those bins. Each iteration is one aggregation that collects only the centroids.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import is_finite
from tremorwatch.operators.ordered import add_row_numbers
from tremorwatch.operators.quantiles import MEDIAN, compute_exact_quantiles
from tremorwatch.session import materialize

Centroid = tuple[float, float]

_LEVEL_COLUMNS = ("typical_level", "floor_level")


def compute_noise_levels(stored_peaks: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return the base-10 logarithms of each device's 10th-percentile and median peaks."""
    peaks = stored_peaks.filter(
        is_finite("peak_acceleration") & (F.col("peak_acceleration") > 0)
    )
    quantiles = {"floor_level": Fraction(1, 10), "typical_level": MEDIAN}
    return (
        compute_exact_quantiles(peaks, ["device_id"], "peak_acceleration", quantiles)
        .filter(F.col("row_count") >= min_rows)
        .select("device_id", *(F.log10(name).alias(name) for name in quantiles))
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_LEVEL_COLUMNS, centroid)
            ).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _compute_centroids(
    points: DataFrame, cluster_id: Column, num_clusters: int
) -> list[Centroid]:
    """Return the sorted centroids, reseeding empty clusters at the point with the largest error."""
    # Decimal sums are exact, so the centroids don't depend on the order of addition.
    averages = (
        F.avg(F.col(name).cast("decimal(20,15)")).cast("double")
        for name in _LEVEL_COLUMNS
    )
    centroids = {
        tuple(row[1:]) for row in points.groupBy(cluster_id).agg(*averages).collect()
    }
    while len(centroids) < num_clusters:
        distance, *farthest_point = points.agg(
            F.max(
                F.struct(_nearest_centroid(sorted(centroids)).distance, *_LEVEL_COLUMNS)
            )
        ).first()[0]
        if distance < 1e-24:
            break
        centroids.add(tuple(farthest_point))
    return sorted(centroids)


def classify(levels: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add ``noise_class``, numbered from 0 by ascending mean ``typical_level``."""
    points = materialize(levels)
    count = points.count()
    if not count:
        return points.withColumn("noise_class", F.lit(0))

    ranked = add_row_numbers(
        points, [], ["typical_level", "device_id"], "rank", first=0
    )
    bin_size, remainder = divmod(count, num_clusters)
    starts = [index * bin_size + min(index, remainder) for index in range(num_clusters)]
    centroids = _compute_centroids(
        ranked, sum((F.col("rank") >= s).cast("int") for s in starts), num_clusters
    )
    # Every iteration lowers the error, so the centroids repeat only once they have converged.
    history = []
    while centroids not in history:
        history.append(centroids)
        centroids = _compute_centroids(
            points, _nearest_centroid(centroids).number, num_clusters
        )
    return points.withColumn("noise_class", _nearest_centroid(centroids).number)
