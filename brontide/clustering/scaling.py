"""Standardize coordinates to z-scores so longitude's larger variance does not dominate latitude.

The input is scanned twice, to compute the scales and to apply them, so it should be materialized.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct, when

from brontide.clustering.kmeans import DEFAULT_K, MODEL_SETTINGS, KMeans
from brontide.clustering.seeding import FitSettings
from brontide.schemas import AXES


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of one coordinate."""

    mean: float
    deviation: float

    def score(self, degrees: Column) -> Column:
        """Convert degrees to a z-score, returning 0 for a constant coordinate."""
        return (degrees - self.mean) / self.deviation if self.deviation else lit(0.0)

    def restore(self, z_score: Column) -> Column:
        """Convert a z-score back to degrees."""
        return z_score * self.deviation + self.mean


def compute_scales(points: DataFrame) -> dict[str, Scale]:
    """Compute the mean and standard deviation of ``lon`` and ``lat`` in a single pass."""

    def aggregate_axis(axis: str) -> Column:
        # Rounding can give a constant column nonzero variance, so compare min and max to detect it.
        stddev = when(F.min(axis) < F.max(axis), stddev_pop(axis)).otherwise(0.0)
        return struct(coalesce(avg(axis), lit(0.0)), stddev)

    stats = points.agg(*map(aggregate_axis, AXES)).first()
    return {axis: Scale(*values) for axis, values in zip(AXES, stats)}


def with_standard_scores(points: DataFrame) -> DataFrame:
    """Add ``lon_z`` and ``lat_z``, each with mean 0 and, unless constant, variance 1."""
    scales = compute_scales(points)
    return points.withColumns(
        {f"{axis}_z": scales[axis].score(col(axis)) for axis in AXES}
    )


def cluster_standardized(
    points: DataFrame, k: int = DEFAULT_K, settings: FitSettings = MODEL_SETTINGS
) -> DataFrame:
    """Cluster on z-scores, adding ``cluster`` and its centre converted back to degrees."""
    scales = compute_scales(points)
    standardized = points.select(
        struct(*points.columns).alias("point"),
        *(scales[axis].score(col(axis)).alias(axis) for axis in AXES),
    )
    with KMeans(standardized) as kmeans:
        labelled = kmeans.label(k, settings)
    centre_cols = {
        f"centre_{axis}": scales[axis].restore(col(f"centre_{axis}")) for axis in AXES
    }
    return labelled.withColumns(centre_cols).select("point.*", "cluster", *centre_cols)
