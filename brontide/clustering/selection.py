"""Model selection. Each window covers only one model's candidates, a few dozen rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

SILHOUETTE_KS = range(2, 24)
ELBOW_KS = range(1, 24)

# Relative tolerance for SSE differences caused by floating-point summation order.
_SSE_TOLERANCE = 1e-9


def rank_by_silhouette(sweep: DataFrame, *by: str) -> DataFrame:
    """Filter to candidates and flag the highest silhouette as ``is_best`` (smallest k on ties)."""
    window = Window.partitionBy(*by).orderBy(desc("silhouette_coefficient"), "k")
    return sweep.filter("is_candidate").withColumn(
        "is_best", row_number().over(window) == 1
    )


def rank_restarts(fits: DataFrame) -> DataFrame:
    """Add ``clusters_used`` and flag the first restart with the lowest SSE as ``is_best``."""
    global_window = Window.partitionBy()
    is_min_sse = col("sse") <= F.min("sse").over(global_window) * (1 + _SSE_TOLERANCE)
    best_restart = F.min(when(col("is_least"), col("restart_no"))).over(global_window)
    return (
        fits.withColumn("is_least", is_min_sse)
        .withColumn("clusters_used", size(array_remove("sizes", 0)))
        .withColumn("is_best", col("restart_no") == best_restart)
        .drop("is_least")
    )


def find_elbow(curve: DataFrame) -> DataFrame:
    """Add ``bend`` to a ``k, sse`` curve and flag its maximum as ``is_elbow``.

    With both axes min-max scaled to [0, 1], ``bend`` is the curve's distance below the straight
    line between its endpoints (Satopää et al., "Finding a Kneedle in a Haystack", 2011).
    """
    global_window = Window.partitionBy()

    def min_max_scale(col_name: str) -> Column:
        low = F.min(col_name).over(global_window)
        high = F.max(col_name).over(global_window)
        return try_divide(col(col_name) - low, high - low)

    bend = coalesce(1 - min_max_scale("k") - min_max_scale("sse"), lit(0.0))
    rank = row_number().over(global_window.orderBy(desc("bend"), "k"))
    return curve.withColumn("bend", bend).withColumn("is_elbow", rank == 1)
