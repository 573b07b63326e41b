"""Track clusters across consecutive daily runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct, when

from brontide.intermediates import broadcast_if_small


def match_previous_clusters(assignments: DataFrame) -> DataFrame:
    """Match each cluster to the previous run's cluster with the most overlap, and count new points.

    Ties resolve to the lowest previous cluster. If a date was rerun, only its latest run is used.
    """
    # There is one row per date, so this unpartitioned window stays small.
    latest_runs = broadcast_if_small(
        assignments.groupBy("run_date")
        .agg(F.max("run_id").alias("run_id"))
        .select(
            "run_id",
            lead("run_date").over(Window.orderBy("run_date")).alias("next_date"),
        )
    )
    current = assignments.join(latest_runs, "run_id")
    previous = current.selectExpr(
        "next_date AS run_date", "ts_date", "cluster AS previous"
    )
    cluster_cols = ["run_date", "cluster", "centre_lon", "centre_lat"]
    joined = current.join(previous, ["run_date", "ts_date"], "left")
    transition_counts = joined.groupBy(*cluster_cols, "previous").count()

    is_new = col("previous").isNull()
    num_points = col("count")
    return transition_counts.groupBy(cluster_cols).agg(
        F.sum(num_points).alias("points"),
        F.sum(when(is_new, num_points).otherwise(0)).alias("new_points"),
        F.min(when(~is_new, struct(-num_points, "previous")))["previous"].alias(
            "previous_cluster"
        ),
        F.max(when(is_new, 0).otherwise(num_points)).alias("shared_points"),
    )
