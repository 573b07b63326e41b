"""Compute per-cluster energy and movement statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hypot, lag

from brontide.functions.times import hour_floor
from brontide.functions.values import to_femtojoules
from brontide.intermediates import materialize
from brontide.operators.quantiles import exact_quantiles
from brontide.operators.series import deduplicate_by_time


def energy_profile(labelled: DataFrame, energy: DataFrame) -> DataFrame:
    """Return each cluster's size, time range, and total, exact median and maximum energy.

    Each point takes its energy from the first ``energy`` row with the same timestamp, if finite.
    """
    deduplicated_energy = deduplicate_by_time(energy, "energy").hint("merge")
    flashes = materialize(
        labelled.join(deduplicated_energy, "ts_date", "left").select(
            "cluster_no", "ts_date", to_femtojoules(col("energy")).alias("fj")
        )
    ).dropna(subset="cluster_no")
    totals = flashes.groupBy("cluster_no").agg(
        count("*").alias("points"),
        F.min("ts_date").alias("first_ts"),
        F.max("ts_date").alias("last_ts"),
        count("fj").alias("with_energy"),
        F.sum("fj").alias("total_fj"),
        F.max("fj").alias("max_fj"),
    )
    medians = exact_quantiles(flashes, ["cluster_no"], "fj", {"median_fj": 0.5})
    profile = totals.join(medians, "cluster_no", "left")
    return profile.select(*profile.drop("max_fj").columns, "max_fj")


def hourly_drift(labelled: DataFrame) -> DataFrame:
    """Return each cluster's hourly count and centroid, with changes since its last active hour."""
    hourly_stats = labelled.groupBy(
        "cluster_no", hour_floor("ts_date").alias("hour_start")
    ).agg(
        count("*").alias("points"),
        avg("lon").alias("mean_lon"),
        avg("lat").alias("mean_lat"),
    )
    cluster_window = Window.partitionBy("cluster_no").orderBy("hour_start")

    def lag_diff(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(cluster_window)

    return hourly_stats.withColumns(
        {
            "previous_hour": lag("hour_start").over(cluster_window),
            "point_change": lag_diff("points"),
            "shift_degrees": hypot(lag_diff("mean_lon"), lag_diff("mean_lat")),
        }
    )
