"""Queries that fit, apply and evaluate k-means on all points."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brontide.clustering.centres import Centres
from brontide.clustering.history import match_previous_clusters
from brontide.clustering.kmeans import (
    DEFAULT_K,
    SWEEP_SETTINGS,
    KMeans,
    explode_clusters,
    refine_centres,
)
from brontide.clustering.profiles import energy_profile, hourly_drift
from brontide.clustering.scaling import cluster_standardized, with_standard_scores
from brontide.clustering.selection import (
    ELBOW_KS,
    SILHOUETTE_KS,
    find_elbow,
    rank_by_silhouette,
)
from brontide.clustering.silhouette import cluster_silhouettes
from brontide.operators.series import clean_positions
from brontide.plans import clustering as jobs
from brontide.plans import ingest
from brontide.queries.archive import HOURLY_RUN_TIME
from brontide.queries.common import (
    FLASH_PRODUCT,
    NEW_YEAR,
    new_warehouse,
    open_archive,
    prepared_points,
    read_points,
    read_start,
)
from brontide.sinks.warehouse import Warehouse
from brontide.sources.tables import DataFolder

INGEST_START = date(2024, 12, 30)
INGEST_END = date(2025, 1, 2)


def storm_centres(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Fit ``k`` storm clusters and return their centres, sizes and sums of squared errors (SSE)."""
    with KMeans(prepared_points(spark, data_dir)) as kmeans:
        return explode_clusters(kmeans.fit([k]))


def standardized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points with the z-scores of their coordinates."""
    return with_standard_scores(prepared_points(spark, data_dir))


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all points to twelve clusters by z-score, with centres reported in degrees."""
    return cluster_standardized(prepared_points(spark, data_dir))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score and centres for k from 2 to 23, and flag the best k."""
    with KMeans(prepared_points(spark, data_dir)) as kmeans:
        ranked = rank_by_silhouette(kmeans.sweep(SILHOUETTE_KS))
    return ranked.select("k", "silhouette_coefficient", "is_best", "centres")


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster SSE and centres for k from 1 to 23."""
    with KMeans(prepared_points(spark, data_dir)) as kmeans:
        return kmeans.fit(ELBOW_KS, SWEEP_SETTINGS).select("k", "sse", "centres")


def elbow_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SSE curve with its elbow flagged, plus silhouette scores from the same fits."""
    with KMeans(prepared_points(spark, data_dir)) as kmeans:
        curve = find_elbow(kmeans.sweep(ELBOW_KS))
    return curve.select("k", "sse", "bend", "is_elbow", "silhouette_coefficient")


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned position with its nearest stored centre and the distance to it."""
    positions = clean_positions(**DataFolder(spark, data_dir).series("lon", "lat"))
    labelled = read_start(spark, data_dir).label(positions)
    return labelled.select(*positions.columns, "cluster_no", "distance")


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for the stored centres, per cluster and overall."""
    return cluster_silhouettes(
        read_points(spark, data_dir), read_start(spark, data_dir)
    )


def cluster_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, time span and discharged energy of each stored centre's cluster."""
    labelled = read_start(spark, data_dir).label(read_points(spark, data_dir))
    return energy_profile(labelled, DataFolder(spark, data_dir).read("energy_series"))


def cluster_hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly activity and spatial drift of each stored centre's cluster."""
    return hourly_drift(read_start(spark, data_dir).label(read_points(spark, data_dir)))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on all points from the stored centres, preserving cluster numbers."""
    return refine_centres(prepared_points(spark, data_dir), read_start(spark, data_dir))


def kmeans_restart_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from each stored set of initial centres, compare the models and save the best."""
    centres_by_restart = Centres.by_restart(
        DataFolder(spark, data_dir).read("start_centres")
    )
    return jobs.select_best_restart(
        prepared_points(spark, data_dir), centres_by_restart, new_warehouse(spark)
    )


def kmeans_score_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all points using a saved model trained with the latest day held out."""
    return jobs.score_latest_day(prepared_points(spark, data_dir), new_warehouse(spark))


def daily_warm_start_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily model history, warm-starting each fit from the previous day's centres."""
    warehouse = new_warehouse(spark)
    jobs.replay_days(
        prepared_points(spark, data_dir), read_start(spark, data_dir), warehouse
    )
    centre_columns = [col(axis).alias(f"centre_{axis}") for axis in ("lon", "lat")]
    return warehouse.daily_models.read().select(
        "run_date", "cluster_no", *centre_columns, "points"
    )


def daily_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its stored assignments with the k selected for the next run."""
    run = jobs.run_daily(prepared_points(spark, data_dir), new_warehouse(spark))
    return run.assignments.drop("k").withColumn("next_k", lit(run.next_k).cast("int"))


def auto_k_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save k by silhouette score, then load it and cluster the points."""
    points = prepared_points(spark, data_dir)
    warehouse = new_warehouse(spark)
    k = jobs.load_saved_k(warehouse) if jobs.choose_k(points, warehouse) else 1
    return jobs.cluster_and_store(points, warehouse, k)


def ingest_and_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four days of raw archive files, cluster the points and store the results."""
    archive = open_archive(spark, data_dir)
    warehouse = new_warehouse(spark)
    assignments = jobs.ingest_and_cluster(
        archive, warehouse, FLASH_PRODUCT, INGEST_START, INGEST_END
    )
    return assignments.drop("k")


def missed_hours_recovery_job(
    spark: SparkSession, data_dir: str, *, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Load one hour, backfill all missed hours, and cluster the combined data."""
    archive = open_archive(spark, data_dir)
    warehouse = new_warehouse(spark)
    ingest.load_hour(archive, warehouse, FLASH_PRODUCT, clock)
    ingest.load_missed_hours(archive, warehouse, FLASH_PRODUCT)
    join_keys = ["object_key", "row_idx"]
    cluster_columns = ["cluster", "centre_lon", "centre_lat"]
    points = jobs.hourly_points(warehouse)
    labels = jobs.cluster_and_store(points, warehouse).join(points, "ts_date")
    labelled = ingest.stored_flashes(warehouse).join(
        labels.select(*join_keys, *cluster_columns), join_keys, "left"
    )
    return labelled.select(
        *join_keys, "loaded_by", "timestamp", "lon", "lat", "energy", *cluster_columns
    )


def cluster_history_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each daily run in a named table and match its clusters to the previous run's."""
    # Each call creates a new warehouse, so the table name must be unique too.
    table_name = f"{jobs.RESULTS_TABLE}_{uuid.uuid4().hex}"
    jobs.backfill_daily_clusters(
        prepared_points(spark, data_dir), new_warehouse(spark), table_name
    )
    return match_previous_clusters(spark.table(table_name))


def cluster_results_append(
    spark: SparkSession, data_dir: str, *, cut: datetime = NEW_YEAR
) -> DataFrame:
    """Append assignments for points before ``cut``, rerun on all points and return the table."""
    points = prepared_points(spark, data_dir)
    centres = read_start(spark, data_dir)
    warehouse = new_warehouse(spark)
    jobs.append_assignments(points.filter(col("ts_date") < cut), centres, warehouse)
    reopened_warehouse = Warehouse(spark, warehouse.path)
    jobs.append_assignments(points, centres, reopened_warehouse)
    return reopened_warehouse.cluster_assignments.read()
