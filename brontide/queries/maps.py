"""Queries that produce the data for maps and the storm time-lapse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brontide.clustering.kmeans import MAP_SETTINGS, KMeans, refine_centres
from brontide.clustering.selection import ELBOW_KS, rank_by_silhouette
from brontide.clustering.silhouette import point_silhouettes
from brontide.clustering.tracks import build_storm_tracks
from brontide.intermediates import materialize
from brontide.operators import maps
from brontide.operators.series import clean_positions
from brontide.queries.common import (
    new_warehouse,
    prepared_points,
    read_points,
    read_start,
)
from brontide.sources.tables import DataFolder

FRAME_KS = range(2, 13)


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.with_frame(prepared_points(spark, data_dir))


def _points_at(spark: SparkSession, data_dir: str, hour: int) -> DataFrame:
    return materialize(maps.at_hour_of_day(read_points(spark, data_dir), hour))


def hour_of_day_points(
    spark: SparkSession, data_dir: str, *, hour: int = 0
) -> DataFrame:
    """Return cleaned positions for one hour of the day across all days, with calendar labels."""
    positions = clean_positions(**DataFolder(spark, data_dir).series("lon", "lat"))
    return maps.with_calendar_labels(maps.at_hour_of_day(positions, hour))


def point_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all points as a layer of WKT geometries for mapping tools."""
    layer = new_warehouse(spark).point_layer
    layer.overwrite(maps.with_geometry(read_points(spark, data_dir)))
    return layer.read()


def flash_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all points into a daily one-degree grid that can be plotted at any data volume."""
    return maps.density_grid(read_points(spark, data_dir))


def hour_cluster_map(spark: SparkSession, data_dir: str, *, hour: int = 0) -> DataFrame:
    """Assign the points for one hour of the day to twelve clusters and return a point layer."""
    with KMeans(_points_at(spark, data_dir, hour)) as kmeans:
        return maps.with_geometry(kmeans.label(settings=MAP_SETTINGS).drop("k"))


def hour_model_selection(
    spark: SparkSession, data_dir: str, *, hour: int = 0
) -> DataFrame:
    """Compute elbow and silhouette curves for one hour of the day from the same fits."""
    with KMeans(_points_at(spark, data_dir, hour)) as kmeans:
        sweep = kmeans.sweep(ELBOW_KS, MAP_SETTINGS)
    return sweep.select("k", "points", "sse", "silhouette_coefficient", "centres")


def frame_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time-lapse frames in order, with their point counts and usable cluster counts."""
    return maps.frame_layout(read_points(spark, data_dir))


def frame_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of at most 500 points per frame."""
    return maps.sample_frames(prepared_points(spark, data_dir))


def time_lapse_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each frame independently with k = 7, capped at the frame's point count."""
    frames = _frames(spark, data_dir).select("ts_date", "hour_start", "lon", "lat")
    with KMeans(frames, by="hour_start") as kmeans:
        return kmeans.label(maps.CLUSTERS_PER_FRAME, MAP_SETTINGS)


def cluster_tracks_across_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link clusters across frames into tracks, with their birth, split, merge and end events."""
    return build_storm_tracks(time_lapse_clusters(spark, data_dir))


def frame_kmeans_common_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every frame from the same seven initial centres so cluster numbers are comparable."""
    initial_centres = read_start(spark, data_dir).lowest(maps.CLUSTERS_PER_FRAME)
    clusters = refine_centres(
        _frames(spark, data_dir), initial_centres, by="hour_start"
    )
    return clusters.filter(col("points") > 0).drop("sse")


def frame_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame's silhouette score for k from 2 to 12, and flag the best k."""
    with KMeans(_frames(spark, data_dir), by="hour_start") as kmeans:
        ranked = rank_by_silhouette(kmeans.sweep(FRAME_KS, MAP_SETTINGS), "hour_start")
    return ranked.select(
        "hour_start", "k", "points", "silhouette_coefficient", "is_best", "centres"
    )


def frame_silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's exact silhouette score within its frame, using the stored centres."""
    labelled = read_start(spark, data_dir).label(
        maps.with_frame(read_points(spark, data_dir))
    )
    return point_silhouettes(labelled, by="hour_start")
