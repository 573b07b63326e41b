"""Queries that stream all available files of a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from brontide.queries.common import new_warehouse, read_start
from brontide.sources.tables import DataFolder
from brontide.streaming.archive import start_archive_monitor
from brontide.streaming.clusters import start_scoring
from brontide.streaming.control import run_to_end, watch_until_idle
from brontide.streaming.energy_series import start_hourly_totals, start_preview
from brontide.streaming.positions import (
    start_clean_points,
    start_position_join,
    read_clean_points,
)


def energy_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each energy micro-batch, stop the stream once idle and return all emitted rows."""
    energy = DataFolder(spark, data_dir).stream("energy_series")
    warehouse = new_warehouse(spark)
    watch_until_idle(
        start_preview(energy, warehouse, interval="200 milliseconds", shown=5)
    )
    return warehouse.previewed_energy.read().drop("batch_id")


def stream_energy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hourly totals of flashes and discharged energy."""
    energy = DataFolder(spark, data_dir).stream("energy_series")
    warehouse = new_warehouse(spark)
    run_to_end(start_hourly_totals(energy, warehouse))
    return warehouse.energy_totals.read().drop("last_batch", "day")


def stream_position_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the longitude and latitude streams on source file and row index."""
    data = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    run_to_end(
        start_position_join(
            data.stream("lon_series"), data.stream("lat_series"), warehouse
        )
    )
    return warehouse.matched_positions.read().drop("file_day", "batch_id")


def stream_clean_points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned points from the longitude and latitude streams."""
    data = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    run_to_end(
        start_clean_points(
            data.stream("lon_series"), data.stream("lat_series"), warehouse
        )
    )
    return read_clean_points(warehouse)


def stream_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the flashes of incoming granules with their nearest stored centre."""
    granules = DataFolder(spark, data_dir).stream("granules")
    warehouse = new_warehouse(spark)
    run_to_end(start_scoring(granules, read_start(spark, data_dir), warehouse))
    return warehouse.labelled_flashes.read().drop("batch_id")


def stream_archive_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, completion time and late granule count per platform and hour."""
    objects = DataFolder(spark, data_dir).stream("archive_objects")
    warehouse = new_warehouse(spark)
    run_to_end(start_archive_monitor(objects, warehouse))
    return warehouse.archive_status.read().drop("day")
