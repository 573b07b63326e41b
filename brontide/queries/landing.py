"""Queries that validate and load landed CSV files from the ``landing_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brontide.operators.csv_lines import good_lines, series_files
from brontide.operators.series import earliest_pairs, stack_series
from brontide.plans import landing
from brontide.queries.common import new_warehouse
from brontide.schemas import AXES, FLASH_KEY, MEASURES
from brontide.sources.tables import DataFolder


def landing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed series files and lines, recording the location and reason for each."""
    warehouse = new_warehouse(spark)
    landing.quarantine_files(
        DataFolder(spark, data_dir).read("landing_files"), warehouse
    )
    return warehouse.quarantine.read()


def geospatial_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the landed longitudes and latitudes on timestamp, and read the stored table back."""
    warehouse = new_warehouse(spark)
    landing.load_geospatial(
        DataFolder(spark, data_dir).read("landing_files"), warehouse
    )
    return warehouse.geospatial.read()


def coordinate_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into the three series tables, and read the tables back."""
    warehouse = new_warehouse(spark)
    landing.load_series_tables(
        DataFolder(spark, data_dir).read("landing_files"), warehouse
    )
    stacked = stack_series(
        {measure: warehouse.series(measure).read() for measure in MEASURES}
    )
    return stacked.select(
        col("series").alias("measure"), *FLASH_KEY, "ts_date", "value"
    )


def earliest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 20 earliest latitude/longitude pairs in the landed files."""
    files = DataFolder(spark, data_dir).read("landing_files")
    lon, lat = (good_lines(series_files(files, axis), axis) for axis in AXES)
    return earliest_pairs(lon, lat)
