"""Queries that list, validate and load the archive and its decoded granules."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brontide.operators import listing
from brontide.operators.freshness import delivery_freshness
from brontide.operators.granules import (
    decode_payloads,
    flatten,
    valid_granules,
    validate_granules,
)
from brontide.operators.hours import requested_folders
from brontide.plans import ingest
from brontide.plans.reissues import report_invalid, upsert_granules
from brontide.queries.common import (
    FLASH_PRODUCT,
    NEW_YEAR,
    new_warehouse,
    open_archive,
    union_with_labels,
)
from brontide.schemas import AXES, FLASH_VARIABLES, FOLDER_KEY, MEASURES, TIME_VARIABLE
from brontide.sinks.series_csv import SeriesExport
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import granule_objects
from brontide.sources.tables import DataFolder

HOURLY_RUN_TIME = datetime(2025, 1, 1, 0, 25, tzinfo=UTC)
INTERRUPTION_TIME = datetime(2025, 1, 1, 0, 30, tzinfo=UTC)


def _flash_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = open_archive(spark, data_dir).objects()
    return granule_objects(
        objects.filter(col("object_key").startswith(f"{FLASH_PRODUCT}/"))
    )


def granule_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's granules with their parsed key metadata and series file names."""
    return listing.manifest(granule_objects(open_archive(spark, data_dir).objects()))


def backfill_hour_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each backfill request's hours, with the file count and bytes under each prefix."""
    data = DataFolder(spark, data_dir)
    return listing.plan_backfill(
        data.read("backfill_requests"), data.read("archive_objects")
    )


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's hourly granule count with the expected 180."""
    return listing.completeness(_flash_granules(spark, data_dir))


def archive_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a platform has no retrievable granule."""
    return listing.find_coverage_gaps(
        _flash_granules(spark, data_dir).filter(col("payload").isNotNull())
    )


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's delivery lag at every hour boundary."""
    return delivery_freshness(_flash_granules(spark, data_dir))


def decode_granule_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each granule's time units and flash arrays, flagging missing or corrupt files."""
    return (
        decode_payloads(granule_objects(open_archive(spark, data_dir).objects()))
        .select("object_key", "status", "time_units", *FLASH_VARIABLES)
        .withColumnRenamed(TIME_VARIABLE, "time_offsets")
    )


def archive_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the whole archive and return the size and checksum of every stored copy."""
    return ingest.extract(open_archive(spark, data_dir), new_warehouse(spark))


def hourly_etl_job(
    spark: SparkSession, data_dir: str, *, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Load the hour before ``clock``, and read the geospatial and energy tables back."""
    warehouse = new_warehouse(spark)
    ingest.load_hour(open_archive(spark, data_dir), warehouse, FLASH_PRODUCT, clock)
    return hourly_tables(warehouse)


def hourly_tables(warehouse: Warehouse) -> DataFrame:
    """Union the hourly geospatial and energy tables, labelling each row with its source table."""
    tables = {
        "geospatial": warehouse.hourly_geospatial.read().select("timestamp", *AXES),
        "energy": warehouse.hourly_energy.read().select("timestamp", "energy"),
    }
    return union_with_labels(tables, "table_name")


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every requested hour and report its status."""
    folders = requested_folders(DataFolder(spark, data_dir).read("backfill_requests"))
    report = ingest.backfill(
        open_archive(spark, data_dir), new_warehouse(spark), folders
    )
    return report.withColumnRenamed("product", "product_line")


def backfill_reload_job(
    spark: SparkSession, data_dir: str, *, cut: datetime = INTERRUPTION_TIME
) -> DataFrame:
    """Load files that arrived before ``cut``, then reload only the hours that changed since."""
    archive = open_archive(spark, data_dir)
    warehouse = new_warehouse(spark)
    ingest.reload_changed(archive, warehouse, before=cut, load_run=1)
    ingest.reload_changed(archive, warehouse, since=cut, load_run=2)
    return ingest.stored_flashes(warehouse).select(
        "object_key", "row_idx", *FOLDER_KEY, "timestamp", *MEASURES, "load_run"
    )


def series_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all valid granules as three CSV series, and read the series back."""
    warehouse = new_warehouse(spark)
    export = SeriesExport(spark, f"{warehouse.path}/csv")
    ingest.export_series(open_archive(spark, data_dir), warehouse, export)
    series = {
        measure: export.read(measure).toDF("ts_date", "value") for measure in MEASURES
    }
    return union_with_labels(series, "measure")


def granule_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and contents of the three landing CSV files for each valid granule."""
    granules = granule_objects(open_archive(spark, data_dir).objects())
    return ingest.granule_series_files(decode_payloads(granules))


def granule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered granule and count its flashes with masked values."""
    return validate_granules(DataFolder(spark, data_dir).read("granules"))


def flatten_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid granules to one row per flash and record the invalid granules."""
    granules = DataFolder(spark, data_dir).read("granules")
    report_invalid(granules, new_warehouse(spark))
    return flatten(valid_granules(granules), "source_file")


def granule_reissue_upsert(
    spark: SparkSession, data_dir: str, *, cut: datetime = NEW_YEAR
) -> DataFrame:
    """Upsert the granules published before ``cut``, then the rest, keeping the latest versions."""
    granules = DataFolder(spark, data_dir).read("granules")
    warehouse = new_warehouse(spark)
    is_before_cutoff = col("published_at") < cut
    upsert_granules(granules.filter(is_before_cutoff), warehouse)
    upsert_granules(granules.filter(~is_before_cutoff), warehouse)
    return warehouse.current_flashes.read().drop("granule_id", "granule_hour")
