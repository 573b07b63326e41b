"""Schemas and partitioning for all tables written by the batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from brontide.schemas import ARCHIVE_OBJECTS, FOLDER_KEY, series_schema
from brontide.sinks.table import Table
from brontide.sinks.versioned import VersionedTable

_FOLDER = "product string, hour_start timestamp"
_FLASH = "source_file string, row_idx bigint"
_POSITION = "lon double, lat double"
_ARCHIVE_FLASH = "object_key string, row_idx bigint, timestamp timestamp"
_LOAD = f"loaded_by string, load_run int, {_FOLDER}"
_ENERGY = "timestamp timestamp, energy double, file_name string, load_run int"
_SKIPPED = "object_key string, status string, problem string"
_REJECTED = "file_name string, line_no bigint, reason string, line_text string"
_CENTRE = f"cluster_no bigint, {_POSITION}"
_LEDGER = "file_name string, target string, status string, good_lines bigint, bad_lines bigint"
_VERSION = "granule_id string, granule_hour timestamp"
_SOURCED = "struct<source_file: string, row_idx: bigint, value: double>"


class _TableDescriptor:
    """Declares a table named after the attribute it is assigned to."""

    def __init__(self, schema: str, *partition_by: str):
        self.schema = schema
        self.partition_by = partition_by

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, warehouse: "Warehouse", owner: type) -> Table:
        path = f"{warehouse.path}/{self.name}.parquet"
        return Table(warehouse.spark, path, self.schema, self.partition_by)


class _VersionedTableDescriptor(_TableDescriptor):
    """Declares a versioned table, whose partitions are updated by read-modify-write."""

    def __get__(self, warehouse: "Warehouse", owner: type) -> VersionedTable:
        path = f"{warehouse.path}/{self.name}.versions"
        return VersionedTable(warehouse.spark, path, self.schema, *self.partition_by)


def _batch_table(schema: str) -> _TableDescriptor:
    """Declare a table that a stream appends to. A replayed batch overwrites its own partition."""
    return _TableDescriptor(f"{schema}, batch_id bigint", "batch_id")


def _history_table(schema: str) -> _TableDescriptor:
    """Declare a streaming table that also supports per-file lookups of earlier batches."""
    return _TableDescriptor(
        f"{schema}, file_day string, batch_id bigint", "file_day", "batch_id"
    )


@dataclass(frozen=True)
class Warehouse:
    """A folder of output tables. It uses the ``DataFolder`` layout, so jobs can be chained."""

    spark: SparkSession
    path: str

    # Loads from the archive, partitioned by the source folder's hour rather than the flash time.
    archive_objects = _TableDescriptor(ARCHIVE_OBJECTS)
    skipped_files = _TableDescriptor(_SKIPPED)
    hourly_geospatial = _TableDescriptor(
        f"{_ARCHIVE_FLASH}, {_POSITION}, {_LOAD}", *FOLDER_KEY
    )
    hourly_energy = _TableDescriptor(
        f"{_ARCHIVE_FLASH}, energy double, {_LOAD}", *FOLDER_KEY
    )

    # Loads from the landing folder.
    geospatial = _TableDescriptor(f"timestamp timestamp, {_POSITION}")
    lon_series = _TableDescriptor(series_schema("lon"))
    lat_series = _TableDescriptor(series_schema("lat"))
    energy_series = _TableDescriptor(series_schema("energy"))
    landing_ledger = _TableDescriptor(_LEDGER)
    quarantine = _TableDescriptor(_REJECTED)

    # Tables derived from unpacked granules and from the series.
    invalid_granules = _TableDescriptor("source_file string, fault string")
    current_versions = _VersionedTableDescriptor(
        f"source_file string, created_ts timestamp, {_VERSION}, granule_day date",
        "granule_day",
    )
    current_flashes = _VersionedTableDescriptor(
        f"{_FLASH}, ts_date timestamp, lat double, lon double, energy double, {_VERSION}",
        "granule_hour",
    )
    rebuilt_flashes = _TableDescriptor(
        f"{_FLASH}, ts_date timestamp, {_POSITION}, energy double, series_found int"
    )
    point_layer = _TableDescriptor(
        f"ts_date timestamp, {_POSITION}, wkt string, srid int"
    )
    freshness = _TableDescriptor(
        "series string, platform string, latest_ts timestamp, lag_seconds double, is_stale boolean"
    )

    # Clustering. Partition columns are not exposed to SQL, so the run ID is also a data column.
    cluster_results = _TableDescriptor(
        f"ts_date timestamp, {_POSITION}, k int, cluster int, "
        "centre_lon double, centre_lat double, run_date date, run_id string, run string",
        "run",
    )
    cluster_assignments = _TableDescriptor(f"{_POSITION}, cluster_no bigint")
    silhouettes = _TableDescriptor(
        "run_id string, k int, silhouette_coefficient double, is_best boolean"
    )
    chosen_k = _TableDescriptor("run_id string, k int")
    model = _TableDescriptor(_CENTRE)
    daily_models = _TableDescriptor(
        f"{_CENTRE}, points bigint, run_date date", "run_date"
    )

    # Streaming outputs and state.
    energy = _batch_table(_ENERGY)
    energy_quarantine = _batch_table(_REJECTED)
    daily_energy = _VersionedTableDescriptor(f"{_ENERGY}, day date", "day")
    energy_ledger = _batch_table(_LEDGER)
    previewed_energy = _batch_table("timestamp timestamp, energy double")
    counted_flashes = _history_table("source_file string, word bigint, bits bigint")
    energy_totals = _VersionedTableDescriptor(
        "hour_start timestamp, flashes bigint, with_energy bigint, total_fj double, "
        "mean_fj double, max_fj double, last_batch bigint, day date",
        "day",
    )
    streamed_flashes = _batch_table(
        f"{_ARCHIVE_FLASH}, {_POSITION}, energy double, {_FOLDER}"
    )
    streamed_skips = _batch_table(_SKIPPED)
    granule_arrivals = _VersionedTableDescriptor(
        f"{_FOLDER}, platform string, start_ts timestamp, arrival timestamp, day date",
        "day",
    )
    archive_status = _TableDescriptor(
        "product string, platform string, hour_start timestamp, granules bigint, "
        "last_arrival timestamp, complete_at timestamp, late_granules bigint, day date",
        "day",
    )
    matched_positions = _history_table(f"{_FLASH}, timestamp timestamp, {_POSITION}")
    unmatched_coordinates = _VersionedTableDescriptor(
        f"{_FLASH}, series string, ts_date timestamp, value double, file_day string",
        "file_day",
    )
    clean_points = _VersionedTableDescriptor(
        f"ts_date timestamp, lon {_SOURCED}, lat {_SOURCED}, hour_start timestamp",
        "hour_start",
    )
    labelled_flashes = _batch_table(
        f"{_FLASH}, ts_date timestamp, {_POSITION}, cluster_no bigint"
    )
    labelled_granules = _history_table("source_file string")
    moving_centres = _batch_table(
        f"{_CENTRE}, weight double, batch_points bigint, shift_degrees double"
    )
    learned_granules = _history_table("source_file string")

    def series(self, measure: str) -> Table:
        """Return the series table for a measure."""
        return getattr(self, f"{measure}_series")

    def progress_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be moved together with the tables."""
        return f"{self.path}/progress/{stream_name}"
