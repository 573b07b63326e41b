"""Idempotent archive ingestion jobs. Rerunning a job does not create duplicate rows.

The hourly load, backfills and reloads all write to ``hourly_geospatial`` and ``hourly_energy``.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, sha2, when

from brontide.functions.names import GRANULE_SUFFIX, base_name, flat_name
from brontide.functions.times import as_utc
from brontide.intermediates import (
    broadcast_if_small,
    checkpoint,
    materialize,
    materialized,
)
from brontide.operators.csv_lines import render_series_files
from brontide.operators.granules import archive_flashes, decode_payloads, flatten
from brontide.operators.hours import ALL_HOURS, folder_range, previous_hour
from brontide.operators.ordering import number_rows
from brontide.schemas import FOLDER_KEY, MEASURES
from brontide.session import run_concurrently
from brontide.sinks.series_csv import SeriesExport
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import Archive, granule_objects, drop_missing_objects
from brontide.sources.landing import LandingFolder

# Long ranges are decoded and committed in batches of this many hours (31 days).
HOURS_PER_COMMIT = 744

_FOLDER_COLUMNS = list(FOLDER_KEY)


@contextmanager
def decoded_granules(granules: DataFrame, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Materialize decoded granules in the shared folder and record missing or corrupt files."""
    with materialized(decode_payloads(granules)) as decoded:
        _report_skipped(decoded.filter(col("status") != "sound"), warehouse)
        yield decoded


def _report_skipped(files: DataFrame, warehouse: Warehouse) -> None:
    warehouse.skipped_files.append_new(files, ["object_key", "status"])


def load_hour(
    archive: Archive,
    warehouse: Warehouse,
    product: str,
    clock: datetime,
    year: int | None = None,
    day_of_year: int | None = None,
    hour: int | None = None,
) -> None:
    """Load the hour before ``clock`` into ``hourly_geospatial`` and ``hourly_energy``.

    ``year``, ``day_of_year`` and ``hour`` each override that part of the folder path. Both tables
    are projected from the same flash rows, which avoids a join in which duplicate timestamps
    could produce spurious positions.
    """
    start = previous_hour(clock, year, day_of_year, hour)
    folder = folder_range(
        archive.spark, product, start.date(), start.date(), [start.hour]
    )
    with decoded_granules(archive.granules_in(folder), warehouse) as decoded:
        _replace_hours(decoded, folder, warehouse, "hourly")


def load_folders(
    archive: Archive,
    warehouse: Warehouse,
    folders: DataFrame,
    load_run: int = 1,
    before: datetime | None = None,
) -> None:
    """Overwrite the partitions for ``folders`` with the flashes from their valid files.

    ``folders`` must be distinct. If ``before`` is set, only files that arrived earlier are loaded.
    """
    for batch in _split_into_batches(folders):
        granules = archive.granules_in(batch).filter(_arrived_before(before))
        with decoded_granules(granules, warehouse) as decoded:
            _replace_hours(decoded, batch, warehouse, "backfill", load_run)


def load_missed_hours(archive: Archive, warehouse: Warehouse, product: str) -> None:
    """Load the hours of ``product`` missing from either table, using the hourly load's rules."""
    product_objects = archive.objects().filter(
        col("object_key").startswith(f"{product}/")
    )
    tables = (warehouse.hourly_geospatial, warehouse.hourly_energy)
    loaded_folders = reduce(
        DataFrame.intersect,
        (table.read().select(_FOLDER_COLUMNS).distinct() for table in tables),
    )
    listed_folders = granule_objects(product_objects).select(_FOLDER_COLUMNS).distinct()
    load_folders(archive, warehouse, listed_folders.subtract(loaded_folders))


def stored_flashes(warehouse: Warehouse) -> DataFrame:
    """Join the hourly tables to return each loaded flash with its position and energy."""
    energy = warehouse.hourly_energy.read().select("object_key", "row_idx", "energy")
    return warehouse.hourly_geospatial.read().join(energy, ["object_key", "row_idx"])


def _arrived_before(cutoff: datetime | None) -> Column:
    return col("last_modified") < as_utc(cutoff) if cutoff else lit(True)


def _split_into_batches(folders: DataFrame) -> list[DataFrame]:
    """Checkpoint ``folders`` and split it into ordered batches of at most ``HOURS_PER_COMMIT``."""
    folders = checkpoint(folders)
    folder_count = folders.count()
    if folder_count <= HOURS_PER_COMMIT:
        return [folders]
    numbered = number_rows(folders, _FOLDER_COLUMNS, "place")
    return [
        numbered.filter(
            col("place").between(offset + 1, offset + HOURS_PER_COMMIT)
        ).drop("place")
        for offset in range(0, folder_count, HOURS_PER_COMMIT)
    ]


def _replace_hours(
    decoded: DataFrame,
    folders: DataFrame,
    warehouse: Warehouse,
    loaded_by: str,
    load_run: int = 1,
) -> None:
    audit_columns = {"loaded_by": lit(loaded_by), "load_run": lit(load_run)}
    flashes = archive_flashes(decoded).withColumns(audit_columns)
    rebalance = loaded_by != "hourly"
    tables = (warehouse.hourly_geospatial, warehouse.hourly_energy)
    writes = (
        partial(table.replace_partitions, flashes, folders, rebalance)
        for table in tables
    )
    run_concurrently(warehouse.spark, *writes)


def _backfill_run(
    archive: Archive, warehouse: Warehouse, folders: DataFrame, load_run: int
) -> DataFrame:
    hour_status = (
        when(col("files") == 0, "empty")
        .when(col("damaged") > 0, "failed")
        .otherwise("loaded")
    )
    with decoded_granules(archive.granules_in(folders), warehouse) as decoded:
        file_counts = decoded.groupBy(_FOLDER_COLUMNS).agg(
            count("*").alias("files"),
            *(
                count_if(col("status") == status).alias(status)
                for status in ("gone", "damaged")
            ),
        )
        report = checkpoint(
            folders.join(file_counts, _FOLDER_COLUMNS, "left")
            .fillna(0)
            .select(
                *_FOLDER_COLUMNS,
                hour_status.alias("status"),
                "files",
                "gone",
                "damaged",
            )
        )
        skipped_folders = report.filter(col("status") != "loaded").select(
            _FOLDER_COLUMNS
        )
        if warehouse.hourly_geospatial.exists():
            existing = warehouse.hourly_geospatial.read_alongside(skipped_folders)
            hourly_loaded = (
                existing.filter(col("loaded_by") == "hourly")
                .select(_FOLDER_COLUMNS)
                .distinct()
            )
            folders = checkpoint(folders.subtract(hourly_loaded))
        skipped_lookup = broadcast_if_small(skipped_folders, HOURS_PER_COMMIT)
        loadable = decoded.join(skipped_lookup, _FOLDER_COLUMNS, "left_anti")
        _replace_hours(loadable, folders, warehouse, "backfill", load_run)
    return report


def backfill(
    archive: Archive, warehouse: Warehouse, folders: DataFrame, load_run: int = 1
) -> DataFrame:
    """Load distinct ``product, hour_start`` folders and return a status row for each.

    An hour is ``empty`` if it has no files and ``failed`` if any file is corrupt. Hours are
    independent, and flashes are written only for ``loaded`` hours. For empty and failed hours,
    rows from earlier backfills are deleted and rows from the hourly load are preserved. Corrupt
    files are recorded in ``skipped_files``.
    """
    batch_reports = (
        _backfill_run(archive, warehouse, batch, load_run)
        for batch in _split_into_batches(folders)
    )
    report = reduce(DataFrame.unionByName, batch_reports)
    flash_stats = (
        warehouse.hourly_geospatial.read_alongside(report)
        .groupBy(_FOLDER_COLUMNS)
        .agg(
            count("*").alias("flashes"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    return report.join(flash_stats, _FOLDER_COLUMNS, "left").fillna(0, ["flashes"])


def backfill_range(
    archive: Archive,
    warehouse: Warehouse,
    product: str,
    start_date: date,
    end_date: date,
    hours: Iterable[int] = ALL_HOURS,
) -> DataFrame:
    """Run :func:`backfill` for the given hours of every day from ``start_date`` to ``end_date``."""
    folders = folder_range(archive.spark, product, start_date, end_date, hours)
    return backfill(archive, warehouse, folders)


def reload_changed(
    archive: Archive,
    warehouse: Warehouse,
    since: datetime | None = None,
    before: datetime | None = None,
    load_run: int = 1,
) -> None:
    """Reload only the folders that received a file at or after ``since``.

    Objects that arrived at or after ``before`` are deferred to the next run, which passes that
    time as its ``since``. Change detection uses only the object listing.
    """
    is_recent = col("last_modified") >= as_utc(since) if since else lit(True)
    changed = granule_objects(archive.objects()).filter(
        _arrived_before(before) & is_recent
    )
    load_folders(
        archive, warehouse, changed.select(_FOLDER_COLUMNS).distinct(), load_run, before
    )


def extract(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Copy new objects into ``archive_objects`` and return the status of every listed object.

    A missing object is reported as ``gone``; any other read error fails the job. Sizes and
    checksums are computed from the stored copies.
    """
    objects = archive.objects()
    target_table = warehouse.archive_objects
    target_table.append(
        drop_missing_objects(
            archive.fetch_only(target_table.new_files(objects, "object_key"))
        )
    )

    stored_metadata = target_table.read().select(
        "object_key",
        octet_length("payload").cast("bigint").alias("stored_bytes"),
        sha2("payload", 256).alias("sha256"),
    )
    is_stored = col("sha256").isNotNull()
    report = materialize(
        objects.select("object_key")
        .join(stored_metadata, "object_key", "left")
        .withColumn("status", when(is_stored, "fetched").otherwise("gone"))
    )
    _report_skipped(
        report.filter(~is_stored).withColumn("problem", lit(None)), warehouse
    )
    return report.select(
        "object_key",
        base_name("object_key").alias("file_name"),
        "status",
        "stored_bytes",
        "sha256",
        (is_stored & col("object_key").endswith(GRANULE_SUFFIX)).alias("to_decode"),
    )


def export_series(archive: Archive, warehouse: Warehouse, export: SeriesExport) -> None:
    """Overwrite the three CSV series with the flashes from all valid granules."""
    with decoded_granules(granule_objects(archive.objects()), warehouse) as decoded:
        flashes = flatten(decoded)
        run_concurrently(
            archive.spark,
            *(partial(export.write, flashes, measure) for measure in MEASURES),
        )


def land_series_files(
    granules: DataFrame, warehouse: Warehouse, landing: LandingFolder
) -> None:
    """Write three CSV files per valid granule to a landing folder."""
    with decoded_granules(granules, warehouse) as decoded:
        landing.add(granule_series_files(decoded))


def granule_series_files(decoded: DataFrame) -> DataFrame:
    """Render valid decoded granules as series files, one ``file_name, csv_text`` row per file."""
    valid = decoded.filter(col("status") == "sound")
    return render_series_files(valid.withColumn("source_file", flat_name("object_key")))
