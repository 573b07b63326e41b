"""Test the archive loads against a single-machine reference decoder and across reruns."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from brontide.operators.hours import previous_hour
from brontide.plans import ingest
from brontide.queries import archive
from brontide.queries.sql import get_statement
from brontide.schemas import MEASURES
from brontide.sinks.series_csv import SeriesExport
from brontide.sources.archive import ArchiveTable
from tests.support.brute_force import granules_in
from tests.support.compare import assert_rows_equal, run_sql, to_table
from tests.support.tables import (
    PRODUCT,
    make_archive_row,
    at,
    append_table_file,
    object_key,
    make_payload,
)

NEW_YEARS_DAY = date(2025, 1, 1)


def make_archive_table(spark, data_dir: Path, *rows: tuple) -> ArchiveTable:
    append_table_file(data_dir, "archive_objects", list(rows))
    return ArchiveTable(spark, str(data_dir / "archive_objects.parquet"))


def get_partition_key(granule: dict) -> tuple:
    return granule["product"], granule["hour_start"]


def test_decoding(spark, data_dir):
    granules = granules_in(data_dir)
    expected = [
        (granule["object_key"], granule["status"], *granule["content"])
        for granule in granules
    ]
    assert_rows_equal(archive.decode_granule_arrays(spark, data_dir), expected)


def test_hourly_load(spark, data_dir):
    granules = [
        granule
        for granule in granules_in(data_dir)
        if get_partition_key(granule) == (PRODUCT, at(-3600))
    ]
    flashes = [flash for granule in granules for flash in granule["flashes"]]
    expected = [
        ("geospatial", timestamp, lon, lat, None) for timestamp, lon, lat, _ in flashes
    ]
    expected += [
        ("energy", timestamp, None, None, energy) for timestamp, _, _, energy in flashes
    ]
    assert_rows_equal(archive.hourly_etl_job(spark, data_dir), expected)


def test_backfill(spark, data_dir):
    plan = run_sql(get_statement("backfill_hour_plan"), data_dir).to_pylist()
    expected = []
    for partition_key in {
        (hour["prefix"].rsplit("/", 4)[0], hour["hour_start"]) for hour in plan
    }:
        granules = [
            granule
            for granule in granules_in(data_dir)
            if get_partition_key(granule) == partition_key
        ]
        statuses = [granule["status"] for granule in granules]
        missing_count, corrupt_count = statuses.count("gone"), statuses.count("damaged")
        status = "failed" if corrupt_count else "loaded" if granules else "empty"
        flashes = [
            flash
            for granule in granules
            for flash in granule["flashes"]
            if not corrupt_count
        ]
        timestamps = [flash[0] for flash in flashes if flash[0]] or [None]
        counts = (len(granules), missing_count, corrupt_count, len(flashes))
        expected.append(
            (*partition_key, status, *counts, min(timestamps), max(timestamps))
        )
    result = archive.backfill_job(spark, data_dir)
    assert result.columns[:3] == ["product_line", "hour_start", "status"]
    assert_rows_equal(result, expected)


def test_reload_overwrites_only_hours_with_newer_files(spark, data_dir):
    granules = granules_in(data_dir)
    changed = {
        get_partition_key(granule)
        for granule in granules
        if granule["last_modified"] >= at(1800)
    }
    expected = [
        (
            granule["object_key"],
            row_idx,
            *get_partition_key(granule),
            *flash,
            2 if get_partition_key(granule) in changed else 1,
        )
        for granule in granules
        for row_idx, flash in enumerate(granule["flashes"])
    ]
    assert_rows_equal(archive.backfill_reload_job(spark, data_dir), expected)


def test_csv_round_trip(spark, data_dir):
    expected = [
        (measure, timestamp, value)
        for granule in granules_in(data_dir)
        for timestamp, *values in granule["flashes"]
        for measure, value in zip(MEASURES, values)
    ]
    assert_rows_equal(archive.series_transform_job(spark, data_dir), expected)


def test_previous_hour_accepts_field_overrides():
    def format_hour_path(**overrides) -> str:
        return f"{previous_hour(at(1500), **overrides):%Y/%j/%H}"

    assert format_hour_path() == "2024/366/23"
    assert format_hour_path(hour=0) == "2024/366/00"
    assert format_hour_path(year=2023, day_of_year=48, hour=21) == "2023/048/21"
    assert previous_hour(datetime.fromisoformat("2025-01-01T02:25+02:00")).hour == 23
    with pytest.raises(ValueError):
        format_hour_path(year=2023)


def test_hourly_load_is_idempotent_and_preserves_previous_hour(
    spark, tmp_path, warehouse
):
    source = make_archive_table(
        spark,
        tmp_path,
        make_archive_row(object_key(-20), make_payload(-20, [1.0])),
        make_archive_row(object_key(0), make_payload(0, [-0.25])),
        make_archive_row(object_key(20), None),
        make_archive_row(object_key(40), b""),
    )
    for run_time in (at(60), at(3660), at(3720)):
        ingest.load_hour(source, warehouse, PRODUCT, run_time)
    for table in (warehouse.hourly_geospatial, warehouse.hourly_energy):
        stored_df = table.read().select("hour_start", "timestamp")
        assert_rows_equal(stored_df, [(at(-3600), at(-19)), (at(0), at(-0.25))])
    skipped_df = warehouse.skipped_files.read().select("object_key", "status")
    assert_rows_equal(
        skipped_df, [(object_key(20), "gone"), (object_key(40), "damaged")]
    )


def test_backfill_rerun_removes_stale_rows_for_failed_hour(spark, tmp_path, warehouse):
    valid_rows = [
        make_archive_row(object_key(start), make_payload(start)) for start in (0, 3600)
    ]
    for batch in (valid_rows, [make_archive_row(object_key(20), b"")]):
        source = make_archive_table(spark, tmp_path, *batch)
        backfill_args = (PRODUCT, NEW_YEARS_DAY, NEW_YEARS_DAY, [0, 1, 13])
        report_df = ingest.backfill_range(source, warehouse, *backfill_args)
    assert_rows_equal(
        report_df.select("hour_start", "status", "flashes"),
        [(at(0), "failed", 0), (at(3600), "loaded", 2), (at(13 * 3600), "empty", 0)],
    )
    assert_rows_equal(
        ingest.stored_flashes(warehouse).select("object_key"), [(object_key(3600),)] * 2
    )
    assert_rows_equal(
        warehouse.skipped_files.read().select("object_key"), [(object_key(20),)]
    )


def test_failed_backfill_preserves_hourly_load(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(ingest, "HOURS_PER_COMMIT", 2)
    valid_rows = [
        make_archive_row(object_key(start), make_payload(start, [1.0]))
        for start in (0, 7200)
    ]
    source = make_archive_table(
        spark, tmp_path, *valid_rows, make_archive_row(object_key(20), b"")
    )
    ingest.load_hour(source, warehouse, PRODUCT, at(3660))
    report_df = ingest.backfill_range(
        source, warehouse, PRODUCT, *[NEW_YEARS_DAY] * 2, [0, 1, 2]
    )
    assert_rows_equal(
        report_df.select("status", "flashes"),
        [("failed", 1), ("empty", 0), ("loaded", 1)],
    )
    ingest.load_missed_hours(source, warehouse, PRODUCT)
    stored_df = ingest.stored_flashes(warehouse).select("hour_start", "loaded_by")
    assert_rows_equal(stored_df, [(at(0), "hourly"), (at(7200), "backfill")])


def test_edge_case_products_and_years_round_trip_as_partition_values(
    spark, tmp_path, warehouse
):
    products = ["007", " é ☈ ", "a=b%2F+:*{,}", "..", "_x", "null", "line\nbreak"]
    partitions = [(name, at(0), f"{name}/2025/001/00") for name in products] + [
        (PRODUCT, datetime(1, 1, 1), f"{PRODUCT}/0001/001/00"),
        (PRODUCT, datetime(1582, 10, 10), f"{PRODUCT}/1582/283/00"),
        (PRODUCT, datetime(9999, 12, 31, 23), f"{PRODUCT}/9999/365/23"),
    ]
    rows = [
        make_archive_row(f"{prefix}/a.nc", make_payload(0, [1.0]))
        for *_, prefix in partitions
    ]
    source = make_archive_table(spark, tmp_path, *rows)
    for _ in range(2):
        ingest.reload_changed(source, warehouse)
    stored_df = ingest.stored_flashes(warehouse).select("product", "hour_start")
    assert_rows_equal(stored_df, [partition[:2] for partition in partitions])
    assert warehouse.hourly_energy.read_alongside(stored_df).count() == len(partitions)


def test_export_overwrites_previous_export(spark, tmp_path, warehouse):
    export = SeriesExport(spark, str(tmp_path / "csv"))
    for start in (0, 20):
        granule = make_archive_row(object_key(start), make_payload(start, [0.123456]))
        source = make_archive_table(spark, tmp_path / str(start), granule)
        ingest.export_series(source, warehouse, export)
    assert_rows_equal(export.read("energy"), [(at(20.123456), 1e-15)])
