"""End-to-end tests of the CLI commands, invoked as a scheduler would call them."""

import pytest

from brontide.cli import main
from brontide.queries.catalogue import queries_by_name
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import (
    PRODUCT,
    make_archive_row,
    at,
    make_granule_name,
    object_key,
    make_payload,
    write_data_folder,
)


@pytest.fixture
def run(warehouse):
    yield lambda command: main([*command.split(), "--warehouse", warehouse.path])
    warehouse.spark.sql("DROP TABLE IF EXISTS cluster_analysis")


def test_hourly_load_with_hour_override(run, warehouse, awkward_dir):
    source_args = (
        f"--archive-table {awkward_dir}/archive_objects.parquet --product {PRODUCT}"
    )
    run(f"hourly {source_args} --clock 2025-01-01T00:25 --hour 22")
    assert_rows_equal(
        warehouse.hourly_energy.read().select("timestamp"), [(at(-7199),), (at(-7198),)]
    )


def test_daily_run_clusters_data_from_hourly_loads(run, warehouse, awkward_dir):
    source_args = (
        f"--archive-table {awkward_dir}/archive_objects.parquet --product {PRODUCT}"
    )
    for run_time in ("2024-12-31T23:25", "2025-01-01T00:25"):
        run(f"hourly {source_args} --clock {run_time}")
    run("cluster")
    assert_rows_equal(
        warehouse.cluster_results.read().groupBy("k").count(), [(12, 362)]
    )


def test_hourly_load_and_backfill_are_clustered_together(
    spark, run, warehouse, tmp_path, capsys
):
    # The last flash of the first file has the same timestamp as the first flash of the second.
    granules = [(-20, [1.0, 2.0, 19.0]), (0, [-1.0, 5.0])]
    archive_rows = [
        make_archive_row(object_key(start), make_payload(start, offsets))
        for start, offsets in granules
    ]
    data_dir = write_data_folder(tmp_path, {"archive_objects": archive_rows})
    source_args = (
        f"--archive-table {data_dir}/archive_objects.parquet --product {PRODUCT}"
    )
    run("cluster")
    run(f"hourly {source_args} --clock 2025-01-01T01:25")
    run(f"recover {source_args}")
    spark.sql("DROP TABLE cluster_analysis")
    run("cluster")
    deduplicated_df = warehouse.hourly_geospatial.read().filter(
        "loaded_by = 'backfill' OR row_idx = 1"
    )
    stored_df = spark.sql("SELECT ts_date, lon, lat, k FROM cluster_analysis")
    assert_rows_equal(
        stored_df,
        collect_sorted_rows(deduplicated_df.selectExpr("timestamp", "lon", "lat", "4")),
    )
    run("cluster-history")
    assert "previous_cluster" in capsys.readouterr().out


def test_backfill_prints_status_for_each_hour(run, awkward_dir, capsys):
    source_args = (
        f"--archive-table {awkward_dir}/archive_objects.parquet --product {PRODUCT}"
    )
    run(f"backfill {source_args} --start 2025-01-01 --end 2025-01-01 --hours 0 2 13")
    stdout = capsys.readouterr().out
    assert stdout.index("loaded") < stdout.index("failed") < stdout.index("empty")


def test_archive_to_csv_to_clusters_pipeline(run, warehouse, awkward_dir, tmp_path):
    source_args = (
        f"--archive-table {awkward_dir}/archive_objects.parquet --product {PRODUCT}"
    )
    run(
        f"land {source_args} --start 2024-12-31 --end 2024-12-31 --hours 23 --landing {tmp_path}/in"
    )
    landing_file = (tmp_path / "in" / make_granule_name(-20)).with_suffix(".ene.csv")
    assert landing_file.read_text().splitlines() == [
        "ts_date,energy",
        "2024-12-31 23:59:41.000000,1.0E-15",
        "2024-12-31 23:59:42.000000,1.0E-15",
    ]
    run(f"load-series --landing {tmp_path}/in")
    run(f"cluster --data {warehouse.path} --k 2")
    assert_rows_equal(
        warehouse.cluster_results.read().groupBy("cluster").count(),
        [(0, 180), (1, 180)],
    )


def test_stale_data_fails_freshness_check(run, warehouse, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"lon_series": [(at(0), 1.0, make_granule_name(0), 0)]}
    )
    run(f"check-freshness --data {data_dir} --clock 2025-01-01T01:00")
    with pytest.raises(SystemExit, match="behind"):
        run(f"check-freshness --data {data_dir} --clock 2025-01-01T01:00:01")
    assert_rows_equal(warehouse.freshness.read(), [("lon", "P1", at(0), 3601.0, True)])


def test_stream_tables_scoring_writes_labelled_flashes(run, warehouse, awkward_dir):
    run(f"stream-tables scoring --data {awkward_dir}")
    assert warehouse.labelled_flashes.read().count() > 0


def test_query_command_writes_report(spark, run, warehouse, awkward_dir):
    run(f"query profile_columns --data {awkward_dir}")
    assert (
        spark.read.parquet(f"{warehouse.path}/reports/profile_columns.parquet").count()
        == 12
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in queries_by_name().values())


def test_backfill_rejects_out_of_range_hour(run):
    with pytest.raises(SystemExit):
        run(
            "backfill --bucket b --product p --start 2025-01-01 --end 2025-01-01 --hours 24"
        )
