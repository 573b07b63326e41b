"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from brontide.queries import archive, clustering, landing, maps, series, streams
from brontide.queries.sql import get_statement
from tests.support.compare import assert_same_table, run_sql

CASES = [
    (archive.granule_manifest, "granule_manifest"),
    (archive.backfill_hour_plan, "backfill_hour_plan"),
    (archive.hourly_completeness, "hourly_completeness"),
    (archive.archive_gap_runs, "archive_gap_runs"),
    (archive.freshness_history, "freshness_history"),
    (archive.archive_extract_job, "extracted_objects"),
    (archive.granule_validation, "granule_validation"),
    (archive.flatten_granules, "granule_flashes"),
    (archive.granule_reissue_upsert, "newest_version_flashes"),
    (landing.landing_line_quarantine, "rejected_lines"),
    (landing.geospatial_batch_load, "landed_pairs"),
    (landing.coordinate_tables_load, "landed_series"),
    (landing.earliest_positions, "earliest_positions"),
    (series.clean_points, "clean_points"),
    (series.positions_in_time_order, "positions_in_time_order"),
    (series.flash_table_rebuild, "rebuilt_flashes"),
    (series.strongest_flashes_by_hour, "strongest_flashes_by_hour"),
    (series.describe_series, "series_statistics"),
    (series.profile_columns, "column_profiles"),
    (series.timestamp_value_counts, "timestamp_value_counts"),
    (series.observed_periods, "observed_periods"),
    (series.freshness_lag, "freshness_lag"),
    (series.dedup_discarded_rows, "discarded_rows"),
    (series.timestamp_join_audit, "timestamp_join_audit"),
    (series.series_file_reconciliation, "series_file_reconciliation"),
    (series.hour_spill_audit, "hour_spill_audit"),
    (maps.hour_of_day_points, "hour_of_day_points"),
    (maps.flash_density_grid, "flash_density_grid"),
    (maps.frame_grid, "frame_grid"),
    (maps.frame_silhouette_exact, "frame_silhouettes"),
    (clustering.standardized_points, "standardized_points"),
    (clustering.nearest_centre_assignment, "nearest_centres"),
    (clustering.cluster_energy_profile, "cluster_energy_profile"),
    (clustering.cluster_hourly_drift, "cluster_hourly_drift"),
    (clustering.cluster_results_append, "appended_assignments"),
    (streams.energy_stream_preview, "energy_rows"),
    (streams.stream_energy_hourly, "hourly_energy_totals"),
    (streams.stream_position_join, "matched_positions"),
    (streams.stream_clean_points_upsert, "clean_points"),
    (streams.stream_cluster_scoring, "labelled_granule_flashes"),
    (streams.stream_archive_monitor, "archive_hour_status"),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir), run_sql(get_statement(sql), data_dir))
