"""Queries that profile, audit and combine the three stored series."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brontide.operators import audits, profiling
from brontide.operators.energy import strongest_per_hour
from brontide.operators.freshness import series_freshness
from brontide.operators.series import (
    clean_positions,
    pairs_in_time_order,
    rebuild_flashes,
)
from brontide.queries.common import new_warehouse, union_with_labels
from brontide.session import run_concurrently
from brontide.sources.tables import DataFolder

FRESHNESS_CHECK_TIME = datetime(2025, 1, 3, 0, 30, tzinfo=UTC)


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp's first longitude, left-joined to its first latitude."""
    return clean_positions(**DataFolder(spark, data_dir).series("lon", "lat"))


def positions_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all latitudes and longitudes on timestamp and number the pairs chronologically."""
    return pairs_in_time_order(**DataFolder(spark, data_dir).series("lon", "lat"))


def flash_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three series on source file and row index, and store them as one wide table."""
    table = new_warehouse(spark).rebuilt_flashes
    table.overwrite(rebuild_flashes(DataFolder(spark, data_dir).series()))
    return table.read()


def strongest_flashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-energy flashes per hour with their coordinates."""
    return strongest_per_hour(**DataFolder(spark, data_dir).series())


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min/max and exact quartiles of each series' values and times."""
    return profiling.describe(DataFolder(spark, data_dir).series())


def series_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily quartiles of each series with a single-pass sketch."""
    return profiling.daily_quartiles(DataFolder(spark, data_dir).series())


def series_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct timestamp and file counts for each series, per day and overall."""
    return profiling.distinct_estimates(DataFolder(spark, data_dir).series())


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series column's data type and its null, NaN and populated counts."""
    series = DataFolder(spark, data_dir).series()
    profiles = {
        f"{name}_series": profiling.column_profile(df) for name, df in series.items()
    }
    return union_with_labels(profiles, "table_name")


def timestamp_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each coordinate series' timestamps by row count to show the extent of duplication."""
    series = DataFolder(spark, data_dir).series("lon", "lat")
    ranking_tasks = (partial(profiling.timestamp_counts, df) for df in series.values())
    return union_with_labels(
        dict(zip(series, run_concurrently(spark, *ranking_tasks))), "series"
    )


def observed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned data's time range and its distinct dates and hours of the day."""
    return profiling.summarise_time_coverage(
        DataFolder(spark, data_dir).read("lon_series")
    )


def freshness_lag(
    spark: SparkSession, data_dir: str, *, as_of: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Report which series and platforms lag by more than 60 minutes at ``as_of``."""
    return series_freshness(DataFolder(spark, data_dir).series(), as_of)


def dedup_discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows dropped by deduplicating on timestamp, each with the retained first row."""
    return audits.discarded_rows(DataFolder(spark, data_dir).series())


def timestamp_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spurious positions from the timestamp join and rows dropped by cleaning, per hour."""
    return audits.join_audit(**DataFolder(spark, data_dir).series("lon", "lat"))


def series_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file's three series were loaded completely and exactly once."""
    return audits.reconcile_files(DataFolder(spark, data_dir).series())


def hour_spill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit flashes whose timestamps fall outside their source file's hour."""
    return audits.audit_hour_mismatches(
        DataFolder(spark, data_dir).read("energy_series")
    )
