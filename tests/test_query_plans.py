"""Physical plan tests that catch scalability regressions which small datasets would not reveal."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from brontide import intermediates
from brontide.operators.hours import folder_range
from brontide.operators.listing import manifest
from brontide.plans.ingest import extract
from brontide.queries import landing, maps, series
from brontide.queries.common import open_archive
from tests.support.tables import PRODUCT


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_hour_prefix_filter_is_pushed_down_to_parquet(spark, awkward_dir, plan):
    hour = folder_range(spark, PRODUCT, date(2025, 1, 1), date(2025, 1, 1), [2])
    plan_text = plan(open_archive(spark, awkward_dir).granules_in(hour), "formatted")
    assert f"StringStartsWith(object_key,{PRODUCT}/2025/001/02/)" in plan_text


def test_non_contiguous_hours_are_pushed_down_as_separate_ranges(
    spark, awkward_dir, plan
):
    hours = folder_range(spark, PRODUCT, date(2025, 1, 1), date(2025, 1, 2), [2, 3])
    plan_text = plan(open_archive(spark, awkward_dir).granules_in(hours), "formatted")
    for day in (f"object_key,{PRODUCT}/2025/001", f"object_key,{PRODUCT}/2025/002"):
        assert (
            f"And(GreaterThanOrEqual({day}/02/),LessThanOrEqual({day}/03/))"
            in plan_text
        )


def test_clean_points_shuffles_each_series_once_after_partial_aggregation(
    spark, awkward_dir, plan
):
    plan_text = plan(series.clean_points(spark, awkward_dir))
    assert plan_text.count("Exchange") == plan_text.count("partial_min_by") == 2


@pytest.mark.parametrize("query", [maps.frame_plot_sample, landing.earliest_positions])
def test_ranking_uses_partial_window_group_limit(spark, awkward_dir, plan, query):
    plan_lines = plan(query(spark, awkward_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


@pytest.mark.parametrize(
    "query",
    [
        series.dedup_discarded_rows,
        series.timestamp_join_audit,
        series.series_file_reconciliation,
        maps.flash_density_grid,
        maps.frame_silhouette_exact,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_exchanges(
    spark, awkward_dir, plan, monkeypatch, query
):
    intermediate_plans = []

    def capture_plans(write_fn):
        return lambda df, *args: intermediate_plans.append(plan(df)) or write_fn(
            df, *args
        )

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plans(dataframe_cls.checkpoint)
    )
    write_table = capture_plans(intermediates._write_new_table)
    monkeypatch.setattr(intermediates, "_write_new_table", write_table)
    plan_text = plan(query(spark, awkward_dir)) + "".join(intermediate_plans)
    assert not any(
        node in plan_text for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, plan, rows, is_broadcast
):
    monkeypatch.setattr(intermediates, "BROADCAST_ROWS", 10)
    plan_text = plan(intermediates.broadcast_if_small(spark.range(rows)), "extended")
    assert ("strategy=broadcast" in plan_text) == is_broadcast
