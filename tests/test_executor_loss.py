"""Test that results are unchanged when executors lose all cached blocks and shuffle files."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from brontide.clustering.kmeans import KMeans, explode_clusters
from brontide.queries import archive, landing, maps, series
from brontide.queries.common import prepared_points
from tests.support.compare import assert_same_table, to_table
from tests.support.crashes import simulate_executor_loss


def fit_across_blocks(spark, data_dir):
    with KMeans(
        prepared_points(spark, data_dir), block_points=40, summary_cells=16
    ) as kmeans:
        return explode_clusters(kmeans.fit([5]))


@pytest.mark.parametrize(
    "query",
    [
        fit_across_blocks,
        archive.backfill_job,
        landing.geospatial_batch_load,
        series.positions_in_time_order,
        series.describe_series,
        maps.frame_silhouette_exact,
    ],
)
def test_executor_loss_before_each_action_does_not_change_results(
    spark, awkward_dir, monkeypatch, query
):
    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            simulate_executor_loss(spark)
            return action(*args, **kwargs)

        return wrapper

    expected = to_table(query(spark, awkward_dir))
    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, with_executor_loss(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    assert_same_table(query(spark, awkward_dir), expected)
