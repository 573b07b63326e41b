"""Tests for k-means, silhouettes and storm tracks, with limits lowered to exercise distributed paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.clustering import KMeans as MllibKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array
from pytest import approx

from brontide.clustering import centres as centres_module
from brontide.clustering import lloyd
from brontide.clustering.blocks import pack_points
from brontide.clustering.centres import Centres
from brontide.clustering.kmeans import MODEL_SETTINGS, KMeans, refine_centres
from brontide.clustering.scaling import with_standard_scores
from brontide.clustering.seeding import FitSettings
from brontide.clustering.selection import find_elbow, rank_by_silhouette
from brontide.clustering.silhouette import cluster_silhouettes, point_silhouettes
from brontide.clustering.summary import Cells, merge_cells, summarise
from brontide.clustering.tracks import build_storm_tracks
from brontide.plans.clustering import (
    choose_k,
    run_daily,
    load_saved_k,
    score_latest_day,
    select_best_restart,
)
from tests.support import brute_force as brute
from tests.support.brute_force import get_coordinates
from tests.support.compare import assert_rows_equal, to_table
from tests.support.tables import at, make_dataframe

POINTS_SCHEMA = "ts_date timestamp, lon double, lat double"
STORM_CENTRES = np.array([(-60.0, 5.0), (-52.0, 8.0), (12.0, 8.0), (100.0, -30.0)])


def generate_storm_points(*group_sizes: int) -> pd.DataFrame:
    """Generate Gaussian clusters with sparse uniform noise and a third of all points at one position."""
    rng = np.random.default_rng(3)
    num_points = sum(group_sizes)
    coords = STORM_CENTRES[
        rng.integers(len(STORM_CENTRES), size=num_points)
    ] + rng.normal(0, 2, (num_points, 2))
    coords[::20] = rng.uniform(-90, 90, coords[::20].shape)
    coords[1::3] = STORM_CENTRES[2]
    points = pd.DataFrame(coords, columns=["lon", "lat"])
    points["ts_date"] = pd.date_range(
        "2025-01-01", periods=num_points, freq="ms", tz="UTC"
    )
    points["group"] = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return points


def make_collinear_points(spark, *lons):
    return make_dataframe(
        spark,
        [(at(index), float(lon), 0.0) for index, lon in enumerate(lons)],
        POINTS_SCHEMA,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-50, 50), st.integers(-9, 9)), min_size=1),
    st.integers(1, 30),
)
def test_merge_cells_preserves_count_mean_and_sum_of_squares(coords, max_cells):
    points = np.array(coords) / 7
    cells = merge_cells(Cells.of({"lon": points[:, 0], "lat": points[:, 1]}), max_cells)
    assert len(cells.lon) == min(max_cells, len(set(coords)))
    assert cells.weight.sum() == len(points)
    assert cells.weight @ np.column_stack(cells[:2]) == approx(
        points.sum(axis=0), abs=1e-9
    )
    sum_of_squares = cells.scatter.sum() + cells.weight @ (cells.lon**2 + cells.lat**2)
    assert sum_of_squares == approx((points**2).sum())


def test_large_group_is_split_into_balanced_blocks_and_tree_aggregated(spark):
    blocks = pack_points(
        spark.createDataFrame(generate_storm_points(3000, 40)),
        "group",
        block_points=100,
    )
    block_sizes = [len(row.lon) for row in blocks.rows.collect()]
    assert (
        len(block_sizes) == 31 and sum(block_sizes) == 3040 and max(block_sizes) < 150
    )
    summaries = summarise(blocks, cells=20, fan_in=4).collect()
    assert {(row.group_id, sum(row.weight), len(row.lon)) for row in summaries} == {
        (0, 3000, 20),
        (1, 40, 20),
    }


@pytest.mark.parametrize("iterations", [1, 100])
def test_distributed_lloyd_matches_reference_implementation(
    spark, monkeypatch, iterations
):
    monkeypatch.setattr(lloyd, "CENTRES_PER_WAVE", 8)
    monkeypatch.setattr(lloyd, "COLLECTED_TOTALS", 20)
    points = generate_storm_points(1500, 900, 50)
    starts = {
        4: [(0, 0), (0, 0), (-55, 6), (500, 500)],
        9: [(-61, 5), (-50, 9), (30, 0)],
    }
    with KMeans(spark.createDataFrame(points), by="group", block_points=200) as kmeans:
        fits = kmeans.refine(
            {restart: Centres.numbered(coords) for restart, coords in starts.items()},
            iterations,
        )
    fits = fits.collect()
    assert len(fits) == 6
    for fit in fits:
        group_coords = get_coordinates(points[points.group == fit.group])
        initial_centres = np.array(starts[fit.restart_no], float)
        centres, labels = brute.run_lloyd(group_coords, initial_centres, iterations)
        np.testing.assert_allclose(fit.centres, centres, atol=1e-10)
        assert fit.sizes == list(np.bincount(labels, minlength=len(initial_centres)))
        assert fit.sse == approx(brute.sse(group_coords, centres))


def test_fit_matches_best_of_ten_reference_runs_on_all_points(spark):
    points = generate_storm_points(51_000)
    assert len(np.unique(get_coordinates(points), axis=0)) > 32_768
    with KMeans(spark.createDataFrame(points)) as kmeans:
        starts = kmeans.starts([7]).collect()
        fit = kmeans.fit([7]).first()
    stop_criteria = MODEL_SETTINGS.max_iterations, MODEL_SETTINGS.tolerance
    runs = [
        brute.run_lloyd(
            get_coordinates(points), np.array(start.centres), *stop_criteria
        )
        for start in starts
    ]
    centres, labels = min(
        runs, key=lambda run: brute.sse(get_coordinates(points), run[0])
    )
    assert len(runs) == 10 and fit.iterations > 0
    np.testing.assert_allclose(
        sorted(fit.centres), sorted(map(tuple, centres)), atol=1e-9
    )
    assert sorted(fit.sizes) == sorted(np.bincount(labels))
    assert fit.sse == approx(brute.sse(get_coordinates(points), centres))


def test_k_can_exceed_summary_size(spark):
    with KMeans(spark.createDataFrame(generate_storm_points(3000))) as kmeans:
        fit = kmeans.fit([1100], FitSettings(restarts=2)).first()
    assert len(fit.sizes) == 1100 and min(fit.sizes) > 0


def test_cells_are_split_at_cluster_boundaries():
    points = get_coordinates(generate_storm_points(3000))
    cells = merge_cells(
        Cells.of({"lon": points[:, 0], "lat": points[:, 1]}), 5, [STORM_CENTRES.T]
    )
    cell_labels = brute.squared_distances(
        np.column_stack(cells[:2]), STORM_CENTRES
    ).argmin(axis=1)
    point_labels = brute.squared_distances(points, STORM_CENTRES).argmin(axis=1)
    assert list(np.bincount(cell_labels, cells.weight)) == list(
        np.bincount(point_labels)
    )


def test_seeded_fit_is_independent_of_row_order_and_partitioning(spark):
    points, models = generate_storm_points(2000), []
    for ordered_points, num_partitions in ((points, 1), (points[::-1], 7)):
        repartitioned_df = spark.createDataFrame(ordered_points).repartition(
            num_partitions
        )
        with KMeans(repartitioned_df, block_points=300, summary_cells=128) as kmeans:
            models.append(np.array(kmeans.centres(9).positions))
    np.testing.assert_allclose(*models, atol=1e-9)
    assert brute.sse(get_coordinates(points), models[0]) <= 1.05 * brute.best_sse(
        get_coordinates(points), 9
    )


def test_fit_sse_is_comparable_to_best_mllib_fit(spark):
    points_df = spark.createDataFrame(generate_storm_points(4000))
    features_df = points_df.select(
        array_to_vector(array("lon", "lat")).alias("features")
    )
    mllib_costs = [
        MllibKMeans(k=12, seed=seed).fit(features_df).summary.trainingCost
        for seed in range(3)
    ]
    with KMeans(points_df, block_points=1000) as kmeans:
        assert kmeans.fit([12]).first().sse <= 1.01 * min(mllib_costs)


def test_extreme_outlier_does_not_degrade_sse_or_silhouette_accuracy(spark):
    points = generate_storm_points(3000)
    points.loc[0, ["lon", "lat"]] = 1e12, -1e12
    with KMeans(
        spark.createDataFrame(points), block_points=500, summary_cells=256
    ) as kmeans:
        (fit,) = kmeans.sweep([8]).collect()
    labels = brute.squared_distances(
        get_coordinates(points), np.array(fit.centres)
    ).argmin(axis=1)
    assert fit.sse <= 1.05 * brute.best_sse(get_coordinates(points), 8)
    exact_silhouette = brute.silhouettes(get_coordinates(points), labels).mean()
    assert fit.silhouette_coefficient == approx(exact_silhouette, abs=0.005)


def test_sweep_matches_known_metrics_and_caps_k_at_distinct_positions(spark):
    with KMeans(make_collinear_points(spark, 0, 1, 4, 5)) as kmeans:
        sweep_df = kmeans.sweep([1, 2, 4, 9])[
            "k", "sse", "silhouette_coefficient", "is_candidate"
        ]
        with pytest.raises(ValueError):
            kmeans.fit([0])
    assert_rows_equal(
        sweep_df,
        [(1, 17.0, None, False), (2, 1.0, 47 / 63, True), (4, 0.0, None, False)],
    )


def test_tree_code_silhouettes_match_brute_force(spark):
    points = generate_storm_points(9000, 300)
    points["cluster_no"] = brute.squared_distances(
        get_coordinates(points), STORM_CENTRES[:3]
    ).argmin(axis=1)
    result = point_silhouettes(spark.createDataFrame(points), "group", tile_points=50)
    actual = to_table(result).to_pandas().sort_values("ts_date")
    groups = (group for _, group in points.groupby("group"))
    expected = [
        brute.silhouettes(get_coordinates(group), group.cluster_no.to_numpy())
        for group in groups
    ]
    np.testing.assert_allclose(
        actual.silhouette, np.concatenate(expected), rtol=0, atol=1e-11
    )


def test_silhouette_is_null_for_single_cluster(spark):
    result = cluster_silhouettes(
        make_collinear_points(spark, 0, 1), Centres.numbered([(0, 0), (90, 0)])
    )
    assert_rows_equal(result, [(0, 2, None, None)])


def test_refine_leaves_centres_unchanged_on_empty_input(spark):
    result = refine_centres(
        make_collinear_points(spark), Centres((3, 8), ((1.0, 2.0), (3.0, 4.0)))
    )
    assert_rows_equal(result, [(3, 1.0, 2.0, 0, 0.0), (8, 3.0, 4.0, 0, 0.0)])


def test_label_assigns_nearest_centre_for_large_k(spark):
    centres = Centres.numbered((lon // 2 * 2, 0) for lon in range(100))
    labelled_df = centres.label(make_collinear_points(spark, 1, 97.5, "nan")).select(
        "cluster_no", "distance"
    )
    assert_rows_equal(labelled_df, [(0, 1.0), (98, 0.5), (None, None)])


def test_from_table_rejects_too_many_centres(spark, monkeypatch):
    monkeypatch.setattr(centres_module, "MAX_CENTRES", 2)
    with pytest.raises(ValueError):
        Centres.from_table(Centres.numbered([(0, 0)] * 3).to_table(spark))


def test_constant_coordinate_has_zero_z_score(spark):
    points_df = make_dataframe(
        spark, [(at(index), 0.1, float(index % 2)) for index in range(6)], POINTS_SCHEMA
    )
    scores_df = with_standard_scores(points_df).select("lon_z", "lat_z")
    assert_rows_equal(scores_df, [(0.0, -1.0), (0.0, 1.0)] * 3)


def test_k_selection_breaks_ties_by_smallest_k_and_finds_elbow(spark):
    rows = [
        (2, 100.0, 0.4, True),
        (3, 10.0, 0.9, True),
        (4, 8.0, 0.9, True),
        (5, 0.0, 1.0, False),
    ]
    schema = "k int, sse double, silhouette_coefficient double, is_candidate boolean"
    sweep_df = make_dataframe(spark, rows, schema)
    assert_rows_equal(rank_by_silhouette(sweep_df).where("is_best").select("k"), [(3,)])
    assert_rows_equal(find_elbow(sweep_df).where("is_elbow").select("k"), [(3,)])


def test_daily_runs_append_results_and_save_next_k(spark, warehouse):
    points_df = make_collinear_points(spark, 0, 1, 40, 41, 90, 91)
    assert load_saved_k(warehouse) == 12
    assert run_daily(points_df, warehouse, k=2).next_k == load_saved_k(warehouse) == 3
    second_run = run_daily(points_df, warehouse, load_saved_k(warehouse))
    assert (second_run.assignments.count(), second_run.silhouettes.count()) == (6, 4)
    assert_rows_equal(
        warehouse.cluster_results.read().groupBy("k").count(), [(2, 6), (3, 6)]
    )
    assert choose_k(make_collinear_points(spark, 5, 5, 6), warehouse) is None
    assert load_saved_k(warehouse) == 3


def test_score_latest_day_returns_null_scores_without_earlier_days(spark, warehouse):
    scored_df = score_latest_day(make_collinear_points(spark, 0, 1), warehouse).drop(
        "ts_date", "lon", "lat"
    )
    assert_rows_equal(scored_df, [(True, None, None, None, None)] * 2)


def test_centres_equal_points_exactly_when_k_exceeds_distinct_positions(spark):
    with KMeans(make_collinear_points(spark, 0.1, 0.1, 0.1, 0.7)) as kmeans:
        assert kmeans.centres(7).positions == ((0.1, 0.0), (0.7, 0.0))


def test_best_restart_is_saved(spark, warehouse):
    starts = {
        0: Centres((0, 1), ((2, 0), (99, 0))),
        1: Centres((5, 7), ((0, 0), (5, 0))),
    }
    select_best_restart(make_collinear_points(spark, 0, 1, 4, 5), starts, warehouse)
    assert_rows_equal(warehouse.model.read(), [(5, 0.5, 0.0), (7, 4.5, 0.0)])


def test_storm_tracks_record_birth_split_merge_and_end_events(spark):
    cluster_lons_by_hour = [
        {0: [10, 10, 20]},
        {0: [20], 1: [10, 10], 2: [100]},
        {0: [100], 5: [10, 10, 20]},
        {1: [10, 10, 20]},
        {},
        {0: [10]},
    ]
    rows = [
        (at(3600 * hour), cluster, float(lon), 0.0)
        for hour, clusters in enumerate(cluster_lons_by_hour)
        for cluster, lons in clusters.items()
        for lon in lons
    ]
    labelled_df = make_dataframe(
        spark, rows, "hour_start timestamp, cluster int, lon double, lat double"
    )
    tracks_df = build_storm_tracks(labelled_df)
    assert_rows_equal(
        tracks_df.select(
            "track_id", "track_step", "cluster", "origin", "fate", "parents"
        ),
        [
            ("2025-01-01T00/0", 1, 0, "birth", "split", []),
            ("2025-01-01T00/0", 2, 1, "split", "merge", [0]),
            ("2025-01-01T00/0", 3, 5, "merge", "continuation", [0, 1]),
            ("2025-01-01T00/0", 4, 1, "continuation", "end", [5]),
            ("2025-01-01T01/0", 1, 0, "split", "merge", [0]),
            ("2025-01-01T01/2", 1, 2, "birth", "continuation", []),
            ("2025-01-01T01/2", 2, 0, "continuation", "end", [2]),
            ("2025-01-01T05/0", 1, 0, "birth", "end", []),
        ],
    )
