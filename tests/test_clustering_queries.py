"""Test the clustering queries against brute-force k-means and silhouette scores."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from brontide.queries import clustering, maps
from brontide.schemas import MEASURES
from tests.support import brute_force as brute
from tests.support.brute_force import points_in, read_initial_centres, get_coordinates
from tests.support.compare import assert_rows_equal, to_table
from tests.support.tables import PRODUCT, at

# Maximum ratio of a fit's sum of squared errors (SSE) to that of the brute-force fit.
SSE_TOLERANCE_FACTOR = 1.05


def run(query, spark, data_dir, sort_by="ts_date") -> pd.DataFrame:
    return (
        to_table(query(spark, data_dir))
        .to_pandas()
        .sort_values(sort_by, ignore_index=True)
    )


def centres_to_array(centres) -> np.ndarray:
    return get_coordinates(pd.DataFrame(list(centres)))


def mean_silhouette(points: np.ndarray, centres: np.ndarray) -> float:
    return brute.silhouettes(
        points, brute.squared_distances(points, centres).argmin(axis=1)
    ).mean()


def check_labels_and_compute_sse(
    result: pd.DataFrame, points: pd.DataFrame, k: int, scale=1.0
) -> float:
    """Assert that every point is present and assigned to its nearest centre, and return the SSE."""
    assert list(result.ts_date) == list(points.ts_date)
    assert (get_coordinates(result) == get_coordinates(points)).all()
    assert result.cluster.between(0, k - 1).all()
    positions = get_coordinates(result) / scale
    assigned_centres = get_coordinates(result, "centre_") / scale
    assert len(np.unique(assigned_centres, axis=0)) == result.cluster.nunique()
    squared_errors = ((positions - assigned_centres) ** 2).sum(axis=1)
    min_squared_distances = brute.squared_distances(
        positions, np.unique(assigned_centres, axis=0)
    ).min(axis=1)
    np.testing.assert_allclose(squared_errors, min_squared_distances, atol=1e-12)
    return squared_errors.sum()


def filter_midnight_hour(points: pd.DataFrame) -> pd.DataFrame:
    return points[points.ts_date.dt.hour == 0]


def test_storm_centres(spark, filled_dir):
    result = run(clustering.storm_centres, spark, filled_dir, "cluster")
    points = get_coordinates(points_in(filled_dir))
    squared_distances = brute.squared_distances(
        points, get_coordinates(result, "centre_")
    )
    labels = squared_distances.argmin(axis=1)
    assert list(result.cluster) == list(range(12))
    assert list(result.points) == list(np.bincount(labels)) and result.points.min() > 0
    assert list(result.sse) == approx(
        list(np.bincount(labels, squared_distances.min(axis=1)))
    )
    assert result.sse.sum() <= SSE_TOLERANCE_FACTOR * brute.best_sse(points, 12)


def test_standardized_clusters(spark, filled_dir):
    points = points_in(filled_dir)
    scale = get_coordinates(points).std(axis=0)
    actual_sse = check_labels_and_compute_sse(
        run(clustering.kmeans_standardized, spark, filled_dir), points, 12, scale
    )
    assert actual_sse <= SSE_TOLERANCE_FACTOR * brute.best_sse(
        get_coordinates(points) / scale, 12
    )


def test_silhouette_sweep(spark, filled_dir):
    result = run(clustering.silhouette_sweep, spark, filled_dir, "k")
    points = get_coordinates(points_in(filled_dir))
    assert list(result.k) == list(range(2, 24)) == list(map(len, result.centres))
    assert list(result.index[result.is_best]) == [
        result.silhouette_coefficient.idxmax()
    ]
    for fit in result.iloc[[0, 9, 21]].itertuples():
        exact_score = mean_silhouette(points, centres_to_array(fit.centres))
        assert fit.silhouette_coefficient == approx(exact_score, abs=0.005)
        assert brute.sse(
            points, centres_to_array(fit.centres)
        ) <= SSE_TOLERANCE_FACTOR * brute.best_sse(points, fit.k)


def test_elbow_sweep(spark, awkward_dir):
    result = run(clustering.elbow_sweep, spark, awkward_dir, "k")
    points = get_coordinates(points_in(awkward_dir))
    assert list(result.k) == list(range(1, 24))
    assert result.sse[0] == approx(len(points) * points.var(axis=0).sum(), rel=1e-12)
    for fit in result.itertuples():
        assert fit.sse == approx(brute.sse(points, centres_to_array(fit.centres)))
        assert fit.sse <= SSE_TOLERANCE_FACTOR * brute.best_sse(points, fit.k)


def test_elbow_choice_selects_three_clusters(spark, awkward_dir):
    result = run(clustering.elbow_choice, spark, awkward_dir, "k")
    assert list(result.k[result.is_elbow]) == [3]


def test_silhouette_estimate(spark, filled_dir):
    points, (initial_centres, *_) = (
        get_coordinates(points_in(filled_dir)),
        read_initial_centres(filled_dir).values(),
    )
    labels = initial_centres.cluster_no.to_numpy()[
        brute.squared_distances(points, get_coordinates(initial_centres)).argmin(axis=1)
    ]
    scores = pd.Series(brute.silhouettes(points, labels))
    result = run(clustering.silhouette_estimate, spark, filled_dir, "cluster_no")
    assert dict(zip(result.cluster_no, result.points)) == dict(
        scores.groupby(labels).size()
    )
    assert list(result.cluster_silhouette) == approx(
        list(scores.groupby(labels).mean()), abs=0.005
    )
    assert list(result.overall_silhouette.unique()) == approx(
        [scores.mean()], abs=0.002
    )


def compute_expected_clusters(
    points: np.ndarray, initial_centres: pd.DataFrame
) -> list[tuple]:
    centres, labels = brute.run_lloyd(points, get_coordinates(initial_centres))
    squared_errors = ((points - centres[labels]) ** 2).sum(axis=1)
    return [
        (
            cluster_no,
            *centres[index].tolist(),
            int(sum(labels == index)),
            squared_errors[labels == index].sum(),
        )
        for index, cluster_no in enumerate(initial_centres.cluster_no.tolist())
    ]


def test_warm_start(spark, filled_dir):
    initial_centres, *_ = read_initial_centres(filled_dir).values()
    expected = compute_expected_clusters(
        get_coordinates(points_in(filled_dir)), initial_centres
    )
    assert_rows_equal(clustering.kmeans_warm_start(spark, filled_dir), expected)


def test_restart_selection(spark, filled_dir):
    points = get_coordinates(points_in(filled_dir))
    fits = []
    for init_id, initial_centres in read_initial_centres(filled_dir).items():
        fitted_centres, labels = brute.run_lloyd(
            points, get_coordinates(initial_centres)
        )
        sse_values = (
            brute.sse(points, centres)
            for centres in (get_coordinates(initial_centres), fitted_centres)
        )
        fits.append((init_id, *sse_values, len(set(labels))))
    min_sse = min(fit[2] for fit in fits)
    best_init_id = min(fit[0] for fit in fits if fit[2] <= min_sse * (1 + 1e-9))
    expected = [(*fit, fit[0] == best_init_id) for fit in fits]
    assert_rows_equal(clustering.kmeans_restart_selection(spark, filled_dir), expected)


def test_daily_warm_start_chain(spark, filled_dir):
    points, (initial_centres, *_), expected = (
        points_in(filled_dir),
        read_initial_centres(filled_dir).values(),
        [],
    )
    for day in points.ts_date.dt.date.unique():
        clusters = compute_expected_clusters(
            get_coordinates(points[points.ts_date.dt.date <= day]), initial_centres
        )
        initial_centres = pd.DataFrame(
            [row[:3] for row in clusters], columns=["cluster_no", "lon", "lat"]
        )
        expected += [(day, *row[:4]) for row in clusters]
    assert_rows_equal(clustering.daily_warm_start_chain(spark, filled_dir), expected)


def test_frame_kmeans_with_shared_initial_centres(spark, filled_dir):
    initial_centres, *_ = read_initial_centres(filled_dir).values()
    expected = [
        (hour.to_pydatetime(), *row[:4])
        for hour, points in points_in(filled_dir).groupby("hour_start")
        for row in compute_expected_clusters(
            get_coordinates(points), initial_centres[:7]
        )
        if row[3]
    ]
    assert_rows_equal(maps.frame_kmeans_common_start(spark, filled_dir), expected)


def test_latest_day_is_scored_by_model_trained_on_prior_days(spark, awkward_dir):
    result = run(clustering.kmeans_score_latest_day, spark, awkward_dir)
    points = points_in(awkward_dir)
    is_training = points.ts_date.dt.date < points.ts_date.dt.date.max()
    assert list(result.is_new) == list(~is_training)
    assert check_labels_and_compute_sse(result, points, 12) == approx(
        (result.distance**2).sum()
    )
    assert (
        result.distance[is_training] ** 2
    ).sum() <= SSE_TOLERANCE_FACTOR * brute.best_sse(
        get_coordinates(points[is_training]), 12
    )
    assert result.distance[~is_training].min() > 5


def test_daily_and_auto_k_jobs_select_best_k_by_silhouette(spark, awkward_dir):
    points = points_in(awkward_dir)
    sweep = run(clustering.silhouette_sweep, spark, awkward_dir, "k")
    (best_k,) = sweep.k[sweep.is_best]
    exact_scores = {
        fit.k: mean_silhouette(get_coordinates(points), centres_to_array(fit.centres))
        for fit in sweep.itertuples()
    }
    assert exact_scores[best_k] == approx(max(exact_scores.values()), abs=0.005)
    daily_result = run(clustering.daily_clustering_job, spark, awkward_dir)
    auto_k_result = run(clustering.auto_k_clustering_job, spark, awkward_dir)
    assert set(daily_result.next_k) == set(auto_k_result.k) == {best_k}
    assert check_labels_and_compute_sse(
        daily_result, points, 12
    ) <= SSE_TOLERANCE_FACTOR * brute.best_sse(get_coordinates(points), 12)
    assert check_labels_and_compute_sse(
        auto_k_result, points, best_k
    ) <= SSE_TOLERANCE_FACTOR * brute.best_sse(get_coordinates(points), best_k)


def test_recovered_hours_are_clustered_with_hourly_load(spark, filled_dir):
    flashes = pd.DataFrame(
        [
            (granule["object_key"], row_idx, granule["hour_start"] == at(-3600), *flash)
            for granule in brute.granules_in(filled_dir)
            if granule["product"] == PRODUCT
            for row_idx, flash in enumerate(granule["flashes"])
        ],
        columns=["object_key", "row_idx", "is_hourly", "ts_date", *MEASURES],
    ).sort_values(["object_key", "row_idx"], ignore_index=True)
    result = run(
        clustering.missed_hours_recovery_job,
        spark,
        filled_dir,
        ["object_key", "row_idx"],
    )
    result = result.rename(columns={"timestamp": "ts_date"})
    assert list(result.loaded_by == "hourly") == list(flashes.is_hourly)
    np.testing.assert_allclose(
        result[list(MEASURES)], flashes[list(MEASURES)].astype(float)
    )
    is_first_occurrence = flashes.ts_date.notna() & ~flashes.ts_date.duplicated()
    is_valid = is_first_occurrence & np.isfinite(get_coordinates(flashes)).all(axis=1)
    assert list(result.cluster.notna()) == list(is_valid)
    actual_sse = check_labels_and_compute_sse(result[is_valid], flashes[is_valid], 12)
    assert actual_sse <= SSE_TOLERANCE_FACTOR * brute.best_sse(
        get_coordinates(flashes[is_valid]), 12
    )


def test_cluster_history(spark, realistic_dir):
    sort_by = ["run_date", "cluster"]
    result = run(clustering.cluster_history_report_job, spark, realistic_dir, sort_by)
    points = points_in(realistic_dir)
    previous_labels = np.zeros(0, int)
    local_dates = (
        points.ts_date.dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.date
    )
    assert set(result.run_date) == set(local_dates)
    for run_date, clusters in result.groupby("run_date"):
        cumulative_points = get_coordinates(points[local_dates <= run_date])
        labels = brute.squared_distances(
            cumulative_points, get_coordinates(clusters, "centre_")
        ).argmin(axis=1)
        for row in clusters.itertuples():
            overlap_counts = np.bincount(
                previous_labels[labels[: len(previous_labels)] == row.cluster],
                minlength=1,
            )
            assert (
                row.points
                == (labels == row.cluster).sum()
                == row.new_points + overlap_counts.sum()
            )
            assert row.shared_points == overlap_counts.max()
            assert (
                row.previous_cluster == overlap_counts.argmax()
                or not overlap_counts.any()
            )
            assert np.isnan(row.previous_cluster) != overlap_counts.any()
        previous_labels = labels
    assert brute.sse(
        cumulative_points, get_coordinates(clusters, "centre_")
    ) <= SSE_TOLERANCE_FACTOR * brute.best_sse(cumulative_points, 12)


def test_ingest_and_cluster(spark, filled_dir):
    granules = sorted(
        brute.granules_in(filled_dir), key=lambda granule: granule["object_key"]
    )
    flashes = [
        flash
        for granule in granules
        if granule["product"] == PRODUCT
        for flash in granule["flashes"]
    ]
    deduplicated = pd.DataFrame(
        flashes, columns=["ts_date", *MEASURES]
    ).drop_duplicates("ts_date")
    is_valid = deduplicated.ts_date.notna() & np.isfinite(
        get_coordinates(deduplicated)
    ).all(axis=1)
    points = deduplicated[is_valid].sort_values("ts_date")
    actual_sse = check_labels_and_compute_sse(
        run(clustering.ingest_and_cluster_job, spark, filled_dir), points, 12
    )
    assert actual_sse <= SSE_TOLERANCE_FACTOR * brute.best_sse(
        get_coordinates(points), 12
    )


def test_hour_cluster_map(spark, realistic_dir):
    result = run(maps.hour_cluster_map, spark, realistic_dir)
    points = filter_midnight_hour(points_in(realistic_dir))
    assert check_labels_and_compute_sse(
        result, points, 12
    ) <= SSE_TOLERANCE_FACTOR * brute.best_sse(get_coordinates(points), 12)
    assert result.wkt.str.startswith("POINT (").all() and set(result.srid) == {4326}


def test_hour_model_selection(spark, filled_dir):
    result = run(maps.hour_model_selection, spark, filled_dir, "k")
    points = get_coordinates(filter_midnight_hour(points_in(filled_dir)))
    assert list(result.k) == list(range(1, 24)) and set(result.points) == {len(points)}
    assert np.isnan(result.silhouette_coefficient[0])
    for fit in result[1:].itertuples():
        centres = centres_to_array(fit.centres)
        assert fit.sse == approx(brute.sse(points, centres))
        assert fit.sse <= SSE_TOLERANCE_FACTOR * brute.best_sse(points, fit.k)
        assert fit.silhouette_coefficient == approx(
            mean_silhouette(points, centres), abs=0.005
        )


def test_time_lapse(spark, filled_dir):
    result = run(maps.time_lapse_clusters, spark, filled_dir)
    actual_sse = 0.0
    reference_sse = 0.0
    for hour, points in points_in(filled_dir).groupby("hour_start"):
        frame = result[result.hour_start == hour]
        k = min(7, len(points))
        frame_sse = check_labels_and_compute_sse(frame, points, k)
        assert set(frame.k) == {k} and (len(points) > 7 or frame_sse == 0)
        actual_sse = actual_sse + frame_sse
        reference_sse = reference_sse + brute.best_sse(get_coordinates(points), k)
    assert actual_sse <= SSE_TOLERANCE_FACTOR * reference_sse


def test_frame_best_k(spark, filled_dir):
    result = run(maps.frame_best_k, spark, filled_dir, ["hour_start", "k"])
    for hour, frame in points_in(filled_dir).groupby("hour_start"):
        fits = result[result.hour_start == hour]
        points = get_coordinates(frame)
        assert list(fits.k) == list(range(2, min(13, len(np.unique(points, axis=0)))))
        assert list(fits.k[fits.is_best]) == list(
            fits.nlargest(1, "silhouette_coefficient").k
        )
        for fit in fits.itertuples():
            exact_score = mean_silhouette(points, centres_to_array(fit.centres))
            assert fit.points == len(points)
            assert fit.silhouette_coefficient == approx(exact_score, abs=0.005)
        for fit in fits[fits.is_best | (fits.k == 12)].itertuples():
            assert brute.sse(
                points, centres_to_array(fit.centres)
            ) <= 1.3 * brute.best_sse(points, fit.k)


def test_tracks_cover_all_points_and_never_skip_a_frame(spark, realistic_dir):
    result = run(maps.cluster_tracks_across_frames, spark, realistic_dir, "hour_start")
    assert result.points.sum() == len(points_in(realistic_dir))
    assert result.track_step.max() > 12
    for _, track in result.groupby("track_id"):
        assert list(track.track_step) == list(range(1, len(track) + 1))


@pytest.mark.parametrize(
    "query",
    [
        clustering.storm_centres,
        clustering.kmeans_standardized,
        clustering.elbow_choice,
        clustering.silhouette_estimate,
        clustering.kmeans_warm_start,
        clustering.kmeans_restart_selection,
        clustering.kmeans_score_latest_day,
        clustering.daily_warm_start_chain,
        clustering.daily_clustering_job,
        clustering.auto_k_clustering_job,
        clustering.ingest_and_cluster_job,
        maps.frame_best_k,
        maps.frame_kmeans_common_start,
        maps.cluster_tracks_across_frames,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
