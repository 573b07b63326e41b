"""Compute silhouette scores using unsquared Euclidean distance (Rousseeuw, 1987).

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its
cluster and ``b`` is its smallest mean distance to another cluster. Points in singleton clusters
score 0, and the score is null if there is only one non-empty cluster.

Mean scores are estimated by labelling every point and summarising each cluster into cells, which
are small enough to limit the error to the third decimal place. Per-point scores use all points.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, timestamp_micros, unix_micros

from brontide.clustering.arrays import map_array_groups, map_array_rows, map_fits
from brontide.clustering.blocks import pack_points
from brontide.clustering.centres import Centres
from brontide.clustering.distance_sums import compute_distance_sums
from brontide.clustering.distances import find_nearest_centres, squared_distances
from brontide.clustering.lloyd import FIT_SCHEMA
from brontide.clustering.summary import Cells, summarise
from brontide.clustering.tiles import TILE_POINTS
from brontide.intermediates import materialize

# Total cell budget, divided among a model's clusters.
_CELLS_PER_MODEL = 6_144
_CELL_BATCH_SIZE = 32

# Ratio of mean to root-mean-square pairwise distance within a compact patch.
_MEAN_TO_RMS = 0.89


def point_silhouettes(
    labelled: DataFrame, by: str, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return ``ts_date, by, cluster_no, silhouette`` for each point, scored within its group."""
    points = labelled.dropna(subset="cluster_no").select(
        col(by).cast("bigint").alias("group_id"),
        col("cluster_no").cast("bigint"),
        unix_micros("ts_date").alias("id"),
        "lon",
        "lat",
    )
    schema = (
        "group_id bigint, cluster_no bigint, ids array<bigint>, scores array<double>"
    )
    tiles = map_array_groups(
        compute_distance_sums(points, tile_points), ["tile"], _score_tile, schema
    )
    return tiles.select(
        "group_id", "cluster_no", inline(arrays_zip("ids", "scores"))
    ).select(
        timestamp_micros("ids").alias("ts_date"),
        col("group_id").cast(labelled.schema[by].dataType).alias(by),
        "cluster_no",
        col("scores").alias("silhouette"),
    )


def _score_tile(partial_sums: Iterator[dict]) -> Iterator[dict]:
    sums, sizes = defaultdict(float), defaultdict(int)
    for tile in partial_sums:
        sums[tile["other_cluster"]] += tile["sums"]
        sizes[tile["other_cluster"]] += tile["other_points"]
    cluster = tile["cluster_no"]
    if means := [sums[other] / sizes[other] for other in sums if other != cluster]:
        yield tile | {
            "scores": _silhouette_scores(
                sums[cluster], sizes[cluster] - 1, np.min(means, axis=0)
            )
        }
    else:
        yield tile | {"scores": [None] * len(tile["ids"])}


def cluster_silhouettes(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size and estimated mean silhouette, along with the overall mean."""

    def score_clusters(rows: Iterator[dict]) -> Iterator[dict]:
        clusters = sorted(rows, key=lambda row: row["group_id"])
        if not clusters:
            return
        cells = Cells(*map(np.concatenate, zip(*map(Cells.of, clusters))))
        labels = np.repeat(
            np.arange(len(clusters)), [len(row["lon"]) for row in clusters]
        )
        totals = np.bincount(labels, cells.weight * cell_scores(cells, [labels])[0])
        sizes = np.bincount(labels, cells.weight)
        is_defined = len(clusters) > 1
        for row, size, total in zip(clusters, sizes, totals):
            yield {
                "cluster_no": row["group_id"],
                "points": int(size),
                "cluster_silhouette": total / size if is_defined else None,
                "overall_silhouette": (
                    totals.sum() / sizes.sum() if is_defined else None
                ),
            }

    labelled = materialize(
        centres.label(points).select(*points.columns, "cluster_no").dropna()
    )
    # Summarise each cluster separately so small clusters are represented as well as large ones.
    cells_per_cluster = max(_CELLS_PER_MODEL // max(len(centres), 1), 64)
    summaries = summarise(pack_points(labelled, "cluster_no"), cells_per_cluster)
    # A single partition is safe because the cell count is bounded regardless of input size.
    return map_array_rows(
        summaries.repartition(1),
        score_clusters,
        "cluster_no bigint, points bigint, cluster_silhouette double, overall_silhouette double",
    )


def score_fits(summaries: DataFrame, fits: DataFrame) -> DataFrame:
    """Add each fit's estimated mean silhouette, using summaries split at its cluster boundaries.

    Cell distances are computed once per group and reused across its fits.
    """

    def score_group(summary: dict, group_fits: list[dict]) -> Iterator[dict]:
        cells = Cells.of(summary)
        models = [(fit["centre_lon"], fit["centre_lat"]) for fit in group_fits]
        labellings = [
            find_nearest_centres(cells.lon, cells.lat, *model)[0] for model in models
        ]
        for fit, scores in zip(group_fits, cell_scores(cells, labellings)):
            k = len(fit["sizes"])
            mean = np.average(scores, weights=cells.weight)
            yield fit | {
                "silhouette_coefficient": mean if 1 < k < fit["points"] else None,
                "is_candidate": 1 < k < len(cells.lon),
            }

    schema = f"{FIT_SCHEMA}, silhouette_coefficient double, is_candidate boolean"
    return map_fits(summaries, fits, score_group, schema)


def cell_scores(cells: Cells, labellings: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Estimate the silhouette of a representative point in each cell, for every labelling."""
    memberships = [labels[:, None] == np.unique(labels) for labels in labellings]
    weights = np.hstack(memberships) * cells.weight[:, None]
    batch_starts = range(0, len(cells.lon), _CELL_BATCH_SIZE)
    distance_sums = np.vstack(
        [_mean_distances(cells, start) @ weights for start in batch_starts]
    )
    boundaries = np.cumsum([membership.shape[1] for membership in memberships])

    scores = []
    for membership, sums in zip(memberships, np.hsplit(distance_sums, boundaries[:-1])):
        sizes = cells.weight @ membership
        b = np.where(membership, np.inf, sums / sizes).min(axis=1)
        scores.append(_silhouette_scores(sums[membership], membership @ sizes - 1, b))
    return scores


def _silhouette_scores(
    intra_sums: np.ndarray, intra_counts: np.ndarray | int, b: np.ndarray
) -> np.ndarray:
    a = intra_sums / np.maximum(intra_counts, 1)
    denominator = np.maximum(a, b)
    is_defined = (intra_counts > 0) & (denominator > 0) & np.isfinite(b)
    return np.divide(b - a, denominator, out=np.zeros_like(a), where=is_defined)


def _mean_distances(cells: Cells, start: int) -> np.ndarray:
    """Estimate the mean point-to-point distances between a batch of cells and all cells."""
    batch = np.arange(start, min(start + _CELL_BATCH_SIZE, len(cells.lon)))
    variance = cells.scatter / cells.weight
    # Only the half of the variance perpendicular to the line between two cells adds distance.
    sq_dists = squared_distances(
        cells.lon, cells.lat, cells.lon[batch], cells.lat[batch]
    )
    sq_dists += np.add.outer(variance[batch] / 2, variance / 2)
    distances = np.sqrt(sq_dists, out=sq_dists)
    intra_cell_sq_dists = 2 * variance[batch] * (1 - 1 / cells.weight[batch])
    distances[batch - start, batch] = _MEAN_TO_RMS * np.sqrt(intra_cell_sq_dists)
    return distances
