"""Initialize centres for every restart by running k-means++ on each group's summary."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    explode,
    least,
    lit,
    size,
    transform,
)

from brontide.clustering.arrays import map_array_rows
from brontide.clustering.blocks import round_robin_partition
from brontide.clustering.distances import squared_distances
from brontide.clustering.lloyd import START_SCHEMA
from brontide.clustering.summary import Cells
from brontide.session import task_slots

_SEARCHES_PER_TASK = 500


@dataclass(frozen=True)
class FitSettings:
    """Initialization and convergence settings for k-means.

    A run converges when no point changes cluster, or when the squared centre shift relative to the
    points' variance and the relative reduction in SSE are both within ``tolerance``.
    """

    restarts: int = 10
    max_iterations: int = 100
    seed: int = 60
    tolerance: float = 1e-4


def init_centres(
    summaries: DataFrame, num_groups: int, ks: Sequence[int], settings: FitSettings
) -> DataFrame:
    """Return initial centres for every group, k and restart, with k as ``fit_id``.

    A group with fewer than k distinct positions gets one centre per position.
    """

    def sample_centres(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            cells, k = Cells.of(row), row["fit_id"]
            rng = np.random.default_rng([settings.seed, k])
            for restart, indices in enumerate(
                _kmeans_plus_plus(cells, k, settings.restarts, rng).T
            ):
                centres = {
                    "centre_lon": cells.lon[indices],
                    "centre_lat": cells.lat[indices],
                }
                yield row | centres | {"restart": restart}

    capped_ks = array_distinct(
        transform(lit(list(ks)), lambda k: least(k, size("lon")))
    )
    num_fits = num_groups * len(ks)
    slots = task_slots(summaries.sparkSession)
    num_tasks = max(min(num_fits, slots), num_fits // _SEARCHES_PER_TASK)
    fit_inputs = summaries.withColumn("fit_id", explode(array_remove(capped_ks, 0)))
    if num_tasks > 1:
        fit_inputs = fit_inputs.repartitionById(
            num_tasks, round_robin_partition("fit_id", num_tasks)
        )
    return map_array_rows(fit_inputs, sample_centres, START_SCHEMA)


def _kmeans_plus_plus(
    cells: Cells, k: int, restarts: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k cell indices per restart using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    if k == len(cells.lon):
        return np.arange(k)[:, None]
    num_trials = 2 + int(math.log(k))
    restart_idx = np.arange(restarts)
    chosen = [rng.choice(len(cells.lon), restarts, p=cells.weight / cells.weight.sum())]
    min_sq_dists = squared_distances(
        cells.lon, cells.lat, cells.lon[chosen[0]], cells.lat[chosen[0]]
    )
    for _ in range(1, k):
        cum_weights = np.cumsum(min_sq_dists * cells.weight, axis=1)
        candidates = np.array(
            [
                row[:-1].searchsorted(rng.random(num_trials) * row[-1], "right")
                for row in cum_weights
            ]
        )
        sq_dists = squared_distances(
            cells.lon, cells.lat, cells.lon[candidates], cells.lat[candidates]
        )
        np.minimum(sq_dists, min_sq_dists[:, None], out=sq_dists)
        best_trials = (sq_dists @ cells.weight).argmin(axis=1)
        chosen.append(candidates[restart_idx, best_trials])
        min_sq_dists = sq_dists[restart_idx, best_trials]
    return np.array(chosen)
