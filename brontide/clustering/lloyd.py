"""Run Lloyd's algorithm on the full dataset for many independent fits at once.

Each iteration assigns every point to its nearest centre (the first on ties) and updates each centre
to the mean of its points; centres of empty clusters are unchanged. A single-block group is fitted
locally within its task. All larger groups share one Spark pass per iteration, and only per-cluster
totals are collected to the driver.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from brontide.clustering.arrays import arrow_schema, map_array_rows, map_fits
from brontide.clustering.blocks import Blocks
from brontide.clustering.patches import compute_cluster_stats
from brontide.functions.values import hash_bucket
from brontide.intermediates import checkpoint

log = logging.getLogger(__name__)

_CENTRES = "centre_lon array<double>, centre_lat array<double>"
START_SCHEMA = f"group_id bigint, blocks bigint, fit_id bigint, restart int, {_CENTRES}"
FIT_SCHEMA = (
    f"group_id bigint, fit_id bigint, {_CENTRES}, sizes array<bigint>, errors array<double>, "
    "points bigint, start_sse double, sse double, iterations int"
)
_CLUSTER_STATS_SCHEMA = "fit int, totals array<double>, checksum bigint"

# Centres are sent to every task, so above this limit the fits run in several batches (waves).
CENTRES_PER_WAVE = 100_000
# Above this many per-task cluster totals, aggregate in Spark before collecting to the driver.
COLLECTED_TOTALS = 200_000


@dataclass
class _Fit:
    """The state of one fit between passes. ``centres`` has shape (2, k): longitudes, latitudes."""

    group_id: int
    fit_id: int
    restart: int
    centres: np.ndarray
    max_iterations: int
    tolerance: float
    iterations: int = 0
    start_sse: float | None = None
    checksum: int | None = None
    has_converged: bool = False
    result: dict | None = None

    @classmethod
    def start(cls, row: dict, max_iterations: int, tolerance: float) -> "_Fit":
        centres = np.array([row["centre_lon"], row["centre_lat"]])
        fit_key = row["group_id"], row["fit_id"], row["restart"]
        return cls(*fit_key, centres, max_iterations, tolerance)

    def advance(self, totals: np.ndarray, checksum: int) -> None:
        """Update the centres from the current cluster totals, or finalize the fit if it is done."""
        sizes, errors, *coord_sums = totals.reshape(4, -1)
        if not self.iterations:
            self.start_sse = errors.sum()
        converged = self.has_converged or checksum == self.checksum
        if converged or self.iterations == self.max_iterations:
            self._finish(sizes, errors)
            return
        # Leave centres with zero error unchanged to avoid floating-point drift.
        means = np.divide(coord_sums, sizes, out=self.centres.copy(), where=errors > 0)
        sq_shifts = np.square(means - self.centres).sum(axis=0)
        num_points = max(sizes.sum(), 1)
        sq_dists_to_mean = np.square(means.T - means @ sizes / num_points).sum(axis=1)
        variance = (errors.sum() + (sq_dists_to_mean - sq_shifts) @ sizes) / (
            2 * num_points
        )
        is_small_shift = sq_shifts.sum() <= self.tolerance * variance
        self.has_converged = (
            is_small_shift and sq_shifts @ sizes <= self.tolerance * errors.sum()
        )
        self.centres, self.checksum = means, checksum
        self.iterations += 1

    def _finish(self, sizes: np.ndarray, errors: np.ndarray) -> None:
        self.result = {
            "group_id": self.group_id,
            "fit_id": self.fit_id,
            "centre_lon": self.centres[0],
            "centre_lat": self.centres[1],
            "sizes": sizes.astype(np.int64),
            "errors": errors,
            "points": int(sizes.sum()),
            "start_sse": self.start_sse,
            "sse": errors.sum(),
            "iterations": self.iterations,
        }


def _compute_block_stats(block: dict, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Return per-cluster counts, SSE and coordinate sums, and a checksum to detect relabelling."""
    labels, distances = nearest(block["lon"], block["lat"], *centres)
    bins, k = labels.astype(np.intp), centres.shape[1]
    weights = (None, distances, block["lon"], block["lat"])
    return np.concatenate([np.bincount(bins, w, k) for w in weights]), zlib.crc32(
        labels
    )


def run_lloyd(
    blocks: Blocks,
    initial_centres: DataFrame,
    centres_per_group: int,
    max_iterations: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit each row of ``initial_centres`` and keep the best ``restart`` per group and ``fit_id``.

    A run stops when no point changes cluster, after ``max_iterations``, or when both the centre
    shift and the reduction in the sum of squared errors (SSE) are within ``tolerance``. ``sizes``
    and ``errors`` describe each cluster at the final centres. ``centres_per_group`` is an upper
    bound on the total number of centres across a group's runs.
    """
    num_waves = math.ceil(blocks.split_groups * centres_per_group / CENTRES_PER_WAVE)
    has_single_block_groups = blocks.split_groups < blocks.groups
    if num_waves + has_single_block_groups > 1:
        initial_centres = checkpoint(initial_centres)

    results = []
    if has_single_block_groups or not num_waves:
        results.append(
            _fit_within_tasks(blocks, initial_centres, max_iterations, tolerance)
        )
    for wave in range(num_waves):
        in_wave = (col("blocks") > 1) & (hash_bucket(num_waves, "group_id") == wave)
        wave_blocks = replace(blocks, rows=blocks.rows.filter(in_wave))
        fits = _fit_across_tasks(
            wave_blocks, initial_centres.filter(in_wave), max_iterations, tolerance
        )
        results.append(checkpoint(fits) if num_waves > 1 else fits)
    return reduce(DataFrame.unionByName, results)


def _select_best_restarts(fits: Iterable[_Fit]) -> list[dict]:
    """Return the best result per group and ``fit_id``: fewest empty clusters, then lowest SSE."""

    def sort_key(fit: _Fit) -> tuple:
        # Round to ten significant digits to ignore differences caused by summation order.
        sse = float(f"{fit.result['sse']:.9e}")
        return -np.count_nonzero(fit.result["sizes"]), sse, fit.restart

    best = {}
    for fit in sorted(fits, key=sort_key):
        best.setdefault((fit.group_id, fit.fit_id), fit.result)
    return list(best.values())


def _fit_within_tasks(
    blocks: Blocks, initial_centres: DataFrame, max_iterations: int, tolerance: float
) -> DataFrame:
    def fit_block(block: dict, centre_rows: list[dict]) -> Iterator[dict]:
        fits = [_Fit.start(row, max_iterations, tolerance) for row in centre_rows]
        for fit in fits:
            while fit.result is None:
                fit.advance(*compute_cluster_stats(block, fit.centres))
        yield from _select_best_restarts(fits)

    is_unsplit = col("blocks") == 1
    return checkpoint(
        map_fits(
            blocks.rows.filter(is_unsplit),
            initial_centres.filter(is_unsplit),
            fit_block,
            FIT_SCHEMA,
        )
    )


def _fit_across_tasks(
    blocks: Blocks, initial_centres: DataFrame, max_iterations: int, tolerance: float
) -> DataFrame:
    fits = [
        _Fit.start(row.asDict(), max_iterations, tolerance)
        for row in initial_centres.collect()
    ]
    while active_fits := [fit for fit in fits if fit.result is None]:
        log.info("Pass over the points for %d of %d fits", len(active_fits), len(fits))
        _run_distributed_iteration(blocks, active_fits)
    results = pa.Table.from_pylist(
        _select_best_restarts(fits), arrow_schema(FIT_SCHEMA)
    )
    return initial_centres.sparkSession.createDataFrame(results)


def _run_distributed_iteration(blocks: Blocks, fits: list[_Fit]) -> None:
    """Run one iteration of all ``fits`` in a single pass over the blocks."""
    centres_by_group = defaultdict(list)
    for index, fit in enumerate(fits):
        centres_by_group[fit.group_id].append((index, fit.centres))

    def aggregate_partition(rows: Iterator[dict]) -> Iterator[dict]:
        totals = defaultdict(float)
        checksums = defaultdict(int)
        for block in rows:
            for index, centres in centres_by_group.get(block["group_id"], ()):
                stats, checksum = compute_cluster_stats(block, centres)
                totals[index] += stats
                checksums[index] += checksum
        for index, stats in totals.items():
            yield {"fit": index, "totals": stats, "checksum": checksums[index]}

    partial_stats = map_array_rows(
        blocks.rows, aggregate_partition, _CLUSTER_STATS_SCHEMA
    )
    if blocks.tasks * sum(fit.centres.shape[1] for fit in fits) > COLLECTED_TOTALS:
        partial_stats = _merge_cluster_stats(partial_stats)

    totals = defaultdict(float)
    checksums = defaultdict(int)
    for index, stats, checksum in partial_stats.collect():
        totals[index] += np.array(stats)
        checksums[index] += checksum
    for index, fit in enumerate(fits):
        fit.advance(totals[index], checksums[index])


def _merge_cluster_stats(partial_stats: DataFrame) -> DataFrame:
    """Aggregate per-task cluster statistics into one row per fit."""
    element_sums = (
        partial_stats.select(
            "fit", "checksum", posexplode("totals").alias("place", "amount")
        )
        .groupBy("fit", "place")
        .agg(F.sum("amount").alias("amount"), F.sum("checksum").alias("checksum"))
    )
    sorted_sums = sort_array(collect_list(struct("place", "amount")))
    return element_sums.groupBy("fit").agg(sorted_sums["amount"], F.max("checksum"))
