"""Fit k-means to positions: one model, a sweep over k, or a model for every group."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from copy import copy
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    inline,
    least,
    lit,
    posexplode,
)

from brontide.clustering.blocks import BLOCK_POINTS, pack_points
from brontide.clustering.centres import MAX_CENTRES, Centres, with_nearest_centre
from brontide.clustering.lloyd import run_lloyd
from brontide.clustering.patches import with_patches
from brontide.clustering.seeding import FitSettings, init_centres
from brontide.clustering.silhouette import score_fits
from brontide.clustering.summary import SUMMARY_CELLS, models_by_group, summarise
from brontide.functions.values import nested_literal
from brontide.intermediates import broadcast_if_small, cached, checkpoint

DEFAULT_K = 12

# Settings for scheduled fits, faster sweeps over k, and fits used for maps.
MODEL_SETTINGS = FitSettings(restarts=10, max_iterations=100, seed=60)
SWEEP_SETTINGS = FitSettings(restarts=10, max_iterations=50, seed=60)
MAP_SETTINGS = FitSettings(restarts=10, max_iterations=100, seed=42)


class KMeans:
    """K-means estimator that prepares points once for any number of fits. Use as a context manager.

    ``points`` must have distinct rows with finite ``lon`` and ``lat``. It is read more than once,
    so prefer a stored or materialized table. If ``by`` names an integer or timestamp column, each
    of its values is fitted separately.

    Every restart of every k runs all its iterations on the full data, and the restart with the
    lowest sum of squared errors (SSE) is kept. Runs share their passes over the data, so a sweep
    needs only as many passes as its slowest run.

    Fits are rows of ``[by], centres, sizes, errors, points, start_sse, sse, iterations``, where the
    three arrays are in cluster order. They remain valid after the context manager exits.
    """

    def __init__(
        self,
        points: DataFrame,
        by: str | None = None,
        block_points: int = BLOCK_POINTS,
        summary_cells: int = SUMMARY_CELLS,
    ):
        self.points = points
        self._by = by
        self._summary_cells = summary_cells
        self._blocks = with_patches(pack_points(self.points, by, block_points))
        self._caches = ExitStack()

    def __enter__(self) -> Self:
        self._caches.enter_context(cached(self._blocks.rows))
        return self

    def __exit__(self, *_: object) -> None:
        self._caches.close()

    def fit(
        self, ks: Sequence[int], settings: FitSettings = MODEL_SETTINGS
    ) -> DataFrame:
        """Fit a model per group and ``k``, capping k at the group's count of distinct positions."""
        return self._publish(self._seeded_fits(ks, settings), "k", "int")

    def sweep(
        self, ks: Sequence[int], settings: FitSettings = SWEEP_SETTINGS
    ) -> DataFrame:
        """Like :meth:`fit`, but also compute each fit's ``silhouette_coefficient``.

        ``is_candidate`` is false where k is 1 or puts every position in its own cluster.
        """
        fits = self._seeded_fits(ks, settings)
        models = broadcast_if_small(
            models_by_group(fits), self._blocks.groups * sum(ks)
        )
        labelled = summarise(
            self._blocks, max(self._summary_cells, 4 * max(ks)), models=models
        )
        return self._publish(checkpoint(score_fits(labelled, fits)), "k", "int")

    def starts(
        self, ks: Sequence[int], settings: FitSettings = MODEL_SETTINGS
    ) -> DataFrame:
        """Return the initial ``centres`` for each ``restart`` of :meth:`fit`."""
        return self._publish(self._starts(ks, settings).drop("blocks"), "k", "int")

    def refine(
        self, initial_centres: Mapping[int, Centres], max_iterations: int = 100
    ) -> DataFrame:
        """Fit each group from each set of initial centres, keyed by ``restart_no``.

        Iterates until no assignment changes, up to ``max_iterations``.
        """
        records = [
            dict(
                zip(("centre_lon", "centre_lat"), zip(*centres.positions)),
                fit_id=restart_no,
            )
            for restart_no, centres in initial_centres.items()
            if centres
        ]
        fields = "fit_id: bigint, centre_lon: array<double>, centre_lat: array<double>"
        initial_fits = self._blocks.rows.filter(col("block_no") == 0).select(
            "group_id",
            "blocks",
            inline(nested_literal(records, f"array<struct<{fields}>>")),
        )
        initial_fits = initial_fits.withColumn("restart", lit(0))
        fits = run_lloyd(
            self._blocks,
            initial_fits,
            sum(map(len, initial_centres.values())),
            max_iterations,
        )
        return self._publish(fits, "restart_no", "bigint")

    def refine_centres(self, initial_centres: Centres) -> DataFrame:
        """Refine centres, keeping their numbers. Returns one row per group and ``cluster_no``."""
        group_cols = [self._by] if self._by else []
        cluster_no = initial_centres.number_at(col("cluster")).alias("cluster_no")
        clusters = explode_clusters(self.refine({0: initial_centres}), *group_cols)
        return clusters.select(
            *group_cols, cluster_no, "centre_lon", "centre_lat", "points", "sse"
        )

    def up_to(self, last_group: int) -> Self:
        """Return a view that merges all groups up to and including ``last_group`` into one.

        ``last_group`` must be an existing group. The prepared blocks are reused.
        """
        group_id = col("group_id")
        min_split_blocks = lit(2).cast("bigint")
        merged_cols = {
            "group_id": group_id * 0,
            "blocks": greatest("blocks", min_split_blocks),
            "block_no": col("block_no") + (group_id < last_group).cast("bigint"),
        }
        block_rows = self._blocks.rows.filter(group_id <= last_group).withColumns(
            merged_cols
        )
        view = copy(self)
        view.points, view._by = (
            self.points.filter(col(self._by).cast("bigint") <= last_group),
            None,
        )
        max_blocks = self._blocks.groups * self._blocks.most_blocks
        view._blocks = replace(
            self._blocks,
            rows=block_rows,
            groups=1,
            split_groups=1,
            most_blocks=max(max_blocks, 2),
        )
        return view

    def centres(
        self, k: int = DEFAULT_K, settings: FitSettings = MODEL_SETTINGS
    ) -> Centres:
        """Fit ungrouped points and return the centres, which are empty if there are no points."""
        if self._by:
            raise ValueError(
                "Grouped points have one model per group; use fit or label."
            )
        fits = self.fit([k], settings).select("centres").collect()
        return Centres.numbered(fits[0].centres if fits else ())

    def label(
        self, k: int = DEFAULT_K, settings: FitSettings = MODEL_SETTINGS
    ) -> DataFrame:
        """Fit, then label each point with its ``cluster``, ``centre_lon`` and ``centre_lat``.

        The added ``k`` is the requested number of clusters, capped at the group's point count.
        """
        models = self.fit([k], settings).withColumn(
            "k", least(lit(k), "points").cast("int")
        )
        if self._by:
            models = models.select(self._by, "k", "centres")
            joined = self.points.join(
                broadcast_if_small(models, self._blocks.groups * k), self._by
            )
            labelled = with_nearest_centre(joined, col("centres"), k)
        else:
            effective_k, positions = models.select("k", "centres").first() or (0, ())
            labelled = Centres.numbered(positions).label(self.points)
            labelled = labelled.withColumn("k", lit(effective_k))
        return labelled.select(
            *self.points.columns, "k", "cluster", "centre_lon", "centre_lat"
        )

    def _starts(self, ks: Sequence[int], settings: FitSettings) -> DataFrame:
        if not 1 <= min(ks) <= max(ks) <= MAX_CENTRES:
            raise ValueError(f"k must lie between 1 and {MAX_CENTRES}.")
        summaries = summarise(self._blocks, max(self._summary_cells, 4 * max(ks)))
        return init_centres(summaries, self._blocks.groups, ks, settings)

    def _seeded_fits(self, ks: Sequence[int], settings: FitSettings) -> DataFrame:
        initial_fits = self._starts(ks, settings)
        num_centres = sum(ks) * settings.restarts
        return run_lloyd(
            self._blocks,
            initial_fits,
            num_centres,
            settings.max_iterations,
            settings.tolerance,
        )

    def _publish(self, fits: DataFrame, id_name: str, id_type: str) -> DataFrame:
        """Convert fits to the public schema, renaming and casting the group and fit IDs."""
        group_cols = []
        if self._by:
            group_cols = [
                col("group_id")
                .cast(self.points.schema[self._by].dataType)
                .alias(self._by)
            ]
        centres = arrays_zip(
            col("centre_lon").alias("lon"), col("centre_lat").alias("lat")
        )
        other_cols = fits.drop("group_id", "fit_id", "centre_lon", "centre_lat").columns
        fit_id = col("fit_id").cast(id_type).alias(id_name)
        return fits.select(*group_cols, fit_id, centres.alias("centres"), *other_cols)


def explode_clusters(fits: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode fits into one row per cluster.

    The output has ``keep_cols``, followed by ``cluster, centre_lon, centre_lat, points, sse``.
    """
    clusters = posexplode(arrays_zip("centres", "sizes", "errors")).alias(
        "cluster", "facts"
    )
    return fits.select(*keep_cols, clusters).select(
        *keep_cols,
        "cluster",
        col("facts.centres.lon").alias("centre_lon"),
        col("facts.centres.lat").alias("centre_lat"),
        col("facts.sizes").alias("points"),
        col("facts.errors").alias("sse"),
    )


def refine_centres(
    points: DataFrame, initial_centres: Centres, by: str | None = None
) -> DataFrame:
    """Run :meth:`KMeans.refine_centres` on points that only need a single fit."""
    with KMeans(points, by) as kmeans:
        return kmeans.refine_centres(initial_centres)
