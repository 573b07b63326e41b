"""Aggregate each group's points into a bounded number of weighted cells.

A cell stores its points' count, mean and sum of squares: the clustering feature of BIRCH (Zhang,
Ramakrishnan and Livny, 1996). Every point belongs to exactly one cell, with no sampling, so small
isolated storms are preserved. Blocks are summarised in parallel and merged by tree aggregation.

Summaries are used to initialize centres and estimate silhouettes, never to fit models.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, first, flatten, size, struct

from brontide.clustering.arrays import map_array_rows
from brontide.clustering.blocks import Blocks
from brontide.clustering.distances import find_nearest_centres
from brontide.functions.values import integer_divide

SUMMARY_CELLS = 1_024
_MERGE_FAN_IN = 128
_SCHEMA = (
    "group_id bigint, blocks bigint, block_no bigint, "
    "lon array<double>, lat array<double>, weight array<double>, scatter array<double>"
)
_MODELS = {
    "model_k": "array<int>",
    "model_lon": "array<double>",
    "model_lat": "array<double>",
}


class Cells(NamedTuple):
    """Per-cell centroid, point count, and sum of squared distances to the centroid."""

    lon: np.ndarray
    lat: np.ndarray
    weight: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Cells":
        """Build cells from a summary row, or one cell per point from a block row."""
        ones = np.ones(len(row["lon"]))
        return cls(
            row["lon"],
            row["lat"],
            row.get("weight", ones),
            row.get("scatter", 0 * ones),
        )


def models_by_group(fits: DataFrame) -> DataFrame:
    """Aggregate all fitted centres into one row per group, as expected by :func:`summarise`."""
    models = collect_list(
        struct(size("centre_lon").alias("k"), "centre_lon", "centre_lat")
    )
    centres = (flatten(models[name]) for name in ("centre_lon", "centre_lat"))
    return (
        fits.groupBy("group_id").agg(models["k"], *centres).toDF("group_id", *_MODELS)
    )


def summarise(
    blocks: Blocks,
    cells: int = SUMMARY_CELLS,
    fan_in: int = _MERGE_FAN_IN,
    models: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``group_id, blocks`` and arrays of at most ``cells`` cells.

    A group with at most ``cells`` distinct positions gets one cell per position. If ``models`` is
    given, each model labels every point, and cells are further split wherever labels differ.
    """

    def summarise_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | merge_cells(Cells.of(row), cells, _unpack_models(row))._asdict()

    rows, model_fields = (
        blocks.rows.select("group_id", "blocks", "block_no", "lon", "lat"),
        {},
    )
    if models is not None:
        rows, model_fields = rows.join(models, "group_id"), _MODELS
    schema = ", ".join([_SCHEMA, *map(" ".join, model_fields.items())])
    summaries = map_array_rows(rows, summarise_rows, schema)
    max_blocks = blocks.most_blocks
    while max_blocks > 1:
        partial_summaries = collect_list(struct(*Cells._fields))
        merged = summaries.groupBy(
            "group_id",
            "blocks",
            integer_divide(col("block_no"), fan_in).alias("block_no"),
        ).agg(
            *(flatten(partial_summaries[name]).alias(name) for name in Cells._fields),
            *(first(name).alias(name) for name in model_fields),
        )
        summaries = map_array_rows(merged, summarise_rows, schema)
        max_blocks = math.ceil(max_blocks / fan_in)
    return summaries.drop("block_no", *model_fields)


def _unpack_models(row: dict) -> list[np.ndarray]:
    if "model_k" not in row:
        return []
    return np.hsplit(
        np.array([row["model_lon"], row["model_lat"]]), np.cumsum(row["model_k"][:-1])
    )


def merge_cells(cells: Cells, limit: int, models: Sequence[np.ndarray] = ()) -> Cells:
    """Merge down to ``limit`` cells, exceeding it only to preserve each model's cluster boundaries.

    Clusters are convex, so a merged cell's centroid has the same labels as all of its points.
    """
    positions, inverse = np.unique(cells.lon + 1j * cells.lat, return_inverse=True)
    lon = positions.real.copy()
    lat = positions.imag.copy()
    weight = np.bincount(inverse, cells.weight)
    scatter = np.bincount(inverse, cells.scatter)
    if len(positions) <= limit:
        return Cells(lon, lat, weight, scatter)

    labels = bisect_by_variance(lon, lat, weight, limit)
    for centres in models:
        composite_key = (
            labels * centres.shape[1] + find_nearest_centres(lon, lat, *centres)[0]
        )
        labels = (np.cumsum(np.bincount(composite_key) > 0) - 1)[composite_key]
    sizes = np.bincount(labels, weight)
    mean_lon, mean_lat = (
        np.bincount(labels, weight * axis) / sizes for axis in (lon, lat)
    )
    sq_dists = np.square(lon - mean_lon[labels]) + np.square(lat - mean_lat[labels])
    return Cells(
        mean_lon, mean_lat, sizes, np.bincount(labels, scatter + weight * sq_dists)
    )


def bisect_by_variance(
    lon: np.ndarray, lat: np.ndarray, weight: np.ndarray, limit: int
) -> np.ndarray:
    """Assign positions to at most ``limit`` cells by repeatedly bisecting the highest-SSE cells."""
    labels, count = np.zeros(len(lon), np.intp), 1
    while count < limit:
        sizes = np.bincount(labels, weight)
        mean_lon, mean_lat = (
            np.bincount(labels, weight * axis) / sizes for axis in (lon, lat)
        )
        dlon, dlat = lon - mean_lon[labels], lat - mean_lat[labels]
        sse_lon, sse_lat = (
            np.bincount(labels, weight * delta * delta) for delta in (dlon, dlat)
        )

        above_mean = np.where((sse_lon >= sse_lat)[labels], dlon, dlat) > 0
        sizes_above = np.bincount(labels, weight * above_mean)
        splittable = np.flatnonzero((sizes_above > 0) & (sizes_above < sizes))
        by_sse_desc = splittable[
            np.argsort(-(sse_lon + sse_lat)[splittable], kind="stable")
        ]
        to_split = by_sse_desc[: min(limit - count, (count + 1) // 2)]
        if not len(to_split):
            break

        new_label = np.arange(count)
        new_label[to_split] = count + np.arange(len(to_split))
        labels, count = np.where(above_mean, new_label[labels], labels), count + len(
            to_split
        )
    return labels
