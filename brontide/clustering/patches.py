"""Assign a block's points to centres exactly, computing point distances only near boundaries.

Points are grouped into compact *patches*. By the triangle inequality, if a patch's nearest centre
is closer than the second nearest by more than the patch diameter, the whole patch belongs to that
cluster and is aggregated from its moments (compare Kanungo et al., 2002). All other points are
assigned individually.
"""

import zlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from brontide.clustering.arrays import map_array_rows
from brontide.clustering.blocks import Blocks
from brontide.clustering.distances import find_nearest_centres, squared_distances
from brontide.clustering.summary import bisect_by_variance

# Patch size and count trade per-patch work against per-point work; they do not affect results.
_POINTS_PER_PATCH = 16
_MAX_PATCHES = 512
_ROUNDING_TOLERANCE = 1e-9

_SCHEMA = (
    "group_id bigint, blocks bigint, block_no bigint, lon array<double>, lat array<double>, "
    "patch_size array<bigint>, patch_lon array<double>, patch_lat array<double>, "
    "patch_scatter array<double>, patch_radius array<double>"
)


def with_patches(blocks: Blocks) -> Blocks:
    """Add patch statistics to each block and sort its points by patch."""

    def add_patches(rows: Iterator[dict]) -> Iterator[dict]:
        return (row | _build_patches(row["lon"], row["lat"]) for row in rows)

    return replace(blocks, rows=map_array_rows(blocks.rows, add_patches, _SCHEMA))


def _build_patches(lon: np.ndarray, lat: np.ndarray) -> dict[str, np.ndarray]:
    max_patches = min(len(lon) // _POINTS_PER_PATCH + 1, _MAX_PATCHES)
    patch = bisect_by_variance(lon, lat, np.ones(len(lon)), max_patches)
    order = np.argsort(patch.astype(np.int16), kind="stable")
    lon, lat, patch, sizes = lon[order], lat[order], patch[order], np.bincount(patch)
    starts = np.cumsum(sizes) - sizes
    # Average the offsets from each patch's first point so identical positions have an exact mean.
    mean_lon, mean_lat = (
        axis[starts] + np.bincount(patch, axis - axis[starts][patch]) / sizes
        for axis in (lon, lat)
    )
    sq_dists = np.square(lon - mean_lon[patch]) + np.square(lat - mean_lat[patch])
    return {
        "lon": lon,
        "lat": lat,
        "patch_size": sizes,
        "patch_lon": mean_lon,
        "patch_lat": mean_lat,
        "patch_scatter": np.add.reduceat(sq_dists, starts),
        "patch_radius": np.sqrt(np.maximum.reduceat(sq_dists, starts)),
    }


def compute_cluster_stats(block: dict, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Return per-cluster counts, SSE and coordinate sums, and a checksum to detect relabelling."""
    k, sizes = centres.shape[1], block["patch_size"]
    sq_dists = squared_distances(block["patch_lon"], block["patch_lat"], *centres)
    patch_labels = sq_dists.argmin(axis=0)
    min_sq_dists = sq_dists.min(axis=0)
    bound = np.square(np.sqrt(min_sq_dists) + 2 * block["patch_radius"]) * (
        1 + _ROUNDING_TOLERANCE
    )
    is_boundary = np.count_nonzero(sq_dists <= bound, axis=0) > 1

    counts = np.where(is_boundary, 0.0, sizes)
    errors = np.where(is_boundary, 0.0, block["patch_scatter"] + sizes * min_sq_dists)
    weights = (counts, errors, counts * block["patch_lon"], counts * block["patch_lat"])
    totals = np.concatenate(
        [np.bincount(patch_labels, w, k) for w in weights], dtype=float
    )

    labels = np.repeat(patch_labels.astype(np.int16), sizes)
    if is_boundary.any():
        boundary_idx = np.flatnonzero(np.repeat(is_boundary, sizes))
        lon = block["lon"][boundary_idx]
        lat = block["lat"][boundary_idx]
        labels[boundary_idx], distances = find_nearest_centres(lon, lat, *centres)
        bins, weights = labels[boundary_idx].astype(np.intp), (
            None,
            distances,
            lon,
            lat,
        )
        totals += np.concatenate([np.bincount(bins, w, k) for w in weights])
    return totals, zlib.crc32(labels)
