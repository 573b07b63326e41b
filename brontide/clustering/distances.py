"""NumPy distance computations on the bounded point arrays within a single task."""

from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

# Sixteen nodes per axis interpolate distances to twelve digits at a separation of one box size.
_GRID_SIDE = 16
GRID_POINTS = _GRID_SIDE**2
_NODES = chebpts1(_GRID_SIDE)
_TO_LAGRANGE = np.linalg.inv(chebvander(_NODES, _GRID_SIDE - 1))

_DISTANCE_BATCH_SIZE = 49_152


def squared_distances(
    lon: np.ndarray, lat: np.ndarray, to_lon: np.ndarray, to_lat: np.ndarray
) -> np.ndarray:
    """Return squared distances from targets of any shape to all points (on the last axis)."""
    dx = np.subtract.outer(to_lon, lon)
    dy = np.subtract.outer(to_lat, lat)
    dx *= dx
    dy *= dy
    dx += dy
    return dx


def find_nearest_centres(
    lon: np.ndarray, lat: np.ndarray, centre_lon: np.ndarray, centre_lat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (the lowest on ties) and its squared distance.

    Centres are indexed by the first axis. A second axis holds independent sets of centres.
    """
    min_distances = squared_distances(lon, lat, centre_lon[0], centre_lat[0])
    labels = np.zeros(min_distances.shape, np.int16)
    for index in range(1, len(centre_lon)):
        distances = squared_distances(lon, lat, centre_lon[index], centre_lat[index])
        np.maximum(labels, (distances < min_distances) * np.int16(index), out=labels)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def summed_distances(
    lon: np.ndarray,
    lat: np.ndarray,
    to_lon: np.ndarray,
    to_lat: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each point's weighted sum of distances to all ``(to_lon, to_lat)`` points."""
    points = np.column_stack([lon, lat])
    others = np.column_stack([to_lon, to_lat])
    origin = np.median(points, axis=0)
    p, q = points - origin, others - origin
    # Since |p - q|^2 = |p|^2 + |q|^2 - 2 p.q, one matrix product gives all squared distances.
    left = np.column_stack([np.ones(len(q)), (q * q).sum(axis=1), q])
    right = np.vstack([(p * p).sum(axis=1), np.ones(len(p)), -2 * p.T])

    sums = np.zeros(len(p))
    batch_size = max(_DISTANCE_BATCH_SIZE // len(p), 1)
    for start in range(0, len(q), batch_size):
        batch = slice(start, start + batch_size)
        sq_distances = left[batch] @ right
        # Recompute nearly coincident pairs directly to avoid catastrophic cancellation.
        rows, columns = np.divmod(
            np.flatnonzero(sq_distances < 1e-5 * left[batch, 1:2]), len(p)
        )
        sq_distances[rows, columns] = np.square(
            others[start + rows] - points[columns]
        ).sum(axis=1)
        sums += weights[batch] @ np.sqrt(sq_distances, out=sq_distances)
    return sums


class Grid(NamedTuple):
    """Chebyshev nodes over a bounding box, with the Lagrange basis evaluated at each point."""

    lon: np.ndarray
    lat: np.ndarray
    lon_shares: np.ndarray
    lat_shares: np.ndarray

    @classmethod
    def over(cls, lon: np.ndarray, lat: np.ndarray) -> "Grid":
        """Build a grid over the bounding box of the given points."""
        (columns, lon_basis), (rows, lat_basis) = _chebyshev_nodes_and_basis(
            lon
        ), _chebyshev_nodes_and_basis(lat)
        node_lon = np.repeat(columns, _GRID_SIDE)
        node_lat = np.tile(rows, _GRID_SIDE)
        return cls(node_lon, node_lat, lon_basis, lat_basis)

    def gather(self, weights: np.ndarray) -> np.ndarray:
        """Convert point weights to node weights that approximate them in the far field."""
        return ((self.lon_shares.T * weights) @ self.lat_shares).ravel()

    def interpolate(self, values: np.ndarray) -> np.ndarray:
        """Interpolate a smooth function at the points from its values at the nodes."""
        return (self.lon_shares @ values.reshape(_GRID_SIDE, -1) * self.lat_shares).sum(
            axis=1
        )


def _chebyshev_nodes_and_basis(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    midpoint = (values.max() + values.min()) / 2
    half_width = np.ptp(values) / 2
    scaled = np.clip((values - midpoint) / (half_width or 1), -1, 1)
    return (
        midpoint + half_width * _NODES,
        chebvander(scaled, _GRID_SIDE - 1) @ _TO_LAGRANGE,
    )
