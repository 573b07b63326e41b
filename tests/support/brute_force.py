"""Simple, unoptimised, single-machine reference implementations of the library's algorithms."""

import math
import re
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd

from brontide.queries.sql import get_statement
from tests.support.compare import run_sql
from tests.support.netcdf_files import decode

_TIME_UNITS_PATTERN = re.compile(
    r"(days|hours|minutes|seconds|milliseconds|microseconds) since "
    r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?)"
)


@cache
def points_in(data_dir: str) -> pd.DataFrame:
    """Return the valid points sorted by timestamp, each with the start of its hourly window."""
    points = run_sql(get_statement("usable_points"), data_dir).to_pandas()
    points["hour_start"] = points.ts_date.dt.floor("h")
    return points.sort_values("ts_date", ignore_index=True)


def read_initial_centres(data_dir: str) -> dict[int, pd.DataFrame]:
    """Return the sorted initial centres for each restart, excluding non-finite coordinates."""
    query = (
        "SELECT * FROM start_centres WHERE isfinite(lon) AND isfinite(lat) ORDER BY ALL"
    )
    return dict(list(run_sql(query, data_dir).to_pandas().groupby("restart_no")))


def get_coordinates(df: pd.DataFrame, prefix: str = "") -> np.ndarray:
    return df[[f"{prefix}lon", f"{prefix}lat"]].to_numpy(float)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2


def sse(points: np.ndarray, centres: np.ndarray) -> float:
    return squared_distances(points, centres).min(axis=1).sum()


def run_lloyd(
    points: np.ndarray,
    initial_centres: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 0.0,
) -> tuple[np.ndarray, ...]:
    """Run Lloyd's k-means algorithm and return the final centres and labels."""
    centres = initial_centres.copy()
    labels = squared_distances(points, centres).argmin(axis=1)
    for _ in range(max_iterations):
        prev_centres = centres.copy()
        for cluster in np.unique(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
        prev_labels = labels
        labels = squared_distances(points, centres).argmin(axis=1)
        is_small_shift = (
            np.square(centres - prev_centres).sum()
            <= tolerance * points.var(axis=0).mean()
        )
        sse_reduction = np.square(centres - prev_centres)[prev_labels].sum()
        if (
            is_small_shift and sse_reduction <= tolerance * sse(points, prev_centres)
        ) or (prev_labels == labels).all():
            break
    return centres, labels


def best_sse(points: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the lowest sum of squared errors across several k-means++ restarts."""
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    rng, sse_values = np.random.default_rng(1), []
    for _ in range(restarts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        sse_values.append(sse(points, run_lloyd(points, centres)[0]))
    return min(sse_values)


def distance_sums(points: np.ndarray, membership: np.ndarray) -> np.ndarray:
    """Sum each point's distances to the members of each cluster (a column of ``membership``)."""
    chunks = np.array_split(points, math.ceil(len(points) / 16))
    return np.vstack(
        [np.sqrt(squared_distances(chunk, points)) @ membership for chunk in chunks]
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    sums = distance_sums(points, membership.astype(float))
    sizes = membership.sum(axis=0)
    n_other_members = membership @ sizes - 1
    a = sums[membership] / np.maximum(n_other_members, 1)
    b = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(n_other_members > 0, (b - a) / np.maximum(a, b), 0.0)


@cache
def granules_in(data_dir: str) -> list[dict]:
    """Return the archive's granule objects with ``status``, ``content`` and ``flashes`` added."""
    granules = run_sql(get_statement("granule_objects"), data_dir).to_pylist()
    for granule in granules:
        content = decode(granule["payload"] or b"")
        units_match = content and _TIME_UNITS_PATTERN.fullmatch(content[0])
        if units_match and len(set(map(len, content[1]))) == 1:
            flashes = [
                (_decode_flash_time(offset, *units_match.groups()), lon, lat, energy)
                for offset, lat, lon, energy in zip(*content[1])
            ]
            granule.update(
                status="sound", content=(content[0], *content[1]), flashes=flashes
            )
        else:
            status = "gone" if granule["payload"] is None else "damaged"
            granule.update(status=status, content=(None,) * 5, flashes=[])
    return granules


def _decode_flash_time(offset: float | None, unit: str, epoch: str) -> datetime | None:
    if offset is None or not math.isfinite(offset):
        return None
    try:
        micros = round(offset * (timedelta(**{unit: 1}) // timedelta(microseconds=1)))
        return datetime.fromisoformat(epoch) + timedelta(microseconds=micros)
    except OverflowError:
        return None
