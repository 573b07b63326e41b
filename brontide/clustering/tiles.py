"""Partition clusters into spatial tiles and build a multi-resolution tree over them."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, size

from brontide.clustering.arrays import arrow_schema, map_array_groups
from brontide.clustering.distances import GRID_POINTS, Grid
from brontide.functions.geometry import z_order
from brontide.functions.values import integer_divide
from brontide.intermediates import checkpoint
from brontide.operators.ordering import number_sorted_rows

TILE_POINTS = 1_024
CLUSTER_KEY = ["group_id", "cluster_no"]
NODE_KEY = ["level", "node"]

_FAN_OUT = 4
# Stop adding tree levels once every cluster has at most this many top-level nodes.
_TOP_NODES = 16

_COMMON_FIELDS = (
    "group_id bigint, cluster_no bigint, points bigint, lon array<double>, lat array<double>, "
    "box struct<west: double, east: double, south: double, north: double>"
)
_TILE_SCHEMA = f"{_COMMON_FIELDS}, ids array<bigint>"
_NODE_SCHEMA = (
    f"{_COMMON_FIELDS}, weight array<double>, node bigint, children array<bigint>"
)


def build_tiles(points: DataFrame, tile_points: int = TILE_POINTS) -> DataFrame:
    """Pack ``group_id, cluster_no, id, lon, lat`` rows into tiles numbered to preserve locality."""
    schema = arrow_schema(_TILE_SCHEMA)

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, cluster, ids, lon, lat = (
                column.to_numpy() for column in batch.columns
            )
            boundaries = np.flatnonzero(np.diff(group) | np.diff(cluster)) + 1
            tiles = [
                {
                    "group_id": group[indices[0]],
                    "cluster_no": cluster[indices[0]],
                    "points": len(tile),
                }
                | {"ids": ids[tile], "lon": lon[tile], "lat": lat[tile]}
                | {"box": _bounding_box(lon[tile], lat[tile])}
                for indices in np.split(np.arange(len(ids)), boundaries)
                for tile in _split_points(
                    indices, lon, lat, math.ceil(len(indices) / tile_points)
                )
            ]
            yield pa.RecordBatch.from_pylist(tiles, schema)

    with_z_order = points.withColumn("curve", z_order(col("lon"), col("lat")))
    ordered = with_z_order.orderBy(*CLUSTER_KEY, "curve", "id").select(
        *CLUSTER_KEY, "id", "lon", "lat"
    )
    return number_sorted_rows(
        ordered.mapInArrow(split_into_tiles, _TILE_SCHEMA), "tile"
    )


def _split_points(
    indices: np.ndarray, lon: np.ndarray, lat: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Recursively split points into near-equal parts along the axis with the larger range."""
    if num_parts == 1:
        return [indices]
    split_coords = max(lon[indices], lat[indices], key=np.ptp)
    half = num_parts // 2
    left, right = np.split(
        indices[split_coords.argsort()], [len(indices) * half // num_parts]
    )
    return _split_points(left, lon, lat, half) + _split_points(
        right, lon, lat, num_parts - half
    )


def _bounding_box(lon: np.ndarray, lat: np.ndarray) -> dict[str, float]:
    return {
        "west": lon.min(),
        "east": lon.max(),
        "south": lat.min(),
        "north": lat.max(),
    }


def build_tree(tiles: DataFrame) -> tuple[DataFrame, int]:
    """Build a tree for each cluster and return all nodes and the top ``level``.

    Level 0 contains the original tiles. Each higher node lists its ``children`` and represents all
    descendant points with at most one grid of weighted proxy points.
    """
    ones = array_repeat(lit(1.0), size("lon"))
    levels = [
        tiles.drop("ids").withColumnRenamed("tile", "node").withColumn("weight", ones)
    ]
    max_nodes = tiles.groupBy(CLUSTER_KEY).count().agg(F.max("count")).first()[0] or 0
    fan_out = 1
    while max_nodes > _TOP_NODES:
        children = levels[-1].withColumn("parent", integer_divide(col("node"), fan_out))
        parents = map_array_groups(
            children, [*CLUSTER_KEY, "parent"], _merge_nodes, _NODE_SCHEMA
        )
        levels.append(checkpoint(parents))
        max_nodes = (max_nodes - 2) // fan_out + 2
        fan_out = _FAN_OUT
    numbered = (
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    tree = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered
    )
    return tree, len(levels) - 1


def _merge_nodes(nodes: Iterator[dict]) -> Iterator[dict]:
    children = list(nodes)
    lon, lat, weight = concat_node_points(children)
    box = _bounding_box(
        np.array(
            [child["box"][edge] for child in children for edge in ("west", "east")]
        ),
        np.array(
            [child["box"][edge] for child in children for edge in ("south", "north")]
        ),
    )
    if len(weight) > GRID_POINTS:
        grid = Grid.over(lon, lat)
        lon = grid.lon
        lat = grid.lat
        weight = grid.gather(weight)
    yield children[0] | {
        "node": children[0]["parent"],
        "children": [child["node"] for child in children],
        "points": sum(child["points"] for child in children),
        "box": box,
        "lon": lon,
        "lat": lat,
        "weight": weight,
    }


def concat_node_points(nodes: list[dict]) -> tuple[np.ndarray, ...]:
    """Concatenate the longitudes, latitudes and weights of the given nodes."""
    fields = ("lon", "lat", "weight")
    return tuple(np.concatenate([node[field] for node in nodes]) for field in fields)
