"""Sum the distances from each point to the clusters of its group, without comparing all pairs.

In the far field, the points under a node of a cluster's tree are approximated by a small grid of
weighted proxy points, because distance is smooth there and interpolation is accurate to about
twelve digits (the barycentric Lagrange treecode of Wang, Krasny and Tlupova, 2020). Only
neighbouring tiles are compared pairwise. The cost is O(n log n), no points are sampled out, and no
row holds more than one tile.

Joins on bounding boxes select the nodes each tile needs before any coordinates are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    hypot,
    row_number,
    sqrt,
    var_pop,
    when,
)

from brontide.clustering.arrays import map_array_groups
from brontide.clustering.distances import GRID_POINTS, Grid, summed_distances
from brontide.clustering.tiles import (
    CLUSTER_KEY,
    NODE_KEY,
    build_tree,
    build_tiles,
    concat_node_points,
)
from brontide.functions.geometry import (
    min_box_distance,
    max_box_distance,
    box_size,
    point_box,
)
from brontide.functions.values import integer_divide
from brontide.intermediates import checkpoint, materialize

# Neighbouring tiles need mostly the same nodes, so each node is shuffled once per bundle of tiles.
_TILES_PER_BUNDLE = 16
# A bundle that needs more nodes than this is split into several pieces.
NODES_PER_PIECE = 512

_PIECE = ["bundle", "piece"]
_SUMS_SCHEMA = (
    "group_id bigint, cluster_no bigint, tile bigint, ids array<bigint>, "
    "other_cluster bigint, other_points bigint, sums array<double>"
)


def compute_distance_sums(points: DataFrame, tile_points: int) -> DataFrame:
    """Compute partial distance sums for rows of ``group_id, cluster_no, id, lon, lat``.

    Each output row holds the distance ``sums`` from the points ``ids`` of one ``tile`` to a subset
    of ``other_cluster`` with ``other_points`` points. Together, a tile's rows cover its own cluster
    and every other cluster that could be the nearest by mean distance to one of its points.
    """
    points = materialize(points)
    tiles = build_tiles(points, tile_points)
    tree, top_level = build_tree(tiles)
    interactions = _find_covering_nodes(
        _find_candidate_clusters(tiles, points), tree, top_level
    )

    bundle = integer_divide(col("tile"), _TILES_PER_BUNDLE)
    node_rank = row_number().over(
        Window.partitionBy("bundle").orderBy(*CLUSTER_KEY, *NODE_KEY)
    )
    bundle_nodes = checkpoint(
        interactions.groupBy(bundle.alias("bundle"), *CLUSTER_KEY, *NODE_KEY)
        .agg(
            collect_list(when(~col("is_far"), col("tile"))).alias("near"),
            collect_list(when(col("is_far"), col("tile"))).alias("far"),
        )
        .withColumn("piece", integer_divide(node_rank, NODES_PER_PIECE))
    )
    sources = bundle_nodes.join(
        tree.drop("box", "children").hint("merge"), CLUSTER_KEY + NODE_KEY
    )
    targets = tiles.withColumn("bundle", bundle).join(
        bundle_nodes.select(_PIECE).distinct(), "bundle"
    )
    combined = targets.drop("box").unionByName(sources, allowMissingColumns=True)
    return map_array_groups(combined, _PIECE, _sum_piece_distances, _SUMS_SCHEMA)


def _find_candidate_clusters(tiles: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each ``tile`` and its ``target`` box with its own and its candidate nearest clusters.

    The mean distance to a cluster is at least the distance to the cluster's centroid, and at most
    the root mean square distance. These bounds prune most clusters without any loss of accuracy.
    """
    cluster_stats = points.groupBy(CLUSTER_KEY).agg(
        point_box(avg("lon"), avg("lat")).alias("mean"),
        sqrt(var_pop("lon") + var_pop("lat")).alias("spread"),
    )
    target = col("target")
    mean = col("mean")
    is_own_cluster = col("cluster_no") == col("own")
    upper_bound = when(~is_own_cluster, hypot(max_box_distance(target, mean), "spread"))
    return (
        tiles.select(
            "group_id", "tile", tiles.cluster_no.alias("own"), tiles.box.alias("target")
        )
        .join(cluster_stats, "group_id")
        .withColumn("bound", F.min(upper_bound).over(Window.partitionBy("tile")))
        .filter(is_own_cluster | (min_box_distance(target, mean) <= col("bound")))
        .select("tile", "target", *CLUSTER_KEY)
    )


def _find_covering_nodes(
    candidates: DataFrame, tree: DataFrame, top_level: int
) -> DataFrame:
    """Pair each tile with the coarsest nodes that together cover each candidate cluster."""
    node_metadata = tree.drop("lon", "lat", "weight")
    is_admissible = (col("points") <= GRID_POINTS) | _is_well_separated("box", "target")
    frontier = candidates.join(
        node_metadata.filter(col("level") == top_level), CLUSTER_KEY
    )
    accepted = []
    for level in reversed(range(top_level)):
        frontier = checkpoint(frontier)
        accepted.append(frontier.filter(is_admissible))
        children = explode("children").alias("node")
        expanded = frontier.filter(~is_admissible).select(*candidates.columns, children)
        frontier = expanded.join(
            node_metadata.filter(col("level") == level), [*CLUSTER_KEY, "node"]
        )
    interactions = reduce(DataFrame.unionByName, [*accepted, frontier])
    return interactions.select(
        "tile",
        *CLUSTER_KEY,
        *NODE_KEY,
        _is_well_separated("target", "box").alias("is_far")
    )


def _is_well_separated(box_col: str, other_box_col: str) -> Column:
    """Check whether a box is at least its own size from another, so a grid can approximate it."""
    return min_box_distance(col(box_col), col(other_box_col)) >= box_size(col(box_col))


def _sum_piece_distances(rows: Iterator[dict]) -> Iterator[dict]:
    tiles = {}
    interactions = defaultdict(lambda: {"near": [], "far": []})
    for row in rows:
        if row["tile"] is not None:
            tiles[row["tile"]] = row
            continue
        for kind in ("near", "far"):
            for tile in row[kind]:
                interactions[tile, row["cluster_no"]][kind].append(row)
    for (tile, cluster), nodes in interactions.items():
        num_points = sum(node["points"] for node in nodes["near"] + nodes["far"])
        sums = _sum_tile_distances(tiles[tile]["lon"], tiles[tile]["lat"], **nodes)
        yield tiles[tile] | {
            "other_cluster": cluster,
            "other_points": num_points,
            "sums": sums,
        }


def _sum_tile_distances(
    lon: np.ndarray, lat: np.ndarray, near: list[dict], far: list[dict]
) -> np.ndarray:
    if not far or len(lon) <= GRID_POINTS:
        return summed_distances(lon, lat, *concat_node_points(near + far))
    grid = Grid.over(lon, lat)
    sums = grid.interpolate(
        summed_distances(grid.lon, grid.lat, *concat_node_points(far))
    )
    return (
        sums + summed_distances(lon, lat, *concat_node_points(near)) if near else sums
    )
