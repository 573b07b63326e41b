"""Exact Jaccard similarity join that recursively splits oversized regions around pivots.

Follows the recursive partitioning of Quickjoin and MRSimJoin (Jacox and Samet, 2008; Silva and
Reed, 2012). An oversized region is split into the Voronoi cells of sampled pivots. Each cell
becomes a new region, as does the *window* along each cell boundary: by the triangle inequality, if
two similar sets fall in different cells, each is at most twice the join radius farther from the
other's pivot than from its own.

A *link* is a pair of sets that meets the similarity threshold. *Members* are rows of ``region``,
``set_id`` and the bitmask ``met``. Two members whose ``met`` masks share a bit are compared in
another region, so every link is found exactly once.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_and,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brontide.llm.batches import run_start_mask
from brontide.llm.frames import Store
from brontide.operators.ordering import top_per_group

# Widens windows to absorb floating-point error in distances. Links use exact integer arithmetic.
TOLERANCE = 1e-9
# The low bits of ``met`` are reserved for the caller; each split uses two more.
RESERVED_BITS = 2

_MAX_SPLITS = (63 - RESERVED_BITS) // 2
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and per-task size limits for the join."""

    similarity: Fraction
    region_sets: int = 1_024
    region_shingles: int = 2_000_000
    pivots_per_split: int = 8

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.similarity)

    def may_lack(self, size: Column) -> Column:
        """Return how many of a set's ``size`` shingles can be missing from a linked set."""
        max_distance = 1 - self.similarity
        return floor(
            size.cast("bigint") * max_distance.numerator / max_distance.denominator
        )


def with_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` between the sets identified by ``set_id`` and ``pivot``."""
    member_sets = sets.select("set_id", "shingles")
    pivot_sets = member_sets.toDF("pivot", "pivot_shingles")
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles"))
    total_size = F.size("shingles") + F.size("pivot_shingles")
    return (
        pairs.join(member_sets, "set_id")
        .join(pivot_sets, "pivot")
        .select(
            *pairs.columns, intersection_size.alias("shared"), total_size.alias("sizes")
        )
        .select(*pairs.columns, expr("1 - shared / (sizes - shared)").alias("distance"))
    )


def join_regions(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Run the similarity join within each region, without emitting individual pairs.

    Returns one row per linked set and region: ``set_id``, a representative of its connected
    component (``reaches``), and its number of ``links``, weighted by each neighbor's ``copies``.
    """
    leaf_members = []
    for level in range(_MAX_SPLITS + 1):
        members = store(members)
        regions = store(
            _active_regions(members, settings, may_split=level < _MAX_SPLITS)
        )
        leaf_members.append(
            members.join(regions.filter("NOT crowded"), "region", "left_semi")
        )
        oversized_regions = regions.filter("crowded")
        if oversized_regions.isEmpty():
            break
        members = store(members.join(oversized_regions, "region", "left_semi"))
        # Materialize the pivots; otherwise AQE cannot spread one region's join across tasks.
        pairs = members.join(store(_sample_pivots(members, settings)), "region")
        members = _split(with_distances(pairs, sets), settings, level)

    def join_group(region: pa.Table) -> pa.Table:
        return _join_region(region, settings.similarity)

    return (
        reduce(DataFrame.unionByName, leaf_members)
        .select("region", "set_id", "met")
        .join(sets.select("set_id", "copies", "shingles"), "set_id")
        .groupBy("region")
        .applyInArrow(join_group, "set_id bigint, reaches bigint, links bigint")
    )


def _active_regions(
    members: DataFrame, settings: JoinSettings, may_split: bool
) -> DataFrame:
    """Return regions with pairs to compare, flagging those that need a split as ``crowded``."""
    count = F.count("*")
    too_large = (count > settings.region_sets) | (
        F.sum("size") > settings.region_shingles
    )
    needs_split = too_large & (count > settings.pivots_per_split) & lit(may_split)
    return (
        members.groupBy("region")
        .agg(
            ((count > 1) & (bit_and("met") == 0)).alias("open"),
            needs_split.alias("crowded"),
        )
        .filter("open")
    )


def _sample_pivots(members: DataFrame, settings: JoinSettings) -> DataFrame:
    hash_order = [xxhash64("set_id", "region"), "set_id"]
    sampled = top_per_group(
        members, ["region"], hash_order, settings.pivots_per_split, "cell"
    )
    return sampled.select("region", "cell", col("set_id").alias("pivot"))


def _split(distances: DataFrame, settings: JoinSettings, level: int) -> DataFrame:
    """Assign each member to its nearest pivot's cell and replicate it to its boundary windows.

    Pivots within one radius of the minimum distance count as tied, and ties are broken by hash.
    Windows are one radius wider to compensate. This spreads out near-duplicates, which would
    otherwise all be assigned to the same pivot.
    """
    sorted_pivots = sort_array(collect_list(struct("distance", "cell"))).alias("pivots")
    members = distances.groupBy("region", "set_id", "size", "met").agg(sorted_pivots)
    min_distance = col("pivots")[0]["distance"]
    tied = F.filter(
        "pivots", lambda pivot: pivot["distance"] <= min_distance + settings.radius
    )
    idx = pmod(xxhash64("region", "set_id"), F.size(tied)).cast("int")
    assigned = members.withColumn("home", get(tied, idx)).withColumn(
        "other", explode("pivots")
    )

    home = col("home.cell")
    other = col("other.cell")
    in_window = (
        col("other.distance") - col("home.distance") <= 3 * settings.radius + TOLERANCE
    )
    low_bit = 1 << RESERVED_BITS + 2 * level
    side_bit = when(home < other, low_bit).when(home > other, 2 * low_bit).otherwise(0)
    return assigned.filter(in_window).select(
        concat_ws("/", "region", least(home, other), greatest(home, other)).alias(
            "region"
        ),
        "set_id",
        "size",
        (col("met") + side_bit).alias("met"),
    )


def _join_region(region: pa.Table, similarity: Fraction) -> pa.Table:
    ids, met, copies = (region[name].to_numpy() for name in ("set_id", "met", "copies"))
    sets = region["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy()
    intersection_sizes = _intersection_sizes(sets)
    union_sizes = sizes[:, None] - intersection_sizes + sizes
    adjacency = (
        similarity.denominator * intersection_sizes
        >= similarity.numerator * union_sizes
    )
    adjacency &= met[:, None] & met == 0
    np.fill_diagonal(adjacency, False)

    labels, prev_labels = np.arange(len(ids)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(
            labels, prev_labels, np.where(adjacency, prev_labels, len(ids)).min(axis=1)
        )
        labels = labels[labels]
    has_links = adjacency.any(axis=1)
    links = adjacency[has_links] @ copies
    return pa.table(
        {"set_id": ids[has_links], "reaches": ids[labels[has_links]], "links": links}
    )


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only off-diagonal entries are valid, because shingles unique to one set are skipped.
    """
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    row_idx = pc.list_parent_indices(sets).to_numpy()[order[is_repeated]]
    col_idx = np.cumsum(is_first[is_repeated]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_cols = int(col_idx.max(initial=-1)) + 1
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), min(chunk_size, n_cols - start)), np.float32)
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
