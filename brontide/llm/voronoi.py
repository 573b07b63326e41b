"""Partition a Jaccard space into Voronoi regions around pivots, with windows at the boundaries.

Unrelated texts are all at a distance of about 1 from each other. A few random pivots would be
equidistant from every set, and each window would contain the whole corpus. Instead, every
neighbourhood gets a pivot, and an inverted index provides the candidate pivots for each set.

The index uses prefix filtering: each set is indexed by its rarest shingles, one more than a linked
set may lack. Two linked sets therefore always share an index *key*, and a region is a candidate for
a set only if one of its members shares a key with that set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from brontide.llm.frames import Store
from brontide.llm.regions import TOLERANCE, JoinSettings, join_regions, with_distances

_VISITOR, _IN_CORE = 1, 2


def metric_join(sets: DataFrame, settings: JoinSettings, store: Store) -> DataFrame:
    """Run an exact similarity join on distinct ``sets`` (``set_id``, ``copies``, ``shingles``).

    The output has the format of :func:`~brontide.llm.regions.join_regions` and may contain several
    rows per set.
    """
    index = store(_build_key_index(sets, settings, store))
    pivots = index.groupBy("set_id").agg(
        F.max(struct("holders", "leader"))["leader"]["set_id"]
    )
    nearest = F.min(struct("distance", "pivot")).alias("nearest")
    assignments = store(
        with_distances(
            _neighbour_pivots(index, pivots.toDF("set_id", "pivot"), store), sets
        )
        .groupBy("set_id", "size", "copies")
        .agg(nearest)
        .select("set_id", "size", "copies", "nearest.*")
        # Two sets within half the radius of a pivot are always linked, so they need no comparison.
        .withColumn("in_core", col("distance") <= settings.radius / 2 - TOLERANCE)
    )
    regions = store(
        assignments.groupBy("pivot").agg(
            F.max("distance").alias("extent"),
            struct(count("*").alias("sets"), "pivot").alias("rank"),
            F.sum(when(col("in_core"), col("copies"))).alias("core_copies"),
        )
    )
    assigned_sets = store(assignments.join(regions, "pivot"))
    members = assigned_sets.withColumn(
        "met", col("in_core").cast("int") * _IN_CORE
    ).unionByName(
        _replicate_boundary_sets(assigned_sets, regions, index, sets, settings, store),
        allowMissingColumns=True,
    )
    region_members = members.select(
        col("pivot").cast("string").alias("region"),
        "set_id",
        "size",
        col("met").cast("bigint"),
    )
    core_links = assigned_sets.filter("in_core AND core_copies > copies").selectExpr(
        "set_id", "pivot AS reaches", "core_copies - copies AS links"
    )
    return join_regions(region_members, sets, settings, store).unionByName(core_links)


def _build_key_index(
    sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Index each set by its shared keys, with each key's set count (``holders``) and ``leader``.

    A key's leader is its most representative set: the one with the fewest shingles unique to it.
    Each set proposes the leader of its most frequent key as a pivot, so a cluster of near-duplicates
    gets few pivots.
    """
    postings = sets.select("set_id", explode("shingles").alias("key"))
    shared_keys = store(postings.groupBy("key").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "key")))["key"].alias(
        "shared"
    )
    keys_by_set = (
        postings.join(shared_keys, "key")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(rarest_first)
        .join(sets.select("set_id", "copies", size("shingles").alias("size")), "set_id")
        .withColumn("own", col("size") - size("shared"))
    )
    # Shingles unique to a set are its rarest: they count towards the prefix but can never match.
    prefix_length = greatest(settings.may_lack(col("size")) + 1 - col("own"), lit(0))
    key = explode(F.slice("shared", 1, prefix_length.cast("int"))).alias("key")
    prefix_keys = store(keys_by_set.select("set_id", "size", "copies", "own", key))
    leader = F.max(struct((-col("own")).alias("typical"), "set_id")).alias("leader")
    key_stats = store(
        prefix_keys.groupBy("key").agg(count("*").alias("holders"), leader)
    )
    return prefix_keys.drop("own").join(key_stats.filter("holders > 1"), "key")


def _neighbour_pivots(
    index: DataFrame, set_pivots: DataFrame, store: Store
) -> DataFrame:
    """Pair each set with the pivots of all sets that share a key with it, including itself."""
    key_pivots = store(
        index.join(set_pivots, "set_id").select("key", "pivot").distinct()
    )
    return (
        index.join(key_pivots, "key")
        .select("set_id", "size", "copies", "pivot")
        .distinct()
    )


def _replicate_boundary_sets(
    assigned_sets: DataFrame,
    regions: DataFrame,
    index: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    store: Store,
) -> DataFrame:
    """Replicate boundary sets to the other regions whose windows contain them.

    By the triangle inequality, a set linked to a member of a region is no further from its pivot
    than the region's extent plus the radius. Sets are only replicated from smaller to larger regions.
    """
    own_ranks = assigned_sets.select("set_id", col("rank").alias("own_rank"))
    candidates = (
        _neighbour_pivots(index, assigned_sets.select("set_id", "pivot"), store)
        .join(own_ranks, "set_id")
        .join(regions, "pivot")
        .filter(col("rank") > col("own_rank"))
        .select("set_id", "size", "pivot", "extent")
    )
    in_window = col("distance") <= col("extent") + settings.radius + TOLERANCE
    return (
        with_distances(candidates, sets)
        .filter(in_window)
        .withColumn("met", lit(_VISITOR))
    )
