"""Link clusters in consecutive frames into storm tracks.

Clusters are matched by the spatial overlap of their flashes rather than by their centres. A centre
jumps when k-means merges or splits two storms, whereas the footprint barely moves in an hour.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    desc,
    floor,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    timestamp_diff,
    when,
)

from brontide.intermediates import checkpoint

FRAME_LENGTH = timedelta(hours=1)

_NODE_KEY = ["hour_start", "cluster"]


def build_storm_tracks(
    labelled: DataFrame, cell_degrees: float = 3.0, min_overlap: float = 0.2
) -> DataFrame:
    """Return one row per frame and cluster, with its assigned track.

    ``labelled`` contains points with their frame's ``hour_start`` and their ``cluster`` label. Two
    clusters an hour apart are linked if at least ``min_overlap`` of their flashes lie in the same
    grid cells. A track continues when a link is the strongest for both the parent and the child.

    ``origin`` is ``birth`` with no parents, ``merge`` with several, ``split`` if the only parent
    has other children, and ``continuation`` otherwise. Similarly, ``fate`` is ``end``, ``split``,
    ``merge`` or ``continuation``. ``track_id`` combines the hour and number of the first cluster.
    """
    cells = checkpoint(
        labelled.groupBy(
            *_NODE_KEY,
            floor(col("lon") / cell_degrees).alias("cell_lon"),
            floor(col("lat") / cell_degrees).alias("cell_lat"),
        ).agg(
            count("*").alias("points"),
            F.sum("lon").alias("lon"),
            F.sum("lat").alias("lat"),
        )
    )
    clusters = cells.groupBy(*_NODE_KEY).agg(
        F.sum("points").alias("points"),
        (F.sum("lon") / F.sum("points")).alias("centre_lon"),
        (F.sum("lat") / F.sum("points")).alias("centre_lat"),
    )
    links = checkpoint(_link_parent_clusters(cells, min_overlap))
    incoming = links.groupBy(*_NODE_KEY).agg(
        sort_array(collect_list("parent")).alias("parents"),
        when(count("*") > 1, "merge")
        .when(F.max("links_out") > 1, "split")
        .otherwise("continuation")
        .alias("origin"),
    )
    outgoing = links.groupBy(
        (col("hour_start") - FRAME_LENGTH).alias("hour_start"),
        col("parent").alias("cluster"),
    ).agg(
        sort_array(collect_list("cluster")).alias("children"),
        when(count("*") > 1, "split")
        .when(F.max("links_in") > 1, "merge")
        .otherwise("continuation")
        .alias("fate"),
    )

    root = coalesce("root", struct(*_NODE_KEY))
    empty_array = array().cast("array<int>")
    return (
        clusters.join(incoming, _NODE_KEY, "left")
        .join(outgoing, _NODE_KEY, "left")
        .join(_find_track_roots(links.filter("continues")), _NODE_KEY, "left")
        .select(
            *_NODE_KEY,
            concat_ws(
                "/", date_format(root["hour_start"], "yyyy-MM-dd'T'HH"), root["cluster"]
            ).alias("track_id"),
            (timestamp_diff("hour", root["hour_start"], "hour_start") + 1).alias(
                "track_step"
            ),
            "points",
            "centre_lon",
            "centre_lat",
            coalesce("origin", lit("birth")).alias("origin"),
            coalesce("fate", lit("end")).alias("fate"),
            coalesce("parents", empty_array).alias("parents"),
            coalesce("children", empty_array).alias("children"),
        )
    )


def _link_parent_clusters(cells: DataFrame, min_overlap: float) -> DataFrame:
    """Link each cluster to every overlapping ``parent`` in the previous frame.

    The join produces at most k * k rows per grid cell and frame.
    """
    share = col("points") / F.sum("points").over(Window.partitionBy(*_NODE_KEY))
    current = cells.select(*_NODE_KEY, "cell_lon", "cell_lat", share.alias("share"))
    previous = current.withColumn(
        "hour_start", col("hour_start") + FRAME_LENGTH
    ).withColumnsRenamed({"cluster": "parent", "share": "parent_share"})
    by_child = Window.partitionBy(*_NODE_KEY)
    by_parent = Window.partitionBy("hour_start", "parent")
    is_best_parent = row_number().over(by_child.orderBy(desc("overlap"), "parent")) == 1
    is_best_child = (
        row_number().over(by_parent.orderBy(desc("overlap"), "cluster")) == 1
    )
    return (
        current.join(previous, ["hour_start", "cell_lon", "cell_lat"])
        .groupBy(*_NODE_KEY, "parent")
        .agg(F.round(F.sum(least("share", "parent_share")), 9).alias("overlap"))
        .filter(col("overlap") >= min_overlap)
        .repartition("hour_start")
        .select(
            *_NODE_KEY,
            "parent",
            count("*").over(by_child).alias("links_in"),
            count("*").over(by_parent).alias("links_out"),
            (is_best_parent & is_best_child).alias("continues"),
        )
    )


def _find_track_roots(links: DataFrame) -> DataFrame:
    """Find the first cluster in each continuing cluster's track.

    Uses pointer jumping, so a track of n frames requires O(log n) joins.
    """
    parent = struct(
        (col("hour_start") - FRAME_LENGTH).alias("hour_start"),
        col("parent").alias("cluster"),
    )
    pointers = links.select(struct(*_NODE_KEY).alias("node"), parent.alias("root"))
    while True:
        ancestors = pointers.select(
            col("node").alias("root"), col("root").alias("further")
        )
        joined = checkpoint(pointers.join(ancestors, "root", "left"))
        pointers = joined.select("node", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return pointers.select("node.*", "root")
