"""Fully distributed connected components using star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from brontide.llm.frames import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the smallest node in the component and has no output row. Chains converge in a
    logarithmic number of iterations. Adjacency lists are never collected: each node's minimum
    neighbour is aggregated and materialized before the join so that adaptive query execution can
    split the skewed partitions of high-degree nodes.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = store(oriented_edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        # Large-star links a node's larger neighbours to its minimum neighbour; small-star then
        # does the same for the node itself and its smaller neighbours.
        min_neighbours = _min_neighbours(edges, store).withColumnRenamed("node", "root")
        large_star = edges.join(min_neighbours, "root", "left").withColumn(
            "root", coalesce("least", "root")
        )
        edges = store(large_star.select("node", "root"))
        joined = edges.join(_min_neighbours(edges, store), "node")
        small_star = joined.select(explode(array("node", "root")), "least").toDF(
            "node", "root"
        )
        edges = store(small_star.filter("node <> root").distinct())
    return edges


def _min_neighbours(edges: DataFrame, store: Store) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
