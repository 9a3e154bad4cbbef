"""Connected components. Edges are staged after each iteration, so a lost executor costs at most one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.sources.workspace import restage, stage


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph of undirected ``(a, b)`` edges.

    Returns each ``node`` with its ``component`` (the smallest node ID in it) and the component's ``size``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They converge in few iterations even
    for long chains, never increase the edge count, and need only a minimum per node, not its adjacency list.
    """
    oriented_edges = undirected_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    )
    edges = stage(
        oriented_edges.filter(col("node") != col("lower")).distinct(), "components"
    )
    while not _is_star_forest(edges):
        edges = restage(edges, _small_star(_large_star(edges)), "components")

    sizes = edges.groupBy("lower").agg((count("*") + 1).alias("size"))
    members = lookup_join(edges, sizes, "lower").unionByName(
        sizes.withColumn("node", col("lower"))
    )
    return members.select("node", col("lower").alias("component"), "size")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, "lower", "left").select(
        "node", coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    edges_with_min = lookup_join(edges, _min_neighbours(edges), "node")
    return edges_with_min.select(
        node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("edges")
    )
    return degrees.filter((col("is_upper") == 1) & (col("edges") > 1)).isEmpty()
