"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from tallyword.llm.steps import stored
from tallyword.operators.joins import join_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, parent) rows for a two-column edge list, where parent is the smallest id in the node's component.

    Root nodes have no row of their own. The result is itself an edge list, so more edges can be added to it.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = stored(edges.filter("node != parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_large_star(edges), "links")
        if _is_star_forest(edges):
            break
        edges = stored(_small_star(edges), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.min("is_parent").alias("only_parent"), count("*").alias("degree")
    )
    return node_stats.filter("only_parent = 0 AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min(edges["parent"]).alias("lowest")
    )
    return join_lookup(
        edges, stored(min_neighbours, "lowest-neighbours"), join_key, "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it has a smaller one."""
    joined = _with_min_neighbour(edges, "parent")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = _with_min_neighbour(edges, "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
