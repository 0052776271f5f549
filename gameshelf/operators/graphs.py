"""Resolve link chains and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from gameshelf.operators.joins import join_aggregate
from gameshelf.scratch import stage


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``next`` links, one per node, to a terminal node with no outgoing link.

    Adds ``end`` and ``hops``, both null where the links form or enter a cycle. Uses pointer
    jumping, which doubles the distance covered on each iteration. Once an iteration resolves no
    new nodes, all remaining nodes are in a cycle or lead into one.
    """
    paths = stage(
        links.select(
            "node",
            "next",
            col("next").alias("end"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    unresolved_count = paths.count()
    while unresolved_count:
        paths = stage(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node", "next", "if(ended, end, NULL) AS end", "if(ended, hops, NULL) AS hops"
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    targets = paths.select(
        col("node").alias("end"), struct("end", "hops", "ended").alias("on")
    )
    return join_aggregate(paths, targets, "end", how="left").select(
        "node",
        "next",
        coalesce("on.end", "end").alias("end"),
        (col("hops") + zeroifnull("on.hops")).alias("hops"),
        coalesce("on.ended", lit(True)).alias("ended"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its component's smallest node.

    That node is returned as ``root``; roots have no row of their own. Implements the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and no adjacency lists are collected.
    """
    src, dst = edges.columns
    edges = stage(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, "low", how="left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _smallest_neighbours(edges), "high")
    new_high = expr("if(low = smallest, high, low)")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
