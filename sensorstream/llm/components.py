"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it reaches.

    ``links`` holds pairs ``a, b`` of ids in either order; repeats, pairs with a
    null and pairs of a node with itself are allowed and change nothing.
    Returns ``node, component`` for every node with a link to another.

    A distributed union-find: each node points to a smaller one, and every round
    hooks a node's neighbours to the smallest among them, first the larger and
    then the smaller neighbours, until each node points straight to its root.
    The rounds grow with the logarithm of the longest chain.  Minima are written
    to the shared folder before they are joined back, so that Spark can measure
    them and split a node with very many links over tasks.
    """
    parents = materialize(_hooks(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))), "links")
    state = None
    while (now := _state(parents)) != state:
        state = now
        both = parents.unionByName(parents.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        larger = materialize(_hooks(_hook(both, both, F.col("parent") > F.col("node"))), "links")
        parents = materialize(_hooks(_hook(larger, larger, F.lit(True), keep_own=True)), "links")
    return parents.select("node", F.col("parent").alias("component"))


def _hooks(pairs: DataFrame) -> DataFrame:
    return pairs.where("node > parent").distinct()


def _hook(pairs: DataFrame, neighbours: DataFrame, which, keep_own: bool = False) -> DataFrame:
    """Point the chosen neighbours of every node to the smallest neighbour (or the node, if smaller)."""
    smallest = neighbours.groupBy("node").agg(F.min("parent").alias("smallest"))
    smallest = materialize(smallest.select("node", F.least("node", "smallest").alias("smallest")), "links")
    hooked = pairs.where(which).join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    own = smallest.select("node", F.col("smallest").alias("parent"))
    return hooked.unionByName(own) if keep_own else hooked


def _state(parents: DataFrame) -> tuple:
    """Number and checksum of the pairs: equal only when a round changed nothing."""
    return tuple(parents.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
