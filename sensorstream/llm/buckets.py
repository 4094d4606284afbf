"""Band buckets: where nodes that may be similar meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstream.session import materialize


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Members of every bucket that holds more than one node.

    ``bands`` has ``node, band``.  Returns ``band, node, pivot``, where the pivot
    is the bucket's smallest node, with which the others can be compared first.
    """
    bucket = Window.partitionBy("band")
    members = bands.select("band", "node", F.min("node").over(bucket).alias("pivot"), F.max("node").over(bucket).alias("last"))
    return materialize(members.where("pivot < last").drop("last"), "buckets")


def between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets whose nodes are not all in one group.

    ``groups`` has ``node, component``; other nodes are groups of their own.
    Returns ``band, node, group_id``.  A pair of one bucket with different
    groups is all that is left to compare once the pivots are done.
    """
    placed = members.select("band", "node").join(groups, "node", "left")
    placed = materialize(placed.select("band", "node", F.coalesce("component", "node").alias("group_id")), "buckets")
    mixed = placed.groupBy("band").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    return placed.join(materialize(mixed.select("band"), "buckets"), "band", "left_semi")
