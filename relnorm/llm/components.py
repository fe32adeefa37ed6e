"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relnorm.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Links (node, to) regrouped so that each node's neighbours meet at its smallest neighbour.

    One step looks at larger neighbours, the next at smaller ones; repeated, every component
    becomes a star around its smallest node. Windows find the smallest neighbour in the same
    shuffle that brings the neighbours together.
    """
    least = F.min("to").over(Window.partitionBy("node"))
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to"))).withColumn("least", least)
    outward = both.where("to > node").select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
    inward = outward.withColumn("least", least)
    moved = F.array(*(F.struct(F.col(end).alias("node"), F.col("least").alias("to")) for end in ("node", "to")))
    return inward.select(F.inline(moved)).where("node > to").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named after its smallest node.

    `links` has the columns node and to, of one type that orders. The number of rounds grows
    with the logarithm of the longest chain, and each is checkpointed.
    """
    links = links.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).where("node > to").distinct()
    state = F.struct(F.count("*").alias("rows"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")).alias("digest"))
    links = materialize(links)
    before, after = None, links.select(state).first()
    while before != after:
        links = materialize(_nearest(links))
        before, after = after, links.select(state).first()
    return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())


def with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """What `connected_components` would give for the links that led to `groups` and for these (node, to).

    Only the components that the new links touch are worked out again, each as one node.
    """
    for end in ("node", "to"):
        placed = groups.select(F.col("node").alias(end), F.col("component").alias("_group"))
        links = links.join(placed, end, "left").withColumn(end, F.coalesce("_group", end)).drop("_group")
    moved = connected_components(links).toDF("component", "_to")
    new = moved.select(F.col("component").alias("node"), "component").join(groups, "node", "left_anti")
    return groups.union(new).join(moved, "component", "left").select("node", F.coalesce("_to", "component").alias("component"))
