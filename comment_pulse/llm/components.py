"""Connected components of a link table, by rounds of aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comment_pulse.llm.storage import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node that it knows of."""
    if larger_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = links.join(smallest, "a")
    moved = near.where("b > a") if larger_only else near
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def component_of(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (a, b): node and component, its
    smallest node.  Nodes are of any orderable type; no link gives no row.

    Each round moves links towards smaller nodes, first of larger neighbours and
    then of smaller ones, until every node is linked to the smallest alone.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
