"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.storage import saved


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.join(least, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(a, b)``: for each node ``a`` of a graph its component's least node ``b``, where
    that is another one.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeated or not.  Two steps
    take turns until nothing changes: every node links its larger neighbours to its least
    neighbour, then its smaller ones.  Paths halve, and no step needs more than the
    neighbours' minimum, so a node with very many links is no burden.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = saved(_towards_least(_towards_least(both, larger_only=True), larger_only=False))
        now = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return stars
        before = now
