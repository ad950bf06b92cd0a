"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.checkpoints import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``larger`` moves the neighbours above the node, otherwise those below it.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all linked nodes.

    ``links`` has the columns ``a`` and ``b``, numbers or text. Nodes whose component is
    themselves are left out. Alternates large-star and small-star steps, which end
    after about log(nodes) rounds with every node linked to its smallest one;
    each round works on one row per link and is checkpointed. All rows of a much linked node
    meet one row about it, a join that Spark splits when it is skewed.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def group_links(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Link all nodes with the same ``key`` to the smallest of them: one link per row, no pairs.

    Null keys link nothing.
    """
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("_key"))
    least = keyed.groupBy("_key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("_rows"))
    return keyed.join(least.where("_rows > 1").drop("_rows"), "_key").where("a <> b").select("a", "b")
