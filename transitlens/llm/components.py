"""Connected components of a graph too large for one machine, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder


def _contract(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """Re-link every neighbour of a node to the node's smallest neighbour."""
    return edges.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame, work: WorkFolder) -> DataFrame:
    """``(node, root)`` for each node of ``edges`` (two long columns): root is its component's smallest node.

    Nodes without an edge are absent.  Each step links nodes to the smallest
    neighbour they know, first among larger neighbours, then among smaller ones,
    until every component is a star around its smallest node; the number of
    steps grows with the logarithm of the longest path.  Smallest neighbours are
    stored before the join, so that Spark can split the rows of a node with very
    many neighbours over several tasks.  Loops and null ends are ignored.
    """
    a, b = edges.columns
    links = work.save(
        "links-0",
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct(),
    )
    def mark(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = mark(links)
    step = 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = work.save(
            f"nearest-{step}",
            both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least")),
        )
        outward = _contract(both.where("b > a"), nearest).where("a <> b").distinct()
        large = work.save(f"large-{step}", outward)
        smallest = work.save(f"smallest-{step}", large.groupBy("a").agg(F.min("b").alias("least")))
        inward = _contract(large, smallest).unionByName(smallest.select("a", F.col("least").alias("b")))
        step += 1
        links = work.save(f"links-{step}", inward.where("a <> b").distinct())
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
