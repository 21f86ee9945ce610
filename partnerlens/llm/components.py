"""Connected components of an undirected graph held as a table of links.

Each round points every node at the smallest node in its neighbourhood, first
from the larger neighbours' side and then from the smaller ones' ("large star"
and "small star"). The links left at the end lead from each node straight to
the smallest node of its component. Nothing is gathered per node, so a hub
with very many links is summed in parts like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.sources.storage import new_location


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back: its lineage ends here."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    down = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (a, b) joins to a smaller one.

    The component is the smallest node that can be reached. Nodes missing from
    the result are the smallest of their component, or have no link. Links
    with a null end and links of a node to itself count for nothing.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = saved(links, "links"), None
    while True:
        sums = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == before or not sums[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = sums
        state = saved(_small_star(_large_star(state)), "links")
