"""Connected components of large graphs.

Each round draws every node's neighbours to the smallest one around it, first
among the larger neighbours, then among the smaller ones (the alternating
large-star and small-star steps of Kiveris et al., 2014). Components turn into
stars around their smallest node in about log(n) rounds, long chains included.

Minima are combined before each shuffle and, like the edges, written to the
shared folder. So a node with very many neighbours sends one row per task, the
joins read stored tables whose large partitions Spark can split, and a lost
executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.plans.workspace import scratch


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has an
    edge to another one. Nodes are longs; edges with a null end link nothing."""
    spark = edges.sparkSession
    work, step = scratch(spark, "components"), iter(range(1 << 30))

    def stored(df: DataFrame) -> DataFrame:
        path = f"{work}/{next(step):04d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(links: DataFrame, larger: bool) -> DataFrame:
        """Links from the neighbours of each node on one side to the smallest around it."""
        around = links.union(links.select("lo", "hi")) if larger else links
        around = around.toDF("node", "other")
        least = stored(around.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
        moved = around.join(least, "node")
        if larger:
            moved = moved.filter("other > node").select("other", "least")
        else:
            moved = moved.filter("other > least").select("other", "least").union(least.select("node", "least"))
        return moved.toDF("hi", "lo").distinct()

    def mark(links: DataFrame) -> tuple:
        return tuple(links.select(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).head())

    ends = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    links = stored(ends.filter(f"`{a}` <> `{b}`").distinct())
    before = None
    while (now := mark(links)) != before:
        before = now
        links = stored(star(stored(star(links, True)), False))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
