"""Connected components of an undirected graph, as alternating star joins.

Each round links every vertex's neighbours to the least vertex around it, first
from the larger side, then from the smaller (large-star and small-star). The
number of rounds grows with the logarithm of the graph's size, also for long
chains. A vertex with very many neighbours is a plain aggregate and a join, which
adaptive execution splits. Every round is written to the shared folder, so a lost
executor costs one round at most; the driver sees two numbers per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.session import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Takes and returns edges whose ``a`` is the greater end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` (the least vertex id in its component) for every vertex.

    Runs until nothing changes. Edges with a null end are ignored; a vertex whose
    only edge is a loop is its own component.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    loops = given.filter("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    links = saved(
        given.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = saved(_small_star(_large_star(links)), "links")
    members = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("vertex").agg(F.min("component").alias("component"))
