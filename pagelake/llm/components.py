"""Connected components of very large link tables (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.session import materialize_observed


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``links`` (a, b): one row (node, component).

    ``component`` is the least node id reachable; nodes without a link don't
    appear.  Alternates two star operations until nothing moves: every node
    hands its larger neighbours to its least neighbour, then its smaller ones.
    The table never grows beyond its first size, chains shrink to stars in a
    logarithmic number of rounds, and each round is one written table, so a
    lost executor repeats at most one round.  Minima are formed before any
    shuffle and the joins are plain equi-joins, whose busy nodes adaptive
    execution can split.
    """
    links = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    links, seen = _written(links)
    while True:
        links, now = _written(_small_star(_large_star(links)))
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = now


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The written table and a checksum of its rows."""
    table, m = materialize_observed(
        links, "links", rows=F.count(F.lit(1)), sum=F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    )
    return table, (m["rows"], m["sum"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
