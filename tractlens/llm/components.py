"""Connected components of links, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.session import shared_dir

#: Links that one task works on. A round shuffles several times, and as many
#: tasks as for whole texts would write more file heads than links.
LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with
    over any number of steps, for all nodes of ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to the smallest of them, until all links
    lead straight to a smallest node. Chains shrink by half or more in a
    round. Rounds are written to the shared checkpoint folder. A node with
    very many links only sends aggregates: its rows are joined with one row.
    """
    shared_dir(links.sparkSession)
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ends, before = ends.distinct().checkpoint(), None
    tasks = 1 + ends.count() // LINKS_PER_TASK
    ends = ends.coalesce(tasks)
    while True:
        both = ends.union(ends.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").coalesce(tasks)
        ends = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))\
            .select("col.*").where("a != b").distinct().coalesce(tasks).checkpoint()
        now = ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return ends.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.col("b").alias("component")).union(
        ends.select("b", "b").distinct())
