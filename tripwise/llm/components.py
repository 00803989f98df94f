"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.work import saved


def _stars(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest one, then likewise for the smaller."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    large = (both.join(least, "a").where("b > a")
             .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (columns a, b: long) that is not its own root.

    ``root`` is the smallest node reachable.  Every round writes its links, so
    their number never exceeds the input's and no lineage builds up; the rounds
    end when the links stop changing, after about the logarithm of the longest path.
    Null ends and self-links are ignored; an empty table gives an empty result.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, now = mark, saved(_stars(now), "links")
