"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest id reachable from each id that has an edge: (id, component).

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, loops and rows with a
    null do not matter. Each round hangs every node's larger neighbours, then its smaller
    ones, on the smallest neighbour, until every component is a star. The number of rounds
    grows with the logarithm of the longest path. Each round's edges are written to the
    checkpoint folder, so a lost executor repeats one round at most.
    """
    spark = edges.sparkSession

    def keep(df: DataFrame) -> DataFrame:
        return write_table(df.distinct(), scratch_path(spark, "edges"))

    def all_stars(df: DataFrame) -> bool:
        """Whether each larger end has one edge and is no smaller end, so nothing is left to merge."""
        ends = df.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.unionByName(df.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        mixed = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
        return mixed.isEmpty()

    now = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    for _ in range(max_rounds):
        if all_stars(now):
            break
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        large = both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = keep(large)
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = keep(small.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))))
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
