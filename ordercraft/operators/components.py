"""Connected components of a graph given as a table of links.

Two steps alternate: every node hands the smallest node it sees to its larger
neighbours, then to its smaller ones.  Links shorten from both sides, so a
chain collapses in a number of rounds that grows with the logarithm of its
length.  Each round is written to the shared working folder: a lost executor
repeats its own tasks, not earlier rounds.  A node with very many links is an
aggregation with map-side combining and a join that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _joined_to_least(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``least``, the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the component's smallest node.

    Nodes may be of any type that sorts.  Links to itself and repeated links
    do no harm; links with a null end are left out.  ``folder`` takes the
    rounds' tables.
    """
    spark = links.sparkSession

    def settled(df: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/round-{turn}")
        table = spark.read.schema(df.schema).parquet(f"{folder}/round-{turn}")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    nodes = links.where("a is not null and b is not null")
    now, mark = settled(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    turn, before = 0, None
    while mark != before:
        turn, before = turn + 1, mark
        both = now.union(now.select("b", "a"))
        larger = _joined_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A component's smallest node keeps a link to itself, so no node is lost.
        larger = larger.union(now.where("a = b"))
        smaller = _joined_to_least(larger)
        now, mark = settled(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b"))),
            turn,
        )
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
