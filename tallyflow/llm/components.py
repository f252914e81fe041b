"""Connected components of links between documents, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read back, so that no later loss repeats the work before."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b``: per linked ``id`` its ``component``, the smallest id it reaches.

    Each round first ties every larger neighbour of a node to the smallest one,
    then does the same among the smaller neighbours.  Components become stars
    after a number of rounds that grows with the logarithm of their size.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        before = state
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = both.join(least, both.a == least.node).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        tied = large.join(least, large.a == least.node)
        small = tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionAll(least.select("node", "m")).distinct(), "components")
