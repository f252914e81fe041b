"""Keyed aggregation with caller-supplied reducers.

Word counts, page views and insert counts are all "key by something, then
reduce"; these helpers take the key columns and the reduction as Spark
columns, so any built-in or Pandas aggregate can be passed and the reduction
still combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL = 8


def count_by_key(rows: DataFrame, *keys, name: str = "cnt") -> DataFrame:
    """Rows per distinct key: ``*keys, cnt`` (null is its own key)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key(rows: DataFrame, keys, *reductions: Column) -> DataFrame:
    """Any aggregate columns per key, e.g. ``F.max("ts").alias("last")``."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return rows.groupBy(*keys).agg(*reductions)


def in_small_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows in ``SMALL`` times as many parts, dealt out by ``keys``, else evenly.

    Where few rows share a key, a task's aggregation holds about as many groups
    as the task has rows.  Files are packed into tasks by their bytes, so all
    rows that pass a filter may be in one task; here they are dealt anew.
    """
    if rows.isStreaming:  # has no parts before it runs
        return rows
    parts = SMALL * max(1, rows.rdd.getNumPartitions())
    if keys:
        return rows.repartition(parts, *keys)
    numbered = rows.withColumn("__row", F.monotonically_increasing_id())
    return numbered.repartition(parts, "__row").drop("__row")
