"""Bounded-memory estimates: distinct counts and frequent items.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): one compact
  binary sketch per group, merged across tasks and storable, so hourly
  sketches can later be unioned into days without rescanning.  Repeated
  values never change the estimate.  With ``lg_k = 14`` (16,384 registers)
  the relative standard error is about 0.8%.
* Frequent items use Spark's ``approx_top_k``, a mergeable summary of a fixed
  number of counters.  With ``m`` of them no estimate is off by more than
  ``3.5/m`` of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_LG_K = 14

# The sketch skips empty strings; a fixed prefix keeps the empty value
# countable and leaves distinct values distinct.
_SKETCH_PREFIX = "#"


def distinct_sketch(col, lg_k: int = DEFAULT_LG_K):
    """Aggregate: a HyperLogLog sketch of the values of ``col`` (text form)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_agg(F.concat(F.lit(_SKETCH_PREFIX), c.cast("string")), lg_k)


def approx_count(col, lg_k: int = DEFAULT_LG_K):
    """Aggregate: the estimated number of distinct values of ``col`` as a double."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k)).cast("double")


def approx_distinct(rows: DataFrame, col: str, lg_k: int = DEFAULT_LG_K, name: str = "est") -> DataFrame:
    """One row: the estimated number of distinct values of ``col`` (0 when empty)."""
    return rows.agg(approx_count(col, lg_k).alias(name))


def merged_count(sketch_col: str):
    """Aggregate: the distinct count of the union of stored sketches, as a double."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True)).cast("double")


def union_estimate(sketches: DataFrame, sketch_col: str, *keys, name: str = "est") -> DataFrame:
    """Estimate distinct values per ``keys`` by merging stored sketches."""
    merged = merged_count(sketch_col).alias(name)
    return sketches.groupBy(*keys).agg(merged) if keys else sketches.agg(merged)


def frequent_items(
    rows: DataFrame,
    col: str,
    support: float = 0.01,
    error: float = 0.001,
    item_name: str | None = None,
) -> DataFrame:
    """Items making up at least ``support`` of all rows, with estimated counts.

    Returns ``<col>, est_cnt``.  Every item with true count ``>= support*N``
    is reported, none below ``(support - error)*N`` is, and each estimate is
    within ``error*N`` of the truth.  Nulls are not counted.  The summary
    tracks ``4/error`` items, whatever the number of rows.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    most, tracked = math.ceil(1 / (support - error)), math.ceil(4 / error)
    items = rows.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
    summary = items.agg(F.count("item").alias("n"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    found = summary.select("n", F.inline("top"))
    return found.where(F.col("count") >= F.lit(support) * F.col("n")).select(
        F.col("item").alias(item_name or col), F.col("count").cast("double").alias("est_cnt")
    )
