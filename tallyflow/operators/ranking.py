"""Top-k with ties, without a global sort of all keys.

``rank`` is 1 plus the number of keys with a strictly larger count.  Only the
k largest distinct counts can have a rank of k or less, so the plan is:

1. a histogram of counts (``cnt -> number of keys``), aggregated map-side;
2. its k largest counts, a distributed take-ordered of k rows;
3. ranks from a running sum over those at most k rows;
4. a broadcast join of the counts with that table of at most k rows.

Nothing but the bounded step 3 runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, k: int = 10, cnt: str = "cnt") -> DataFrame:
    """Rows of ``counts`` ranked k or better: ``rank, key, cnt``; ties kept."""
    if k < 1:
        raise ValueError("k must be at least 1")
    hist = counts.groupBy(cnt).agg(F.count(F.lit(1)).alias("__keys"))
    largest = hist.orderBy(F.col(cnt).desc()).limit(k)
    before = Window.orderBy(F.col(cnt).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = largest.select(
        cnt,
        (F.lit(1) + F.coalesce(F.sum("__keys").over(before), F.lit(0))).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return counts.join(F.broadcast(ranks), cnt).select("rank", key, cnt)
