"""What follows each row of a key, without sorting all rows of a busy key in one task.

A window over a whole key would put a visitor or device with a large share of all
rows into one task.  Instead time is cut into spans:

1. within each key and span, a window gives every row but the last its follower;
2. the last row is followed by the first one of the key's next span that has any,
   found by a window over one row per key and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.timeparts import interval_start

SPAN_SECONDS = 3600


def with_following(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], span_seconds: int = SPAN_SECONDS
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the key's next row by ``order``; null after the last.

    ``order`` must begin with a timestamp and tell all rows of a key apart.
    """
    spans = rows.withColumn("__span", interval_start(order[0], span_seconds))
    value = F.struct(*columns)
    firsts = spans.groupBy(key, "__span").agg(F.min_by(value, F.struct(*order)).alias("__first"))
    later = Window.partitionBy(key).orderBy("__span")
    carried = firsts.select(F.col(key).alias("__key"), F.col("__span").alias("__of"), F.lead("__first").over(later).alias("__carried"))
    within = Window.partitionBy(key, "__span").orderBy(*order)
    joined = spans.join(carried, F.col(key).eqNullSafe(F.col("__key")) & F.col("__span").eqNullSafe(F.col("__of")))
    return joined.select(*rows.columns, F.coalesce(F.lead(value).over(within), "__carried").alias("next"))
