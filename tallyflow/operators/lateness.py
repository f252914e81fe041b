"""Out-of-order arrivals on socket feeds.

A line is late when its ``received`` time is more than ``d`` before the
greatest ``received`` among earlier lines (smaller ``recv_seq``) of the same
source.  That is a running maximum per source in ``recv_seq`` order.

A single window over each source would put a busy source, possibly a third
of all lines, into one task.  Instead the sequence is cut into chunks of
``chunk`` consecutive ``recv_seq`` values:

1. the maximum ``received`` per source and chunk (a partial aggregation);
2. the running maximum over earlier chunks, a window over one row per chunk;
3. within each chunk, a window of at most ``chunk`` rows, seeded with (2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.timeparts import seconds_between

DEFAULT_CHUNK = 1 << 16


def late_lines(lines: DataFrame, d_seconds: float = 10.0, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Late lines with how far behind they are: ``source, recv_seq, received, behind_s``.

    Repeated rows (same ``recv_seq``, identical copies) count once.
    """
    distinct = lines.select("source", "recv_seq", "received").distinct()
    chunked = distinct.withColumn("__chunk", F.expr(f"recv_seq div {int(chunk)}"))

    chunk_max = chunked.groupBy("source", "__chunk").agg(F.max("received").alias("__chunk_max"))
    earlier_chunks = Window.partitionBy("source").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("source", "__chunk", F.max("__chunk_max").over(earlier_chunks).alias("__carry"))

    earlier_rows = (
        Window.partitionBy("source", "__chunk").orderBy("recv_seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    # A null-safe join keeps the lines of a null source.
    carry = carry.withColumnsRenamed({"source": "__c_source", "__chunk": "__c_chunk"})
    on = chunked["source"].eqNullSafe(carry["__c_source"]) & chunked["__chunk"].eqNullSafe(carry["__c_chunk"])
    seeded = chunked.join(carry, on).drop("__c_source", "__c_chunk").withColumn(
        "__prev_max",
        F.greatest(F.max("received").over(earlier_rows), F.col("__carry")),
    )
    behind = seconds_between("__prev_max", "received")
    return (
        seeded.where(F.col("__prev_max").isNotNull())
        .select("source", "recv_seq", "received", behind.alias("behind_s"))
        .where(F.col("behind_s") > F.lit(float(d_seconds)))
    )
