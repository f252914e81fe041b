"""Checks and views of message-broker records (a replay or a live topic).

Rows sharing ``topic, partition, offset`` are the same record delivered more
than once, byte for byte; operators that speak of records keep one copy (a
``distinct`` over the columns they output, which hashes rather than sorts),
those that speak of deliveries count every row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.codec import is_utf8, utf8_text

RECORD_KEY = ("topic", "partition", "offset")


def decode_payloads(records: DataFrame) -> DataFrame:
    """One row per record with key and value decoded as UTF-8.

    ``topic, partition, offset, timestamp, key, value``; invalid sequences are
    replaced with U+FFFD and null stays null.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    ).distinct()


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic and partition: offset range, records, deliveries, gaps, tombstones.

    Two aggregations: first per offset (deliveries and whether the payload is
    null), then per partition.  Both combine map-side, so a hot partition is
    summed inside each task.
    """
    per_offset = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("__deliveries"),
        F.max(F.col("value").isNull().cast("int")).alias("__tombstone"),
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("__deliveries").alias("deliveries"),
        F.sum("__tombstone").cast("bigint").alias("tombstones"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        "deliveries",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "tombstones",
        (F.col("max_offset") + 1).alias("next_offset"),
    )


DEFAULT_RESTART_TIME = _dt.datetime(2025, 5, 12, tzinfo=_dt.timezone.utc)


def offsets_for_time(records: DataFrame, t: _dt.datetime | None = None) -> DataFrame:
    """Per partition, the smallest offset stamped at or after ``t``.

    ``topic, partition, offset, timestamp``.  Create times are not monotone in
    offset, so this is the least offset among rows with ``timestamp >= t``,
    not a search.  Partitions with no such row give none.
    """
    t = t or DEFAULT_RESTART_TIME
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    micros = int(t.timestamp() * 1_000_000)
    first = (
        records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(micros)))
        .groupBy("topic", "partition")
        .agg(F.min(F.struct("offset", "timestamp")).alias("__first"))
    )
    return first.select("topic", "partition", "__first.offset", "__first.timestamp")


def undecodable_payloads(records: DataFrame) -> DataFrame:
    """Records whose payload is not well-formed UTF-8, raw bytes kept.

    ``topic, partition, offset, value``; null and empty payloads are fine.
    """
    return (
        records.where(F.col("value").isNotNull() & ~is_utf8("value"))
        .select(*RECORD_KEY, "value")
        .distinct()
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Deliveries per topic and decoded key, with the key's share of the topic.

    ``topic, key, cnt, share``.  Topic totals are a second small aggregation
    broadcast: one row per topic, and a broker has thousands of topics at most.
    """
    per_key = records.groupBy("topic", utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("cnt"))
    per_topic = per_key.groupBy("topic").agg(F.sum("cnt").alias("__topic_rows"))
    return per_key.join(F.broadcast(per_topic), "topic").select(
        "topic", "key", "cnt", (F.col("cnt") / F.col("__topic_rows")).alias("share")
    )
