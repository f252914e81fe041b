"""Batch jobs over message-broker records (the ``broker_records`` table)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.codec import utf8_text
from tallyflow.functions.timeparts import utc_day
from tallyflow.operators import broker, duplicates, words
from tallyflow.session import new_work_dir
from tallyflow.sinks.files import land_table
from tallyflow.sources.broker import TEXT_TOPICS, of_topics
from tallyflow.sources.tables import read_table

BROKER_TABLE = "broker_records"

TOPIC_PARTITION_OFFSETS_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", count(*) AS d, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS t
  FROM broker_records GROUP BY 1, 2, 3)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, sum(d) AS deliveries,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(t) AS tombstones, max("offset") + 1 AS next_offset
FROM o GROUP BY 1, 2
"""
OFFSETS_FOR_TIME_SQL = """
SELECT topic, "partition", min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp"
FROM broker_records WHERE "timestamp" >= TIMESTAMPTZ '2025-05-12 00:00:00+00'
GROUP BY 1, 2
"""
RETRIED_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM broker_records WHERE value IS NOT NULL),
f AS (SELECT topic, "partition", "offset", min("offset") OVER (PARTITION BY topic, "partition", key IS NULL, key, value) AS first_offset FROM r)
SELECT topic, "partition", "offset", first_offset FROM f WHERE "offset" > first_offset
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BROKER_TABLE)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, key, value`` with text key and value."""
    return broker.decode_payloads(_records(spark, tables_dir))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, records, deliveries, gaps and tombstones per topic partition."""
    return broker.partition_offsets(_records(spark, tables_dir))


def offsets_for_time(spark: SparkSession, tables_dir: str, t: _dt.datetime | None = None) -> DataFrame:
    """Where to restart each partition from time ``t``: ``topic, partition, offset, timestamp``."""
    return broker.offsets_for_time(_records(spark, tables_dir), t)


def undecodable_payloads(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine records whose payload is not UTF-8: ``topic, partition, offset, value``.

    Written to the new table ``quarantine`` (default: under the work root)
    with the raw bytes, and returned as written.
    """
    path = quarantine or new_work_dir(spark, "undecodable_payloads")
    return land_table(spark, broker.undecodable_payloads(_records(spark, tables_dir)), path)


def topic_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per topic and key with the key's share: ``topic, key, cnt, share``."""
    return broker.key_counts(_records(spark, tables_dir))


def retried_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries, with where each payload came first: ``topic, partition, offset, first_offset``."""
    return duplicates.retried_messages(_records(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str, topics: Sequence[str] = TEXT_TOPICS, k: int = 10) -> DataFrame:
    """Words whose share of a day's words rose most since the day before: ``day, rank, word, cnt, prev_cnt, rise``."""
    lines = of_topics(_records(spark, tables_dir), topics).select(utc_day("timestamp").alias("day"), utf8_text("value").alias("value"))
    return words.trending(words.words(lines, keep=("day",)), k)
