"""Filtering and counting JSON change records from the change topic.

``change_messages`` decodes and parses each message once
(``functions.changes``); everything else works on its typed columns.
Operators that speak of records keep one row per ``partition, offset``;
the insert counts count every delivery, as a consumer of the topic would.
Deduplication happens after parsing, on the few columns each operator
needs, so the shuffle carries no raw payloads.  Copies of a record are
identical, so a ``distinct`` over those columns keeps one row per key and
runs as a hash aggregation (a key-only ``dropDuplicates`` would sort).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.changes import (
    BIGINT_FIELDS,
    DEFAULT_DATABASE,
    DEFAULT_OP,
    DEFAULT_TABLE,
    FIELD_NAMES,
    INT_FIELDS,
    day_value,
    event_day,
    is_change_of,
    is_on_day,
    with_parsed_changes,
    with_raw_numbers,
)
from tallyflow.functions.codec import utf8_text
from tallyflow.functions.timeparts import interval_start, seconds_between, utc_timestamp
from tallyflow.operators.following import with_following
from tallyflow.sources.broker import of_topics

CHANGE_TOPIC = "visit_changes"
MESSAGE_KEY = ["partition", "offset"]

Day = _dt.date | str | None


def change_messages(records: DataFrame, topic: str | None = CHANGE_TOPIC) -> DataFrame:
    """Broker records of the change topic with ``text``, ``parsed_ok`` and the fields.

    ``text`` is the payload decoded as UTF-8 (null for a null payload).
    """
    rows = of_topics(records, topic) if topic else records
    rows = rows.withColumn("text", utf8_text("value"))
    return with_parsed_changes(rows, "text")


def parsed_records(records: DataFrame) -> DataFrame:
    """One row per distinct message that parses: ``partition, offset`` and the 17 fields."""
    return (
        change_messages(records)
        .where("parsed_ok")
        .select(*MESSAGE_KEY, *FIELD_NAMES)
        .distinct()
    )


def malformed_messages(records: DataFrame) -> DataFrame:
    """Distinct messages that do not parse, with the reason: ``partition, offset, reason, value``.

    ``null_value`` for a null payload, else ``not_json_object`` with the
    decoded text.  Together with ``parsed_records`` this covers every message
    exactly once.
    """
    return (
        change_messages(records)
        .where(~F.col("parsed_ok"))
        .select(
            *MESSAGE_KEY,
            F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_json_object")).alias("reason"),
            F.col("text").alias("value"),
        )
        .distinct()
    )


def field_type_errors(records: DataFrame) -> DataFrame:
    """Integer fields holding a value of another JSON type: ``partition, offset, field, raw``.

    ``raw`` is the value as JSON text, so a string keeps its quotes.  The
    further parses run only for records with a null integer field.
    """
    numeric = INT_FIELDS + BIGINT_FIELDS
    msgs = change_messages(records).where("parsed_ok")
    any_null = F.lit(False)
    for n in numeric:
        any_null = any_null | F.col(n).isNull()
    suspects = msgs.where(any_null).select(*MESSAGE_KEY, "text", *numeric).distinct()
    raw = with_raw_numbers(suspects, "text")
    checks = F.array(
        *[
            F.struct(
                F.lit(n).alias("field"),
                (F.col(n).isNull() & F.col("raw_" + n).isNotNull()).alias("bad"),
                F.col("raw_" + n).alias("raw"),
            )
            for n in numeric
        ]
    )
    return raw.select(*MESSAGE_KEY, F.inline(checks)).where("bad").select(*MESSAGE_KEY, "field", "raw")


def matching_changes(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """Every delivery that parses and is an ``op`` into ``database.table`` (exact text)."""
    return change_messages(records).where(F.col("parsed_ok") & is_change_of(database, table, op))


def change_filter(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """Distinct matching records, with no day test: ``partition, offset, id, imageTime``."""
    return (
        matching_changes(records, database, table, op)
        .select(*MESSAGE_KEY, "id", "imageTime")
        .distinct()
    )


def day_check(records: DataFrame, as_of: Day = None) -> DataFrame:
    """Per distinct parsed record, whether its ``imageTime`` falls on ``as_of``.

    ``partition, offset, id, event_day, is_today``; ``as_of`` defaults to the
    current date of the session.
    """
    return (
        change_messages(records)
        .where("parsed_ok")
        .select(*MESSAGE_KEY, "id", event_day("imageTime").alias("event_day"))
        .distinct()
        .withColumn("is_today", is_on_day("event_day", as_of))
    )


def day_inserts(matching: DataFrame, as_of: Day = None) -> DataFrame:
    """Rows of ``matching`` on day ``as_of``."""
    return matching.where(is_on_day("imageTime", as_of))


def today_inserts(
    records: DataFrame,
    as_of: Day = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """``as_of, cnt``: inserts on the day, every delivery counted; no row if none."""
    passing = day_inserts(matching_changes(records, database, table, op), as_of)
    return passing.groupBy(day_value(as_of).alias("as_of")).agg(F.count(F.lit(1)).alias("cnt"))


def today_inserts_per_shop(
    records: DataFrame,
    as_of: Day = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """``shop_id, cnt`` of the day's inserts; a null shop is its own group."""
    passing = day_inserts(matching_changes(records, database, table, op), as_of)
    return passing.groupBy(F.col("shopId").alias("shop_id")).agg(F.count(F.lit(1)).alias("cnt"))


def with_event_day(matching: DataFrame) -> DataFrame:
    """Rows whose ``imageTime`` has at least 10 characters, with ``event_day``."""
    return matching.where(F.length("imageTime") >= 10).withColumn("event_day", event_day("imageTime"))


def daily_inserts(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """``event_day, cnt`` by the day text written in each record."""
    days = with_event_day(matching_changes(records, database, table, op))
    return days.groupBy("event_day").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_inserts(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
) -> DataFrame:
    """``hour_start, cnt`` by capture hour, for exact ``yyyy-MM-dd HH:mm:ss`` times."""
    stamped = matching_changes(records, database, table, op).withColumn("__ts", utc_timestamp("imageTime"))
    return (
        stamped.where(F.col("__ts").isNotNull())
        .groupBy(interval_start("__ts", 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def counts_by_op(records: DataFrame) -> DataFrame:
    """``database_name, table_name, msg_type, cnt`` over every parsable delivery."""
    return (
        change_messages(records)
        .where("parsed_ok")
        .groupBy(
            F.col("databaseName").alias("database_name"),
            F.col("tableName").alias("table_name"),
            F.col("msgType").alias("msg_type"),
        )
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per message id: its first delivery and how many records carry it.

    ``msgid, partition, offset, deliveries``; first is the least
    ``(timestamp, partition, offset)``, found with a ``min`` over a struct so
    the aggregation stays partial.
    """
    distinct = (
        change_messages(records)
        .where(F.col("parsed_ok") & F.col("msgid").isNotNull())
        .select(*MESSAGE_KEY, "timestamp", "msgid")
        .distinct()
    )
    per_id = distinct.groupBy("msgid").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("__first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_id.select("msgid", "__first.partition", "__first.offset", "deliveries")


CHANGE_OPS = ("I", "U", "D")


def visit_changes(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """The distinct changes of one table: ``id, last``.

    ``last`` is a struct of ``timestamp, partition, offset`` and ``msg_type,
    image_time, shop_id, equno``; its first three fields order changes.
    """
    considered = (
        change_messages(records)
        .where(
            F.col("parsed_ok")
            & F.coalesce(
                (F.col("databaseName") == F.lit(database))
                & (F.col("tableName") == F.lit(table))
                & F.col("msgType").isin(list(CHANGE_OPS))
                & F.col("id").isNotNull(),
                F.lit(False),
            )
        )
        .select(*MESSAGE_KEY, "timestamp", "id", "msgType", "imageTime", "shopId", "equno")
        .distinct()
    )
    last = F.struct(
        "timestamp",
        "partition",
        "offset",
        F.col("msgType").alias("msg_type"),
        F.col("imageTime").alias("image_time"),
        F.col("shopId").alias("shop_id"),
        "equno",
    )
    return considered.select("id", last.alias("last"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Latest change per visit id, deletes included: ``id, last, changes``.

    A change that stands in ``changes`` more than once counts once.
    """
    return changes.distinct().groupBy("id").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("changes"))


def current_rows(state: DataFrame) -> DataFrame:
    """The live rows of a change state: ids whose last change is not a delete.

    ``id, msg_type, image_time, shop_id, equno, changes``.
    """
    return state.where(F.col("last.msg_type") != F.lit("D")).select(
        "id", "last.msg_type", "last.image_time", "last.shop_id", "last.equno", "changes"
    )


def versions(changes: DataFrame) -> DataFrame:
    """Every version of every visit with the period it was valid.

    ``partition, offset, id, msg_type, image_time, shop_id, equno, valid_from,
    valid_to`` for each of ``visit_changes`` that is no delete.  A version ends
    when the visit's next change, deletes included, comes; the last stays open.
    """
    rows = changes.select("id", "last.*").distinct()
    followed = with_following(rows, "id", ["timestamp", "partition", "offset"], ["timestamp"])
    return followed.where(F.col("msg_type") != F.lit("D")).select(
        "partition", "offset", "id", "msg_type", "image_time", "shop_id", "equno",
        F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"),
    )


def device_outages(records: DataFrame, hours: int = 24) -> DataFrame:
    """Periods of more than ``hours`` in which a device sent nothing: ``equno, silent_from, heard_again``.

    ``heard_again`` is null for devices silent until the latest record of all.
    Times of a device in one interval of that length are no outage apart, so its
    records are first reduced to the first and last time per interval.
    """
    length = hours * 3600
    heard = change_messages(records).where(F.col("parsed_ok") & F.col("equno").isNotNull())
    spans = heard.groupBy("equno", interval_start("timestamp", length).alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from")
    )
    latest = spans.select(F.max("silent_from")).scalar()
    heard_again = F.lead("first").over(Window.partitionBy("equno").orderBy("span"))
    silences = spans.select("equno", "silent_from", heard_again.alias("heard_again"))
    return silences.where(seconds_between(F.coalesce("heard_again", latest), "silent_from") > length)


def delivery_lag(
    records: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
    accuracy: int = 10000,
) -> DataFrame:
    """Capture-to-delivery delay of change records per hour of broker time.

    ``hour_start, records, p50_lag_s, p95_lag_s, max_lag_s``: for each
    distinct matching record whose ``imageTime`` is an exact
    ``yyyy-MM-dd HH:mm:ss`` time, the lag is the broker timestamp minus that
    time, in seconds.  The percentiles are ``percentile_approx`` (rank error
    ``1/accuracy``, fixed memory per hour); the maximum is exact.
    """
    distinct = (
        matching_changes(records, database, table, op)
        .select(*MESSAGE_KEY, "timestamp", "imageTime")
        .distinct()
        .withColumn("__captured", utc_timestamp("imageTime"))
        .where(F.col("__captured").isNotNull())
    )
    lag = (F.unix_micros("timestamp") - F.unix_micros("__captured")) / F.lit(1_000_000.0)
    pct = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    hourly = distinct.groupBy(interval_start("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), pct.alias("__pct"), F.max(lag).alias("max_lag_s")
    )
    return hourly.select(
        "hour_start",
        "records",
        F.col("__pct").getItem(0).alias("p50_lag_s"),
        F.col("__pct").getItem(1).alias("p95_lag_s"),
        "max_lag_s",
    )
