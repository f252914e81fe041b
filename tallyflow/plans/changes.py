"""Batch jobs over JSON change records of the change topic in ``broker_records``.

``as_of`` defaults to the current date of the session, as a daily job would
run; pass a date to rerun a past day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import changes, shops
from tallyflow.session import new_work_dir
from tallyflow.sinks.files import land_table
from tallyflow.sinks.versioned import read_all, versions, write_next
from tallyflow.sources.tables import read_table

BROKER_TABLE = "broker_records"
Day = _dt.date | str | None


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BROKER_TABLE)


def parse_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset`` and the 17 typed fields of every message that parses."""
    return changes.parsed_records(_records(spark, tables_dir))


def malformed_change_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine every message that does not parse: ``partition, offset, reason, value``.

    The rows are written to the new table ``quarantine`` (by default a new
    folder under the work root) and returned as written.
    """
    path = quarantine or new_work_dir(spark, "malformed_change_messages")
    return land_table(spark, changes.malformed_messages(_records(spark, tables_dir)), path)


def change_field_type_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, field, raw`` for integer fields of another JSON type."""
    return changes.field_type_errors(_records(spark, tables_dir))


def change_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, id, imageTime`` of inserts into ``ads.visits``, any day."""
    return changes.change_filter(_records(spark, tables_dir))


def change_day_check(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """``partition, offset, id, event_day, is_today`` per parsed record."""
    return changes.day_check(_records(spark, tables_dir), as_of)


def today_inserts(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """``as_of, cnt`` of inserts into ``ads.visits`` on the day."""
    return changes.today_inserts(_records(spark, tables_dir), as_of)


def today_inserts_per_shop(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """``shop_id, cnt`` of the day's inserts into ``ads.visits``."""
    return changes.today_inserts_per_shop(_records(spark, tables_dir), as_of)


def daily_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_day, cnt`` of inserts into ``ads.visits`` by written day."""
    return changes.daily_inserts(_records(spark, tables_dir))


def hourly_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour_start, cnt`` of inserts into ``ads.visits`` by capture hour."""
    return changes.hourly_inserts(_records(spark, tables_dir))


def change_counts_by_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``database_name, table_name, msg_type, cnt`` over parsable deliveries."""
    return changes.counts_by_op(_records(spark, tables_dir))


def dedup_change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msgid, partition, offset, deliveries``: first delivery per message id."""
    return changes.first_deliveries(_records(spark, tables_dir))


def merge_changes_into(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Add a batch of change records to the change table at ``table_path``.

    Each call appends the batch's changes as one numbered part and rewrites
    nothing; the state is merged when read, so records added before, in any
    batch, count once.  Returns the live rows: ``id, msg_type, image_time,
    shop_id, equno, changes``.
    """
    write_next(spark, changes.visit_changes(records), table_path)
    return changes.current_rows(changes.latest_changes(read_all(spark, table_path)))


def compact_changes(spark: SparkSession, table_path: str, compacted_path: str) -> None:
    """Copy a change table into one part of the new table ``compacted_path``, without repeated changes.

    Every batch adds a part, and changes delivered again are only dropped when
    the state is read; a compacted table spares that.  Both tables give the same
    state, and further batches can be merged into the new one.  The old table is
    left as it is, so jobs that read it go on undisturbed.
    """
    if versions(spark, compacted_path):
        raise ValueError(f"{compacted_path} already holds a table")
    write_next(spark, read_all(spark, table_path).distinct(), compacted_path)


def change_current_state(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """``id, msg_type, image_time, shop_id, equno, changes``: live row per visit id.

    The changes are merged into a state table (by default a new one under the
    work root); ids whose last change is a delete have no row.
    """
    path = table_path or new_work_dir(spark, "change_current_state")
    return merge_changes_into(spark, _records(spark, tables_dir), path)


def change_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour_start, records, p50_lag_s, p95_lag_s, max_lag_s`` of inserts into ``ads.visits``."""
    return changes.delivery_lag(_records(spark, tables_dir))


def change_version_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Every version of each visit with ``valid_from`` and ``valid_to``, null for those that still hold.

    The versions are written to the new table ``history`` (by default under the
    work root) and returned as written.
    """
    path = history or new_work_dir(spark, "change_version_history")
    return land_table(spark, changes.versions(changes.visit_changes(_records(spark, tables_dir))), path)


def device_outages(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Devices that fell silent for more than a day: ``equno, silent_from, heard_again``."""
    return changes.device_outages(_records(spark, tables_dir), hours)


def shop_visits_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured visits per shop and hour of the day: ``shop_id, hour, visits``."""
    return shops.visits_by_hour(_records(spark, tables_dir))


def shop_visits_and_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits beside sales per shop and day: ``shop_id, day, visits, sales, revenue, sales_per_visit``."""
    return shops.visits_and_sales(_records(spark, tables_dir))
