"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans import access, broker, changes, feeds, streams, text

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (text, access, broker, changes, feeds, streams)

# Jobs over a dataset folder, grouped by the table they read.
JOB_NAMES = {
    text: (
        "line_tokens", "word_count", "word_count_text", "top_words", "word_count_per_file",
        "word_file_frequency", "distinct_word_total", "file_token_totals", "sorted_word_count",
        "approx_distinct_words", "approx_frequent_words", "phrase_counts", "file_keywords", "duplicate_files",
    ),
    access: (
        "page_views", "line_visitors", "distinct_visitors", "unique_visitors", "views_per_visitor",
        "top_visitors", "traffic_per_log_file", "hourly_traffic", "approx_unique_visitors",
        "daily_unique_visitors", "visitor_sessions", "empty_visitor_lines", "traffic_report",
        "hourly_site_health", "url_page_views", "visitor_retention", "page_transitions",
    ),
    broker: ("decode_payloads", "topic_partition_offsets", "offsets_for_time", "undecodable_payloads",
             "topic_key_counts", "retried_payloads", "trending_words"),
    changes: (
        "parse_change_records", "malformed_change_messages", "change_field_type_errors", "change_filter",
        "change_day_check", "today_inserts", "today_inserts_per_shop", "daily_inserts", "hourly_inserts",
        "change_counts_by_op", "dedup_change_messages", "change_current_state", "change_delivery_lag",
        "change_version_history", "device_outages", "shop_visits_by_hour", "shop_visits_and_sales",
    ),
    feeds: ("agent_events_per_host", "agent_body_quarantine", "late_socket_lines"),
    streams: (
        "socket_running_word_count", "socket_window_word_count", "sliding_window_word_count",
        "offset_window_word_count", "hourly_word_count", "stream_batch_word_count", "stream_batch_preview",
        "stream_custom_state", "kafka_running_word_count", "kafka_batch_word_count", "kafka_topic_tail",
        "today_inserts_to_callback", "today_inserts_to_console", "stream_daily_inserts", "stream_change_landing",
        "stream_running_word_count", "stream_running_word_count_update", "agent_running_word_count",
        "agent_event_ingest", "stream_page_views_running", "stream_hourly_page_views",
        "stream_unique_visitors_approx", "access_log_landing", "shop_takings_windows",
    ),
}


def jobs() -> dict[str, Job]:
    """All jobs taking ``(spark, tables_dir)``, by name."""
    return {name: getattr(module, name) for module, names in JOB_NAMES.items() for name in names}


def describe(name: str) -> str:
    """First line of a job's docstring."""
    doc = jobs()[name].__doc__ or ""
    return doc.strip().splitlines()[0] if doc.strip() else ""
