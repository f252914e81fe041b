"""Each query with result SQL returns exactly what the SQL states.

Run on a regular dataset and on the small dataset with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyflow.plans import access, broker, feeds, streams, text

from conftest import assert_same_rows, duck

CASES = [
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_text, text.WORD_COUNT_TEXT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    (text.word_file_frequency, text.WORD_FILE_FREQUENCY_SQL),
    (text.distinct_word_total, text.DISTINCT_WORD_TOTAL_SQL),
    (text.file_token_totals, text.FILE_TOKEN_TOTALS_SQL),
    (text.sorted_word_count, text.WORD_COUNT_SQL),
    (text.phrase_counts, text.PHRASE_COUNTS_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (text.duplicate_files, text.DUPLICATE_FILES_SQL),
    (access.hourly_site_health, access.HOURLY_SITE_HEALTH_SQL),
    (access.url_page_views, access.URL_PAGE_VIEWS_SQL),
    (access.visitor_retention, access.VISITOR_RETENTION_SQL),
    (access.page_transitions, access.PAGE_TRANSITIONS_SQL),
    (streams.access_log_landing, access.ACCESS_LOG_LANDING_SQL),
    (broker.retried_payloads, broker.RETRIED_PAYLOADS_SQL),
    (access.page_views, access.PAGE_VIEWS_SQL),
    (access.line_visitors, access.LINE_VISITORS_SQL),
    (access.distinct_visitors, access.DISTINCT_VISITORS_SQL),
    (access.unique_visitors, access.UNIQUE_VISITORS_SQL),
    (access.views_per_visitor, access.VIEWS_PER_VISITOR_SQL),
    (access.top_visitors, access.TOP_VISITORS_SQL),
    (access.traffic_per_log_file, access.TRAFFIC_PER_LOG_FILE_SQL),
    (access.hourly_traffic, access.HOURLY_TRAFFIC_SQL),
    (access.traffic_report, access.TRAFFIC_REPORT_SQL),
    (access.empty_visitor_lines, access.EMPTY_VISITOR_LINES_SQL),
    (broker.topic_partition_offsets, broker.TOPIC_PARTITION_OFFSETS_SQL),
    (broker.offsets_for_time, broker.OFFSETS_FOR_TIME_SQL),
    (feeds.agent_events_per_host, feeds.AGENT_EVENTS_PER_HOST_SQL),
    (feeds.late_socket_lines, feeds.LATE_SOCKET_LINES_SQL),
    (streams.socket_running_word_count, streams.SOCKET_RUNNING_WORD_COUNT_SQL),
    (streams.socket_window_word_count, streams.SOCKET_WINDOW_WORD_COUNT_SQL),
    (streams.sliding_window_word_count, streams.SLIDING_WINDOW_WORD_COUNT_SQL),
    (streams.offset_window_word_count, streams.OFFSET_WINDOW_WORD_COUNT_SQL),
    (streams.hourly_word_count, streams.HOURLY_WORD_COUNT_SQL),
    (streams.stream_batch_word_count, streams.STREAM_BATCH_WORD_COUNT_SQL),
    (streams.stream_custom_state, streams.STREAM_CUSTOM_STATE_SQL),
    (streams.stream_running_word_count, text.WORD_COUNT_SQL),
    (streams.stream_running_word_count_update, text.WORD_COUNT_SQL),
    (streams.stream_page_views_running, streams.STREAM_PAGE_VIEWS_RUNNING_SQL),
    (streams.stream_hourly_page_views, streams.STREAM_HOURLY_PAGE_VIEWS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_result_sql(spark, data_dir, dataset, query, sql):
    tables = f"{data_dir}/{dataset}"
    with contextlib.redirect_stdout(io.StringIO()):
        got = query(spark, tables).toPandas()
    expected = duck(tables).execute(sql).df()
    assert_same_rows(got, expected)
