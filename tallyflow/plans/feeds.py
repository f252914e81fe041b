"""Batch jobs over agent events (``agent_events``) and socket feeds (``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import agents, lateness
from tallyflow.session import new_work_dir
from tallyflow.sinks.files import land_table
from tallyflow.sources.tables import read_table

AGENT_TABLE = "agent_events"
SOCKET_TABLE = "socket_lines"

AGENT_EVENTS_PER_HOST_SQL = """
SELECT map_extract(headers, 'host')[1] AS host, map_extract(headers, 'category')[1] AS category,
       count(*) AS cnt
FROM agent_events GROUP BY 1, 2
"""
LATE_SOCKET_LINES_SQL = """
WITH d AS (SELECT DISTINCT source, recv_seq, received FROM socket_lines),
m AS (SELECT *, max(received) OVER (PARTITION BY source ORDER BY recv_seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM d)
SELECT source, recv_seq, received, (epoch_us(pm) - epoch_us(received)) / 1e6 AS behind_s
FROM m WHERE epoch_us(pm) - epoch_us(received) > 10000000
"""


def agent_events_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``host, category, cnt`` of delivered events."""
    return agents.events_per_host(read_table(spark, tables_dir, AGENT_TABLE))


def agent_body_quarantine(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine events with an empty or non-UTF-8 body: ``agent, event_seq, reason, body``.

    Written to the new table ``quarantine`` (default: under the work root)
    and returned as written.
    """
    path = quarantine or new_work_dir(spark, "agent_body_quarantine")
    return land_table(spark, agents.body_quarantine(read_table(spark, tables_dir, AGENT_TABLE)), path)


def late_socket_lines(spark: SparkSession, tables_dir: str, d_seconds: float = 10.0) -> DataFrame:
    """``source, recv_seq, received, behind_s`` of lines stamped over ``d`` behind."""
    return lateness.late_lines(read_table(spark, tables_dir, SOCKET_TABLE), d_seconds)
