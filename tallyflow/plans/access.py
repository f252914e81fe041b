"""Batch jobs over web access logs (the ``access_log`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import traffic
from tallyflow.session import new_work_dir
from tallyflow.sinks.console import format_rows
from tallyflow.sinks.files import land_table
from tallyflow.sources.tables import read_table

ACCESS_TABLE = "access_log"

VISITOR_SQL = "split_part(value, ',', 1)"
HOUR_SQL = "to_timestamp(floor(epoch(written_at) / 3600) * 3600)"

PAGE_VIEWS_SQL = "SELECT 'pv' AS metric, count(*) AS cnt FROM access_log HAVING count(*) > 0"
LINE_VISITORS_SQL = f"SELECT path, line_no, {VISITOR_SQL} AS visitor FROM access_log"
DISTINCT_VISITORS_SQL = f"SELECT DISTINCT {VISITOR_SQL} AS visitor FROM access_log"
UNIQUE_VISITORS_SQL = (
    f"SELECT 'uv' AS metric, count(DISTINCT {VISITOR_SQL}) AS cnt FROM access_log HAVING count(*) > 0"
)
VIEWS_PER_VISITOR_SQL = f"SELECT {VISITOR_SQL} AS visitor, count(*) AS cnt FROM access_log GROUP BY 1"
TOP_VISITORS_SQL = f"""
WITH c AS (SELECT {VISITOR_SQL} AS visitor, count(*) AS cnt FROM access_log GROUP BY 1)
SELECT rank, visitor, cnt FROM (
  SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank, visitor, cnt FROM c) WHERE rank <= 10
"""
TRAFFIC_PER_LOG_FILE_SQL = (
    f"SELECT path, count(*) AS pv, count(DISTINCT {VISITOR_SQL}) AS uv FROM access_log GROUP BY path"
)
HOURLY_TRAFFIC_SQL = (
    f"SELECT {HOUR_SQL} AS hour_start, count(*) AS pv, count(DISTINCT {VISITOR_SQL}) AS uv "
    "FROM access_log GROUP BY 1"
)
TRAFFIC_REPORT_SQL = f"""
SELECT metric, cnt FROM (
  SELECT 'pv' AS metric, count(*) AS cnt FROM access_log
  UNION ALL SELECT 'uv', count(DISTINCT {VISITOR_SQL}) FROM access_log)
WHERE (SELECT count(*) FROM access_log) > 0
"""
EMPTY_VISITOR_LINES_SQL = f"SELECT DISTINCT path, line_no, value FROM access_log WHERE {VISITOR_SQL} = ''"
# The readable lines with their fields; the first comma ends the visitor.
FIELDS_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(value,
    '(?s)^(?:[^,"]*|"[^"]*"),(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),([A-Z]+),(.*?),([0-9]{3}),([0-9]{1,18}),((?:[^,"]*|"[^"]*")),(.*)$',
    ['t', 'method', 'url', 'status', 'bytes', 'referrer', 'agent']) AS f FROM access_log),
r AS (
  SELECT path, line_no, written_at, split_part(value, ',', 1) AS visitor, try_cast(f.t || '+00' AS TIMESTAMPTZ) AS requested_at,
         f.method AS method, f.url AS url, try_cast(f.status AS INTEGER) AS status, try_cast(f.bytes AS BIGINT) AS bytes,
         f.referrer AS referrer, f.agent AS agent
  FROM m WHERE f.t <> '')
"""
ACCESS_LOG_LANDING_SQL = FIELDS_SQL + "SELECT DISTINCT * FROM r WHERE requested_at IS NOT NULL"
HOURLY_SITE_HEALTH_SQL = FIELDS_SQL + """
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, CAST(sum(bytes) AS BIGINT) AS bytes_sent
FROM r WHERE requested_at IS NOT NULL GROUP BY 1
"""
URL_PAGE_VIEWS_SQL = FIELDS_SQL + "SELECT url, count(*) AS pv FROM r WHERE requested_at IS NOT NULL GROUP BY url"
PAGE_TRANSITIONS_SQL = FIELDS_SQL + """
, d AS (SELECT DISTINCT * FROM r WHERE requested_at IS NOT NULL),
n AS (SELECT url, requested_at, lead(url) OVER w AS to_url, lead(requested_at) OVER w AS next_at
      FROM d WINDOW w AS (PARTITION BY visitor ORDER BY requested_at, written_at, path, line_no))
SELECT url AS from_url, to_url, count(*) AS transitions FROM n WHERE epoch(next_at) - epoch(requested_at) <= 1800 GROUP BY 1, 2
"""
VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT {VISITOR_SQL} AS visitor, CAST(floor(epoch(written_at) / 86400) AS INTEGER) AS d FROM access_log),
f AS (SELECT d, min(d) OVER (PARTITION BY visitor) AS f FROM d)
SELECT DATE '1970-01-01' + f AS first_day, d - f AS days_since, count(*) AS visitors FROM f GROUP BY 1, 2
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCESS_TABLE)


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metric='pv', cnt``: every line is a view."""
    return traffic.page_views(_log(spark, tables_dir))


def line_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, visitor`` for every line."""
    return traffic.line_visitors(_log(spark, tables_dir))


def distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``visitor`` once per distinct visitor."""
    return traffic.distinct_visitors(_log(spark, tables_dir))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metric='uv', cnt``."""
    return traffic.unique_visitors(_log(spark, tables_dir))


def views_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``visitor, cnt``."""
    return traffic.views_per_visitor(_log(spark, tables_dir))


def top_visitors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, visitor, cnt`` of the ``k`` busiest visitors, ties kept."""
    return traffic.top_visitors(_log(spark, tables_dir), k)


def traffic_per_log_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, pv, uv`` per log file."""
    return traffic.traffic_per_file(_log(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour_start, pv, uv`` per UTC hour of writing."""
    return traffic.hourly_traffic(_log(spark, tables_dir))


def approx_unique_visitors(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """``metric='uv', est`` from a HyperLogLog sketch of ``2**lg_k`` registers."""
    return traffic.approx_unique_visitors(_log(spark, tables_dir), lg_k)


def daily_unique_visitors(
    spark: SparkSession, tables_dir: str, lg_k: int = 14, sketches_path: str | None = None
) -> DataFrame:
    """``day_start, pv, est``: daily views and estimated visitors from stored hourly sketches.

    The hourly sketches are written to ``sketches_path``, a new table (by
    default under the work root), from which other spans can be read too.
    """
    hourly = traffic.hourly_visitor_sketches(_log(spark, tables_dir), lg_k=lg_k)
    return traffic.daily_unique_visitors(land_table(spark, hourly, sketches_path or new_work_dir(spark, "hourly_visitors")))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """``visitor, visit_start, visit_end, lines``: visits split by gaps over 30 minutes."""
    return traffic.visitor_sessions(_log(spark, tables_dir), gap_minutes)


def empty_visitor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, value`` of lines with an empty visitor."""
    return traffic.empty_visitor_lines(_log(spark, tables_dir))


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metric, cnt``: the ``pv`` and ``uv`` totals from one scan, also printed."""
    return _printed(spark, traffic.traffic_report(_log(spark, tables_dir)))


def _printed(spark: SparkSession, report: DataFrame, out=None) -> DataFrame:
    """Print the two totals and return them as they were printed, without another scan."""
    rows = report.collect()
    totals = spark.createDataFrame(rows, report.schema)
    print(format_rows(rows, report.columns), file=out)
    return totals


def traffic_report_job(spark: SparkSession, log_path: str, out=None) -> DataFrame:
    """The batch job on a raw log file or folder: print both totals and return them."""
    return _printed(spark, traffic.traffic_report(spark.read.text(log_path)), out)


def hourly_site_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour_start, requests, server_errors, bytes_sent`` per UTC hour of the requests."""
    return traffic.hourly_site_health(_log(spark, tables_dir))


def url_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``url, pv`` of every requested url."""
    return traffic.url_page_views(_log(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors seen again, by day of first visit and days since: ``first_day, days_since, visitors``."""
    return traffic.visitor_retention(_log(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """How often visitors went from one url to another: ``from_url, to_url, transitions``."""
    return traffic.page_transitions(_log(spark, tables_dir), pause_minutes)
