"""Page views and unique visitors of web access logs.

Each row of the log is one view; blank, malformed and repeated lines count.
The visitor is ``functions.access.visitor_of`` of the raw line.

Distinct counts use Spark's two-level plan: the visitor is first deduplicated
map-side per group, so a visitor writing a large share of the log is
collapsed inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.access import visitor_of, with_access_fields
from tallyflow.functions.timeparts import interval_start, seconds_between, utc_day
from tallyflow.operators.following import with_following
from tallyflow.operators.ranking import top_k
from tallyflow.operators.sketches import DEFAULT_LG_K, approx_count, distinct_sketch, merged_count

HOUR = 3600


def line_visitors(log: DataFrame) -> DataFrame:
    """The visitor of every line: ``path, line_no, visitor``."""
    return log.select("path", "line_no", visitor_of("value").alias("visitor"))


def page_views(log: DataFrame) -> DataFrame:
    """``metric='pv', cnt``; no row for an empty log."""
    return log.groupBy(F.lit("pv").alias("metric")).agg(F.count(F.lit(1)).alias("cnt"))


def unique_visitors(log: DataFrame) -> DataFrame:
    """``metric='uv', cnt`` = distinct visitors; no row for an empty log."""
    return log.groupBy(F.lit("uv").alias("metric")).agg(F.countDistinct(visitor_of("value")).alias("cnt"))


def distinct_visitors(log: DataFrame) -> DataFrame:
    """One row per distinct visitor string: ``visitor``."""
    return log.select(visitor_of("value").alias("visitor")).distinct()


def views_per_visitor(log: DataFrame) -> DataFrame:
    """``visitor, cnt`` = lines per visitor."""
    return log.groupBy(visitor_of("value").alias("visitor")).agg(F.count(F.lit(1)).alias("cnt"))


def top_visitors(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with most views, ties at the cut kept: ``rank, visitor, cnt``."""
    return top_k(views_per_visitor(log), "visitor", k)


def traffic_by(log: DataFrame, *keys) -> DataFrame:
    """``*keys, pv, uv`` for any grouping of the log."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv"),
        F.countDistinct(visitor_of("value")).alias("uv"),
    )


def traffic_per_file(log: DataFrame) -> DataFrame:
    """``path, pv, uv`` per log file."""
    return traffic_by(log, "path")


def hourly_traffic(log: DataFrame, time_col: str = "written_at") -> DataFrame:
    """``hour_start, pv, uv`` per UTC hour in which lines were written."""
    return traffic_by(log, interval_start(time_col, HOUR).alias("hour_start"))


def traffic_report(log: DataFrame) -> DataFrame:
    """Both totals from one scan, as two labelled rows: ``metric, cnt``.

    ``pv`` comes first, then ``uv``; an empty log gives no rows.
    """
    totals = log.agg(
        F.count(F.lit(1)).alias("pv"),
        F.countDistinct(visitor_of("value")).alias("uv"),
    ).where(F.col("pv") > 0)
    pairs = F.array(
        F.struct(F.lit("pv").alias("metric"), F.col("pv").alias("cnt")),
        F.struct(F.lit("uv").alias("metric"), F.col("uv").alias("cnt")),
    )
    return totals.select(F.inline(pairs))


def approx_unique_visitors(log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``metric='uv', est`` from a HyperLogLog sketch with ``2**lg_k`` registers.

    Memory per group is fixed by ``lg_k``; repeated visitors never raise the
    estimate.  No row for an empty log.
    """
    return log.groupBy(F.lit("uv").alias("metric")).agg(approx_count(visitor_of("value"), lg_k).alias("est"))


def hourly_visitor_sketches(log: DataFrame, time_col: str = "written_at", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``hour_start, pv, sketch``: a stored visitor sketch per UTC hour.

    Unique visitors of any span of hours come from merging these sketches
    (``sketches.union_estimate``), with no second pass over the log.
    """
    return log.groupBy(interval_start(time_col, HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pv"), distinct_sketch(visitor_of("value"), lg_k).alias("sketch")
    )


def empty_visitor_lines(log: DataFrame) -> DataFrame:
    """Distinct ``path, line_no, value`` of lines whose visitor is empty."""
    return (
        log.where(visitor_of("value") == F.lit(""))
        .select("path", "line_no", "value")
        .distinct()
    )


DAY = 86400


def daily_unique_visitors(hourly_sketches: DataFrame) -> DataFrame:
    """``day_start, pv, est`` per UTC day, merged from ``hourly_visitor_sketches``.

    Days are built from stored hourly sketches, so a daily (or weekly) report
    never rescans the log, and a visitor seen in many hours counts once.
    """
    return hourly_sketches.groupBy(interval_start("hour_start", DAY).alias("day_start")).agg(
        F.sum("pv").alias("pv"), merged_count("sketch").alias("est")
    )


def visitor_sessions(log: DataFrame, gap_minutes: int = 30, time_col: str = "written_at") -> DataFrame:
    """Visits per visitor: ``visitor, visit_start, visit_end, lines``.

    A line more than ``gap_minutes`` after the visitor's previous line starts
    a new visit (a line exactly that long after still continues it, as in
    Spark's session windows).  Repeated lines count again.

    Time is cut into epoch-aligned chunks as long as the gap.  Two lines in
    one chunk are less than a gap apart, so each (visitor, chunk) lies inside
    one visit and reduces to its first and last time and line count: a hash
    aggregation combined map-side, however many lines one visitor writes.
    The chunks are then joined into visits by a window over one row per
    visitor and active chunk, a number bounded by the span of time covered,
    not by the lines.
    """
    gap = int(gap_minutes) * 60
    chunks = log.groupBy(
        visitor_of("value").alias("visitor"), interval_start(time_col, gap).alias("__chunk")
    ).agg(
        F.min(F.col(time_col).cast("timestamp")).alias("__first"),
        F.max(F.col(time_col).cast("timestamp")).alias("__last"),
        F.count(F.lit(1)).alias("__lines"),
    )
    ordered = Window.partitionBy("visitor").orderBy("__chunk")
    prev_last = F.lag("__last").over(ordered)
    opens = F.when(prev_last.isNull() | (seconds_between("__first", prev_last) > gap), 1).otherwise(0)
    numbered = chunks.withColumn("__opens", opens).withColumn(
        "__visit", F.sum("__opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("visitor", "__visit").agg(
        F.min("__first").alias("visit_start"), F.max("__last").alias("visit_end"), F.sum("__lines").alias("lines")
    ).drop("__visit")


def readable_lines(log: DataFrame) -> DataFrame:
    """Lines whose fields can be read, with those fields."""
    return with_access_fields(log).where("readable").drop("readable")


def hourly_site_health(log: DataFrame) -> DataFrame:
    """``hour_start, requests, server_errors, bytes_sent`` per UTC hour of the requests."""
    requests = readable_lines(log.select("value"))
    return requests.groupBy(interval_start("requested_at", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("bytes_sent"),
    )


def url_page_views(log: DataFrame) -> DataFrame:
    """``url, pv`` of every requested url, exactly as written."""
    return readable_lines(log.select("value")).groupBy("url").agg(F.count(F.lit(1)).alias("pv"))


def visitor_retention(log: DataFrame, time_col: str = "written_at") -> DataFrame:
    """How many visitors come back: ``first_day, days_since, visitors``.

    Tasks reduce their lines to each visitor's set of days, which the span of the
    log bounds, so a busy visitor costs no more than any other.
    """
    days = log.groupBy(visitor_of("value").alias("visitor")).agg(F.collect_set(utc_day(time_col)).alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count(F.lit(1)).alias("visitors"))


def page_transitions(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Moves between urls within a visit: ``from_url, to_url, transitions``.

    A visitor's next request belongs to the same visit if it comes at most
    ``pause_minutes`` later.  Repeated rows count once.
    """
    requests = readable_lines(log).select("visitor", "requested_at", "written_at", "path", "line_no", "url").distinct()
    following = with_following(requests, "visitor", ["requested_at", "written_at", "path", "line_no"], ["requested_at", "url"])
    soon = seconds_between("next.requested_at", "requested_at") <= pause_minutes * 60
    moves = following.where(soon).select(F.col("url").alias("from_url"), F.col("next.url").alias("to_url"))
    return moves.groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("transitions"))
