"""Page views, unique visitors and the traffic report."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyflow.operators import traffic
from tallyflow.operators.following import with_following
from tallyflow.plans import access
from tallyflow.sources import read_table

# Access log lines and their visitors; made up for the test.
LOG_CASES = [
    ("192.0.2.1,/a", "192.0.2.1"),
    ("192.0.2.2,/a", "192.0.2.2"),
    ("192.0.2.1,/b", "192.0.2.1"),
    (" 192.0.2.1,/c", " 192.0.2.1"),
    ("nocomma", "nocomma"),
    (",/d", ""),
    ("", ""),
    ('"x,y",/e', '"x'),
]


def log_df(spark, values, path="p"):
    return spark.createDataFrame(
        [(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string"
    )


def test_visitor_field(spark):
    rows = traffic.line_visitors(log_df(spark, [v for v, _ in LOG_CASES] + [",,,", "-,x", "a\tb,c"])).collect()
    assert [r.visitor for r in rows] == [v for _, v in LOG_CASES] + ["", "-", "a\tb"]


def test_page_views_and_unique_visitors(spark):
    log = log_df(spark, [v for v, _ in LOG_CASES])
    assert [tuple(r) for r in traffic.page_views(log).collect()] == [("pv", 8)]
    assert [tuple(r) for r in traffic.unique_visitors(log).collect()] == [("uv", 6)]
    assert [tuple(r) for r in traffic.traffic_report(log).collect()] == [("pv", 8), ("uv", 6)]
    assert {r.visitor: r.cnt for r in traffic.views_per_visitor(log).collect()}["192.0.2.1"] == 2


def test_empty_log_gives_no_rows(spark):
    empty = log_df(spark, []).limit(0)
    assert traffic.page_views(empty).count() == 0
    assert traffic.unique_visitors(empty).count() == 0
    assert traffic.traffic_report(empty).count() == 0
    assert traffic.approx_unique_visitors(empty).count() == 0


def test_empty_visitor_lines_are_distinct(spark):
    log = log_df(spark, [",a", "", " ,b", "-"]).unionByName(log_df(spark, [",a"]))
    got = sorted((r.line_no, r.value) for r in traffic.empty_visitor_lines(log).collect())
    assert got == [(1, ",a"), (2, "")]


def test_traffic_report_reads_the_log_once(spark, sf001):
    plan = traffic.traffic_report(read_table(spark, sf001, "access_log"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<value:string>" in plan


def test_traffic_report_job_prints_both_totals(spark, tmp_path):
    log = tmp_path / "access.log"
    log.write_text("\n".join(v for v, _ in LOG_CASES) + "\n", encoding="utf-8")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows = access.traffic_report_job(spark, str(log)).collect()
    assert [tuple(r) for r in rows] == [("pv", 8), ("uv", 6)]
    assert "pv | 8" in out.getvalue() and "uv | 6" in out.getvalue()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_unique_visitors_within_five_percent(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    exact = access.unique_visitors(spark, tables).collect()[0].cnt
    est = access.approx_unique_visitors(spark, tables).collect()[0]
    assert est.metric == "uv" and abs(est.est - exact) <= 0.05 * exact


def test_laws(spark, sf001):
    pv = access.page_views(spark, sf001).collect()[0].cnt
    uv = access.unique_visitors(spark, sf001).collect()[0].cnt
    per_file = access.traffic_per_log_file(spark, sf001).toPandas()
    hourly = access.hourly_traffic(spark, sf001).toPandas()
    assert uv <= pv and per_file.pv.sum() == pv and hourly.pv.sum() == pv
    assert (per_file.uv <= per_file.pv).all()
    assert access.distinct_visitors(spark, sf001).count() == uv


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_unique_visitors_from_hourly_sketches(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    log = spark.read.parquet(f"{tables}/access_log.parquet")
    day = F.timestamp_seconds(F.floor(F.unix_seconds("written_at") / 86400) * 86400)
    exact = {
        r.d: (r.pv, r.uv)
        for r in log.groupBy(day.alias("d"))
        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct(F.substring_index("value", ",", 1)).alias("uv"))
        .collect()
    }
    got = {r.day_start: (r.pv, r.est) for r in access.daily_unique_visitors(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for d, (pv, est) in got.items():
        assert pv == exact[d][0]
        assert abs(est - exact[d][1]) <= max(1, 0.05 * exact[d][1])


def brute_sessions(log: pd.DataFrame, gap_s: float = 1800) -> set:
    log = log.assign(visitor=log.value.str.split(",", n=1).str[0])
    out = set()
    for visitor, group in log.groupby("visitor"):
        times = sorted(pd.Timestamp(t).tz_convert(None) for t in group.written_at)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.add((visitor, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((visitor, start, prev, n))
    return out


def naive(ts) -> pd.Timestamp:
    t = pd.Timestamp(ts)
    return t.tz_convert(None) if t.tzinfo else t


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_visitor_sessions_brute_force(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    got = {
        (r.visitor, naive(r.visit_start), naive(r.visit_end), r.lines)
        for r in access.visitor_sessions(spark, tables).collect()
    }
    assert got == brute_sessions(pd.read_parquet(f"{tables}/access_log.parquet"))


def test_visit_boundaries(spark):
    # Lines made up for the test: gaps of 29:59 (across midnight), exactly
    # 30:00 (same visit) and 31:00 (new visit).
    t0 = dt.datetime(2025, 5, 5, 23, 40, tzinfo=dt.timezone.utc)
    offsets = [0, 29 * 60 + 59, 29 * 60 + 59 + 1800, 29 * 60 + 59 + 1800 + 1860]
    rows = [("p", i, t0 + dt.timedelta(seconds=s), "192.0.2.9,/x") for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, written_at timestamp, value string")
    got = sorted((r.visit_start, r.lines) for r in traffic.visitor_sessions(df).collect())
    assert [n for _, n in got] == [3, 1]


# Requests made up for the test: url, status, bytes, referrer and agent, and the fields they must give; None: unreadable.
REQUESTS = [
    ("/a,200,1,-,x", ("/a", 200, 1, "-", "x")),
    ("/a,200,1,200,2,-,x", ("/a", 200, 1, "200", "2,-,x")),
    ("/a,b,404,12,\"r,1\",", ("/a,b", 404, 12, '"r,1"', "")),
    (",200,1,,", ("", 200, 1, "", "")),
    ("/q,2000,1,-,200,3,-,y\nz", ("/q,2000,1,-", 200, 3, "-", "y\nz")),
    ("/a,200,1234567890123456789,-,x", None),
    ('/a,200,1,r"s,x', None),
    ("/a,200,1", None),
]


def test_the_shortest_url_counts(spark):
    log = log_df(spark, [f"v,2025-05-05 00:00:00,GET,{rest}" for rest, _ in REQUESTS])
    got = {r.line_no: (r.url, r.status, r.bytes, r.referrer, r.agent) for r in traffic.readable_lines(log).collect()}
    assert got == {i + 1: fields for i, (_, fields) in enumerate(REQUESTS) if fields}


@pytest.mark.parametrize("start", ["v,2025-02-30 00:00:00,GET", "v,2025-05-05 00:00,GET", "v,2025-05-05 00:00:00,Get", 'v"w,2025-05-05 00:00:00,GET', ",,"])
def test_lines_with_a_wrong_start_are_unreadable(spark, start):
    assert traffic.readable_lines(log_df(spark, [f"{start},/a,200,1,-,x"])).count() == 0


def test_retention_adds_up_to_visitors_and_days(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = access.visitor_retention(spark, tables).collect()
    assert sum(r.visitors for r in rows if r.days_since == 0) == access.unique_visitors(spark, tables).first().cnt
    log = read_table(spark, tables, "access_log").withColumn("visitor", F.substring_index("value", ",", 1))
    of_day = {r.day: r.n for r in log.groupBy(F.to_date("written_at").alias("day")).agg(F.countDistinct("visitor").alias("n")).collect()}
    sums = Counter()
    for r in rows:
        sums[r.first_day + dt.timedelta(days=r.days_since)] += r.visitors
    assert sums == of_day


@pytest.mark.parametrize("span", [1, 60, 3600, 10**6])
def test_what_follows_does_not_depend_on_spans(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice(["a", "b", None]), dt.datetime(2025, 5, 5) + dt.timedelta(seconds=rng.randrange(20_000)), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at timestamp, i long")
    got = {r.i: r.next and r.next.i for r in with_following(df, "k", ["at", "i"], ["i"], span_seconds=span).collect()}
    expected = {}
    for key in ("a", "b", None):
        own = sorted((at, i) for k, at, i in rows if k == key)
        expected |= {i: after and after[1] for (_, i), after in zip(own, [*own[1:], None])}
    assert got == expected
