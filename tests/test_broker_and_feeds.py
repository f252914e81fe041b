"""Broker record checks, agent events and late socket lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from tallyflow.operators import agents, lateness
from tallyflow.plans import broker, feeds


def strict_utf8(b) -> bool:
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def lenient(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_decode_payloads(spark, tables):
    br = pd.read_parquet(f"{tables}/broker_records.parquet")
    expected = {(r.topic, r.partition, r.offset): (lenient(r.key), lenient(r.value)) for r in br.itertuples()}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in broker.decode_payloads(spark, tables).collect()}
    assert got == expected


def test_undecodable_payloads(spark, tables):
    br = pd.read_parquet(f"{tables}/broker_records.parquet")
    expected = {
        (r.topic, r.partition, r.offset): bytes(r.value)
        for r in br.itertuples()
        if r.value is not None and not strict_utf8(r.value)
    }
    got = {(r.topic, r.partition, r.offset): bytes(r.value) for r in broker.undecodable_payloads(spark, tables).collect()}
    assert got == expected and len(expected) > 0


def test_topic_key_counts(spark, tables):
    br = pd.read_parquet(f"{tables}/broker_records.parquet")
    keys = Counter(
        (r.topic, None if r.key is None else bytes(r.key).decode("utf-8", "replace")) for r in br.itertuples()
    )
    got = broker.topic_key_counts(spark, tables).toPandas()
    assert {(r.topic, r.key): r.cnt for r in got.itertuples()} == dict(keys)
    for _, share in got.groupby("topic").share.sum().items():
        assert abs(share - 1) < 1e-9


def test_agent_body_quarantine(spark, tables):
    ev = pd.read_parquet(f"{tables}/agent_events.parquet")
    expected = {}
    for r in ev.itertuples():
        body = bytes(r.body)
        if len(body) == 0:
            expected[(r.agent, r.event_seq)] = "empty"
        elif not strict_utf8(body):
            expected[(r.agent, r.event_seq)] = "not_utf8"
    got = {(r.agent, r.event_seq): r.reason for r in feeds.agent_body_quarantine(spark, tables).collect()}
    assert got == expected


def test_header_lookup_is_exact(spark):
    rows = [("a", 1, {"host": "h1", "category": "web"}), ("a", 2, {"Host": "h2"}), ("b", 1, {}), ("b", 2, None)]
    df = spark.createDataFrame(rows, "agent string, event_seq bigint, headers map<string,string>")
    got = {(r.host, r.category): r.cnt for r in agents.events_per_host(df).collect()}
    assert got == {("h1", "web"): 1, (None, None): 3}


def brute_late(rows, d):
    by_source = {}
    for source, seq, received in sorted(set(rows), key=lambda r: r[1]):
        by_source.setdefault(source, []).append((seq, received))
    late = set()
    for source, seq_rows in by_source.items():
        best = None
        for seq, received in seq_rows:
            if best is not None and (best - received).total_seconds() > d:
                late.add((source, seq, (best - received).total_seconds()))
            best = received if best is None else max(best, received)
    return late


@pytest.mark.parametrize("chunk", [1, 3, 64, 1 << 16])
def test_late_lines_agree_with_a_running_maximum(spark, chunk):
    t0 = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)
    secs = [0, 5, 30, 12, 31, 8, 50, 50, 39.5, 60, 10, 70]
    rows = [("s1" if i % 3 else "s2", i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    rows += rows[:3]
    df = spark.createDataFrame(rows, "source string, recv_seq bigint, received timestamp")
    got = {(r.source, r.recv_seq, round(r.behind_s, 6)) for r in lateness.late_lines(df, 10.0, chunk).collect()}
    assert got == {(s, q, round(b, 6)) for s, q, b in brute_late(rows, 10.0)}


def test_late_socket_lines_small_chunks(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{tables}/socket_lines.parquet")
    small = {tuple(r) for r in lateness.late_lines(lines, 10.0, chunk=7).collect()}
    large = {tuple(r) for r in feeds.late_socket_lines(spark, tables).collect()}
    assert small == large and len(large) > 0
