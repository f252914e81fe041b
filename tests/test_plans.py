"""Physical plans: batch jobs run no Python, scans read few columns."""

from __future__ import annotations

import re

import pytest

from tallyflow.operators.words import file_keywords
from tallyflow.plans import catalog, streams

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_JOBS = [n for module, names in catalog.JOB_NAMES.items() if module is not streams for n in names]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan(spark, data_dir, name):
    plan = plan_of(catalog.jobs()[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name
    for schema in re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan):
        # No job reads a table's every column unless it needs them.
        assert schema.count(":") <= 6, (name, schema)


@pytest.mark.parametrize("name", ["top_words", "top_visitors", "topic_key_counts"])
def test_input_is_read_once(spark, sf001, name):
    df = catalog.jobs()[name](spark, sf001)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_words_per_file_are_counted_once_for_keywords(spark):
    rows = [("a", "x x y "), ("a", "x x y "), ("b", "y  z"), ("b", None), ("c", ""), ("c", "   ")]
    df = file_keywords(spark.createDataFrame(rows, "path string, value string"))
    got = {(r.path, r.word): (r.rank, r.cnt, r.files) for r in df.collect()}
    assert got == {("a", "x"): (1, 4, 1), ("a", "y"): (2, 2, 2), ("b", "z"): (1, 1, 1), ("b", ""): (2, 1, 2), ("b", "y"): (2, 1, 2), ("c", ""): (1, 1, 2)}
    assert re.search(r"ReusedExchange \[path", plan_of(df))


def test_restart_time_is_pushed_into_the_scan(spark, sf001):
    assert re.search(r"PushedFilters: [^\n]*GreaterThanOrEqual\(timestamp", plan_of(catalog.jobs()["offsets_for_time"](spark, sf001)))


def test_topic_totals_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(catalog.jobs()["topic_key_counts"](spark, sf001))


def test_preview_needs_one_shuffle(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/socket_lines.parquet")
    plan = plan_of(streams.batch_preview_step()(lines, 0))
    assert plan.count("Exchange") == 1 and plan.count("WindowGroupLimit") == 2


def test_late_lines_carry_maxima_between_chunks_without_shuffling_lines_twice(spark, sf001):
    plan = plan_of(catalog.jobs()["late_socket_lines"](spark, sf001))
    assert plan.count("FileScan parquet") == 2
    assert "partial_max(received" in plan
