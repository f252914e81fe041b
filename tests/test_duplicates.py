"""Repeated files and retried messages."""

from __future__ import annotations

import random

import pytest

from tallyflow.operators import duplicates


def test_only_equal_content_is_a_duplicate(spark):
    # Files made up for the test.
    files = {
        "b": ["x", "y "], "a": ["x", "y "], "c": ["x", "y"], "d": ["y ", "x"], "e": ["x", "y ", ""], "f": [""], "g": [None], "h": [""], "z": ["x", "y "],
    }
    rows = [(path, i, line) for path, own in files.items() for i, line in enumerate(own, 1)]
    random.Random(1).shuffle(rows)
    lines = spark.createDataFrame(rows + rows[:6], "path string, line_no long, value string").repartition(4)
    assert sorted(tuple(r) for r in duplicates.duplicate_files(lines).collect()) == [("b", "a"), ("h", "f"), ("z", "a")]


def test_equal_fingerprints_are_not_enough(spark, monkeypatch):
    real = duplicates.fingerprints
    monkeypatch.setattr(duplicates, "fingerprints", lambda lines: real(lines.selectExpr("path", "line_no", "'same' AS value")))
    lines = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("c", 1, "x")], "path string, line_no long, value string")
    assert [tuple(r) for r in duplicates.duplicate_files(lines).collect()] == [("c", "a")]


def test_files_are_summed_before_they_are_dealt(spark, sf001):
    plan = duplicates.fingerprints(spark.read.parquet(f"{sf001}/text_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(part0" in plan and "Exchange hashpartitioning(path" in plan and "value" not in plan.split("Exchange hashpartitioning(path")[1].split("\n")[0]


@pytest.mark.parametrize("copies", [1, 3])
def test_retries_keep_null_and_empty_keys_apart(spark, copies):
    records = [
        ("t", 0, 1, None, b"v"), ("t", 0, 2, b"", b"v"), ("t", 0, 3, None, b"v"), ("t", 0, 4, b"", b"v"), ("t", 0, 5, b"v", b""), ("t", 0, 6, b"", b""),
        ("t", 0, 7, b"", b""), ("t", 1, 9, None, b"v"), ("u", 0, 9, None, b"v"), ("t", 0, 8, None, None), ("t", 0, 9, None, None), ("t", 0, 10, None, b"v"),
    ]
    df = spark.createDataFrame(records * copies, "topic string, partition int, offset long, key binary, value binary")
    got = sorted(tuple(r) for r in duplicates.retried_messages(df).collect())
    assert got == [("t", 0, 3, 1), ("t", 0, 4, 2), ("t", 0, 7, 6), ("t", 0, 10, 1)]
