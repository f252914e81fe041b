"""Sinks: per-batch outputs on retry, versioned tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.sinks.files import write_batch
from tallyflow.sinks.versioned import read_all, versions, write_next


def test_retried_batch_keeps_its_committed_output(spark, tmp_path):
    out = str(tmp_path / "out")
    first = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    write_batch(first, out, 7)
    write_batch(spark.createDataFrame([("b", 2)], "word string, cnt bigint"), out, 7)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/batch_id=7").collect()] == [("a", 1)]


def test_uncommitted_attempt_is_replaced(spark, tmp_path):
    out = tmp_path / "out"
    leftover = out / "batch_id=3"
    leftover.mkdir(parents=True)
    (leftover / "part-00000-stale.txt").write_text("half written")
    write_batch(spark.createDataFrame([("c", 3)], "word string, cnt bigint"), str(out), 3)
    assert "part-00000-stale.txt" not in os.listdir(leftover)
    assert [tuple(r) for r in spark.read.parquet(str(leftover)).collect()] == [("c", 3)]


def test_versions_are_only_added(spark, tmp_path):
    table = str(tmp_path / "state")
    assert versions(spark, table) == []
    write_next(spark, spark.createDataFrame([(1,)], "id long"), table)
    latest = write_next(spark, spark.createDataFrame([(2,)], "id long"), table)
    assert versions(spark, table) == [1, 2]
    assert [r.id for r in latest.collect()] == [2]
    assert [r.id for r in spark.read.parquet(f"{table}/v=0000000001").collect()] == [1]
    with pytest.raises(Exception):
        spark.createDataFrame([(3,)], "id long").write.mode("errorifexists").parquet(f"{table}/v=0000000002")


def test_a_failed_run_does_not_block_later_ones(spark, tmp_path):
    table = str(tmp_path / "state")
    write_next(spark, spark.createDataFrame([(1,)], "id long"), table)
    with pytest.raises(Exception):
        write_next(spark, spark.range(3).select(F.raise_error(F.lit("lost")).cast("long").alias("id")), table)
    write_next(spark, spark.createDataFrame([(2,)], "id long"), table)
    assert sorted(r.id for r in read_all(spark, table).collect()) == [1, 2]
