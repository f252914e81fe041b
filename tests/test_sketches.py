"""Bounded-memory estimates against exact answers."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyflow.operators import sketches, traffic
from tallyflow.plans import access, text


def test_frequent_items_bounds_on_skewed_input(spark):
    rng = random.Random(7)
    items = ["hot"] * 3000 + ["warm"] * 240 + ["edge"] * 95
    items += [f"w{rng.randint(0, 4000)}" for _ in range(6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    support, error = 0.01, 0.002
    got = {r.word: r.est_cnt for r in sketches.frequent_items(df, "word", support, error).collect()}
    truth = Counter(items)
    n = len(items)
    assert {w for w, c in truth.items() if c >= support * n} <= got.keys()
    assert all(truth[w] >= (support - error) * n for w in got)
    assert all(abs(truth[w] - est) <= error * n for w, est in got.items())


def test_frequent_items_of_nothing(spark):
    df = spark.createDataFrame([], "word string")
    assert sketches.frequent_items(df, "word").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_frequent_words_of_the_corpus(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    truth = {r.word: r.cnt for r in text.word_count(spark, tables).collect()}
    n = sum(truth.values())
    got = {r.word: r.est_cnt for r in text.approx_frequent_words(spark, tables).collect()}
    assert {w for w, c in truth.items() if c >= 0.01 * n} <= got.keys()
    assert all(truth[w] >= 0.009 * n and abs(truth[w] - e) <= 0.001 * n for w, e in got.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_words_within_five_percent(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    exact = text.distinct_word_total(spark, tables).collect()[0].words
    est = text.approx_distinct_words(spark, tables).collect()[0].est
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_estimate_ignores_repeats_and_empty_input(spark):
    once = spark.createDataFrame([(f"w{i}",) for i in range(500)], "word string")
    twice = once.unionByName(once).unionByName(once)
    a = sketches.approx_distinct(once, "word").collect()[0].est
    b = sketches.approx_distinct(twice, "word").collect()[0].est
    assert a == b
    assert sketches.approx_distinct(once.limit(0), "word").collect()[0].est == 0.0


def test_empty_value_counts_as_distinct(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("",)], "word string")
    assert sketches.approx_distinct(df, "word").collect()[0].est == 3.0


def test_hourly_sketches_merge_into_whole_log_visitors(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    hourly = traffic.hourly_visitor_sketches(log)
    assert hourly.agg({"pv": "sum"}).collect()[0][0] == log.count()
    merged = sketches.union_estimate(hourly, "sketch").collect()[0].est
    exact = access.unique_visitors(spark, sf001).collect()[0].cnt
    assert abs(merged - exact) <= 0.05 * exact
