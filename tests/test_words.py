"""Word splitting, counting, ranking and the sorted text output."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import line_words, split_lines, white_space_words
from tallyflow.operators import words
from tallyflow.operators.ranking import top_k
from tallyflow.plans import broker
from tallyflow.plans import text as text_plans
from tallyflow.sinks.files import read_pairs, write_pairs

# Lines and their words by the split rule, including the rule's odd corners.
SPLIT_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("b  c", ["b", "", "c"]),
    (" a", ["", "a"]),
    ("c b  ", ["c", "b"]),
    ("", [""]),
    ("   ", []),
    ("A a,", ["A", "a,"]),
    ("x\ty", ["x\ty"]),
    ("女 女", ["女", "女"]),
    ("no\u00a0break", ["no\u00a0break"]),
    ("cr\r", ["cr\r"]),
    ("\t", ["\t"]),
    (" ", []),
    ("  a  b", ["", "", "a", "", "b"]),
    ("é é", ["é", "é"]),
]


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): keep leading and inner empties, drop trailing ones."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_df(spark, values, path="f1"):
    return spark.createDataFrame(
        [(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string"
    )


def test_split_rule_matches_java_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in SPLIT_CASES], "value string")
    got = [r.w for r in df.select(line_words("value").alias("w")).collect()]
    assert got == [expected for _, expected in SPLIT_CASES]
    assert [java_split(v) for v, _ in SPLIT_CASES] == [expected for _, expected in SPLIT_CASES]


def test_split_rule_on_every_short_string(spark):
    alphabet = ["a", " ", "\t"]
    strings = [""]
    for _ in range(5):
        strings = strings + [s + c for s in strings for c in alphabet if len(s) < 5]
    strings = sorted(set(strings))
    df = spark.createDataFrame([(s,) for s in strings], "value string")
    got = {r.value: r.w for r in df.select("value", line_words("value").alias("w")).collect()}
    assert all(got[s] == java_split(s) for s in strings)


def test_null_line_has_no_words(spark):
    df = spark.createDataFrame([(None,), ("a",)], "value string")
    assert [r.word for r in words.words(df).collect()] == ["a"]


def test_split_lines_on_every_break(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd",), ("one",), ("end\n",)], "value string")
    got = [r.l for r in df.select(split_lines("value").alias("l")).collect()]
    assert got == [["a", "b", "c", "d"], ["one"], ["end", ""]]


def test_word_count_of_fixture_lines(spark):
    counts = words.word_count(lines_df(spark, [v for v, _ in SPLIT_CASES[:9]]))
    got = {r.word: r.cnt for r in counts.collect()}
    assert got == {"": 3, "a": 3, "b": 3, "c": 2, "女": 2, "A": 1, "a,": 1, "x\ty": 1}


def test_word_count_text_renders_raw_pairs(spark):
    counts = spark.createDataFrame([("a,b", 2), ("", 3), ("(x)", 1), ("t\tr\r", 4)], "word string, cnt bigint")
    got = sorted(r.value for r in words.word_count_text(counts).collect())
    assert got == sorted(["(a,b,2)", "(,3)", "((x),1)", "(t\tr\r,4)"])


def test_line_tokens_positions(spark):
    rows = words.line_tokens(lines_df(spark, ["b  c", "   ", ""])).collect()
    assert [(r.line_no, r.pos, r.token) for r in rows] == [(1, 0, "b"), (1, 1, ""), (1, 2, "c"), (3, 0, "")]


def brute_rank(counts: dict, k: int) -> dict:
    return {
        w: (1 + sum(1 for c2 in counts.values() if c2 > c), c)
        for w, c in counts.items()
        if 1 + sum(1 for c2 in counts.values() if c2 > c) <= k
    }


@pytest.mark.parametrize("k", [1, 2, 3, 5, 50])
def test_top_k_keeps_ties(spark, k):
    counts = {"a": 5, "b": 5, "c": 4, "d": 3, "e": 3, "f": 3, "g": 1, "": 4}
    df = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    got = {r.word: (r.rank, r.cnt) for r in top_k(df, "word", k).collect()}
    assert got == brute_rank(counts, k)


def test_top_words_of_empty_corpus(spark):
    assert top_k(spark.createDataFrame([], "word string, cnt bigint"), "word", 10).count() == 0


def test_corpus_totals(spark):
    values = ["a b a", "", "   ", "b  c"]
    row = words.corpus_totals(lines_df(spark, values)).collect()[0]
    tokens = [w for v in values for w in java_split(v)]
    assert (row.lines, row.tokens, row.words) == (4, len(tokens), len(set(tokens)))
    empty = words.corpus_totals(spark.createDataFrame([], "path string, line_no bigint, value string")).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0)]


def test_file_totals_and_frequency(spark):
    df = lines_df(spark, ["a b", "   "], "f1").unionByName(lines_df(spark, ["a a", "c"], "f2"))
    got = {r.path: (r.lines, r.tokens, r.words) for r in words.file_totals(df).collect()}
    assert got == {"f1": (2, 2, 2), "f2": (2, 3, 2)}
    freq = {r.word: r.files for r in words.word_file_frequency(df).collect()}
    assert freq == {"a": 2, "b": 1, "c": 1}


def test_sorted_output_is_ordered_across_part_files_and_refuses_existing(spark, tmp_path):
    values = [" ".join(f"w{i}" for _ in range(i % 7 + 1)) for i in range(300)] + ["x,y (z)", ""]
    lines = lines_df(spark, values).repartition(5)
    out = str(tmp_path / "sorted")
    write_pairs(words.most_frequent_first(words.word_count(lines)), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text_lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            text_lines += fh.read().split("\n")[:-1]
    expected = Counter(w for v in values for w in java_split(v))
    assert len(text_lines) == len(expected)
    cnts = [int(line[1:-1].rsplit(",", 1)[1]) for line in text_lines]
    assert cnts == sorted(cnts, reverse=True)
    assert {line[1:-1].rsplit(",", 1)[0]: c for line, c in zip(text_lines, cnts)} == dict(expected)
    with pytest.raises(Exception):
        write_pairs(words.word_count(lines), out)


def test_sorted_word_count_job_reads_raw_text(spark, tmp_path):
    src = tmp_path / "landed"
    src.mkdir()
    (src / "a.txt").write_text("a b a\nb  c\n", encoding="utf-8")
    (src / "b.txt").write_text("c b  \n\n女 女\n", encoding="utf-8")
    out = str(tmp_path / "out")
    got = {r.word: r.cnt for r in text_plans.sorted_word_count_job(spark, str(src), out).collect()}
    assert got == {"a": 2, "b": 3, "c": 2, "": 2, "女": 2}
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    written = []
    for p in parts:
        written += (tmp_path / "out" / p).read_text(encoding="utf-8").splitlines()
    cnts = [int(x[1:-1].rsplit(",", 1)[1]) for x in written]
    assert cnts == sorted(cnts, reverse=True)


def test_sorted_word_count_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "table_sorted")
    got = {r.word: r.cnt for r in text_plans.sorted_word_count(spark, sf001, out).collect()}
    exact = {r.word: r.cnt for r in text_plans.word_count(spark, sf001).collect()}
    assert got == exact
    back = {r.word: r.cnt for r in read_pairs(spark, out).collect()}
    assert back == exact


def test_word_count_plan_stays_in_the_jvm(spark, sf001):
    plan = text_plans.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_phrases_follow_the_callers_split_rule(spark):
    lines = spark.createDataFrame([("a b\tc  d",), ("x\u00a0y",), ("one",), ("",), (None,)], "value string")
    by = lambda rule: {r.phrase: r.cnt for r in words.phrase_count(lines, rule).collect()}
    assert by(white_space_words) == {"a b": 1, "b c": 1, "c d": 1, "x y": 1}
    assert by(lambda line: F.split(line, "[ \u00a0]")) == {"a b\tc": 1, "b\tc ": 1, " d": 1, "x y": 1}
    letters = words.word_count(lines, split=lambda line: F.regexp_extract_all(line, F.lit("[a-z]"), 0)).collect()
    assert {r.word: r.cnt for r in letters} == Counter("abcdxyone")


def test_phrases_are_words_less_lines(spark, data_dir):
    tables = f"{data_dir}/odd"
    ws = F.size(white_space_words("value"))
    words_less_lines = spark.read.parquet(f"{tables}/text_lines.parquet").where(ws > 0).select(F.sum(ws - 1)).first()[0]
    assert text_plans.phrase_counts(spark, tables).groupBy().sum("cnt").first()[0] == words_less_lines


def trending_brute_force(days, k):
    expected = set()
    for day, own in days.items():
        before = days.get(day - dt.timedelta(days=1))
        if before:
            rise = {w: Fraction(n, own.total()) - Fraction(before[w], before.total()) for w, n in own.items()}
            for w, r in rise.items():
                rank = 1 + sum(other > r for other in rise.values())
                if r > 0 and rank <= k:
                    expected.add((day, rank, w, own[w], before[w], round(float(r), 12)))
    return expected


def test_trending_words_keep_ties_and_skip_gaps(spark):
    rng = random.Random(4)
    days = {dt.date(2025, 5, d): Counter(rng.choices("abcdefgh", k=rng.randrange(5, 60))) for d in (1, 2, 3, 5, 6)}
    rows = [(day, w) for day, own in days.items() for w in own.elements()]
    got = words.trending(spark.createDataFrame(rows, "day date, word string"), 2).collect()
    assert {(*tuple(r)[:5], round(r.rise, 12)) for r in got} == trending_brute_force(days, 2)
    tied = [(dt.date(2025, 5, 1), "x")] * 4 + [(dt.date(2025, 5, 2), w) for w in "abcx"]
    assert [r.rank for r in words.trending(spark.createDataFrame(tied, "day date, word string"), 1).collect()] == [1, 1, 1]


def test_trending_words_of_the_topics(spark, data_dir):
    tables = f"{data_dir}/odd"
    days = {}
    for r in pd.read_parquet(f"{tables}/broker_records.parquet").itertuples():
        if r.topic in ("text_feed_a", "text_feed_b") and r.value is not None:
            value = r.value.decode("utf-8", "replace")
            kept = value.rstrip(" ")
            days.setdefault(r.timestamp.date(), Counter()).update(kept.split(" ") if kept or not value else [])
    got = broker.trending_words(spark, tables).collect()
    assert {(*tuple(r)[:5], round(r.rise, 12)) for r in got} == trending_brute_force(days, 10)
