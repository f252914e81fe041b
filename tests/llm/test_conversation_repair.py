"""Conversation repair: the same edits as trying them all, whatever the batches."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import conversation_repair

# Made up for the tests: these chat turns, some of them deliberately damaged, were never said.
SAYINGS = ["Hello there.", "How so?", "It rains!", "cut off in the", "", " \t", "Fine. \n", "é…", "Ok."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", None]


def brute_force(rows):
    """Figures of one conversation by trying every sequence of edits."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        said = text.strip(" \t\n\x0b\x0c\r")
        seen = any((role, text) == (r, x) for _, r, x in rows[:i])
        faults.append("blank" if not said else "duplicate" if seen else "" if said[-1] in ".!?" else "truncated")
    initials = [role[:1] for _, role, _ in rows]

    @cache
    def cheapest(i, roles):
        """Cost and edits from row i on, where the roles so far end with these."""
        ways = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            ways.append((0, "", ()))
        if i < len(rows):
            cost, edits, made = cheapest(i + 1, roles)
            ways.append((4 + cost, "D" + edits, made))
        changes = [("I", r, r, "", i, 3) for r in ("user", "assistant")]
        if i < len(rows) and faults[i] not in ("blank", "duplicate"):
            extra = 3 * (faults[i] == "truncated")
            changes += [("R", r, r, rows[i][2], i + 1, 3 + extra) for r in ("user", "assistant")] + [("K", initials[i], *rows[i][1:], i + 1, extra)]
        for edit, initial, role, text, after, price in changes:
            longer = roles + initial[:1]
            if initial and len(longer) <= len(rows) + 3 and re.fullmatch("s?(ua)*u?", longer):
                cost, edits, made = cheapest(after, longer)
                ways.append((price + cost, edit + edits, (f"{role}:{text}", *made)))
        return min(ways, default=(10**9, "", ()))

    cost, edits, made = cheapest(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, edits, hashlib.sha256("\n".join(made).encode()).hexdigest(),
    ), list(made)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(1)
    return {
        conv: [(rng.choice([None, *range(2 * n)]), rng.choice(ROLES), rng.choice([None, *SAYINGS])) for _ in range(n)]
        for conv in range(400)
        for n in [rng.randrange(1, 8)]
    } | {None: [(2**60 + 1, "user", "Is it?"), (2**60, "system", "Be kind.")]}


def test_edits_equal_brute_force(spark, conversations):
    rows = [(conv, *row) for conv, own in conversations.items() for row in own]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # conversations go on over several batches
    try:
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({c: F.lit("x") for c in ("conv", "repeated", "audit", "cost")})
        audits = {r[0]: tuple(r)[1:] for r in conversation_repair.audit(df).collect()}
        repaired = conversation_repair.repair(df).orderBy("conv_id", "turn").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert audits.keys() == conversations.keys()
    for conv, own in conversations.items():
        figures, made = brute_force(own)
        assert audits[conv] == figures, (conv, own)
        turns = [r for r in repaired if r.conv_id == conv]
        assert [f"{r.role}:{r.text}" for r in turns] == made and [r.turn for r in turns] == list(range(len(made)))


def test_notes_of_a_long_conversation_are_spilled(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "NOTES_IN_MEMORY", 1000)
    n = 200_000
    rows = spark.range(n).select(
        F.lit("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") == n - 3, "").otherwise(F.concat("id", F.lit("."))).alias("text"),
    )
    row = conversation_repair.audit(rows).first()
    assert row.audit == "K" * (n - 3) + "DIKK" and (row.gaps, row.blank, row.cost) == (0, 1, 7)


def test_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    assert conversation_repair.audit(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.audit(none).count() == conversation_repair.repair(none).count() == 0
