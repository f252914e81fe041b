"""Hard negatives: the same as scoring every pair, however the anchors are cut into trees and passes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, positives=5, negatives=10):
    """Every row against every anchor."""
    whole = {
        (i, tuple(math.floor(float(np.float32(x)) * 256) for x in v), label)
        for i, v, label in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    result = set()
    for anchor, a, label in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label) for i, v, other in whole if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fitting = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            result |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return result


def clustered(seed, n=700, width=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) * rng.choice([0.0, 0.05, 0.6], (n, 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("anchors_per_tree,anchors_per_pass", [(4096, 32_768), (9, 25)])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, anchors_per_tree, anchors_per_pass):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TREE", anchors_per_tree)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", anchors_per_pass)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 100)
    odd = [
        (1000, None, 1), (1010, [0.1] * 8, None), (1020, [0.1, None] * 4, 1), (1030, [math.nan] + [0.5] * 7, 1), (1040, [-math.inf] * 8, 1),
        (None, [0.2] * 8, 1), (1050, [0.3] * 3, 2), (1051, [0.3] * 11, 2), (1060, [], 1), (1070, [0.0] * 8, 3),
    ]
    rows = clustered(1) + odd
    df = spark.createDataFrame(rows + rows[:50], SCHEMA).withColumns({c: F.lit("x") for c in ("id", "vector", "anchor", "score", "rank")})
    got = hard_negatives.mine(df.repartition(3), F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows)
    assert len(got) == len(expected) > 1000 and {tuple(r) for r in got} == expected


def test_close_anchors_spare_most_scores():
    rng = np.random.default_rng(2)
    near = np.floor(256 * (np.eye(8)[0] + rng.normal(size=(50, 8)) * 0.01))
    tree = hard_negatives.AnchorTree(np.arange(50), [1] * 50, near)
    candidates = np.floor(256 * rng.normal(size=(4000, 8)) / 3)
    scored = []
    exact = candidates @ near.T
    for_all = np.ones(4000, bool)

    def found(node, reach, scores):
        scored.append(len(reach))
        assert set(np.flatnonzero(exact[:, node] >= 50_000)) <= set(reach) and (scores == exact[reach, node]).all()

    tree.visit(candidates, lambda node: (for_all, 50_000, np.inf), found)
    assert len(scored) == 50 and sum(scored[1:]) < 0.2 * 49 * 4000


def test_no_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [0.5], 1)], SCHEMA)
    assert hard_negatives.mine(df, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(True)).count() == 0
