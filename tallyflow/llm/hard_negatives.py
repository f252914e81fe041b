"""Hard negatives for training embeddings: texts that score close to a positive but have another label.

Anchors are joined to spanning trees of short edges.  For a candidate c and two
anchors a and p, the scores a.c and p.c differ by at most |a - p| |c|.  So a task
scores its candidates at the root, and carries bounds along the edges: at each
anchor it works out exactly only those candidates whose bounds reach the scores
that still matter there.  The closer the anchors, the fewer these are; vectors
that have nothing in common are all scored.

Anchors may be more than fit in memory.  They are taken in passes of a bounded
number, each sent to all tasks and held against all candidates.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared
from tallyflow.session import new_work_dir

ANCHORS_PER_TREE = 4096
# What one pass sends to every task.
ANCHORS_PER_PASS = 32_768
BYTES_PER_PASS = 64 << 20
CANDIDATES_AT_ONCE = 8192

Bounds = tuple[np.ndarray, np.ndarray]


class AnchorTree:
    """Anchors as a minimum spanning tree under Euclidean distance."""

    def __init__(self, ids: np.ndarray, labels: list, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        n = len(ids)
        squares = (vectors**2).sum(axis=1)
        nearest, parent, outside = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, bool)
        joined, at = [0], 0
        for _ in range(n - 1):
            outside[at] = False
            distance = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
            closer = outside & (distance < nearest)
            nearest[closer], parent[closer] = distance[closer], at
            at = int(np.where(outside, nearest, np.inf).argmin())
            joined.append(at)
        below = np.ones(n, np.int64)
        for node in joined[:0:-1]:
            below[parent[node]] += below[node]
        # The largest branch comes first and is thus taken off a stack last, when nothing else needs its parent's bounds.
        self.branches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for node in sorted(joined[1:], key=lambda node: -below[node]):
            self.branches[parent[node]].append((node, float(np.sqrt(nearest[node]))))

    def packed(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, packed: bytes) -> AnchorTree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(packed))
        return tree

    def visit(self, candidates: np.ndarray, wanted: Callable[[int], tuple[np.ndarray, float, float]], found: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
        """Give ``found`` each anchor's candidates that can matter, with their scores.

        ``wanted`` says which candidates an anchor allows and between which scores.
        """
        norms = np.sqrt((candidates**2).sum(axis=1))
        everywhere = np.full(len(candidates), np.inf)
        stack: list[tuple[int, float, Bounds]] = [(0, 0.0, (-everywhere, everywhere))]
        while stack:
            node, edge, (low, high) = stack.pop()
            allowed, least, most = wanted(node)
            spread = edge * norms + 0.5  # scores are whole numbers, so this covers rounding
            low, high = low - spread, high + spread
            reach = np.flatnonzero((high >= least) & (low <= most) & allowed)
            if 4 * len(reach) > len(candidates) or node == 0:
                low = high = candidates @ self.vectors[node]
                scores = low[reach]
            else:
                scores = candidates[reach] @ self.vectors[node]
                low[reach] = high[reach] = scores
            found(node, reach, scores)
            stack += [(child, length, (low, high)) for child, length in self.branches[node]]


class Best:
    """The highest scores so far, ties by smaller id; equal pairs are one."""

    __slots__ = ("size", "least", "most", "scores", "ids")

    def __init__(self, size: int, least: float = -np.inf, most: float = np.inf):
        self.size, self.least, self.most = size, least, most
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.least) & (scores <= self.most)
        if not fit.any():
            return
        scores, ids = np.concatenate((self.scores, scores[fit])), np.concatenate((self.ids, ids[fit]))
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
        self.scores, self.ids = scores[new][: self.size], ids[new][: self.size]
        if len(self.ids) == self.size:
            self.least = self.scores[-1]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros, and what is longer than ``width`` meets no anchor."""
    if (vectors.value_lengths().to_numpy() == width).all():
        return vectors.flatten().to_numpy().reshape(-1, width).astype(float)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors.to_pylist()):
        row[: len(vector)] = vector[:width]
    return rows


def whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that have all three; components are whole numbers, ``scale`` to one."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    complete = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~F.coalesce(broken, F.lit(True))
    return vectors.where(complete).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("vector"))


def anchor_trees(anchors: DataFrame) -> DataFrame:
    """One row per tree, as ``tree`` and its number of ``anchors``; anchors of one label are together as far as possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def trees(final: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            while len(table) >= ANCHORS_PER_TREE or final and len(table):
                [part] = table.slice(0, ANCHORS_PER_TREE).combine_chunks().to_batches()
                width = int(part["vector"].value_lengths().to_numpy().max())
                tree = AnchorTree(part["id"].to_numpy(), part["label"].to_pylist(), matrix(part["vector"], width))
                yield pa.RecordBatch.from_pydict({"tree": [tree.packed()], "anchors": pa.array([len(part)], pa.int64())})
                table = table.slice(ANCHORS_PER_TREE)
            waiting[:] = table.to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ANCHORS_PER_TREE:
                yield from trees(final=False)
        if waiting:
            yield from trees(final=True)

    parts = -(-anchors.count() // ANCHORS_PER_TREE) or 1
    return anchors.repartitionByRange(parts, "label", "id").mapInArrow(run, "tree binary, anchors long")


def passes(trees: DataFrame) -> Iterator[list[AnchorTree]]:
    """Trees in groups small enough for every task to hold."""
    group, full = [], 0.0
    for row in trees.toLocalIterator():
        share = max(row.anchors / ANCHORS_PER_PASS, len(row.tree) / BYTES_PER_PASS)
        if group and full + share > 1:
            yield group
            group, full = [], 0.0
        group.append(AnchorTree.unpacked(row.tree))
        full += share
    if group:
        yield group


def search(candidates: DataFrame, trees: list[AnchorTree], targets: Callable[[AnchorTree, int], list[tuple[int | None, Best]]], same_label: bool) -> DataFrame:
    """The best candidates of each target within every task: ``anchor, target, id, score``.

    ``targets`` gives an anchor's own lists to fill, each with the number it is told apart by.
    """
    shared = Shared(candidates.sparkSession, (trees, targets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, targets = shared.value
        lists = [[targets(tree, node) for node in range(len(tree.ids))] for tree in trees]
        for batch in batches:
            for begin in range(0, len(batch), CANDIDATES_AT_ONCE):
                part = batch.slice(begin, CANDIDATES_AT_ONCE)
                ids, labels = part["id"].to_numpy(), np.array(part["label"].to_pylist(), object)
                alike = {label: (labels == label) == same_label for label in {label for tree in trees for label in tree.labels}}
                for tree, own in zip(trees, lists):

                    def wanted(node: int) -> tuple[np.ndarray, float, float]:
                        least = min((best.least for _, best in own[node]), default=np.inf)
                        return alike[tree.labels[node]], least, max((best.most for _, best in own[node]), default=-np.inf)

                    def found(node: int, reach: np.ndarray, scores: np.ndarray) -> None:
                        others = ids[reach] != tree.ids[node]
                        for _, best in own[node]:
                            best.add(scores[others], ids[reach][others])

                    tree.visit(matrix(part["vector"], tree.vectors.shape[1]), wanted, found)
        for tree, own in zip(trees, lists):
            rows = [
                (int(anchor), target, int(i), int(score))
                for anchor, filled in zip(tree.ids, own)
                for target, best in filled
                for i, score in zip(best.ids, best.scores)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["anchor", "target", "id", "score"])

    return candidates.mapInArrow(run, "anchor long, target long, id long, score long")


def highest(found: DataFrame, size: int) -> DataFrame:
    """The best of all tasks, with their ``rank``; a list has at most ``size`` rows from each task."""
    best_first = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` holds for.

    Scores are inner products of vectors in whole numbers, ``scale`` to one; they
    are exact below 2**53.  An anchor's positives are the rows of its label that
    score highest.  For each of them, its negatives are the highest rows of other
    labels among those scoring from ``least_percent`` to ``most_percent`` of the
    positive.  Ties go to smaller ids.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Ids stand for one row; one repeated as it is counts
    once.  Vectors of different lengths are compared over the shorter one.
    """
    spark = vectors.sparkSession
    candidates = whole_vectors(vectors, id_col, label_col, vector_col, scale)
    stored = new_work_dir(spark, "hard_negatives")
    anchor_trees(whole_vectors(vectors.where(anchors), id_col, label_col, vector_col, scale)).write.parquet(f"{stored}/trees")
    results = []
    for number, trees in enumerate(passes(spark.read.schema("tree binary, anchors long").parquet(f"{stored}/trees"))):
        nearest = highest(search(candidates, trees, lambda tree, node: [(None, Best(positives))], same_label=True), positives)
        chosen = [(r.anchor, r.id, r.score) for r in nearest.collect()]  # a few for each anchor of the pass
        windows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for anchor, positive, score in chosen:
            windows[anchor].append((positive, -(-least_percent * score // 100), most_percent * score // 100))

        def ranges(tree: AnchorTree, node: int) -> list[tuple[int, Best]]:
            own = windows.get(int(tree.ids[node]), [])
            return [(positive, Best(negatives, least, most)) for positive, least, most in own if least <= most]

        found = highest(search(candidates, trees, ranges, same_label=False), negatives)
        scores = spark.createDataFrame(chosen, "anchor long, target long, positive_score long")
        found.join(scores, ["anchor", "target"]).write.parquet(f"{stored}/found/{number}")
        results.append(f"{stored}/found/{number}")
    schema = "anchor long, target long, id long, score long, rank int, positive_score long"
    found = spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
