"""A quality score for web texts, learned from trusted good texts and unlabelled ones.

Nobody labels bad web text well, so the model never sees any labelled as bad.
It minimises the non-negative unbiased risk: good texts stand for the positive
class; the unlabelled ones, less the share of good texts among them, stand for
the negative class, and that difference may not fall below zero.  The share is
estimated from first models: where they score highest, unlabelled texts are
good, so the ratio of unlabelled to good texts there is the share.  For this all
texts of the corpus are scored, each by a model that was not trained on it.

The score depends on the text alone: how kinds of characters follow each
other, and how words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, map_rows, read_table, text_rows

#: Each side of the training sample has about this many texts at most, chosen by a hash of their ids.
SAMPLE_TEXTS = 12_000
PREDICT_FROM = 0.7
FOLDS = 3
# Margins are counted in bins of a hundredth.
MOST_MARGIN = 30
BINS = 6000


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    groups = ["\n\r", " \t", ".,;:'\"()-", "!?", "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&|<>=_/\\^~`@+[]{}"]
    for kind, group in enumerate(groups, 1):
        kinds[list(group.encode())] = kind
    kinds[128:] = len(groups) + 1
    return kinds


KINDS = _character_kinds()
N_KINDS = int(KINDS.max()) + 1


def features(body: bytes) -> np.ndarray:
    """Square roots of the shares of character-kind pairs, then word figures. All are 0 for an empty text."""
    kinds = KINDS[np.frombuffer(body, np.uint8)].astype(np.int64)
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2) if len(kinds) else np.zeros(N_KINDS**2)
    text_words = body.split()
    n = max(len(text_words), 1)
    same = sum(map(bytes.__eq__, text_words, text_words[1:]))
    figures = [same / n, np.sqrt(same / n), 1 - len(set(text_words)) / n if text_words else 0, np.log1p(len(text_words)) / 10, len(body) / n / 20]
    return np.concatenate([np.sqrt(pairs / max(len(kinds) - 1, 1)), figures])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GoodTextModel:
    """A linear model of standardised features.  Without texts on both sides it gives every text 0.5."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float = 0.5):
        self.prior = prior
        if not len(good) or not len(unlabelled):
            self.mean, self.scale, self.weights = 0.0, 1.0, np.zeros(good.shape[1] + 1)
            return
        both = np.vstack([good, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 0.02
        self.weights = self._fit(self._inputs(good), self._inputs(unlabelled), prior)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))])

    @staticmethod
    def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02, decay: float = 1e-4) -> np.ndarray:
        """Adam on the non-negative unbiased risk with the logistic loss."""
        w, m, v = np.zeros(good.shape[1]), 0.0, 0.0
        for step in range(1, steps + 1):
            on_good, on_rest = _sigmoid(good @ w), _sigmoid(unlabelled @ w)
            # Loss of calling a text bad is -log(1 - p); its slope is p.
            negative = -np.log1p(-np.minimum(on_rest, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(on_good, 1 - 1e-9)).mean()
            slope = unlabelled.T @ on_rest / len(on_rest) - prior * (good.T @ on_good) / len(on_good)
            gradient = prior * (good.T @ (on_good - 1)) / len(on_good) + slope if negative >= 0 else -slope
            gradient = gradient + decay * w
            m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
            w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return w

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The score before it is put between 0 and 1."""
        return self._inputs(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(x))


def binned(margins: np.ndarray) -> np.ndarray:
    return ((np.clip(margins, -MOST_MARGIN, MOST_MARGIN) + MOST_MARGIN) * BINS / (2 * MOST_MARGIN)).astype(np.int64)


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the number of texts of both kinds in each bin.

    For each cut through the scores, the share of unlabelled texts above it
    over that of good texts is at least the share looked for; the least such
    ratio with an allowance for chance is taken.
    """
    if not good.sum() or not unlabelled.sum():
        return 0.5
    above_good, above_rest = (n[::-1].cumsum()[::-1] / n.sum() for n in (good, unlabelled))
    enough = above_good >= 0.1
    chance = 1 / np.sqrt(good.sum()) + 1 / np.sqrt(unlabelled.sum())
    best = np.argmin((above_rest[enough] + chance) / above_good[enough])
    return float(np.clip(above_rest[enough][best] / above_good[enough][best], 0.05, 0.98))


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed quarter of the ids, from which no label is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def some(df: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of their ids."""
    share = most / max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else df


def fold(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.lit("fold"), F.col(id_col)), F.lit(FOLDS)).cast("int")


def count_margins(docs: DataFrame, models: list[GoodTextModel], id_col: str, text_col: str) -> np.ndarray:
    """How many of all texts have a margin in each bin, each under the model of its fold.

    Tasks count their own texts, so at most ``BINS`` numbers of each are summed up.
    """
    shared = Shared(docs.sparkSession, models)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS + 1, np.int64)
        for batch in batches:
            for part, body in zip(*(c.to_pylist() for c in batch.columns)):
                counts[binned(shared.value[part].margin(features(body)[None]))] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bin", "texts"])

    rows = docs.select(fold(id_col).alias("fold"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    total = np.zeros(BINS + 1, np.int64)
    for row in rows.mapInArrow(count, "bin long, texts long").groupBy("bin").agg(F.sum("texts").alias("texts")).collect():
        total[row.bin] = row.texts
    return total


def learn(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_TEXTS) -> GoodTextModel:
    """Train on a sample of the texts of ``good_ids`` and one of ``docs``, with the share of good texts among all ``docs``."""

    def start():
        return lambda part, body: (part, features(body).tolist())

    def collected(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = texts.select(fold(id_col).alias("fold"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
        found = map_rows(rows, start, "fold int, x array<double>").collect()
        return np.array([r.fold for r in found], np.int64), np.array([r.x for r in found]).reshape(-1, N_KINDS**2 + 5)

    good_fold, good = collected(docs.join(F.broadcast(some(good_ids.select(id_col).distinct(), id_col, sample)), id_col, "left_semi"))
    rest_fold, rest = collected(some(docs, id_col, sample))
    first = [GoodTextModel(good[good_fold != f], rest[rest_fold != f]) for f in range(FOLDS)]
    margins = np.concatenate([model.margin(good[good_fold == f]) for f, model in enumerate(first)])
    prior = good_share(np.bincount(binned(margins), minlength=BINS + 1), count_margins(docs, first, id_col, text_col))
    return GoodTextModel(good, rest, prior)


def score_texts(docs: DataFrame, model: GoodTextModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: its id and ``score``, from 0 to 1. A null text scores as an empty one."""
    shared = Shared(docs.sparkSession, model)

    def start():
        score = shared.value.score
        return lambda doc_id, body: (doc_id, float(score(features(body)[None])[0]))

    rows = text_rows(docs, id_col, text_col)
    return map_rows(rows, start, f"{id_col} {rows.schema['id'].dataType.simpleString()}, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document. Labels of the held-out quarter are not learned from.

    ``held_out`` is null for a null id.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = learn(docs.where(~held_out()), labels.where((F.col("quality") == 1) & ~held_out()))
    scores = score_texts(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
