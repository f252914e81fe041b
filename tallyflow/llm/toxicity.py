"""Severity of toxic language, by ordinal regression on the words of a text.

Grades run from 0 (none) to 3 (severe).  One set of word weights serves all
grades: the log-odds that a text is above a grade are its weighted words less
that grade's threshold, and thresholds rise.  The result is the expected
grade.  Features are words and their beginnings, so that unseen forms of a
known word count too.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, map_rows, read_table, text_rows
from tallyflow.llm.web_quality import held_out, some

FEATURES = 1 << 18
GRADES = 4
#: Labelled texts of each kind that are learned from, at most.
SAMPLE_TEXTS = 6_000
MIN_TEXTS = 5
MIN_ODDS = 8.0

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """The word itself and its first 4, 5 and 6 letters."""
    parts = {"=" + word, *(word[:k] for k in (4, 5, 6) if len(word) >= k)}
    return [xxhash.xxh32_intdigest(p.encode()) % FEATURES for p in parts]


def distinct_words(body: bytes) -> set[str]:
    return set(_WORD.findall(body.decode("utf-8", "replace").lower()))


class Counts:
    """A sparse matrix of the square roots of how often each text has each feature."""

    def __init__(self, columns: int, texts: list[np.ndarray]):
        self.columns, self.rows = columns, len(texts)
        row = np.repeat(np.arange(self.rows), [len(t) for t in texts])
        cells, counts = np.unique(row * max(columns, 1) + np.concatenate(texts), return_counts=True)
        self._row, self._column = np.divmod(cells, max(columns, 1))
        self._value = np.sqrt(counts)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, self._value * weights[self._column], self.rows)

    def turned_times(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self._column, self._value * by_row[self._row], self.columns)


class SeverityModel:
    """Weights shared by all grades, and one threshold for each grade but the first.

    Unless there are both toxic texts and others, every text gets grade 0.
    """

    def __init__(self, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray):
        if toxic.all() or not toxic.any():
            self.weights, self.thresholds = np.zeros(FEATURES), np.full(GRADES - 1, np.inf)
            return
        self.columns = self._telling(texts, toxic)
        column = np.full(FEATURES, -1)
        column[self.columns] = np.arange(len(self.columns))
        x = Counts(len(self.columns), [own[own >= 0] for own in (column[found] for found in texts)])
        self.grades = severity_grades(x.times(np.ones(x.columns)), toxic)
        self._fit(x, self.grades, importance)

    @staticmethod
    def _telling(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """Features that stand in toxic texts far more often than in others."""
        bad, fine = np.zeros(FEATURES), np.zeros(FEATURES)
        for found, is_toxic in zip(texts, toxic):
            (bad if is_toxic else fine)[np.unique(found)] += 1
        odds = ((bad + 0.1) / max(toxic.sum(), 1)) / ((fine + 0.5) / max((~toxic).sum(), 1))
        return np.flatnonzero((bad >= MIN_TEXTS) & (odds >= MIN_ODDS))

    def _fit(self, x: Counts, grades: np.ndarray, importance: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> None:
        """Adam on the likelihood of the grades. The gaps between thresholds are kept positive by an exponential."""
        above = grades[:, None] > np.arange(GRADES - 1)
        importance = importance / importance.sum()
        # Parameters: weights, the first threshold, the logarithms of the gaps to the next ones.
        p = np.concatenate([np.full(x.columns, 0.5), [1.0], np.zeros(GRADES - 2)])
        m = v = 0.0
        for step in range(1, steps + 1):
            w, gaps = p[: x.columns], np.exp(p[x.columns + 1 :])
            cuts = p[x.columns] + np.append(0, np.cumsum(gaps))
            chance = 1 / (1 + np.exp(-np.clip(x.times(w)[:, None] - cuts, -30, 30)))
            error = (chance - above) * importance[:, None]
            by_cut = -error.sum(0)
            gradient = np.concatenate([x.turned_times(error.sum(1)) + decay * w, [by_cut.sum()], gaps * np.cumsum(by_cut[:0:-1])[::-1]])
            m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
            p = p - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.weights = np.zeros(FEATURES)
        self.weights[self.columns] = p[: x.columns]
        self.thresholds = p[x.columns] + np.append(0, np.cumsum(np.exp(p[x.columns + 1 :])))

    def chances(self, found: np.ndarray) -> np.ndarray:
        """The chance of more than each grade but the last."""
        found = found[self.weights[found] != 0]
        columns, counts = np.unique(found, return_counts=True)
        return 1 / (1 + np.exp(-np.clip(self.weights[columns] @ np.sqrt(counts) - self.thresholds, -30, 30)))


def severity_grades(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades where labels only say toxic or not: toxic texts in three equal parts by how much telling language they hold."""
    grades = np.zeros(len(toxic), int)
    if toxic.any():
        cuts = np.quantile(evidence[toxic], [1 / 3, 2 / 3])
        grades[toxic] = 1 + np.searchsorted(cuts, evidence[toxic])
    return grades


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_TEXTS) -> SeverityModel:
    """Train on labelled texts; ``labels`` has the id and ``toxic``, 0 or 1."""

    def start():
        features = cache(word_features)
        return lambda _, body: (np.array([f for w in distinct_words(body) for f in features(w)], np.int32).tobytes(),)

    texts, toxic, importance = [], [], []
    for value in (0, 1):
        named = labels.where(F.col("toxic") == value).select(id_col).distinct()
        rows = map_rows(text_rows(docs.join(F.broadcast(some(named, id_col, sample)), id_col, "left_semi"), id_col, text_col), start, "x binary").collect()
        texts += [np.frombuffer(r.x, np.int32) for r in rows]
        toxic += [bool(value)] * len(rows)
        importance += [named.count() / max(len(rows), 1)] * len(rows)
    return SeverityModel(texts, np.array(toxic, bool), np.array(importance))


def grade_texts(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: its id, the expected grade ``severity``, the likeliest ``grade`` and ``toxic``.

    A null or empty text has no words and grade 0.
    """
    shared = Shared(docs.sparkSession, model)

    def start():
        model = shared.value
        telling: dict[str, list[int]] = {}

        def row(doc_id, body):
            found = []
            if len(telling) > 500_000:
                telling.clear()
            for word in distinct_words(body):
                own = telling.get(word)
                if own is None:
                    own = telling[word] = [f for f in word_features(word) if model.weights[f]]
                found += own
            above = model.chances(np.array(found, np.int64))
            by_grade = -np.diff(np.concatenate([[1.0], above, [0.0]]))
            return doc_id, float(above.sum()), int(by_grade.argmax()), bool(above[0] >= 0.5)

        return row

    rows = text_rows(docs, id_col, text_col)
    return map_rows(rows, start, f"{id_col} {rows.schema['id'].dataType.simpleString()}, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity grade of every document. Labels of the held-out quarter are not learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return grade_texts(docs, learn(docs, labels.where(~held_out())))
