"""Find and mask personal data: email addresses, IP addresses, card and phone numbers.

Strict rules find what has an unmistakable form.  Looser patterns propose more
spans, such as local phone numbers and addresses spelled out to avoid robots.
Simple labelers vote on every span: its form, lists of known endings and
prefixes, words before it, and what it is attached to.  How reliable each one
is follows from how they agree over the whole corpus, by expectation
maximisation over the counts of vote patterns.  The resulting chances are the
labels from which the span classifier learns.  It also reads the words around a
span and the shape of its characters, so it can overrule labelers that err.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, map_rows, read_table, text_rows

KINDS = ("email", "ip", "card", "phone")
ACCEPT_FROM = 0.9
#: Spans whose surroundings are learned from, about this many at most, from texts chosen by a hash.
SAMPLE_SPANS = 50_000
CLUES = 4096

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(r"(?<![\w.])[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,12}){1,3}(?!\w)")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")

#: Endings of widely used internet names.
_ENDINGS = frozenset("com org net edu gov mil info biz io dev app eu uk de fr es it nl be ch at pl se no dk fi pt ie ru ua cz gr tr us ca mx br ar cl co au nz jp cn kr in za".split())
#: First digits of payment card numbers by issuing network.
_CARD_STARTS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|35|30[0-5]|3[68]|6")
#: Words that announce each kind.
_CUES = {
    "email": re.compile(r"mail|contact|write|correo|courriel|schreib", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|client", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment|tarjeta|carte|karte", re.I),
    "phone": re.compile(r"phone|tel\b|tel[.:e]|call|mobile|cell|fax|ruf", re.I),
}
_WORDS = re.compile(r"[^\W\d_]+|#")
_OTHER_NUMBERS = re.compile(r"version|order|isbn|page|invoice|ticket|serial|build|item", re.I)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    upto, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > upto and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        upto = found.end() if found else at
        if found:
            yield start, upto
        at = text.find("@", max(upto, at + 1))


def strict_spans(text: str) -> list[Span]:
    """Spans of unmistakable form, by start and then kind. Positions count characters."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) < 40 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further spans that may be personal data and touch no strict one."""
    found = [Span(m.start(), 0, m.end()) for m in (_SPELLED_EMAIL.finditer(text) if "at" in text and ("(at" in text or "[at" in text) else ())]
    found += [Span(m.start(), 3, m.end()) for m in _LOCAL_PHONE.finditer(text)]
    starts = [t.start for t in strict]
    furthest = [0, *accumulate((t.end for t in strict), max)]
    # Whatever strict spans begin before this one ends must end before it begins.
    return [s for s in found if furthest[bisect_left(starts, s.end)] <= s.start]


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for neither."""
    value, kind = text[span.start : span.end], KINDS[span.kind]
    digits = _digits(value[:200])
    if kind == "email":
        known = 1 if re.split(r"[^a-z]+", value.lower().rstrip(")] "))[-1] in _ENDINGS else -1
    elif kind == "ip":
        known = -1 if int(value.split(".")[0]) in (0, 127) or int(value.split(".")[0]) >= 224 else 1
    elif kind == "card":
        known = 1 if _CARD_STARTS.match(value) else -1
    else:
        known = -1 if digits[0] == 0 or not strict and digits[0] < 2 else 1
    before = text[max(0, span.start - 30) : span.start]
    context = 1 if _CUES[kind].search(before) else -1 if _OTHER_NUMBERS.search(before) else 0
    around = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    attached = -1 if any(c.isalnum() or c in "_/=" for c in around) else 1
    plain = -1 if kind != "email" and len(set(digits)) < 3 else 0
    return (1 if strict else 0), known, context, attached, plain


def clues(text: str, span: Span) -> list[int]:
    """Numbers for the words next to a span and the shape of its characters."""
    before = _WORDS.findall(text[max(0, span.start - 40) : span.start].lower())[-3:]
    after = _WORDS.findall(text[span.end : span.end + 25].lower())[:1]
    value = text[span.start : min(span.end, span.start + 40)]
    shape = re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", value))
    said = [*(f"before {w}" for w in before), *(f"after {w}" for w in after), f"shape {shape}"]
    return sorted({crc32(f"{span.kind} {clue}".encode()) % CLUES for clue in said})


Pattern = tuple[int, tuple[int, ...]]
Example = tuple[int, tuple[int, ...], list[int]]


class SpanClassifier:
    """The chance that a span is personal data, from its labelers' votes and its clues.

    ``patterns`` counts the votes of all spans; ``examples`` are spans with their clues.
    """

    def __init__(self, patterns: dict[Pattern, int], examples: list[Example] = (), rounds: int = 50):
        keys = sorted(patterns)
        seen = np.array([v for _, v in keys]).reshape(len(keys), -1)
        counts = np.array([patterns[k] for k in keys], float)
        self.reliability, chances = self._agree(seen, counts, rounds)
        self.weights = self._fit(self._inputs(keys), chances, counts)
        self.clue_weights = self._read(dict(zip(keys, chances.tolist())), examples)

    @staticmethod
    def _agree(seen: np.ndarray, counts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Expectation maximisation. Gives each labeler's vote shares for real and other spans, and each pattern's chance."""
        chance = 1 / (1 + np.exp(-1.5 * seen.sum(1)))
        # A weak prior: labelers are right more often than not.
        right, wrong = np.array([1.0, 2.0, 6.0]), np.array([6.0, 2.0, 1.0])
        shares = np.zeros((2, seen.shape[1], 3))
        for _ in range(rounds):
            for true, weight, prior in ((1, chance * counts, right), (0, (1 - chance) * counts, wrong)):
                for value in (-1, 0, 1):
                    shares[true, :, value + 1] = (weight[:, None] * (seen == value)).sum(0) + prior[value + 1]
            shares /= shares.sum(2, keepdims=True)
            real = (chance @ counts + 1) / (counts.sum() + 2)
            likely = np.log(np.take_along_axis(shares, (seen.T + 1)[None].repeat(2, 0), 2)).sum(1)
            chance = 1 / (1 + np.exp(-np.clip(np.log(real / (1 - real)) + likely[1] - likely[0], -30, 30)))
        return shares, chance

    @staticmethod
    def _inputs(keys: list[Pattern]) -> np.ndarray:
        return np.array([[1.0, *(k == kind for k in range(len(KINDS))), *v, *(x * x for x in v)] for kind, v in keys])

    @staticmethod
    def _fit(x: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
        """Logistic regression on the chances, by Newton's method."""
        w, weight = np.zeros(x.shape[1]), np.log1p(counts)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w = w - np.linalg.solve(curve, x.T @ (weight * (p - chance)) + 0.1 * w)
        return w

    @staticmethod
    def _read(chances: dict[Pattern, float], examples: list[Example], steps: int = 200, decay: float = 3.0) -> np.ndarray:
        """What each clue says about a span, whatever the votes on it, by logistic regression on all spans' chances."""
        weights = np.zeros(CLUES)
        if not len(examples):
            return weights
        labels = np.array([chances[kind, tuple(cast)] for kind, cast, _ in examples])
        kinds = np.array([kind for kind, _, _ in examples])
        usual = (np.bincount(kinds, labels) + 0.5) / (np.bincount(kinds) + 1)
        offset = np.log(usual / (1 - usual))[kinds]
        of = np.repeat(np.arange(len(examples)), [len(own) for _, _, own in examples])
        clue = np.array([c for _, _, own in examples for c in own], np.int64)
        often = np.bincount(clue, minlength=CLUES)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(offset + np.bincount(of, weights[clue], len(examples)), -30, 30)))
            weights -= (np.bincount(clue, (p - labels)[of], CLUES) + decay * weights) / (often + decay)
        return weights

    def chance(self, kind: int, span_votes: tuple[int, ...], span_clues: list[int] = ()) -> float:
        margin = self._inputs([(kind, span_votes)])[0] @ self.weights + self.clue_weights[list(span_clues)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The strict spans, and all accepted ones."""
        strict = strict_spans(text)
        more = [s for s in loose_spans(text, strict) if self.chance(s.kind, votes(text, s, False), clues(text, s)) >= ACCEPT_FROM]
        return strict, sorted(strict + more)


def learn(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_SPANS) -> SpanClassifier:
    """Count the vote patterns of all spans of the corpus and train on them.

    There are at most 4 * 3**5 patterns.  Clues are learned from a sample of
    about ``sample`` spans.
    """

    def spans_of(text: str) -> Iterator[tuple[Span, bool]]:
        strict = strict_spans(text)
        yield from ((s, True) for s in strict)
        yield from ((s, False) for s in loose_spans(text, strict))

    def count():
        def row(_, body):
            text = body.decode("utf-8", "replace")
            found = Counter((s.kind, votes(text, s, strict)) for s, strict in spans_of(text))
            return ([{"kind": k, "votes": list(v), "n": n} for (k, v), n in found.items()],)

        return row

    def read():
        def row(_, body):
            text = body.decode("utf-8", "replace")
            return ([{"kind": s.kind, "votes": list(votes(text, s, strict)), "clues": clues(text, s)} for s, strict in spans_of(text)],)

        return row

    texts = text_rows(docs.select(text_col), text_col, text_col)
    counts = map_rows(texts, count, "found array<struct<kind:int,votes:array<int>,n:long>>").select(F.inline("found"))
    patterns = {(r.kind, tuple(r.votes)): r.n for r in counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()}
    share = int(1_000_000 * min(1, sample / max(sum(patterns.values()), 1)))
    some = texts.where(F.pmod(F.xxhash64("body"), F.lit(1_000_000)) < share)
    examples = map_rows(some, read, "found array<struct<kind:int,votes:array<int>,clues:array<int>>>").select(F.inline("found")).collect()
    return SpanClassifier(patterns or {(0, (1, 1, 0, 1, 0)): 1}, [tuple(e) for e in examples])


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame, model: SpanClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: its id, strict spans by kind and in all, and every accepted span, as ``kind:start:end``.

    A null or empty text has none.
    """
    shared = Shared(docs.sparkSession, model)

    def start():
        find = shared.value.spans

        def row(doc_id, body):
            strict, accepted = find(body.decode("utf-8", "replace"))
            counts = Counter(s.kind for s in strict)
            return doc_id, *(counts[k] for k in range(len(KINDS))), written(strict), written(accepted)

        return row

    rows = text_rows(docs, id_col, text_col)
    return map_rows(
        rows,
        start,
        f"{id_col} {rows.schema['id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, strict string, spans string",
    )


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or overlapping spans together, replaced by its kind in brackets."""
    parts, upto = [], 0
    for span in spans:
        if span.start >= upto:
            parts += [text[upto : span.start], f"[{KINDS[span.kind].upper()}]"]
        upto = max(upto, span.end)
    return "".join([*parts, text[upto:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, and personal data in the text masked. A null text stays null."""
    shared = Shared(docs.sparkSession, learn(docs, text_col))

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, shared.value.spans(t)[1]) if t else t)

    return docs.withColumn(text_col, mask(text_col))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn(docs))
    return found.withColumn("base_sha256", F.sha2(F.col("strict").cast("binary"), 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
