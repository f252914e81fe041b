"""Find and remove passages of evaluation items that occur in training documents.

The words of all items form one generalised suffix automaton.  A document's
words are streamed through it; after each word the automaton's state gives the
longest run of words ending there that also stands in some item.  A run that
holds a whole window of an item is a hit.

Items are split into blocks of bounded size.  One automaton per block is built
and broadcast, and every document passes every block, so a large item set
costs more passes, never more memory.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, map_rows, read_table, text_rows

WINDOW_WORDS = 13
MAX_SHARE = 0.05
BLOCK_BYTES = 4_000_000

# Words are runs of digits, lower-case letters and non-ASCII characters, after A-Z are lower-cased.
_TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(body: bytes) -> list[bytes]:
    return body.translate(_TO_WORDS).split()


class ItemAutomaton:
    """A suffix automaton of the word sequences of many items, with the items' windows marked."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ids: dict[bytes, int] = {}
        self.marks: dict[int, dict[int, set[str]]] = {}
        self.shortest = window
        spelled = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words(body)]) for item, body in items]
        for _, item_words in spelled:
            state = 0
            for word in item_words:
                state = self._extend(state, word)
        for item, item_words in spelled:
            self._mark(item, item_words, min(window, len(item_words)))
        self._found: dict[int, list[tuple[int, set[str]]]] = {-1: []}

    def _split(self, state: int, word: int, old: int) -> int:
        """A state for the strings of ``old`` that are not longer than ``state`` and ``word``."""
        new = len(self.next)
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.length.append(self.length[state] + 1)
        self.link[old] = new
        while state != -1 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            old = self.next[state][word]
            self.link[new] = old if self.length[old] == self.length[state] + 1 else self._split(state, word, old)
        return new

    def _mark(self, item: str, item_words: list[int], size: int) -> None:
        if not size:
            return
        self.shortest = min(self.shortest, size)
        state = 0
        for i, word in enumerate(item_words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i >= size:
                self.marks.setdefault(state, {}).setdefault(size, set()).add(item)

    def _windows(self, state: int) -> list[tuple[int, set[str]]]:
        """The marked windows that end every occurrence of this state, longest last."""
        chain = []
        while state not in self._found:
            chain.append(state)
            state = self.link[state]
        for s in reversed(chain):
            self._found[s] = self._found[self.link[s]] + sorted(self.marks.get(s, {}).items(), key=lambda m: m[0])
        return self._found[chain[0] if chain else state]

    def match(self, doc_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal hit spans, as (first word, word after the last), and the items that hit."""
        known = np.fromiter(map(self.ids.get, doc_words, repeat(-1)), np.int64, len(doc_words))
        edges = np.flatnonzero(np.diff(known >= 0, prepend=False, append=False)) if len(known) else known
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < self.shortest:
                continue
            state = length = 0
            for i, word in enumerate(known[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    length += 1
                if length < self.shortest:
                    continue
                hits = [(size, found) for size, found in self._windows(state) if size <= length]
                if hits:
                    start = i - hits[-1][0]
                    items.update(*(found for _, found in hits))
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, items


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document row: its id, ``n_words``, the hit ``spans`` of words and the ``items`` that hit.

    ``items`` has ``item_id`` and ``text``.  A window is ``window`` consecutive
    words of an item, or a whole shorter item.  Null and empty texts have no
    words and no hits; items without words never hit; repeated items count
    once by id; a null item id reads as ``null``.  Each block of items, of
    ``block_bytes`` or so, costs a pass over all documents.
    """
    texts = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"),
    )
    total = texts.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    rows = text_rows(docs, id_col, text_col)
    parts = []
    for block in range(blocks):
        held = texts.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        automaton = Shared(docs.sparkSession, ItemAutomaton([(r.item, bytes(r.body)) for r in held], window))
        parts.append(_match(rows, automaton, with_digest=blocks > 1))
    if blocks == 1:
        return parts[0].select(F.col("id").alias(id_col), "n_words", "spans", "items")
    merged = reduce(DataFrame.unionAll, parts).groupBy("id", "digest", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.count(F.lit(1)).alias("rows"),
    )
    # Every document row is there once per block, so equal rows are told apart by their number.
    merged = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))))
    return merged.select(F.col("id").alias(id_col), "n_words", F.array_sort("spans").alias("spans"), "items")


def _match(rows: DataFrame, automaton, with_digest: bool) -> DataFrame:
    def start():
        matcher = automaton.value

        def row(doc_id, body):
            doc_words = words(body)
            spans, items = matcher.match(doc_words)
            digest = hashlib.sha256(body).digest() if with_digest else None
            return doc_id, digest, len(doc_words), [{"first": a, "end": b} for a, b in spans], sorted(items)

        return row

    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, start, f"id {kind}, digest binary, n_words long, spans array<struct<first:long,end:long>>, items array<string>")


def hit_words() -> F.Column:
    """The number of words in the union of sorted ``spans``."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        "spans",
        zero,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["upto"], s["first"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )


def judge(found: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: some words hit, and at least ``max_share`` of all."""
    return found.withColumn("n_hit", hit_words()).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(max_share).cast("decimal(10,6)"))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_share: float = MAX_SHARE) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Documents that share an id share its fate; a null id is never removed.
    """
    bad = judge(find_passages(docs, items, id_col, text_col), max_share).where("contaminated").select(id_col)
    return docs.join(bad, id_col, "left_anti").select(*docs.columns)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans of words, from each span's first to its last character."""
    body = text.encode()
    is_word = np.frombuffer(body.translate(_TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    kept, upto = [], 0
    for first, end in spans:
        kept.append(body[upto : edges[2 * first]])
        upto = edges[2 * end - 1]
    return b"".join([*kept, body[upto:]]).decode()


def cut_passages(docs: DataFrame, items: DataFrame, max_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with every hit span of ``max_words`` words or more cut out of the text.

    Document ids must be unique.  A null text stays null.
    """

    @F.udf("string", useArrow=True)
    def cut(text, spans):
        return without_words(text, [(s["first"], s["end"]) for s in spans]) if text and spans else text

    found = find_passages(docs, items, id_col, text_col).select(
        F.col(id_col).alias("_found_id"), F.filter("spans", lambda s: s["end"] - s["first"] >= max_words).alias("_spans")
    )
    joined = docs.join(found.where(F.size("_spans") > 0), F.col(id_col) == F.col("_found_id"), "left")
    return joined.withColumn(text_col, cut(text_col, "_spans")).select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, words hit by evaluation passages, and whether it counts as contaminated."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return judge(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
