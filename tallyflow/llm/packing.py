"""Packing documents into training sequences of one length, with as little room left over as possible.

How documents fit together depends only on their lengths, and there are no more
lengths than a sequence has tokens.  So the best-fit rule (each piece goes where
it leaves the least room, longest pieces first) is worked out on the counts of
the lengths, for whole runs of equal pieces at once.  Its cost and the size of
the plan depend on the sequence length, not on the number of documents.  Each
piece then takes the place that the plan gives to its rank within its length.

Ranks need no sorting: a task numbers the pieces of each length as it reads
them, and the tasks' counts, summed up, say where each task's numbers begin.  A
length that most pieces have is thus ranked in parallel like any other.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, arrow_schema, read_table, text_rows
from tallyflow.llm.tokens import SPACE
from tallyflow.session import new_work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# As the vocabulary's split pattern, for texts cut before the last space of every run of them: there it needs no look-ahead.
SPLIT_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
RANK_BITS = 44


class Encoder:
    """Byte-level BPE of whole texts; the strings of special tokens are ordinary text."""

    def __init__(self, ranks: bytes):
        self._ranks = ranks

    @cached_property
    def _encode(self):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._ranks.splitlines())}
        return tiktoken.Encoding("packing", pat_str=SPLIT_RUNS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def _cut(self):
        return re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])").split

    def ids(self, text: str) -> array:
        ids = array("I")
        for part in self._cut(text):
            ids.extend(self._encode(part))
        return ids


class Plan:
    """Where the pieces of each length go.

    ``counts`` has the number of pieces by length.  Sequences are numbered from
    0 and filled from offset 0 without gaps.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.sequences = 0
        self._room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences with this much room left: first and number
        self._rooms: list[int] = []
        runs = []
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                first, number, room = self._tightest(length, left, capacity)
                each = room // length
                full = min(number, left // each)
                last = left - full * each if full < number else 0
                for begin, some, pieces in ((first, full, each), (first + full, min(last, 1), last)):
                    if some:
                        runs.append(((length << RANK_BITS) + rank, pieces, begin, capacity - room))
                        self._leave(begin, some, room - pieces * length)
                        rank += some * pieces
                        left -= some * pieces
                used = full + min(last, 1)
                self._leave(first + used, number - used, room)
        # By length and first rank: pieces for each sequence, first sequence, offset of the first piece.
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def _tightest(self, length: int, pieces: int, capacity: int) -> tuple[int, int, int]:
        at = bisect_left(self._rooms, length)
        if at == len(self._rooms):
            first, number = self.sequences, -(-pieces // (capacity // length))
            self.sequences += number
            return first, number, capacity
        room = self._rooms[at]
        first, number = self._room[room].pop()
        if not self._room[room]:
            del self._rooms[at]
        return first, number, room

    def _leave(self, first: int, number: int, room: int) -> None:
        if number and room:
            if not self._room[room]:
                insort(self._rooms, room)
            self._room[room].append((first, number))

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks within them."""
        keys, each, first, offset = self._runs
        wanted = (lengths << RANK_BITS) + ranks
        at = np.searchsorted(keys, wanted, "right") - 1
        nth = wanted - keys[at]
        return first[at] + nth // each[at], offset[at] + nth % each[at] * lengths


def cut_texts(docs: DataFrame, capacity: int, id_col: str, text_col: str, ranks_path: str | None, keep_ids: bool) -> DataFrame:
    """The pieces of every document, with the task that read them and their number among its pieces of that length."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        encoder = Shared(docs.sparkSession, Encoder(f.read()))
    rows = text_rows(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * keep_ids
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encode = TaskContext.get().partitionId(), Counter(), encoder.value.ids
        for batch in batches:
            cut = []
            for doc_id, body in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(body.decode("utf-8", "replace"))
                ids.append(END_TOKEN)
                ids = np.frombuffer(ids, np.uint32).astype("<u4", copy=False)
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip((0, *ends), ends)):
                    part = ids[start:end]
                    cut.append((doc_id, piece, start, end - start, zlib.crc32(part), task, seen[end - start]) + (part.astype(np.int32),) * keep_ids)
                    seen[end - start] += 1
            if cut:
                yield pa.RecordBatch.from_pydict(dict(zip(types.names, map(list, zip(*cut)))), schema=types)

    return rows.mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as best fit needs.

    A document is the token ids of its text and one end token; a null or empty
    text is the end token alone.  Only longer documents are cut, into pieces of
    ``capacity`` tokens of which the first may be shorter.  Per piece: the
    document's id, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` in the sequence
    and, unless ``keep_ids`` is off, the ``ids``.  Repeated rows are documents of
    their own.

    The pieces are stored once under the work root, so that ranks stay the same
    if a task has to run again.
    """
    spark = docs.sparkSession
    stored = new_work_dir(spark, "packing")
    cut_texts(docs, capacity, id_col, text_col, ranks_path, keep_ids).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    # At most one row per length.
    counts = {r.length: r.pieces for r in tasks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = Shared(spark, Plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = tasks.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("begin"))
    ranked = pieces.join(begins, ["length", "task"])
    kept = ["piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    ranked = ranked.select("id", *kept, (F.col("begin") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = plan.value.places(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    columns = ", ".join(f"{c} {ranked.schema[c].dataType.simpleString()}" for c in ("id", *kept))
    placed = ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), keep_ids=False)
