"""Remove text that repeats byte for byte anywhere earlier in the corpus.

A start is repeated if the 100 bytes from it also begin at an earlier place:
in a document of smaller id, or earlier in the same one.  Every byte that a
repeated start covers goes.  Sorting all suffixes of a corpus would find them,
but needs many times its size, so suffixes are sorted bucket by bucket, and
only those that can tie for 100 bytes at all:

1. Places are sampled by a difference cover: of any two equal passages, some
   place within the first 73 bytes is sampled in both, and the 28 bytes from
   there are equal.  Blocks of documents ask which of their samples other
   blocks hold too.
2. Only starts before such a sample go on.  Each belongs to the bucket of the
   least 28-byte piece in its 100 bytes, so equal starts meet in one bucket.
   Neighbouring starts share a bucket and travel as one stretch of text.
   Pieces that a great many documents hold come last in that order, or a
   common line would draw all its surroundings into one bucket.  A start with
   no other pieces is dealt by a 128-bit digest of its 100 bytes, and only that
   travels.
3. Each bucket is sorted on its own; all but the first of equal starts are
   repeated.  Hashes put the starts in order, but the bytes decide which are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.shared_keys import in_blocks, joined_blocks, look_up, read_answer, shared_keys, short
from tallyflow.llm.texts import PieceHashes, Shared, arrow_schema, read_table

REPEAT_BYTES = 100
COVER_PERIOD = 73
#: The powers of two form a perfect difference cover modulo 73: every distance is one between two of them.
COVER = np.isin(np.arange(COVER_PERIOD), [2**i % COVER_PERIOD for i in range(9)])
PIECE_BYTES = REPEAT_BYTES - COVER_PERIOD + 1
#: Pieces are counted in one of so many documents, and are common if they occur so often there.
COUNTED_ONE_IN = 256
COMMON_FROM = 16
#: Common pieces are told by so many first bits of their hash. Others with the same bits only count as common too.
MARK_BITS = 24
DIGEST_BYTES = 16


class Block:
    """The documents of one block as one byte string, in a fixed order."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("id", "ascending"), ("body", "ascending")])
        bodies = self.table["body"].to_pylist()
        self.data = np.frombuffer(b"".join(bodies), np.uint8)
        self.sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.hashes = PieceHashes(self.data)

    def inside(self, length: int) -> np.ndarray:
        """For each byte, whether this many bytes from it lie in its document."""
        left = np.repeat((self.begins + self.sizes).astype(np.int64), self.sizes) - np.arange(len(self.data))
        return left >= length

    def samples(self) -> np.ndarray:
        place = np.arange(len(self.data)) - np.repeat(self.begins, self.sizes)
        return np.flatnonzero(COVER[place % COVER_PERIOD] & self.inside(PIECE_BYTES))


def _sample_keys(table: pa.Table) -> np.ndarray:
    block = Block(table)
    at = block.samples()
    return block.hashes.between(at, at + PIECE_BYTES)


def _later_of_equal(keys: np.ndarray) -> np.ndarray:
    """Marks all but the first of equal keys."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def _later_of_equal_text(data: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks all but the first of equal 100-byte strings at these ascending places, given their hashes."""
    index = np.arange(len(keys))
    order = np.argsort(keys, kind="stable")
    leads = np.ones(len(keys), bool)
    leads[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.empty_like(index)
    first[order] = order[np.maximum.accumulate(np.where(leads, index, 0))]
    later = first != index
    if not later.any():
        return later
    own, other = places[later], places[first[later]]
    # Where the places before both were compared as well, only the last byte is new.
    begins = (np.diff(own, prepend=-2) != 1) | (np.diff(other, prepend=-2) != 1)
    same = data[own + REPEAT_BYTES - 1] == data[other + REPEAT_BYTES - 1]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    whole = np.flatnonzero(begins)
    for at in (*range(0, REPEAT_BYTES - 8, 8), REPEAT_BYTES - 8):
        same[whole] &= eights[own[whole] + at] == eights[other[whole] + at]
    if not same.all():
        run = np.cumsum(begins)
        colliding = keys[later][np.isin(run, run[~same])]
        seen = set()
        for i in np.flatnonzero(np.isin(keys, colliding)).tolist():
            text = data[places[i] : places[i] + REPEAT_BYTES].tobytes()
            later[i] = text in seen
            seen.add(text)
    return later


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive places over which ``same`` stays the same."""
    if not len(at):
        return at, at
    new = np.diff(at, prepend=-2) != 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(at))


def _marks(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - MARK_BITS)


def common_pieces(rows: DataFrame) -> np.ndarray:
    """For each first bits of a piece's hash, whether a great many documents hold such a piece.

    This only decides how starts are dealt, never which are repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Block(pa.Table.from_batches([batch]))
            at = np.flatnonzero(block.inside(PIECE_BYTES))
            keys, counts = np.unique(block.hashes.between(at, at + PIECE_BYTES), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = rows.where(F.pmod(F.xxhash64("id", F.lit("counted")), F.lit(COUNTED_ONE_IN)) == 0).select("id", "body")
    pieces = counted.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_FROM)
    common = np.zeros(1 << MARK_BITS, bool)
    common[[r.mark for r in pieces.select(F.shiftrightunsigned("key", 64 - MARK_BITS).alias("mark")).distinct().collect()]] = True
    return common


def _least_piece(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each place, where the least of the next 73 pieces begins. Common ones come after all others."""
    ranked = ((keys >> np.uint64(1)) & np.uint64(0x7FFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    ranked |= common.astype(np.uint64) << np.uint64(63)
    width = 1
    while 2 * width <= COVER_PERIOD:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    rest = COVER_PERIOD - width
    return np.minimum(ranked[: len(ranked) - rest], ranked[rest:]) & np.uint64(0xFFFFFFFF)


#: A start that is dealt by its digest has that as its text.
_STRETCH = "bucket int, block int, id {id}, at long, starts long, text binary"


def _stretches(buckets: int, marked: Shared, schema: str):
    types = arrow_schema(schema)

    def make(docs: pa.Table, answer: pa.Table) -> pa.Table:
        """Starts repeated inside the block, without text, and those to compare with other blocks."""
        block = Block(docs)
        data, hashes = block.data, block.hashes
        at = block.samples()
        keys = hashes.between(at, at + PIECE_BYTES)
        elsewhere = look_up(short(keys), *read_answer(answer)) > 0
        again = _later_of_equal(keys) | _later_of_equal(keys[::-1])[::-1]
        marks = np.zeros((2, len(data) + COVER_PERIOD + 1), np.int32)
        marks[0, at[elsewhere] + 1] = 1
        marks[1, at[elsewhere | again] + 1] = 1
        marks = np.cumsum(marks, axis=1, dtype=np.int32)
        open_ended, may_tie = (marks[:, COVER_PERIOD : COVER_PERIOD + len(data)] - marks[:, : len(data)]) > 0
        starts = np.flatnonzero(may_tie & block.inside(REPEAT_BYTES))
        later = _later_of_equal_text(data, starts, hashes.between(starts, starts + REPEAT_BYTES))
        repeated = starts[later]
        asked = starts[~later & open_ended[starts]]
        rows, texts = [], []
        if len(asked):
            pieces = hashes.every(PIECE_BYTES)
            common = marked.value[_marks(pieces)]
            least = _least_piece(pieces, common)[asked]
            by_digest = asked[common[least]].tolist()
            asked, least = asked[~common[least]], least[~common[least]]
            first, counts = _runs(asked, least)
            rows = list(zip((pieces[least[first]] % np.uint64(buckets)).tolist(), asked[first].tolist(), counts.tolist()))
            texts = [data[a : a + n + REPEAT_BYTES - 1].tobytes() for _, a, n in rows]
            digests = [hashlib.blake2b(data[a : a + REPEAT_BYTES], digest_size=DIGEST_BYTES).digest() for a in by_digest]
            rows += [(int.from_bytes(d[:8], "little") % buckets, a, 1) for d, a in zip(digests, by_digest)]
            texts += digests
        first, counts = _runs(repeated)
        rows += [(a % buckets, a, n) for a, n in zip(repeated[first].tolist(), counts.tolist())]
        texts += [None] * len(first)
        places = np.array([a for _, a, _ in rows], np.int64)
        owner = np.searchsorted(block.begins, places, side="right") - 1
        number = docs["block"][0].as_py()
        return pa.table(
            [[b for b, _, _ in rows], [number] * len(rows), block.table["id"].take(pa.array(owner)), places, [n for _, _, n in rows], texts],
            schema=types,
        )

    return make


_REPEATED = "block int, at long, starts long"
_REPEATED_TYPES = pa.schema([("block", pa.int32()), ("at", pa.int64()), ("starts", pa.int64())])


def _resolve(table: pa.Table) -> pa.Table:
    """Sort one bucket's starts; all but the first of equal ones are repeated."""
    asked = table.filter(table["text"].is_valid()).sort_by([("id", "ascending"), ("at", "ascending")])
    known = table.filter(table["text"].is_null()).select(["block", "at", "starts"])
    # Equal starts are all dealt in the same way, so each kind is compared on its own.
    is_digest = pc.equal(pc.binary_length(asked["text"]), DIGEST_BYTES)
    by_digest, asked = asked.filter(is_digest), asked.filter(pc.invert(is_digest))
    again = _later_of_equal(np.frombuffer(b"".join(by_digest["text"].to_pylist()), f"S{DIGEST_BYTES}"))
    known = pa.concat_tables([known, by_digest.filter(pa.array(again)).select(["block", "at", "starts"])])
    counts = asked["starts"].to_numpy()
    data = np.frombuffer(b"".join(asked["text"].to_pylist()), np.uint8)
    sizes = counts + REPEAT_BYTES - 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    later = _later_of_equal_text(data, places, PieceHashes(data).between(places, places + REPEAT_BYTES))
    row = np.repeat(np.arange(len(counts)), counts)[later]
    first, lengths = _runs(places[later], row)
    found = pa.table(
        [asked["block"].take(pa.array(row[first])), asked["at"].to_numpy()[row[first]] + within[later][first], lengths],
        schema=_REPEATED_TYPES,
    )
    return pa.concat_tables([found, known.cast(_REPEATED_TYPES)])


def _cut(schema: str):
    types = arrow_schema(schema)

    def make(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        block = Block(docs)
        change = np.zeros(len(block.data) + 1, np.int32)
        at, starts = repeated["at"].to_numpy(), repeated["starts"].to_numpy()
        np.add.at(change, at, 1)
        np.add.at(change, at + starts + REPEAT_BYTES - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, spans, kept = [], [], []
        for begin, size in zip(block.begins.tolist(), block.sizes.tolist()):
            own = gone[begin : begin + size]
            removed.append(int(own.sum()))
            spans.append(int(np.diff(own.view(np.int8), prepend=0).clip(0).sum()))
            kept.append(block.data[begin : begin + size][~own].tobytes())
        return pa.table([block.table["id"], block.sizes, removed, spans, kept], schema=types)

    return make


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Texts count as UTF-8 bytes, so a cut may fall inside a character.  Null
    and empty texts have no bytes.  Null ids come last in the order; rows of
    one id are ordered by text.
    """
    rows, blocks = in_blocks(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = _STRETCH.format(id=kind)
    marked = Shared(docs.sparkSession, common_pieces(rows))
    stretches = joined_blocks(rows, shared_keys(rows, blocks, _sample_keys), _stretches(blocks, marked, schema), schema)
    repeated = stretches.groupBy("bucket").applyInArrow(_resolve, _REPEATED)
    out = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined_blocks(rows, repeated, _cut(out), out).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once text that stands earlier in the corpus is removed."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
