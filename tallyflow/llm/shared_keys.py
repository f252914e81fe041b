"""Which keys of a text also occur elsewhere in the corpus, with little data moved.

Documents are dealt into blocks of a few megabytes.  Every block sends the
sorted distinct keys of its texts, cut to 40 bits and packed as differences,
to the task of each key range.  That task answers each block with those of
its keys that other blocks hold too.  Cutting keys can only make a key look
shared that is not, so whoever uses the answer still compares full keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.texts import arrow_schema, text_rows

BLOCK_BYTES = 4 << 20
KEY_BITS = 40
_SENT = "key_range int, block int, keys binary"
_ANSWER = "block int, keys binary, copies binary"


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, low bytes first and high bytes together, which compress to almost nothing."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T[:6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.zeros((8, len(packed) // 6), np.uint8)
    planes[:6] = np.frombuffer(packed, np.uint8).reshape(6, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def short(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - KEY_BITS)


def range_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The key range of each short key: by its first bits, in at most as many ranges as there are blocks."""
    return keys >> np.uint64(KEY_BITS - min(blocks.bit_length() - 1, KEY_BITS))


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``block``, ``id`` and ``body`` of every document row, and the number of blocks.

    Blocks are dealt by id; rows of one id stand in one block.
    """
    rows = text_rows(docs, id_col, text_col)
    total = rows.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    return rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "body"), blocks


def shared_keys(rows: DataFrame, blocks: int, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Per block: the short keys other blocks hold too, as packed parts, with the number of those blocks up to 255.

    ``keys_of`` gives the 64-bit keys of one block's documents.
    """

    def send(table: pa.Table) -> pa.Table:
        keys = np.unique(short(keys_of(table)))
        present, starts = np.unique(range_of(keys, blocks), return_index=True)
        parts = np.split(keys, starts[1:]) if len(keys) else []
        block = table["block"][0].as_py()
        return pa.table([present.astype(np.int32), np.full(len(present), block, np.int32), list(map(pack, parts))], schema=sent)

    def answer(table: pa.Table) -> pa.Table:
        parts = [unpack(k) for k in table["keys"].to_pylist()]
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        keys, counts = keys[counts > 1], np.minimum(counts[counts > 1], 255).astype(np.uint8)
        held = [np.isin(keys, part, assume_unique=True) for part in parts]
        return pa.table([table["block"], [pack(keys[h]) for h in held], [counts[h].tobytes() for h in held]], schema=answered)

    sent, answered = arrow_schema(_SENT), arrow_schema(_ANSWER)
    return rows.groupBy("block").applyInArrow(send, _SENT).groupBy("key_range").applyInArrow(answer, _ANSWER)


def read_answer(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted short keys of one block's answer, and the blocks that hold each."""
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    copies = [np.frombuffer(c, np.uint8) for c in table["copies"].to_pylist()]
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.uint8)
    keys, copies = np.concatenate(keys), np.concatenate(copies)
    order = np.argsort(keys)
    return keys[order], copies[order]


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key in a sorted list, 0 where it is absent."""
    if not len(known):
        return np.zeros(len(keys), values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], values.dtype.type(0))


def joined_blocks(rows: DataFrame, other: DataFrame, make: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``make`` called with each block's documents and its rows of ``other``.

    The documents' shuffle is the one ``shared_keys`` made, which Spark reuses.
    """

    def run(docs: pa.Table, rest: pa.Table) -> pa.Table:
        return make(docs, rest) if docs.num_rows else types.empty_table()

    types = arrow_schema(schema)
    return rows.groupBy("block").cogroup(other.groupBy("block")).applyInArrow(run, schema)
