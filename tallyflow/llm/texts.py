"""Reading text columns as UTF-8 bytes, and hashing pieces of them, inside tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text's UTF-8 bytes, as ``id`` and ``body``; a null text is empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))


class Shared:
    """An object sent once to every worker and kept there for all tasks.

    Its classes travel along, so workers need not have the package installed.
    Changes an object makes to itself, such as caches, stay in the worker.
    """

    def __init__(self, spark: SparkSession, thing: object):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(thing))

    @property
    def value(self):
        if not hasattr(self._packed, "opened"):
            self._packed.opened = cloudpickle.loads(self._packed.value)
        return self._packed.opened


def map_rows(df: DataFrame, start: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One output row per row.

    ``start`` runs once per task and gives the function from a row's values to
    the output row's values.
    """

    def start_batches():
        row = start()
        return lambda *columns: map(row, *columns)

    return map_batches(df, start_batches, schema)


def map_batches(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As ``map_rows``, for a function from the columns of many rows to their output rows."""
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            rows = list(convert(*(c.to_pylist() for c in batch.columns)))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(types.names, map(list, zip(*rows)))), schema=types)

    return df.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
LONG_WORD = 128


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def combine(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in that order."""
    return mix(hashes * np.uint64(_BASE) + others)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that begin and end at these bytes.

    Eight bytes at a time are mixed in, so that no two kinds of words are more
    likely to collide than others.  The few very long words are hashed one by one.
    """
    lengths = ends - starts
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    rows = np.arange(len(starts))
    for at in range(0, LONG_WORD, 8):
        rows = rows[lengths[rows] > at]
        if not len(rows):
            break
        left = np.minimum(lengths[rows] - at, 8).astype(np.uint64)
        held = eights[starts[rows] + at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[rows] = combine(hashes[rows], held)
    for row in np.flatnonzero(lengths > LONG_WORD).tolist():
        digest = hashlib.blake2b(data[starts[row] : ends[row]].tobytes(), digest_size=8).digest()
        hashes[row] = int.from_bytes(digest, "little")
    return hashes


class PieceHashes:
    """64-bit hashes of any pieces of one byte string, each in constant time.

    Equal pieces have equal hashes wherever they stand, in any task.
    """

    def __init__(self, data: np.ndarray):
        # Whole arrays of a block are large, so each is worked on in place.
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        sums = self._sums[1:]
        sums[1:] = _BASE
        sums[:1] = 1
        np.cumprod(sums, out=sums)
        sums *= _BYTE_VALUES[data]
        np.cumsum(sums, out=sums)
        self._down = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
        self._down[0] = 1
        np.cumprod(self._down, out=self._down)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, length: int) -> np.ndarray:
        """Of the piece of this length at each start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.empty(0, np.uint64)
