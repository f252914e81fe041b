"""Running streaming queries into per-batch tables.

Every stream job here writes through ``foreachBatch``.  Each micro-batch is
written as its own partition ``batch_id=<id>``; a batch replayed after a
failure finds its committed output and leaves it, so nothing is duplicated.  Progress (source offsets or processed files) and aggregation
state live in the checkpoint folder, so a restarted query continues where it
stopped.

Readers turn the per-batch table back into the job's result:

* ``latest_batch``: the last batch, for queries that re-emit every total;
* ``latest_per_key``: each key's last emitted row, for ``update`` mode;
* ``all_batches``: every row, for appends and per-batch counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.session import new_work_dir
from tallyflow.sinks.console import preview_batch
from tallyflow.sinks.files import BATCH_COLUMN, batch_path, committed, write_batch

BatchFn = Callable[[DataFrame, int], DataFrame]

LIVE_5S = {"processingTime": "5 seconds"}
LIVE_1S = {"processingTime": "1 second"}
DRAIN = {"availableNow": True}

SHUFFLE_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamPaths:
    """Where one run keeps its checkpoint and its output table."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, folder: str) -> StreamPaths:
        folder = folder.rstrip("/")
        return cls(f"{folder}/checkpoint", f"{folder}/output")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamPaths:
        return cls.under(new_work_dir(spark, name))


@contextmanager
def _state_parts(spark: SparkSession, most: int | None) -> Iterator[None]:
    """A query started meanwhile keeps its state in at most ``most`` parts.

    A query copies the session's settings as it starts, so the session gets its own back.
    """
    own = spark.conf.get(SHUFFLE_CONF)
    if most is None or int(own) <= most:
        yield
        return
    spark.conf.set(SHUFFLE_CONF, str(most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CONF, own)


def start(
    stream: DataFrame,
    paths: StreamPaths,
    mode: str = "append",
    trigger: dict | None = None,
    per_batch: BatchFn | None = None,
    preview_rows: int = 0,
    name: str | None = None,
    after_write: Callable[[DataFrame, int], None] | None = None,
    state_parts: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing each micro-batch to ``paths.output``.

    ``per_batch`` turns a micro-batch into the rows to write (per-batch
    aggregations); ``preview_rows`` prints that many rows of each batch;
    ``after_write`` runs once the batch is stored (callbacks).  Both read the
    stored rows, so nothing is computed twice or cached.

    Every micro-batch commits and writes each part of the state, however few
    rows it has.  ``state_parts`` bounds their number where batches are small
    and many; a restarted query keeps the number it began with.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch, batch_id) if per_batch else batch
        write_batch(rows, paths.output, batch_id)
        if preview_rows or after_write is not None:
            written = rows.sparkSession.read.schema(rows.schema).parquet(batch_path(paths.output, batch_id))
            if preview_rows:
                preview_batch(written, batch_id, preview_rows)
            if after_write is not None:
                after_write(written, batch_id)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).foreachBatch(handle)
    writer = writer.trigger(**(trigger or DRAIN))
    if name:
        writer = writer.queryName(name)
    with _state_parts(stream.sparkSession, state_parts):
        return writer.start()


def run_until_drained(
    stream: DataFrame,
    paths: StreamPaths,
    mode: str = "append",
    per_batch: BatchFn | None = None,
    preview_rows: int = 0,
    after_write: Callable[[DataFrame, int], None] | None = None,
    state_parts: int | None = None,
) -> None:
    """Process everything available now, then stop (replays and backfills)."""
    query = start(stream, paths, mode, DRAIN, per_batch, preview_rows, after_write=after_write, state_parts=state_parts)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_ids(spark: SparkSession, output: str) -> list[int]:
    """Ids of the batches written in full (a listing of the table's partition folders)."""
    hpath, fs = _fs(spark, output)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(rf"{BATCH_COLUMN}=(\d+)", status.getPath().getName())
        if m and status.isDirectory() and committed(spark, status.getPath().toString()):
            found.append(int(m.group(1)))
    return sorted(found)


def all_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """Every row written, with ``batch_id``; an empty frame of ``schema`` if none."""
    ids = batch_ids(spark, output)
    if not ids:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))
    df = spark.read.option("basePath", output).parquet(*[batch_path(output, i) for i in ids])
    return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))


def latest_batch(spark: SparkSession, output: str, schema) -> DataFrame:
    """Rows of the last batch, without ``batch_id``."""
    ids = batch_ids(spark, output)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={ids[-1]}")


def latest_per_key(spark: SparkSession, output: str, schema, keys: Sequence[str]) -> DataFrame:
    """For each key, the row from the last batch that emitted it.

    A query in ``update`` mode emits a key at most once per batch, so the rows
    of a single batch are the result as they are, without a shuffle.
    """
    if len(batch_ids(spark, output)) <= 1:
        return latest_batch(spark, output, schema)
    rows = all_batches(spark, output, schema)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__last"))
    ordered = [c for c in rows.columns if c != BATCH_COLUMN]
    return last.select(*[F.col(c) if c in keys else F.col("__last").getField(c).alias(c) for c in ordered])
