"""File sinks: the ``(word,count)`` text output and per-batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import pair_text

BATCH_COLUMN = "batch_id"


def write_pairs(sorted_counts: DataFrame, path: str, key: str = "word", count: str = "cnt") -> None:
    """Write each row as the text line ``(key,count)`` to a new folder.

    The frame's order is kept across part files, so reading them in name
    order gives the rows in order.  An existing ``path`` is refused.
    """
    sorted_counts.select(pair_text(key, count).alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def read_pairs(spark: SparkSession, path: str, key: str = "word", count: str = "cnt") -> DataFrame:
    """Read ``(key,count)`` lines back: strip the parentheses, split at the last comma."""
    lines = spark.read.option("lineSep", "\n").text(path)
    inner = lines.select(F.expr("substring(value, 2, length(value) - 2)").alias("__inner"))
    return inner.select(
        F.expr("substring(__inner, 1, length(__inner) - locate(',', reverse(__inner)))").alias(key),
        F.expr("substring(__inner, length(__inner) - locate(',', reverse(__inner)) + 2)")
        .cast("bigint")
        .alias(count),
    )


def committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows in a table."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of a table.

    A batch id always stands for the same input (the checkpoint fixes its
    offsets or files), so a retried batch whose output was committed is not
    written again; only the leftovers of an attempt that failed before its
    commit are replaced.  No batch is ever stored twice.
    """
    target = batch_path(path, batch_id)
    if committed(batch.sparkSession, target):
        return
    batch.write.mode("overwrite").format(fmt).save(target)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table; an existing ``path`` is refused."""
    df.write.mode("errorifexists").parquet(path)


def land_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and return the table as written."""
    write_table(df, path)
    return spark.read.parquet(path)
