"""Landed text files: one row per line, as a batch or as a stream.

The rows carry ``path`` (the file URI) and ``value``.  By default lines split
only at LF, so a carriage return before it stays in the line, as in the
exported ``text_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of the text files under ``path`` as ``path, value``.

    A batch of plain text lines, read in parallel.  ``line_sep=None`` splits at LF, CR and
    CRLF alike, as Hadoop-style text readers do; the default splits at LF
    only, so a carriage return before it stays in the line.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path).select(F.input_file_name().alias("path"), "value")


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = 1,
    line_sep: str = "\n",
) -> DataFrame:
    """Text files landing in ``folder`` as a stream of ``path, value`` rows.

    With ``max_files_per_trigger=1`` each micro-batch is one file.  The file
    source takes new files in modification-time order, which is landing order.
    """
    reader = spark.readStream.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(F.input_file_name().alias("path"), "value")


def stream_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log files landing in ``folder`` as a stream of ``path, written_at, value, block_start`` rows.

    A line counts as written when its file was last changed.  Lines end at LF,
    CR or CRLF.  ``block_start`` is where the part of the file that a task reads
    begins (see ``numbered_lines``).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(
        F.input_file_name().alias("path"), F.col("_metadata.file_modification_time").alias("written_at"), "value",
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to whole files read with ``block_start``.

    A task reads a block's lines in order, so their row ids follow the file.
    """
    ordered = lines.withColumn("__row", F.monotonically_increasing_id())
    number = F.row_number().over(Window.partitionBy("path").orderBy("block_start", "__row"))
    return ordered.withColumn("line_no", number.cast("bigint")).drop("__row", "block_start")
