"""Streaming counts: running totals, time windows and per-batch counts.

* Running totals are streaming aggregations: partial counts per task, then a
  state store per shuffle partition.  ``complete`` mode re-emits every total
  after each batch; ``update`` mode emits only keys whose totals changed, and
  is the choice for large key spaces.
* Windowed counts group by ``window(time, length, slide, offset)``.  Without a
  watermark no row is ever dropped for lateness, at the cost of keeping every
  window's state; pass ``watermark`` to bound state when late rows beyond it
  may be dropped.
* Per-batch counts aggregate inside ``foreachBatch`` so nothing carries over
  between batches.  The batch of a row is the trigger-long interval of its
  time column, which is how a processing-time trigger cuts a live stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import SplitRule, line_words
from tallyflow.functions.timeparts import interval_start
from tallyflow.operators.keyed import count_by_key, reduce_by_key


def stream_words(
    lines: DataFrame, value: str = "value", keep: Sequence[str] = (), split: SplitRule = line_words
) -> DataFrame:
    """One row per word of each line; a null line has none."""
    return lines.select(*keep, F.explode(split(F.col(value))).alias("word"))


def running_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Running ``*keys, cnt``; run in ``complete`` or ``update`` mode."""
    return count_by_key(rows, *keys)


def windowed(
    rows: DataFrame,
    time_col: str,
    length: str,
    reductions: Sequence[Column],
    slide: str | None = None,
    offset: str | None = None,
    keys: Sequence[str] = ("word",),
    watermark: str | None = None,
) -> DataFrame:
    """``window_start, window_end, *keys`` and the caller's aggregates per time window.

    ``reductions`` are named aggregate columns such as ``F.max("amount").alias("top")``.
    Windows are aligned to the epoch shifted by ``offset``; with ``slide``
    shorter than ``length`` every row falls in ``length/slide`` windows.
    """
    timed = rows.withColumn(time_col, F.col(time_col).cast("timestamp"))
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    win = F.window(time_col, length, slide or length, offset or "0 seconds")
    reduced = reduce_by_key(timed, [win.alias("__w"), *keys], *reductions)
    return reduced.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *reduced.columns[1:])


def windowed_count(
    rows: DataFrame,
    time_col: str,
    length: str,
    slide: str | None = None,
    offset: str | None = None,
    keys: Sequence[str] = ("word",),
    watermark: str | None = None,
) -> DataFrame:
    """``window_start, window_end, *keys, cnt`` per time window."""
    return windowed(rows, time_col, length, [F.count(F.lit(1)).alias("cnt")], slide, offset, keys, watermark)


def per_batch_count(time_col: str, seconds: int, keys: Sequence[str] = (), start_name: str = "batch_start"):
    """A ``foreachBatch`` step: counts per trigger interval and key in this batch only."""

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        start = interval_start(time_col, seconds).alias(start_name)
        return batch.groupBy(start, *keys).agg(F.count(F.lit(1)).alias("cnt"))

    return count


def first_rows_per_interval(
    time_col: str,
    seconds: int,
    n: int = 10,
    order_col: str | None = None,
    columns: Sequence[str] = (),
    start_name: str = "batch_start",
):
    """A ``foreachBatch`` step: at most ``n`` rows of each trigger interval.

    Spark cuts each task's rows to ``n`` per interval before it shuffles them,
    so no interval's rows are gathered whole in one task.
    """

    def preview(batch: DataFrame, batch_id: int) -> DataFrame:
        order = F.col(order_col) if order_col else F.monotonically_increasing_id()
        staged = batch.select(interval_start(time_col, seconds).alias(start_name), *columns, order.alias("__order"))
        return first_rows(staged, start_name, "__order", n).select(start_name, *columns)

    return preview


def first_rows(rows: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows of each ``group`` by ``order``."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return rows.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")
