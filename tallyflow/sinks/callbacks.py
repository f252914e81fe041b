"""Callback sinks for stream batches.

``per_partition`` hands each partition of a micro-batch to a writer running on
the executors, with the batch id, so the writer can make a retried batch
replace what it delivered before.  Nothing passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

# The partition step runs in Python workers; ship it with the job so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_rows(batch_id: int, rows: Iterator[Row]) -> None:
    """A callback that writes each row to the executor's log."""
    for row in rows:
        print(f"batch {batch_id}: {row}", file=sys.stderr)


def per_partition(writer: Callable[[int, Iterator[Row]], None]) -> Callable[[DataFrame, int], None]:
    """An ``after_write`` step calling ``writer(batch_id, rows)`` once per partition."""

    def after_write(rows: DataFrame, batch_id: int) -> None:
        bid = int(batch_id)
        rows.foreachPartition(lambda part: writer(bid, part))

    return after_write
