"""Console output: totals of batch jobs and previews of stream batches."""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame


def format_row(row) -> str:
    return " | ".join("null" if v is None else str(v) for v in row)


def format_rows(rows, columns) -> str:
    """Rows as ``a | b | c`` text lines under a header of column names."""
    return "\n".join([" | ".join(columns), *map(format_row, rows)])


def print_rows(df: DataFrame, n: int = 20, out: TextIO | None = None, title: str | None = None) -> None:
    """Print at most ``n`` rows; only those ``n`` rows reach the driver."""
    out = out or sys.stdout
    rows = df.limit(n).collect()
    if title:
        print(title, file=out)
    print(format_rows(rows, df.columns), file=out)


def preview_batch(batch: DataFrame, batch_id: int, n: int = 10, out: TextIO | None = None) -> None:
    """Print the first ``n`` rows of a micro-batch under its batch id."""
    print_rows(batch, n, out, title=f"-------- batch {batch_id} --------")


def print_batch(batch: DataFrame, batch_id: int, out: TextIO | None = None) -> None:
    """Print every row of a micro-batch under its batch id; the driver holds one partition at a time."""
    out = out or sys.stdout
    print(f"-------- batch {batch_id} --------", " | ".join(batch.columns), sep="\n", file=out)
    for row in batch.toLocalIterator():
        print(format_row(row), file=out)
