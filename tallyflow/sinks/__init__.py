"""Sinks: text files, per-batch tables, the console and callbacks."""

from tallyflow.sinks.callbacks import per_partition
from tallyflow.sinks.console import preview_batch, print_rows
from tallyflow.sinks.files import read_pairs, write_batch, write_pairs

__all__ = ["per_partition", "preview_batch", "print_rows", "read_pairs", "write_batch", "write_pairs"]
