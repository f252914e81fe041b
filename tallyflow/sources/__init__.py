"""Sources: dataset tables, landed text files, broker records, sockets, agents."""

from tallyflow.sources.broker import of_topics, read_kafka
from tallyflow.sources.tables import read_table, stream_table, table_path
from tallyflow.sources.text import read_lines, stream_lines, stream_log

__all__ = [
    "of_topics",
    "read_kafka",
    "read_lines",
    "read_table",
    "stream_lines",
    "stream_log",
    "stream_table",
    "table_path",
]
