"""tallyflow: counting over text, access logs and event streams on Spark.

Word frequencies, page views and unique visitors, JSON change-record
filtering and counting, and per-batch, running and windowed stream totals,
built from DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
