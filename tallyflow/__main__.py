"""Command line: ``python -m tallyflow <command> ...``.

Commands:

* ``list``: every job with a one-line description;
* ``run JOB TABLES_DIR [--show N] [--out PATH]``: run a job over a folder of
  ``<table>.parquet`` files, print its first rows and optionally write the
  whole result as Parquet to a new folder;
* ``sorted-word-count INPUT OUTPUT``: count the words of raw text files and
  write ``(word,count)`` lines, most frequent first, to a new folder;
* ``traffic-report LOG``: print page views and unique visitors of a raw log;
* ``stream JOB SOURCE FOLDER``: start a live stream job and keep it running,
  with its checkpoint and output in ``FOLDER``; started again it resumes.
  ``SOURCE`` is a folder of files, ``host:port`` of a socket, or
  ``servers/topic,topic`` of a Kafka cluster.  ``--once`` stops when all that
  is there is read.

Under ``spark-submit`` the cluster's session is used; run with plain
``python`` it starts a local one (``--master`` overrides).
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans import access, catalog, streams, text
from tallyflow.session import local_session
from tallyflow.sinks.console import print_rows
from tallyflow.sources import read_kafka, read_socket, stream_agent_events, stream_lines, stream_log
from tallyflow.streaming.runner import DRAIN, StreamPaths


def _socket(spark: SparkSession, source: str) -> DataFrame:
    host, _, port = source.rpartition(":")
    return read_socket(spark, host, int(port))


def _kafka(spark: SparkSession, source: str) -> DataFrame:
    servers, _, topics = source.rpartition("/")
    return read_kafka(spark, servers, topics)


def _text(spark: SparkSession, source: str) -> DataFrame:
    return stream_lines(spark, source, line_sep="")


# How each live job reads its source, and what starts it.
LIVE_JOBS = {
    "text-word-count": (_text, streams.start_stream_running_word_count),
    "socket-word-count": (_socket, streams.start_socket_running_word_count),
    "socket-window-word-count": (_socket, streams.start_window_word_count),
    "socket-preview": (_socket, streams.start_stream_batch_preview),
    "kafka-word-count": (_kafka, streams.start_kafka_running_word_count),
    "kafka-tail": (_kafka, streams.start_kafka_topic_tail),
    "kafka-today-inserts": (_kafka, streams.start_today_inserts_to_console),
    "kafka-change-landing": (_kafka, streams.start_stream_change_landing),
    "agent-ingest": (stream_agent_events, streams.start_agent_event_ingest),
    "kafka-shop-takings": (_kafka, streams.start_shop_takings_windows),
    "log-landing": (stream_log, streams.start_access_log_landing),
    "log-hourly-page-views": (stream_log, streams.start_stream_hourly_page_views),
}


def _session(master: str | None) -> SparkSession:
    if master:
        return SparkSession.builder.master(master).appName("tallyflow").getOrCreate()
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("tallyflow").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and run one command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tallyflow", description="Counting jobs over text, logs and streams.")
    parser.add_argument("--master", help="Spark master URL (default: the launcher's, else local)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a dataset folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the whole result as Parquet to this new folder")
    swc = sub.add_parser("sorted-word-count", help="sorted (word,count) lines of raw text files")
    swc.add_argument("input")
    swc.add_argument("output")
    tr = sub.add_parser("traffic-report", help="page views and unique visitors of a raw access log")
    tr.add_argument("log")
    live = sub.add_parser("stream", help="start a live stream job")
    live.add_argument("job", choices=sorted(LIVE_JOBS))
    live.add_argument("source")
    live.add_argument("folder")
    live.add_argument("--once", action="store_true", help="stop when all available input is read")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in catalog.jobs():
            print(f"{name:36s} {catalog.describe(name)}")
        return 0

    spark = _session(args.master)
    spark.sparkContext.setLogLevel("WARN")
    if args.command == "run":
        jobs = catalog.jobs()
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'python -m tallyflow list'", file=sys.stderr)
            return 2
        result = jobs[args.job](spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            result = spark.read.parquet(args.out)
        print_rows(result, args.show)
    elif args.command == "sorted-word-count":
        print_rows(text.sorted_word_count_job(spark, args.input, args.output), 20)
    elif args.command == "traffic-report":
        access.traffic_report_job(spark, args.log)
    elif args.command == "stream":
        read, start = LIVE_JOBS[args.job]
        options = {"trigger": DRAIN} if args.once else {}
        if args.job in ("kafka-word-count", "kafka-tail"):
            options["topics"] = args.source.rpartition("/")[2].split(",")
        start(read(spark, args.source), StreamPaths.under(args.folder), **options).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
