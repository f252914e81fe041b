"""Stream jobs: socket feeds, broker topics, landed text files, agents and logs.

Each job has three parts:

* ``<job>_query(source)``: the streaming DataFrame built from a source
  stream.  The same function serves a live socket or Kafka source and a
  replay of an exported table.
* ``start_<job>(source, paths, trigger)``: starts the live job with its
  trigger, checkpoint and per-batch output (and console preview where the
  job prints).
* ``<job>(spark, tables_dir, paths=None)``: replays the exported table
  through the same query until everything available is processed and
  returns the job's final result from its output table.

Outputs are written per micro-batch (see ``streaming.runner``), so retried
batches never duplicate rows and a restart on the same ``paths`` resumes
from the checkpoint.
"""

from __future__ import annotations

import datetime as _dt
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.access import visitor_of, with_access_fields
from tallyflow.functions.changes import DEFAULT_DATABASE, DEFAULT_OP, DEFAULT_TABLE, FIELD_NAMES
from tallyflow.functions.codec import utf8_text
from tallyflow.functions.sales import sale_time, with_sales
from tallyflow.functions.text import split_lines
from tallyflow.operators import changes as change_ops
from tallyflow.operators.keyed import in_small_parts, reduce_by_key
from tallyflow.operators.shops import SALES_TOPIC
from tallyflow.operators.sketches import approx_count
from tallyflow.sinks.callbacks import log_rows, per_partition
from tallyflow.sinks.console import print_batch
from tallyflow.sinks.files import write_batch
from tallyflow.sources.broker import TEXT_TOPICS, of_topics
from tallyflow.sources.feeds import agent_bodies
from tallyflow.sources.tables import stream_table
from tallyflow.sources.text import numbered_lines
from tallyflow.streaming.counts import (
    first_rows,
    first_rows_per_interval,
    per_batch_count,
    running_count,
    stream_words,
    windowed_count,
)
from tallyflow.streaming.runner import (
    DRAIN,
    LIVE_1S,
    LIVE_5S,
    StreamPaths,
    all_batches,
    latest_batch,
    latest_per_key,
    run_until_drained,
    start,
)
from tallyflow.streaming.state import Rule, combine_by_key, source_activity

SOCKET_TABLE = "socket_lines"
BROKER_TABLE = "broker_records"
TEXT_TABLE = "text_lines"
AGENT_TABLE = "agent_events"
ACCESS_TABLE = "access_log"

TAIL_TOPICS = ("crm_sync", "pos_sync")
CHANGE_TOPIC = change_ops.CHANGE_TOPIC
PREVIEW = 10
# A replay of a table stored as many files takes at most this many files per
# micro-batch, so batch size stays bounded however large the table grows.
REPLAY_FILES_PER_BATCH = 256
# Parts of the running totals of landed text, whose batches are one file each.
TEXT_STATE_PARTS = 8
WINDOW_KEYS = ("window_start", "word")

Day = _dt.date | str | None

# Final results of the deterministic stream jobs, in DuckDB SQL over the
# exported tables.  The stream output must equal these whatever the batching.
SOCKET_TOKENS_SQL = """
WITH line_words AS (
  SELECT source, recv_seq, received,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM socket_lines),
toks AS (SELECT received, epoch_us(received) AS us, unnest(ws) AS word FROM line_words)
"""
SOCKET_RUNNING_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM toks GROUP BY word"
SOCKET_WINDOW_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + """
SELECT to_timestamp(floor(us / 10000000) * 10) AS window_start,
       to_timestamp(floor(us / 10000000) * 10 + 10) AS window_end, word, count(*) AS cnt
FROM toks GROUP BY 1, 2, 3
"""
SLIDING_WINDOW_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + """
, starts AS (SELECT floor(us / 5000000) * 5 AS s, word FROM toks
             UNION ALL SELECT floor(us / 5000000) * 5 - 5, word FROM toks)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, word, count(*) AS cnt
FROM starts GROUP BY 1, 2, 3
"""
OFFSET_WINDOW_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + """
SELECT to_timestamp(floor((us - 5000000) / 10000000) * 10 + 5) AS window_start,
       to_timestamp(floor((us - 5000000) / 10000000) * 10 + 15) AS window_end, word, count(*) AS cnt
FROM toks GROUP BY 1, 2, 3
"""
HOURLY_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + """
SELECT to_timestamp(floor(us / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(us / 3600000000) * 3600 + 3600) AS window_end, word, count(*) AS cnt
FROM toks GROUP BY 1, 2, 3
"""
STREAM_BATCH_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + """
SELECT to_timestamp(floor(us / 5000000) * 5) AS batch_start, word, count(*) AS cnt FROM toks GROUP BY 1, 2
"""
STREAM_CUSTOM_STATE_SQL = """
SELECT source, count(*) AS lines, min(received) AS first_received, max(received) AS last_received
FROM socket_lines GROUP BY source
"""
STREAM_PAGE_VIEWS_RUNNING_SQL = "SELECT 'pv' AS metric, count(*) AS cnt FROM access_log HAVING count(*) > 0"
STREAM_HOURLY_PAGE_VIEWS_SQL = """
SELECT to_timestamp(floor(epoch_us(written_at) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(written_at) / 3600000000) * 3600 + 3600) AS window_end, count(*) AS pv
FROM access_log GROUP BY 1, 2
"""


def _paths(spark: SparkSession, name: str, paths: StreamPaths | None) -> StreamPaths:
    return paths or StreamPaths.fresh(spark, name)


def _schema_of(frame: DataFrame, per_batch=None):
    """Output schema of a query, or of its per-batch step; analysis only, nothing runs."""
    return (per_batch(frame, 0) if per_batch else frame).schema


def _without_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def _replay(
    spark: SparkSession,
    name: str,
    query: Callable[[DataFrame], DataFrame],
    tables_dir: str,
    table: str,
    mode: str,
    result: str,
    paths: StreamPaths | None,
    keys: Sequence[str] = (),
    per_batch=None,
    preview_rows: int = 0,
    max_files_per_trigger: int | None = None,
    after_write=None,
    state_parts: int | None = None,
) -> DataFrame:
    """Drain ``query`` over a replay of ``table`` and read back the result."""
    paths = _paths(spark, name, paths)
    stream = query(stream_table(spark, tables_dir, table, max_files_per_trigger or REPLAY_FILES_PER_BATCH))
    schema = _schema_of(stream, per_batch)
    run_until_drained(stream, paths, mode, per_batch, preview_rows, after_write, state_parts)
    if result == "latest":
        return latest_batch(spark, paths.output, schema)
    if result == "summed":
        # An interval may be cut by micro-batches; its parts add up.
        parts = in_small_parts(all_batches(spark, paths.output, schema), *keys)
        return reduce_by_key(parts, keys, F.sum("cnt").alias("cnt")).select(*schema.names)
    if result == "per_key":
        return latest_per_key(spark, paths.output, schema, keys)
    return _without_batch(all_batches(spark, paths.output, schema))


# ---------------------------------------------------------------- socket feeds


def socket_running_word_count_query(lines: DataFrame) -> DataFrame:
    """Running ``word, cnt`` over every line; run in ``complete`` mode."""
    return running_count(stream_words(lines), "word")


def start_socket_running_word_count(lines: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start the live running word count: complete mode, 5-second trigger, 10-row preview."""
    return start(socket_running_word_count_query(lines), paths, "complete", trigger, preview_rows=PREVIEW)


def socket_running_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Final running totals of socket lines: ``word, cnt``; every total re-emitted per batch."""
    return _replay(
        spark, "socket_running_word_count", socket_running_word_count_query, tables_dir, SOCKET_TABLE,
        "complete", "latest", paths, preview_rows=PREVIEW,
    )


def window_word_count_query(length: str, slide: str | None = None, offset: str | None = None, watermark=None):
    """``window_start, window_end, word, cnt`` over ``received``; run in ``update`` mode."""

    def query(lines: DataFrame) -> DataFrame:
        return windowed_count(
            stream_words(lines, keep=("received",)), "received", length, slide, offset, ("word",), watermark
        )

    return query


def start_window_word_count(
    lines: DataFrame,
    paths: StreamPaths,
    length: str = "10 seconds",
    slide: str | None = None,
    offset: str | None = None,
    watermark: str | None = None,
    trigger=LIVE_5S,
) -> StreamingQuery:
    """Start live windowed word counts in update mode, with a 10-row preview per batch."""
    query = window_word_count_query(length, slide, offset, watermark)
    return start(query(lines), paths, "update", trigger, preview_rows=PREVIEW)


def _window_replay(spark, name, tables_dir, paths, length, slide=None, offset=None) -> DataFrame:
    return _replay(
        spark, name, window_word_count_query(length, slide, offset), tables_dir, SOCKET_TABLE,
        "update", "per_key", paths, keys=WINDOW_KEYS, preview_rows=PREVIEW,
    )


def socket_window_word_count(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
    length: str = "10 seconds", slide: str | None = None,
) -> DataFrame:
    """Word counts per 10-second tumbling window of arrival time."""
    return _window_replay(spark, "socket_window_word_count", tables_dir, paths, length, slide)


def sliding_window_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Word counts over 10-second windows sliding every 5 seconds."""
    return _window_replay(spark, "sliding_window_word_count", tables_dir, paths, "10 seconds", "5 seconds")


def offset_window_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """10-second tumbling word counts with windows starting 5 seconds past the grid."""
    return _window_replay(
        spark, "offset_window_word_count", tables_dir, paths, "10 seconds", "10 seconds", "5 seconds"
    )


def hourly_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Word counts per UTC hour of arrival."""
    return _window_replay(spark, "hourly_word_count", tables_dir, paths, "1 hour")


def batch_word_count_step(time_col: str = "received", seconds: int = 5):
    """``foreachBatch`` step: ``batch_start, word, cnt`` of this batch only."""
    count = per_batch_count(time_col, seconds, ("word",))

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        lines = in_small_parts(batch.select(time_col, "value"))
        return count(stream_words(lines, keep=(time_col,)), batch_id)

    return step


def start_stream_batch_word_count(lines: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start live per-batch word counts; nothing is carried between batches."""
    return start(lines, paths, "append", trigger, per_batch=batch_word_count_step())


def stream_batch_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Per 5-second batch word counts of socket lines: ``batch_start, word, cnt``."""
    return _replay(
        spark, "stream_batch_word_count", lambda s: s, tables_dir, SOCKET_TABLE, "append", "summed", paths,
        keys=("batch_start", "word"), per_batch=batch_word_count_step(),
    )


def batch_preview_step(n: int = PREVIEW):
    """``foreachBatch`` step: at most ``n`` lines of each 5-second interval."""
    first = first_rows_per_interval("received", 5, n, order_col="recv_seq", columns=("recv_seq", "value"))

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        # A live socket numbers no lines; they count in the order received.
        numbered = batch if "recv_seq" in batch.columns else batch.withColumn("recv_seq", F.monotonically_increasing_id())
        return first(numbered, batch_id)

    return step


def start_stream_batch_preview(lines: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start the live preview of at most ten lines per 5-second batch."""
    return start(lines, paths, "append", trigger, per_batch=batch_preview_step(), preview_rows=PREVIEW)


def stream_batch_preview(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """At most ten rows of each 5-second batch: ``batch_start, recv_seq, value``."""
    shown = _replay(
        spark, "stream_batch_preview", lambda s: s, tables_dir, SOCKET_TABLE, "append", "all", paths,
        per_batch=batch_preview_step(), preview_rows=PREVIEW,
    )
    return first_rows(shown, "batch_start", "recv_seq", PREVIEW)


def stream_custom_state_query(lines: DataFrame) -> DataFrame:
    """Per source ``source, lines, first_received, last_received``; ``update`` mode."""
    return source_activity(lines)


def start_stream_custom_state(lines: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start the live per-source state job; each batch emits only sources with new lines."""
    return start(stream_custom_state_query(lines), paths, "update", trigger)


def stream_custom_state(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Final state per socket source, kept by a caller-defined state function."""
    return _replay(
        spark, "stream_custom_state", stream_custom_state_query, tables_dir, SOCKET_TABLE,
        "update", "per_key", paths, keys=("source",),
    )


# ---------------------------------------------------------------- broker topics


def payload_lines(records: DataFrame) -> DataFrame:
    """Records with the payload as text ``value`` (null payloads stay null)."""
    return records.select("topic", "partition", "offset", "timestamp", utf8_text("value").alias("value"))


def kafka_running_word_count_query(topics: Sequence[str] = TEXT_TOPICS):
    """Running ``word, cnt`` over the payloads of ``topics``; run in complete mode."""
    def query(records: DataFrame) -> DataFrame:
        return running_count(stream_words(payload_lines(of_topics(records, topics))), "word")

    return query


def start_kafka_running_word_count(
    records: DataFrame, paths: StreamPaths, topics: Sequence[str] = TEXT_TOPICS, trigger=LIVE_5S
) -> StreamingQuery:
    """Start the live running word count over two text topics with a 10-row preview."""
    query = kafka_running_word_count_query(topics)
    return start(query(records), paths, "complete", trigger, preview_rows=PREVIEW)


def kafka_running_word_count(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, topics: Sequence[str] = TEXT_TOPICS
) -> DataFrame:
    """Running word totals over the payloads of two text topics: ``word, cnt``."""
    return _replay(
        spark, "kafka_running_word_count", kafka_running_word_count_query(topics), tables_dir, BROKER_TABLE,
        "complete", "latest", paths, preview_rows=PREVIEW,
    )


def kafka_batch_word_count_step(topics: Sequence[str] = TEXT_TOPICS):
    """``foreachBatch`` step: ``batch_start, word, cnt`` of the text topics in this batch."""
    count = batch_word_count_step("timestamp", 5)

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        return count(payload_lines(of_topics(batch, topics)), batch_id)

    return step


def start_kafka_batch_word_count(
    records: DataFrame, paths: StreamPaths, topics: Sequence[str] = TEXT_TOPICS, trigger=LIVE_5S
) -> StreamingQuery:
    """Start live per-batch word counts over two text topics."""
    return start(of_topics(records, topics), paths, "append", trigger, per_batch=kafka_batch_word_count_step(topics))


def kafka_batch_word_count(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, topics: Sequence[str] = TEXT_TOPICS
) -> DataFrame:
    """Per 5-second batch word counts of two text topics: ``batch_start, word, cnt``."""
    return _replay(
        spark, "kafka_batch_word_count", lambda s: of_topics(s, topics), tables_dir, BROKER_TABLE,
        "append", "summed", paths, keys=("batch_start", "word"), per_batch=kafka_batch_word_count_step(topics),
    )


def kafka_topic_tail_query(topics: Sequence[str] = TAIL_TOPICS):
    """The payload text of every record of ``topics``: ``value``."""
    def query(records: DataFrame) -> DataFrame:
        return of_topics(records, topics).select(utf8_text("value").alias("value"))

    return query


def start_kafka_topic_tail(
    records: DataFrame, paths: StreamPaths, topics: Sequence[str] = TAIL_TOPICS, trigger=LIVE_1S
) -> StreamingQuery:
    """Start the live tail of two topics: 1-second trigger, 10-row preview."""
    return start(kafka_topic_tail_query(topics)(records), paths, "append", trigger, preview_rows=PREVIEW)


def kafka_topic_tail(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, topics: Sequence[str] = TAIL_TOPICS
) -> DataFrame:
    """Every payload of two topics as text, as it arrives: ``value``."""
    return _replay(
        spark, "kafka_topic_tail", kafka_topic_tail_query(topics), tables_dir, BROKER_TABLE,
        "append", "all", paths, preview_rows=PREVIEW,
    )


def today_inserts_step(
    as_of: Day = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
    seconds: int = 1,
):
    """``foreachBatch`` step: ``batch_start, cnt`` of the day's inserts in this batch.

    ``as_of=None`` is the current date when the batch runs.
    """
    count = per_batch_count("timestamp", seconds)

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        passing = change_ops.day_inserts(change_ops.matching_changes(batch, database, table, op), as_of)
        return count(passing, batch_id)

    return step


def deliver_once(callback: Callable[[int, Iterator[Row]], None], ledger: str):
    """Hand each batch's counts to ``callback(batch_id, rows)`` on the executors, once per partition.

    A marker per delivered batch id is kept in ``ledger``; a retried batch
    finds it and skips delivery.  The marker is written once all partitions
    are delivered, so only a failure before that can repeat a delivery; a
    callback that must never see a batch twice can also key on the batch id
    it is given.  One trigger interval may reach it in parts, in several
    batches.
    """
    deliver = per_partition(callback)

    def after_write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{ledger.rstrip('/')}/{int(batch_id)}")
        fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(marker):
            return
        deliver(rows, batch_id)
        fs.create(marker, False).close()

    return after_write


def start_today_inserts_to_callback(
    records: DataFrame,
    paths: StreamPaths,
    callback: Callable[[int, Iterator[Row]], None],
    as_of: Day = None,
    trigger=LIVE_1S,
) -> StreamingQuery:
    """Start live per-batch counts of the day's inserts, each delivered once to ``callback``."""
    return start(
        of_topics(records, CHANGE_TOPIC), paths, "append", trigger,
        per_batch=today_inserts_step(as_of), after_write=deliver_once(callback, paths.output + "_delivered"),
    )


def today_inserts_to_callback(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    callback: Callable[[int, Iterator[Row]], None] = log_rows,
    as_of: Day = None,
) -> DataFrame:
    """Per-batch counts of the day's inserts, each handed to ``callback``: ``batch_start, cnt``.

    Unless another callback is given, the counts go to the executors' logs.
    """
    paths = _paths(spark, "today_inserts_to_callback", paths)
    deliver = deliver_once(callback, paths.output + "_delivered")
    return _replay(
        spark, "today_inserts_to_callback", lambda s: of_topics(s, CHANGE_TOPIC), tables_dir, BROKER_TABLE,
        "append", "summed", paths, keys=("batch_start",), per_batch=today_inserts_step(as_of), after_write=deliver,
    )


def start_today_inserts_to_console(
    records: DataFrame, paths: StreamPaths, as_of: Day = None, trigger=LIVE_1S
) -> StreamingQuery:
    """Start live per-batch counts of the day's inserts, printed per batch."""
    step = today_inserts_step(as_of)
    return start(of_topics(records, CHANGE_TOPIC), paths, "append", trigger, per_batch=step, after_write=print_batch)


def today_inserts_to_console(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, as_of: Day = None
) -> DataFrame:
    """Per-batch counts of the day's inserts, printed: ``batch_start, cnt``."""
    return _replay(
        spark, "today_inserts_to_console", lambda s: of_topics(s, CHANGE_TOPIC), tables_dir, BROKER_TABLE,
        "append", "summed", paths, keys=("batch_start",), per_batch=today_inserts_step(as_of), after_write=print_batch,
    )


def stream_daily_inserts_query(database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE, op: str = DEFAULT_OP):
    """Running ``event_day, cnt`` of matching inserts; run in update mode."""
    def query(records: DataFrame) -> DataFrame:
        matching = change_ops.matching_changes(records, database, table, op)
        return running_count(change_ops.with_event_day(matching), "event_day")

    return query


def start_stream_daily_inserts(records: DataFrame, paths: StreamPaths, trigger=LIVE_1S) -> StreamingQuery:
    """Start live daily insert totals, emitting changed days after each batch."""
    return start(stream_daily_inserts_query()(records), paths, "update", trigger)


def stream_daily_inserts(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running daily insert totals, changed days emitted per batch: ``event_day, cnt``."""
    return _replay(
        spark, "stream_daily_inserts", stream_daily_inserts_query(), tables_dir, BROKER_TABLE,
        "update", "per_key", paths, keys=("event_day",),
    )


LANDED_COLUMNS = ("partition", "offset", *FIELD_NAMES)


def change_landing_query(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Change-topic records, each ``partition, offset`` once across all batches.

    With ``dedupe`` the seen keys stay in the state store (use the RocksDB
    provider at scale), so a record exported or delivered twice is landed
    once; replays of exports need it.  A live Kafka subscription never hands
    the same offset to a checkpointed query twice, so there ``dedupe=False``
    is exact and keeps no state.
    """
    rows = of_topics(records, CHANGE_TOPIC).select("partition", "offset", "value")
    return rows.dropDuplicates(["partition", "offset"]) if dedupe else rows


def land(prepare: Callable[[DataFrame], DataFrame], good: Callable[[DataFrame], DataFrame], bad: Callable[[DataFrame], DataFrame], paths: StreamPaths):
    """``foreachBatch`` step: the good rows to the output table, the bad ones to its quarantine.

    What both need is prepared once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        try:
            write_batch(good(rows), paths.output, batch_id)
            write_batch(bad(rows), quarantine_of(paths), batch_id)
        finally:
            rows.unpersist()

    return handle


def quarantine_of(paths: StreamPaths) -> str:
    """The table of the rows that a landing job sets aside."""
    return paths.output + "_quarantine"


def _start_landing(rows: DataFrame, handler, paths: StreamPaths, trigger) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint)
    return writer.foreachBatch(handler).trigger(**trigger).start()


def unparsed_changes(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with the reason."""
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_json_object"))
    return messages.where(~F.col("parsed_ok")).select("partition", "offset", reason.alias("reason"), F.col("text").alias("value"))


def start_stream_change_landing(
    records: DataFrame, paths: StreamPaths, trigger=LIVE_1S, dedupe: bool = False
) -> StreamingQuery:
    """Start landing the change topic: parsed rows and quarantine written per batch."""
    handler = land(
        lambda batch: change_ops.change_messages(batch, topic=None),
        lambda messages: messages.where("parsed_ok").select(*LANDED_COLUMNS),
        unparsed_changes,
        paths,
    )
    return _start_landing(change_landing_query(records, dedupe), handler, paths, trigger)


def stream_change_landing(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Land parsed change records, quarantining the rest: ``partition, offset, id, imageTime, msgType``."""
    paths = _paths(spark, "stream_change_landing", paths)
    source = stream_table(spark, tables_dir, BROKER_TABLE, REPLAY_FILES_PER_BATCH)
    query = start_stream_change_landing(source, paths, DRAIN, dedupe=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = change_ops.parsed_records(source).schema
    landed = _without_batch(all_batches(spark, paths.output, schema))
    return landed.select("partition", "offset", "id", "imageTime", "msgType")


def sale_windows(records: DataFrame, length: str, slide: str | None = None, dedupe: bool = True) -> DataFrame:
    """Sales of the till topic by shop and window: ``window_start`` in microseconds, ``shop_id, amount``."""
    rows = of_topics(records, SALES_TOPIC).select("partition", "offset", "value")
    rows = rows.dropDuplicates(["partition", "offset"]) if dedupe else rows
    sold = with_sales(rows, utf8_text("value")).withColumn("at", sale_time("ts")).where(F.col("at").isNotNull())
    windows = sold.select(F.window("at", length, slide or length).alias("w"), F.col("store").alias("shop_id"), "amount")
    return windows.select(F.unix_micros("w.start").alias("window_start"), "shop_id", "amount")


def shop_takings_query(rules: Mapping[str, Rule], length: str = "1 hour", slide: str | None = None, dedupe: bool = True):
    """``window_start, window_end, shop_id`` and a column per rule; run in update mode."""

    def query(records: DataFrame) -> DataFrame:
        takings = combine_by_key(sale_windows(records, length, slide, dedupe), ("window_start", "shop_id"), "amount", rules)
        start = F.timestamp_micros("window_start")
        return takings.select(start.alias("window_start"), (start + F.expr(f"INTERVAL {length}")).alias("window_end"), "shop_id", *rules)

    return query


# Each combines two amounts into one.
TAKINGS_RULES = {"revenue": operator.add, "largest_sale": max}


def start_shop_takings_windows(
    records: DataFrame, paths: StreamPaths, rules: Mapping[str, Rule] = TAKINGS_RULES, length: str = "1 hour",
    slide: str | None = None, trigger=LIVE_5S,
) -> StreamingQuery:
    """Start live takings per shop and window; a live subscription delivers each offset once."""
    return start(shop_takings_query(rules, length, slide, dedupe=False)(records), paths, "update", trigger)


def shop_takings_windows(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, rules: Mapping[str, Rule] = TAKINGS_RULES,
    length: str = "1 hour", slide: str | None = None,
) -> DataFrame:
    """Till takings per shop and window, combined by the caller's rules: ``window_start, window_end, shop_id, *rules``."""
    return _replay(
        spark, "shop_takings_windows", shop_takings_query(rules, length, slide), tables_dir, BROKER_TABLE,
        "update", "per_key", paths, keys=("window_start", "shop_id"),
    )


# ---------------------------------------------------------------- landed text files


def text_running_word_count_query(lines: DataFrame) -> DataFrame:
    """Running ``word, cnt`` over landed text lines."""
    return running_count(stream_words(lines), "word")


def start_stream_running_word_count(
    lines: DataFrame, paths: StreamPaths, mode: str = "complete", trigger=LIVE_5S
) -> StreamingQuery:
    """Run on ``sources.text.stream_lines(folder)`` (one file per batch)."""
    return start(text_running_word_count_query(lines), paths, mode, trigger, state_parts=TEXT_STATE_PARTS)


def stream_running_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running word totals of landed text, all re-emitted per batch: ``word, cnt``."""
    return _replay(
        spark, "stream_running_word_count", text_running_word_count_query, tables_dir, TEXT_TABLE,
        "complete", "latest", paths, max_files_per_trigger=1, state_parts=TEXT_STATE_PARTS,
    )


def stream_running_word_count_update(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Running word totals emitting only changed words; each word's last row: ``word, cnt``."""
    return _replay(
        spark, "stream_running_word_count_update", text_running_word_count_query, tables_dir, TEXT_TABLE,
        "update", "per_key", paths, keys=("word",), max_files_per_trigger=1, state_parts=TEXT_STATE_PARTS,
    )


# ---------------------------------------------------------------- log agents


def agent_running_word_count_query(events: DataFrame) -> DataFrame:
    """Running ``word, cnt`` over agent bodies, each split into its lines first."""
    lines = agent_bodies(events).select(F.explode(split_lines("value")).alias("value"))
    return running_count(stream_words(lines), "word")


def start_agent_running_word_count(events: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start live running word totals over agent event bodies."""
    return start(agent_running_word_count_query(events), paths, "complete", trigger)


def agent_running_word_count(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running word totals over delivered agent event bodies: ``word, cnt``."""
    return _replay(
        spark, "agent_running_word_count", agent_running_word_count_query, tables_dir, AGENT_TABLE,
        "complete", "latest", paths,
    )


def ingest_step(batch: DataFrame, batch_id: int) -> DataFrame:
    """``foreachBatch`` step: ``agent, event_seq, value`` with each body as text."""
    return agent_bodies(batch)


def write_text_lines(folder: str):
    """``after_write`` step: the batch's bodies as text lines in ``folder/batch_id=<n>``."""

    def after_write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select("value"), folder, batch_id, fmt="text")

    return after_write


def start_agent_event_ingest(events: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start live ingestion of agent events, writing bodies as text lines per batch."""
    return start(
        events, paths, "append", trigger, per_batch=ingest_step, after_write=write_text_lines(paths.output + "_text")
    )


def agent_event_ingest(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Every delivered event body as a line of text: ``agent, event_seq, value``."""
    paths = _paths(spark, "agent_event_ingest", paths)
    return _replay(
        spark, "agent_event_ingest", lambda s: s, tables_dir, AGENT_TABLE, "append", "all", paths,
        per_batch=ingest_step, after_write=write_text_lines(paths.output + "_text"),
    )


# ---------------------------------------------------------------- access logs


def page_views_running_query(log: DataFrame) -> DataFrame:
    """Running ``metric='pv', cnt`` over the log; no row until a line arrives."""
    return log.groupBy(F.lit("pv").alias("metric")).agg(F.count(F.lit(1)).alias("cnt"))


def start_stream_page_views_running(log: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start the live running page-view total."""
    return start(page_views_running_query(log), paths, "complete", trigger)


def stream_page_views_running(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running page-view total: ``metric='pv', cnt``."""
    return _replay(
        spark, "stream_page_views_running", page_views_running_query, tables_dir, ACCESS_TABLE,
        "complete", "latest", paths,
    )


def hourly_page_views_query(log: DataFrame, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, pv`` per UTC hour of ``written_at``; update mode."""
    counted = windowed_count(log.select("written_at"), "written_at", "1 hour", keys=(), watermark=watermark)
    return counted.withColumnRenamed("cnt", "pv")


def start_stream_hourly_page_views(log: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start live hourly page views, emitting changed hours after each batch."""
    return start(hourly_page_views_query(log), paths, "update", trigger)


def stream_hourly_page_views(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Page views per UTC hour of writing, changed hours emitted: ``window_start, window_end, pv``."""
    return _replay(
        spark, "stream_hourly_page_views", hourly_page_views_query, tables_dir, ACCESS_TABLE,
        "update", "per_key", paths, keys=("window_start",),
    )


def hourly_unique_visitors_query(log: DataFrame, lg_k: int = 14, watermark: str | None = None) -> DataFrame:
    """``hour_start, est`` per UTC hour; the state per hour is one visitor sketch."""
    timed = log.select(F.col("written_at").cast("timestamp").alias("written_at"), visitor_of("value").alias("visitor"))
    if watermark:
        timed = timed.withWatermark("written_at", watermark)
    per_hour = timed.groupBy(F.window("written_at", "1 hour").alias("__w")).agg(
        approx_count("visitor", lg_k).alias("est")
    )
    return per_hour.select(F.col("__w.start").alias("hour_start"), "est")


def start_stream_unique_visitors_approx(log: DataFrame, paths: StreamPaths, trigger=LIVE_5S) -> StreamingQuery:
    """Start live estimated unique visitors per hour, emitting changed hours."""
    return start(hourly_unique_visitors_query(log), paths, "update", trigger)


def stream_unique_visitors_approx(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Estimated unique visitors per UTC hour of writing: ``hour_start, est``."""
    return _replay(
        spark, "stream_unique_visitors_approx", hourly_unique_visitors_query, tables_dir, ACCESS_TABLE,
        "update", "per_key", paths, keys=("hour_start",),
    )


ACCESS_COLUMNS = (
    "path", "line_no", "written_at", "visitor", "requested_at", "method", "url", "status", "bytes", "referrer", "agent",
)


def start_access_log_landing(log: DataFrame, paths: StreamPaths, trigger=LIVE_5S, dedupe: bool = False) -> StreamingQuery:
    """Start landing log lines: readable ones as typed rows, the rest in quarantine.

    Lines of live log files are numbered as they are read.  ``dedupe`` keeps the
    numbers of all lines seen, which a replay with repeated rows needs; the file
    source itself never reads a file twice.
    """
    handler = land(
        lambda batch: with_access_fields(batch if "line_no" in batch.columns else numbered_lines(batch)),
        lambda lines: lines.where("readable").select(*ACCESS_COLUMNS),
        lambda lines: lines.where(~F.col("readable")).select("path", "line_no", "value"),
        paths,
    )
    return _start_landing(log.dropDuplicates(["path", "line_no"]) if dedupe else log, handler, paths, trigger)


def access_log_landing(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Land web access log lines as typed rows, setting aside those that cannot be read."""
    paths = _paths(spark, "access_log_landing", paths)
    source = stream_table(spark, tables_dir, ACCESS_TABLE, REPLAY_FILES_PER_BATCH)
    query = start_access_log_landing(source, paths, DRAIN, dedupe=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = with_access_fields(source).select(*ACCESS_COLUMNS).schema
    return _without_batch(all_batches(spark, paths.output, schema))
