"""Readers: Kafka and socket options, raw text, agent landing areas, table replays."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tallyflow.plans import text
from tallyflow.sources import (
    read_kafka,
    read_lines,
    stream_table,
)
from tallyflow.streaming.runner import  start


class Recorder:
    """Stands in for a session's readers and keeps every option set on them."""

    def __init__(self, rows=None):
        self.options, self.rows = {}, rows
        self.readStream = self.read = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.rows


def test_kafka_reads_fail_on_lost_records_and_batches_start_at_the_earliest(spark):
    rows = spark.createDataFrame(
        [], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    live, batch, lenient = Recorder(rows), Recorder(rows), Recorder(rows)
    read_kafka(live, "b:9092", ["x", "y"], max_offsets_per_trigger=5, group_id_prefix="g")
    assert live.options == {
        "format": "kafka", "kafka.bootstrap.servers": "b:9092", "subscribe": "x,y", "startingOffsets": "latest",
        "failOnDataLoss": "true", "groupIdPrefix": "g", "maxOffsetsPerTrigger": 5,
    }
    read_kafka(batch, "b:9092", "x", stream=False)
    assert batch.options["startingOffsets"] == "earliest"
    read_kafka(lenient, "b:9092", "x", fail_on_data_loss=False)
    assert lenient.options["failOnDataLoss"] == "false"


def test_raw_text_ends_lines_at_every_line_break(spark, tmp_path):
    (tmp_path / "lf").mkdir()
    (tmp_path / "crlf").mkdir()
    (tmp_path / "lf" / "a.txt").write_bytes(b"a b\nb\n")
    (tmp_path / "crlf" / "a.txt").write_bytes(b"a b\r\nb\r\n")
    counts = [
        [tuple(r) for r in text.sorted_word_count_job(spark, str(tmp_path / kind), str(tmp_path / f"{kind}-out")).collect()]
        for kind in ("lf", "crlf")
    ]
    assert counts[0] == counts[1] == [("b", 2), ("a", 1)]


def test_single_file_table_replays_as_a_stream(spark, sf001):
    stream = stream_table(spark, sf001, "socket_lines", 1)
    assert stream.isStreaming
    assert stream.columns == spark.read.parquet(f"{sf001}/socket_lines.parquet").columns


def test_kafka_reader_needs_the_kafka_package(spark):
    try:
        df = read_kafka(spark, "localhost:9092", ["text_feed_a", "text_feed_b"])
    except Exception as e:
        assert "kafka" in str(e).lower()
    else:
        assert df.isStreaming and df.columns == ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def test_text_lines_split_at_lf_or_at_every_break(spark, tmp_path):
    (tmp_path / "c.txt").write_bytes(b"a\r\nb\rc\n")
    lf_only = [r.value for r in read_lines(spark, str(tmp_path)).collect()]
    every = [r.value for r in read_lines(spark, str(tmp_path), line_sep=None).collect()]
    assert lf_only == ["a\r", "b\rc"]
    assert every == ["a", "b", "c"]
