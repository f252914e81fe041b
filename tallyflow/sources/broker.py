"""Message-broker records: live Kafka subscriptions and replays of an export.

Both forms present the rows Spark's Kafka source gives: ``key`` and ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  Operators downstream take either, so a job tested on a
replay runs unchanged on the live topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Topics whose payloads are lines of text.
TEXT_TOPICS = ("text_feed_a", "text_feed_b")
BROKER_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] | str,
    starting_offsets: str | None = None,
    group_id_prefix: str | None = None,
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to one or more topics.

    Offsets are tracked in the query's checkpoint, so a restarted stream
    resumes after the last processed offsets.  Kafka consumer options such as
    deserialisers, auto-commit and offset reset are managed by Spark and must
    not be passed.  Without ``starting_offsets`` a new stream starts at the
    latest offsets and a batch read at the earliest.  If records expired before
    they were read the job fails, unless ``fail_on_data_loss`` is off.  Needs the ``spark-sql-kafka`` package on the classpath.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", subscribe)
        .option("startingOffsets", starting_offsets or ("latest" if stream else "earliest"))
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*BROKER_COLUMNS)


def of_topics(records: DataFrame, topics: Sequence[str] | str) -> DataFrame:
    """Rows of the given topics, as a subscription to them would deliver."""
    names = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(names))
