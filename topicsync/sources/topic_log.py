"""The topic log: messages in the column layout of Spark's Kafka source.

``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``. The same log can come from a Kafka
topic (``kafka_read_options``), from a dump in parquet, or from files written
by a stream; all functions here take and return DataFrames.

A dump may hold a log position (topic, partition, offset) more than once, as an
at-least-once consumer redelivers; such rows are copies and count once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.config import MESSAGE_SIZE_LIMIT, SyncSpec
from topicsync.functions.json_text import decode_columns

POSITION = ["topic", "partition", "offset"]
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Bytes of log files whose messages one task sorts. Bodies take some ten times as much in memory.
PART_BYTES = 8_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message dump ``topic_records`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, "topic_records"))


def read_offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "offset_commits"))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each message was received: one row per delivery."""
    return spark.read.parquet(table_path(tables_dir, "deliveries"))


def committed_starts(commits: DataFrame, group_id: str, topics: tuple[str, ...] | list[str], at: str) -> DataFrame:
    """Where a consumer group goes on in each partition: ``topic, partition,
    committed_offset`` of its latest commit by the instant ``at``. Partitions
    without one have no row."""
    own = commits.where((F.col("group_id") == F.lit(group_id)) & F.col("topic").isin(*topics)
                        & (F.col("commit_ts") <= F.lit(at).cast("timestamp")))
    latest = F.max(F.struct("commit_ts", "committed_offset"))["committed_offset"]
    return own.groupBy("topic", "partition").agg(latest.alias("committed_offset"))


def from_starts(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """The messages (a table or a stream) at or behind the committed offset of their
    partition, and all messages of partitions without one."""
    # One row for each partition of the topics.
    known = F.broadcast(starts.select("topic", "partition", "committed_offset"))
    return (messages.join(known, ["topic", "partition"], "left")
            .where(F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(True))).select(*messages.columns))


def kafka_starting_offsets(starts: DataFrame, partitions: dict[str, int]) -> str:
    """The same starts for the Kafka source, which wants every partition named;
    ``partitions`` gives each topic's number of them."""
    known = {(r["topic"], r["partition"]): r["committed_offset"] for r in starts.collect()}
    earliest = -2
    return json.dumps({topic: {str(p): known.get((topic, p), earliest) for p in range(number)}
                       for topic, number in partitions.items()})


def kafka_read_options(brokers: str | list[str], topics: tuple[str, ...] | list[str],
                       starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading the sides.

    A query without checkpoint starts at ``starting_offsets`` (see
    ``kafka_starting_offsets``). Messages may be as large as the producers allow.
    """
    if not isinstance(brokers, str):
        brokers = ",".join(brokers)
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "kafka.max.partition.fetch.bytes": str(MESSAGE_SIZE_LIMIT),
        "failOnDataLoss": "true",
    }


def part_count(log: DataFrame) -> int:
    """How many parts to deal whole messages out in, so that a task that sorts one
    holds about as much for a log of any length."""
    spark, files = log.sparkSession, log.inputFiles()
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
    return max(spark.sparkContext.defaultParallelism, -(-size // PART_BYTES))


def distinct_positions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log position. Copies of a position are identical, so any
    copy stands for it. Whole messages are sorted for this, so they are dealt out
    first, in parts whose size doesn't grow with the log."""
    cols = columns or LOG_COLUMNS
    return log.select(*cols).repartition(part_count(log), *POSITION).dropDuplicates(POSITION)


def two_topic_source(log: DataFrame, spec: SyncSpec) -> DataFrame:
    """The rows of the two configured topics, one per log position, values as
    they are (NULL and unreadable ones included). The topic filter reaches the
    file scan, so other topics are never read."""
    return distinct_positions(log.where(F.col("topic").isin(*spec.topics)))


def decode(log: DataFrame, *keep: str) -> DataFrame:
    """Decode raw messages (any number of copies per position).

    Columns: those in ``keep``, then ``topic, partition, offset, ts, ts_ms, value_len, ok, reason,
    body, variant``. ``value_len`` is the value's length in bytes (NULL for a
    NULL value); ``ok``, ``body`` and ``variant`` are described in
    ``functions.json_text.decode_columns``, as is ``reason``, why a value is
    unreadable. The message key is not decoded.
    """
    dec = decode_columns(F.col("value"))
    return log.select(
        *keep, "topic", "partition", "offset",
        F.col("timestamp").alias("ts"),
        F.unix_millis(F.col("timestamp")).alias("ts_ms"),
        F.octet_length("value").cast("long").alias("value_len"),
        dec["ok"].alias("ok"),
        dec["reason"].alias("reason"),
        dec["body"].alias("body"),
        dec["variant"].alias("variant"),
    )


def decode_messages(source: DataFrame) -> DataFrame:
    """Decoded records of a source: ``topic, partition, offset, ts, ts_ms, body, ok``."""
    return decode(distinct_positions(source)).select(
        "topic", "partition", "offset", "ts", "ts_ms", "body", "ok")


def unreadable(log: DataFrame) -> DataFrame:
    """Messages whose value cannot be read as JSON, one per log position.

    Columns ``topic, partition, offset, ts, size_bytes, reason``; ``reason`` is
    ``invalid_utf8`` when the bytes are not UTF-8, ``too_deep`` for JSON with more
    levels than are read, else ``invalid_json``. The log position is kept so the
    message can be repaired and replayed.
    """
    bad = decode(log).where(~F.col("ok")).select(
        *POSITION, "ts", F.col("value_len").alias("size_bytes"), "reason")
    return bad.dropDuplicates(POSITION)


def foreign_topics(log: DataFrame, spec: SyncSpec) -> DataFrame:
    """Log positions of topics other than the job's two, which the job refuses."""
    return (log.where(~F.col("topic").isin(*spec.topics))
            .select(*POSITION).distinct())


def topic_guard(topic: Column, spec: SyncSpec) -> Column:
    """The side of a record (0 or 1); raises for any other topic.

    Used inside the key expression the job partitions on, so the check cannot
    be pruned away by the optimizer.
    """
    return (F.when(topic == F.lit(spec.left_topic), F.lit(0))
            .when(topic == F.lit(spec.right_topic), F.lit(1))
            .otherwise(F.raise_error(F.concat(
                F.lit("synchronization refuses a record from topic "), F.coalesce(topic, F.lit("NULL")),
                F.lit(f"; it reads only {spec.left_topic} and {spec.right_topic}")))).cast("int"))
