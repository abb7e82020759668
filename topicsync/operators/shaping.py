"""Output records of the synchronization and their message encoding.

A joined record is ``{"key": key, <first topic>: body, <other topic>: body}``
and a delay record ``{"key": key, "error": text, <present topic>: body}``, the
fields in that order and each body the message's JSON text (``null`` for a
NULL value). Bodies are fetched only for the records an output needs, by a join
on log position, so the synchronization itself never moves message bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsync.functions.json_text import raw_text
from topicsync.functions.records import body_or_null, json_object, json_string
from topicsync.sources.topic_log import POSITION

KAFKA_SINK_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def message_bodies(source: DataFrame) -> DataFrame:
    """``topic, partition, offset, body`` of raw messages, without parsing:
    bodies are only fetched for records the synchronization has already read."""
    return source.select(*POSITION, raw_text(F.col("value")).alias("body"))


def joined_records(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """``config_id, key, record`` for pairs with ``first_topic, first_partition,
    first_offset, second_topic, second_partition, second_offset``."""
    need = pairs.select(
        "config_id", "key", F.lit(0).alias("role"), F.col("first_topic").alias("topic"),
        F.col("first_partition").alias("partition"), F.col("first_offset").alias("offset"),
    ).unionByName(pairs.select(
        "config_id", "key", F.lit(1).alias("role"), F.col("second_topic").alias("topic"),
        F.col("second_partition").alias("partition"), F.col("second_offset").alias("offset"),
    ))
    found = need.join(bodies, POSITION).withColumn("body", body_or_null(F.col("body")))
    per_key = found.groupBy("config_id", "key").agg(
        F.max(F.when(F.col("role") == 0, F.col("topic"))).alias("t0"),
        F.max(F.when(F.col("role") == 0, F.col("body"))).alias("b0"),
        F.max(F.when(F.col("role") == 1, F.col("topic"))).alias("t1"),
        F.max(F.when(F.col("role") == 1, F.col("body"))).alias("b1"),
    )
    record = json_object([
        (F.lit('"key"'), json_string(F.col("key"))),
        (json_string(F.col("t0")), F.col("b0")),
        (json_string(F.col("t1")), F.col("b1")),
    ])
    return per_key.select("config_id", "key", record.alias("record"))


def delay_records(alerts: DataFrame, bodies: DataFrame) -> DataFrame:
    """``config_id, key, deadline, record`` for alerts with ``present_topic,
    carried_partition, carried_offset, error``."""
    need = alerts.select(
        "config_id", "key", "deadline", "error", F.col("present_topic").alias("topic"),
        F.col("carried_partition").alias("partition"), F.col("carried_offset").alias("offset"))
    found = need.join(bodies, POSITION).dropDuplicates(["config_id", "key", "deadline"])
    record = json_object([
        (F.lit('"key"'), json_string(F.col("key"))),
        (F.lit('"error"'), json_string(F.col("error"))),
        (json_string(F.col("topic")), body_or_null(F.col("body"))),
    ])
    return found.select("config_id", "key", "deadline", record.alias("record"))


def encode_messages(records: DataFrame, topic: str, record_col: str = "record") -> DataFrame:
    """Records as Kafka sink rows: no message key, UTF-8 JSON value, the output
    topic, and no partition, offset or timestamp (the broker assigns them)."""
    return records.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(record_col), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
