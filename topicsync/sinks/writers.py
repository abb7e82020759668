"""Writing synchronization outputs to a Kafka topic or to a folder.

Rows are in the column layout of Spark's Kafka sink (``key, value, topic`` and
optionally partition, offset, timestamp). A folder sink is named after the
topic it stands for and is written whole: a rerun over the same input
overwrites it, so each record is there once. Streaming batches go to one
sub-folder per batch id, overwritten when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicsync.config import MESSAGE_SIZE_LIMIT


def kafka_write_options(brokers: str | list[str]) -> dict[str, str]:
    """Options for ``write.format("kafka")``: the broker list and the request
    size limit the consumer side also uses."""
    if not isinstance(brokers, str):
        brokers = ",".join(brokers)
    return {"kafka.bootstrap.servers": brokers, "kafka.max.request.size": str(MESSAGE_SIZE_LIMIT)}


def sink_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def write_messages(messages: DataFrame, root: str | None, topic: str,
                   kafka: dict[str, str] | None = None, batch_id: int | None = None) -> str | None:
    """Write Kafka-layout rows to ``topic``: to Kafka when ``kafka`` options are
    given, else to the folder ``root/topic`` (or its ``batch=<id>`` part).
    Returns the folder written, if any."""
    if kafka is not None:
        messages.select("key", "value", "topic").write.format("kafka").options(**kafka).save()
        return None
    path = sink_path(root, topic)
    if batch_id is not None:
        path = f"{path}/batch={batch_id}"
    messages.write.mode("overwrite").parquet(path)
    return path


def read_sink(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A folder sink read back, all batches included."""
    return spark.read.parquet(sink_path(root, topic))
