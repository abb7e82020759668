"""Replaying a topic dump as a file stream.

A backfill or a trial of the streaming job needs the dump delivered as a stream
in time order. ``replay_slices`` writes the log into consecutive event-time
slices, one folder per slice; a run of the stream after each release
then sees micro-batches covering ascending, disjoint ranges of timestamp.
``release`` appends the next slices to the folder the stream reads, as a
producer appending to a topic would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicsync.sources.topic_log import LOG_COLUMNS, POSITION, part_count

DAY_MS = 86_400_000

# Bytes of a slice's files whose messages one task of the stateful step sorts.
STATE_PART_BYTES = 16_000_000

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def slice_index(ts, origin_ms: int, slice_ms: int):
    return F.floor((F.unix_millis(ts) - F.lit(origin_ms)) / F.lit(slice_ms)).cast("long")


def replay_slices(log: DataFrame, staging: str, origin_ms: int, slice_ms: int = 7 * DAY_MS,
                  arrival: str = "timestamp") -> list[int]:
    """Write ``log`` under ``staging/slice=<n>`` by slice of ``arrival`` time,
    slices ``slice_ms`` wide from ``origin_ms``; returns the slice numbers in
    order. ``arrival`` names the column deciding a message's slice (by default
    its timestamp; a delivery-time column replays late messages late)."""
    sliced = log.withColumn("slice", slice_index(F.col(arrival), origin_ms, slice_ms))
    # Writing by slice sorts a task's messages, so they are dealt out in parts that hold few slices. The
    # number of parts follows the size of the log: what a task sorts doesn't grow with it.
    dealt = sliced.select(*LOG_COLUMNS, "slice").repartitionByRange(part_count(log), "slice", "offset", "topic", "partition")
    dealt.write.mode("overwrite").partitionBy("slice").parquet(staging)
    rows = sliced.select("slice").distinct().orderBy("slice").collect()
    return [r["slice"] for r in rows]


def state_partitions(spark: SparkSession, staging: str) -> int:
    """How many partitions a job that replays the slices under ``staging`` needs for its
    state. Each run sorts a slice by key, so the number follows the largest slice:
    what a task sorts doesn't grow with the log."""
    files = spark.read.format("binaryFile").load(staging)
    largest = files.groupBy("slice").agg(F.sum("length").alias("size")).agg(F.max("size")).first()[0]
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-largest // STATE_PART_BYTES))


def release(spark: SparkSession, staging: str, stream_dir: str, slices: list[int]) -> None:
    """Append the given slices to the folder a stream reads, each in as many
    files as it was staged in, or one for each core if that is more, so that all
    cores read them. The next run of the stream takes them all as one
    micro-batch, so slices that must stay apart are released run by run."""
    cores = spark.sparkContext.defaultParallelism
    for n in slices:
        part = spark.read.schema(LOG_SCHEMA).parquet(f"{staging}/slice={n}")
        if len(part.inputFiles()) < cores:
            part = part.repartition(cores, *POSITION)
        part.write.mode("overwrite").parquet(f"{stream_dir}/part={n:06d}")


def read_log_stream(spark: SparkSession, stream_dir: str) -> DataFrame:
    """A file stream of Kafka-layout rows; all files that are new form one micro-batch."""
    return (spark.readStream.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", "true").parquet(stream_dir))
