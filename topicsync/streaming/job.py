"""The synchronization as a restartable Structured Streaming job.

Input is a stream in the Kafka source layout (a Kafka topic subscription, or a
file stream of the same columns). The job keys readable records, tracks event
time with the allowed disorder, and runs ``SyncProcessor`` under
``transformWithState`` with state and timers in the checkpoint (RocksDB where
configured). One ``foreachBatch`` writes both outputs from the single stateful
pass: joined records and delay records, each batch to its own sub-folder
(overwritten if the batch is replayed after a failure), plus the event rows
(joins, alerts, orphan timers) with log positions for audit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicsync.config import SyncSpec
from topicsync.functions.json_text import with_side_values
from topicsync.functions.records import body_or_null, json_object, json_string
from topicsync.operators.shaping import encode_messages
from topicsync.sinks.writers import write_messages
from topicsync.sources.topic_log import POSITION, decode, topic_guard
from topicsync.streaming.processor import GROUP_COLUMNS, INPUT_COLUMNS, OUTPUT_SCHEMA, SyncProcessor


@dataclass
class StreamOutputs:
    root: str
    joined_topic: str
    delay_topic: str

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def offsets_path(self) -> str:
        return f"{self.root}/offsets"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"


def grouped_stream(stream: DataFrame, spec: SyncSpec, subscribe: bool = True) -> DataFrame:
    """Messages of the two topics in groups: readable records by key, with side and
    body, and each unreadable message by its position, with its bytes and the
    reason. A record of any other topic fails the query (the source normally
    subscribes to the two)."""
    src = stream.where(F.col("topic").isin(*spec.topics)) if subscribe else stream
    dec = decode(src, "value")
    dec, _, key = with_side_values(dec, topic_guard(F.col("topic"), spec), spec.left_paths, spec.right_paths)
    return dec.select(
        F.when(F.col("ok"), key).alias("key"), F.when(~F.col("ok"), F.to_json(F.struct(*POSITION))).alias("unreadable"),
        F.col("_side").alias("side"), *POSITION, "ts", "ts_ms", "body", F.when(~F.col("ok"), F.col("value")).alias("value"), "reason")


def sync_events(grouped: DataFrame, spec: SyncSpec, audit: bool = False, state: DataFrame | None = None) -> DataFrame:
    """The stateful pass over ``grouped_stream``: its output rows, told apart by ``kind``.

    ``state`` (see ``streaming.state``) is what a job without checkpoint starts from.
    """
    # An unreadable message is no record, so it doesn't move event time.
    timed = grouped.withColumn("ts", F.when(F.col("unreadable").isNull(), F.col("ts")))
    watermarked = timed.withWatermark("ts", f"{spec.disorder_ms + 1} milliseconds")
    # Dropping the watermarked column keeps late rows: the operator would drop
    # rows behind the watermark if it could see their event time.
    rows = watermarked.drop("ts").select(*INPUT_COLUMNS)
    return rows.groupBy(*GROUP_COLUMNS).transformWithState(
        SyncProcessor(spec.window_ms, spec.disorder_ms, spec.alerts_enabled, audit),
        OUTPUT_SCHEMA, "Append", "EventTime", initialState=state.groupBy(*GROUP_COLUMNS) if state is not None else None)


def _joined_json(spec: SyncSpec) -> F.Column:
    return json_object([
        (F.lit('"key"'), json_string(F.col("key"))),
        (json_string(F.col("first_topic")), body_or_null(F.col("first_body"))),
        (json_string(F.col("second_topic")), body_or_null(F.col("second_body"))),
    ])


def _delay_json(spec: SyncSpec) -> tuple[F.Column, F.Column]:
    missing = F.when(F.col("first_topic") == spec.left_topic, F.lit(spec.right_topic)).otherwise(
        F.lit(spec.left_topic))
    error = F.concat(F.lit("Missing information from "), missing)
    return error, json_object([
        (F.lit('"key"'), json_string(F.col("key"))),
        (F.lit('"error"'), json_string(error)),
        (json_string(F.col("first_topic")), body_or_null(F.col("first_body"))),
    ])


def _audit_log(batch: DataFrame, spec: SyncSpec) -> DataFrame:
    """The decisions of a batch in the columns of the audit table."""
    kind = F.col("kind")
    event = (F.when(kind == "incoming", "INCOMING").when(kind == "duplicate", "DUPLICATE")
             .when(kind == "override", "DUPLICATE-OVERRIDE").when(kind == "joined", "JOIN")
             .when(kind.isin("delay", "orphan"), "DELAY"))
    joined, orphan = kind == "joined", kind == "orphan"
    waited = (F.when(joined, F.col("second_ts_ms") - F.col("first_ts_ms"))
              .when(kind == "delay", F.col("deadline_ms") + F.lit(spec.disorder_ms) - F.col("first_ts_ms"))
              .when(kind == "override", F.col("waited_ms")).otherwise(-1))
    return batch.where(event.isNotNull()).select(
        "key", event.alias("event"), F.when(joined, "BOTH").when(orphan, "NONE").otherwise(F.col("first_topic")).alias("topic"),
        F.timestamp_millis(F.when(joined, F.col("second_ts_ms")).otherwise(F.coalesce("deadline_ms", "first_ts_ms"))).alias("event_ts"),
        F.when(joined, F.col("second_partition")).otherwise(F.col("first_partition")).alias("partition"),
        F.when(joined, F.col("second_offset")).otherwise(F.col("first_offset")).alias("offset"),
        waited.cast("long").alias("duration_ms"))


def write_batch(spec: SyncSpec, out: StreamOutputs, label: str | None = None, kafka: dict[str, str] | None = None,
                audit: bool = False):
    """The ``foreachBatch`` function writing all outputs from one batch of rows.

    Event rows are tagged with ``label`` (the run). With ``kafka`` options joined
    and delay records go to their topics, else to folders. A batch that is
    replayed after a failure is then published again.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        def table(rows: DataFrame, path: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

        kind = F.col("kind")
        error, record = _delay_json(spec)

        def joins() -> None:
            joined = batch.where(kind == "joined").select("key", _joined_json(spec).alias("record"))
            write_messages(encode_messages(joined, spec.joined_sink), out.root, spec.joined_sink, kafka, batch_id)

        def delays() -> None:
            delayed = batch.where(kind == "delay").select("key", record.alias("record"))
            write_messages(encode_messages(delayed, spec.delay_sink), out.root, spec.delay_sink, kafka, batch_id)

        def quarantine() -> None:
            table(batch.where(kind == "unreadable").select(
                F.col("first_topic").alias("topic"), F.col("first_partition").alias("partition"),
                F.col("first_offset").alias("offset"), F.timestamp_millis("first_ts_ms").alias("ts"), "value", "reason",
            ), out.quarantine_path)

        def offsets() -> None:
            # One row for each partition of the topics. Merging the result into one task would make
            # that task hold the aggregation memory of all.
            table(batch.select(F.explode("next_offsets").alias("read")).groupBy("read.topic", "read.partition")
                  .agg(F.max("read.next_offset").alias("committed_offset"))
                  .select(F.lit(spec.extra.get("group_id")).cast("string").alias("group_id"), "topic", "partition", "committed_offset",
                          F.current_timestamp().alias("commit_ts")), out.offsets_path)

        def decisions() -> None:
            table(_audit_log(batch, spec), out.audit_path)

        batch.persist()
        try:
            table(batch.where(kind.isin("joined", "delay", "orphan", "status")).select(
                "kind", "key", "first_topic", "first_partition", "first_offset",
                F.timestamp_millis("first_ts_ms").alias("first_ts"), "second_topic", "second_partition",
                "second_offset", F.timestamp_millis("second_ts_ms").alias("second_ts"),
                F.timestamp_millis("deadline_ms").alias("deadline"), error.alias("error"),
                F.when(kind == "joined", _joined_json(spec)).when(kind == "delay", record).alias("record"),
                "done", "alerts", F.timestamp_millis("join_ts_ms").alias("join_ts"),
                F.timestamp_millis("last_ts_ms").alias("last_ts"), F.lit(label).alias("run"),
            ), out.events_path)
            # The first write ran the stateful pass and kept its rows. The others only read these, so they run side by side.
            writes = [joins, delays, quarantine, offsets, *([decisions] if audit else [])]
            with ThreadPoolExecutor(len(writes)) as pool:
                for written in [pool.submit(inheritable_thread_target(batch.sparkSession)(write)) for write in writes]:
                    written.result()
        finally:
            batch.unpersist()

    return run


def start_sync_stream(stream: DataFrame, spec: SyncSpec, out_root: str, checkpoint: str,
                      available_now: bool = True, label: str | None = None,
                      kafka: dict[str, str] | None = None, audit: bool = False, state: DataFrame | None = None,
                      ) -> tuple[StreamingQuery, StreamOutputs]:
    """Start the streaming synchronization; outputs go under ``out_root``.
    ``label`` tags this run's event rows (for instance its day).
    ``kafka`` (see ``kafka_write_options``) sends joined and delay records to
    their topics instead. ``audit`` logs every decision. ``state`` is taken over
    by a job whose checkpoint is still empty; a later start needs it again, as it
    is part of the query, but doesn't read it."""
    events = sync_events(grouped_stream(stream, spec), spec, audit, state)
    return start_events(events, spec, out_root, checkpoint, available_now, label, kafka, audit)


def start_events(events: DataFrame, spec: SyncSpec, out_root: str, checkpoint: str, available_now: bool = True,
                 label: str | None = None, kafka: dict[str, str] | None = None, audit: bool = False,
                 partitions: int | None = None) -> tuple[StreamingQuery, StreamOutputs]:
    """``start_sync_stream`` for the result of ``sync_events``, which a job that is
    started again and again needs to build only once. ``partitions`` is the number of
    state partitions of a new checkpoint, by default the session's shuffle partitions."""
    out = StreamOutputs(out_root.rstrip("/"), spec.joined_sink, spec.delay_sink)
    writer = events.writeStream.foreachBatch(write_batch(spec, out, label, kafka, audit)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query takes its settings over when it starts.
    settings, name = events.sparkSession.conf, "spark.sql.shuffle.partitions"
    own = settings.get(name)
    settings.set(name, partitions or own)
    try:
        return writer.start(), out
    finally:
        settings.set(name, own)


def start_watermark_stream(stream: DataFrame, spec: SyncSpec, stats_path: str, checkpoint: str) -> StreamingQuery:
    """Track event time over the merged topics: per batch, the records seen
    (copies of a position once) and their largest timestamp. Records behind
    the watermark are counted like any other."""
    keyed = grouped_stream(stream, spec).where("unreadable IS NULL").withWatermark("ts", f"{spec.disorder_ms + 1} milliseconds")

    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.select("topic", "partition", "offset", "ts").distinct()
         .agg(F.count(F.lit(1)).alias("records"), F.max("ts").alias("max_event_ts"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{stats_path}/batch={batch_id}"))

    return (keyed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_events(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Joins, alerts, orphan timers and key status rows of all batches."""
    return spark.read.parquet(out.events_path)
