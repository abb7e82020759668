"""The synchronization as one batch job over a topic log, and its outputs.

``run_sync_job`` reads the two configured topics, sets unreadable messages aside
in a quarantine table (with their log position), keys and synchronizes the
rest, and writes joined records, delay records and the audit table. The keyed
records are checkpointed once, so the JSON bodies are parsed once however many
outputs are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync import session
from topicsync.config import SyncSpec
from topicsync.operators.audit import AUDIT_COLUMNS, audit_counts_daily, audit_events, wait_durations
from topicsync.operators.keying import decoded_and_keyed, readable_part
from topicsync.operators.shaping import delay_records, encode_messages, joined_records, message_bodies
from topicsync.operators.sync import Synchronization
from topicsync.plans.context import Tables
from topicsync.sinks.writers import read_sink, write_messages


@dataclass
class JobOutputs:
    root: str
    joined_topic: str
    delay_topic: str
    audit_path: str
    quarantine_path: str
    sync: Synchronization


def run_sync_job(spark: SparkSession, log: DataFrame, spec: SyncSpec, out_root: str,
                 subscribe: bool = True, kafka: dict | None = None) -> JobOutputs:
    """Run one synchronization over ``log`` and write all of its outputs.

    With ``subscribe`` the job reads only its two topics, as a consumer
    subscribed to them would. Without it the log is the job's whole input and
    a record of a third topic fails the job before anything is written.
    """
    session.checkpoint_root(spark)
    source = log.where(F.col("topic").isin(*spec.topics)) if subscribe else log
    # Bodies are parsed once: keys of readable records and reasons of the
    # others come from one pass, kept (narrow) for every output below.
    decoded = decoded_and_keyed(source, spec).checkpoint()
    sync = Synchronization(readable_part(decoded), spec)
    out = JobOutputs(out_root, spec.joined_sink, spec.delay_sink,
                     f"{out_root.rstrip('/')}/audit", f"{out_root.rstrip('/')}/quarantine", sync)
    decoded.where(~F.col("ok")).select(
        "topic", "partition", "offset", "ts", F.col("value_len").alias("size_bytes"), "reason",
    ).write.mode("overwrite").parquet(out.quarantine_path)
    bodies = message_bodies(source)
    joined = joined_records(sync.pairs(), bodies)
    write_messages(encode_messages(joined, spec.joined_sink), out_root, spec.joined_sink, kafka)
    alerts = sync.alerts()  # empty when the job's alerts are switched off
    delays = delay_records(alerts, bodies)
    write_messages(encode_messages(delays, spec.delay_sink), out_root, spec.delay_sink, kafka)
    audit_events(sync).select(*AUDIT_COLUMNS).write.mode("overwrite").parquet(out.audit_path)
    return out


def joined_output(spark: SparkSession, out: JobOutputs) -> DataFrame:
    """The joined sink read back as ``key, value`` (value as JSON text)."""
    value = F.col("value").cast("string")
    return read_sink(spark, out.root, out.joined_topic).select(
        F.get_json_object(value, "$.key").alias("key"), value.alias("value"))


def _job(spark: SparkSession, tables_dir: str, config_id: int = 101, **kw) -> tuple[Tables, JobOutputs]:
    t = Tables(spark, tables_dir)
    spec = t.spec(config_id)
    out = run_sync_job(spark, t.log, spec, session.scratch_dir(spark, "sync-job"), **kw)
    return t, out


def topic_sync_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mirror-to-metastore job; returns its joined output."""
    _, out = _job(spark, tables_dir)
    return joined_output(spark, out)


def _sync(spark: SparkSession, tables_dir: str) -> tuple[Tables, SyncSpec, Synchronization]:
    t = Tables(spark, tables_dir)
    spec = t.spec()
    return t, spec, t.sync(spec)


def joined_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair shaped into its output record: ``key, record``."""
    t, spec, s = _sync(spark, tables_dir)
    source = t.log.where(F.col("topic").isin(*spec.topics))
    return joined_records(s.pairs(), message_bodies(source)).select("key", "record")


def delay_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert shaped into its delay record: ``key, deadline, record``."""
    t, spec, s = _sync(spark, tables_dir)
    source = t.log.where(F.col("topic").isin(*spec.topics))
    return delay_records(s.alerts(honour_switch=False), message_bodies(source)).select(
        "key", "deadline", "record")


def encode_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined records as messages for the joined output topic."""
    t, spec, s = _sync(spark, tables_dir)
    source = t.log.where(F.col("topic").isin(*spec.topics))
    return encode_messages(joined_records(s.pairs(), message_bodies(source)), spec.joined_sink)


def joined_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job twice on the same input; the joined sink holds each record once."""
    t = Tables(spark, tables_dir)
    spec = t.spec()
    root = session.scratch_dir(spark, "joined-sink")
    run_sync_job(spark, t.log, spec, root)
    run_sync_job(spark, t.log, spec, root)
    return read_sink(spark, root, spec.joined_sink).select("topic", "value")


def delay_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay sink after one run of the job."""
    _, out = _job(spark, tables_dir)
    return read_sink(spark, out.root, out.delay_topic).select("topic", "value")


def audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision of the mirror-to-metastore job as an audit row."""
    _, _, s = _sync(spark, tables_dir)
    return audit_events(s).select(*AUDIT_COLUMNS)


def audit_wait_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait times until join, replacement or alert, per audit event."""
    return wait_durations(audit_table(spark, tables_dir))


def audit_event_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit decisions per UTC day and event, for a monitoring dashboard."""
    return audit_counts_daily(audit_table(spark, tables_dir))
