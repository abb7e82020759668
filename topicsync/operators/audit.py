"""The audit table: one row per decision of the synchronization.

``INCOMING`` for every record; ``DUPLICATE`` for a record after its key joined;
``DUPLICATE-OVERRIDE`` for a waiting record that replaces an earlier one
(duration: time since the record it replaces); ``JOIN`` (topic ``BOTH``) for a
completing record (duration: time since its predecessor); ``DELAY`` for an
alert (duration: from the carried record to the moment the timer could fire,
``deadline + disorder``) and ``DELAY`` with topic ``NONE`` for an orphan timer.
Durations are milliseconds of event time; -1 where none applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsync.functions.ordered import running_max
from topicsync.operators.sync import SCOPE, Synchronization, ms

AUDIT_COLUMNS = ["key", "event", "topic", "event_ts", "partition", "offset", "duration_ms"]


def _rows(df: DataFrame, event: str, topic, ts, partition, offset, duration) -> DataFrame:
    return df.select(
        "config_id", "key", F.lit(event).alias("event"), topic.alias("topic"), ts.alias("event_ts"),
        partition.cast("int").alias("partition"), offset.cast("long").alias("offset"),
        duration.cast("long").alias("duration_ms"))


def audit_events(sync: Synchronization) -> DataFrame:
    """Audit rows of a synchronization, ``config_id`` plus ``AUDIT_COLUMNS``."""
    rec = sync.annotated
    none = F.lit(-1)
    incoming = _rows(rec, "INCOMING", F.col("topic"), F.col("ts"), F.col("partition"), F.col("offset"), none)
    dropped = rec.where(F.col("stage") == "dropped")
    duplicate = _rows(dropped, "DUPLICATE", F.col("topic"), F.col("ts"), F.col("partition"),
                      F.col("offset"), none)
    waiting = rec.where(F.col("stage") == "waiting").withColumn(
        "slice", F.floor(ms(F.col("ts")) / F.lit(sync.slice_ms)))
    previous = running_max(waiting, SCOPE, ["o"], "o", "slice", "previous", inclusive=False)
    overrides = _rows(previous.where(F.col("previous").isNotNull()), "DUPLICATE-OVERRIDE",
                      F.col("topic"), F.col("ts"), F.col("partition"), F.col("offset"),
                      ms(F.col("ts")) - ms(F.col("previous")["ts"]))
    pred = sync.predecessors
    joins = _rows(pred, "JOIN", F.lit("BOTH"), F.col("completing")["ts"], F.col("completing")["partition"],
                  F.col("completing")["offset"],
                  ms(F.col("completing")["ts"]) - ms(F.col("predecessor")["ts"]))
    alerts = sync.alerts().withColumn("disorder_ms", sync.disorder_ms())
    delays = _rows(alerts, "DELAY", F.col("present_topic"), F.col("deadline"), F.col("carried_partition"),
                   F.col("carried_offset"),
                   ms(F.col("deadline")) + F.col("disorder_ms") - ms(F.col("carried_ts")))
    orphans = _rows(sync.orphans(), "DELAY", F.lit("NONE"), F.col("deadline"), F.lit(None), F.lit(None), none)
    return (incoming.unionByName(duplicate).unionByName(overrides).unionByName(joins)
            .unionByName(delays).unionByName(orphans))


def wait_durations(audit: DataFrame) -> DataFrame:
    """How long records waited until joined, replaced or reported, per event."""
    timed = audit.where(F.col("event").isin("JOIN", "DUPLICATE-OVERRIDE")
                        | ((F.col("event") == "DELAY") & (F.col("topic") != "NONE")))
    return timed.groupBy("event").agg(
        F.count(F.lit(1)).alias("events"), F.min("duration_ms").alias("min_ms"),
        (F.sum("duration_ms") / F.count(F.lit(1))).cast("double").alias("avg_ms"), F.max("duration_ms").alias("max_ms"))


def audit_counts_daily(audit: DataFrame) -> DataFrame:
    """Audit rows per UTC day and event, with the number of distinct keys."""
    return audit.groupBy(F.to_date("event_ts").alias("day"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("key").alias("keys"))
