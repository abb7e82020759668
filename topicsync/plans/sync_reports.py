"""Reports of the table synchronization: pairs, waiting keys, drops, alerts.

Each function takes a session and a tables folder (``topic_records``,
``sync_configs``) and returns a DataFrame. Unless a function says otherwise it
runs the mirror-to-metastore job (configuration 101).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync import session
from topicsync.operators.delivery import delivery_order_states
from topicsync.plans.batch_job import run_sync_job
from topicsync.plans.context import MIRROR_STORE, SCAN_MIRROR, STORE_CALLGRAPH, Tables
from topicsync.sources.topic_log import read_deliveries

PAIR_COLUMNS = ["key", "first_topic", "first_partition", "first_offset", "first_ts",
                "second_partition", "second_offset", "second_ts"]
ALERT_COLUMNS = ["key", "deadline", "present_topic", "missing_topic", "carried_partition",
                 "carried_offset", "carried_ts", "error"]


def sync_join(spark: SparkSession, tables_dir: str, config_id: int = MIRROR_STORE) -> DataFrame:
    """One pair per key: the latest waiting record of the side that came first
    with the first record of the other side."""
    t = Tables(spark, tables_dir)
    return t.sync(t.spec(config_id)).pairs().select(*PAIR_COLUMNS)


def sync_alerts_disabled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the metastore-to-call-graph job, whose alerts are switched off:
    the job runs as configured and writes its delay output, which stays empty."""
    t = Tables(spark, tables_dir)
    out = run_sync_job(spark, t.log, t.spec(STORE_CALLGRAPH), session.scratch_dir(spark, "alerts-off"))
    return out.sync.pairs().select(*PAIR_COLUMNS)


def pending_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that never completed, each with its latest (overriding) record."""
    t = Tables(spark, tables_dir)
    return t.sync().pending().drop("config_id")


def suppress_after_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dropped because their key had already joined."""
    t = Tables(spark, tables_dir)
    return t.sync().dropped().drop("config_id")


def overdue_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting records whose counterpart is later than window plus disorder."""
    t = Tables(spark, tables_dir)
    return t.sync().alerts(honour_switch=False).select(*ALERT_COLUMNS)


def orphan_timers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert timers of joined keys that expire after the join, before ``as_of``."""
    t = Tables(spark, tables_dir)
    return t.sync().orphans(honour_switch=False).select("key", "deadline")


def record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with what became of it: joined, overridden, pending or dropped."""
    t = Tables(spark, tables_dir)
    return t.sync().outcomes().select("key", "topic", "partition", "offset", "ts", "outcome")


def alert_then_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that raised alerts and joined later, with how late the counterpart was."""
    t = Tables(spark, tables_dir)
    s = t.sync()
    alerts = s.alerts(honour_switch=False).groupBy("config_id", "key").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("deadline").alias("first_deadline"))
    pairs = s.pairs().select("config_id", "key", "first_ts", F.col("second_ts").alias("join_ts"))
    return alerts.join(pairs, ["config_id", "key"]).select(
        "key", "alerts", "first_deadline", "join_ts",
        (F.unix_millis("join_ts") - F.unix_millis("first_ts")).alias("late_ms"))


def sync_as_of(spark: SparkSession, tables_dir: str, instant: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Replay the job from the records stamped before ``instant``: per key its
    status, alert count and last record time."""
    t = Tables(spark, tables_dir)
    log = t.log.where(F.col("timestamp") < F.to_timestamp(F.lit(instant)))
    s = t.sync(log=log)
    alerts = s.alerts(honour_switch=False).groupBy("config_id", "key").agg(F.count(F.lit(1)).alias("alerts"))
    return (s.summary.join(alerts, ["config_id", "key"], "left").select(
        "key",
        F.when(F.col("completing").isNotNull(), F.lit("joined")).otherwise(F.lit("waiting")).alias("status"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.col("last")["ts"].alias("last_ts")))


def delivery_order_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key as the live job saw it: records paired, and alerts raised, in the
    order in which messages were delivered."""
    t = Tables(spark, tables_dir)
    return delivery_order_states(t.keyed(), read_deliveries(spark, tables_dir), t.spec())


def multi_config_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of every valid configured job, from one scan of the log."""
    t = Tables(spark, tables_dir)
    return t.sync(t.valid_specs()).pairs().select("config_id", *PAIR_COLUMNS)


def coordinate_completion_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hops (scanner-mirror, mirror-metastore, metastore-call graph) each
    coordinate key completed, and when the whole chain completed."""
    t = Tables(spark, tables_dir)
    hops = {SCAN_MIRROR: "scan_mirror", MIRROR_STORE: "mirror_store", STORE_CALLGRAPH: "store_callgraph"}
    s = t.sync([t.spec(c) for c in hops])
    per_hop = s.summary.select("config_id", "key", F.col("completing")["ts"].alias("join_ts"))
    flags = []
    for cid, name in hops.items():
        flags.append(F.max(F.when((F.col("config_id") == cid) & F.col("join_ts").isNotNull(), True)
                           .otherwise(False)).alias(name))
    g = per_hop.groupBy("key").agg(*flags, F.max("join_ts").alias("latest"))
    done = F.col("scan_mirror") & F.col("mirror_store") & F.col("store_callgraph")
    return g.select("key", *hops.values(), F.when(done, F.col("latest")).alias("completed_ts"))
