"""Monitoring figures of the synchronization: skew, volumes, latencies, backlog.

Each function takes a session and a tables folder and returns a DataFrame; the
job is the mirror-to-metastore synchronization (configuration 101) unless a
function covers every valid job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsync.functions.ordered import running_max
from topicsync.plans.context import Tables

HOUR_MS = 3_600_000
# Candidate window times, in seconds, compared by ``window_time_sweep``.
SWEEP_WINDOWS_S = (600, 1800, 3600, 7200, 21600, 86400)


def hot_keys_top(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The keys with the most records (ties by key), with records per side."""
    t = Tables(spark, tables_dir)
    s = t.sync()
    counts = s.records.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("side") == 0).alias("left_records"),
        F.count_if(F.col("side") == 1).alias("right_records"))
    ranked = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(top)
    # The window below sees only the ``top`` rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("key").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "key", "records", "left_records", "right_records")


def distinct_keys_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys (HyperLogLog++) and exact records per topic and UTC day."""
    t = Tables(spark, tables_dir)
    return t.sync().records.groupBy("topic", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("key", rsd).alias("keys_estimate"), F.count(F.lit(1)).alias("records"))


def join_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Time from the waiting record to its counterpart, per side that came first:
    exact count and maximum, approximate quantiles."""
    t = Tables(spark, tables_dir)
    lat = t.sync().pairs().select(
        "first_topic", (F.unix_millis("second_ts") - F.unix_millis("first_ts")).alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("first_topic").agg(F.count(F.lit(1)).alias("joins"), q.alias("q"),
                                          F.max("latency").alias("max_ms")).select(
        "first_topic", "joins", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"), "max_ms")


def alert_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC day of deadline and missing side."""
    t = Tables(spark, tables_dir)
    a = t.sync().alerts(honour_switch=False)
    return a.groupBy(F.to_date("deadline").alias("day"), "missing_topic").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("key").alias("keys"))


def window_time_sweep(spark: SparkSession, tables_dir: str,
                      windows_s: tuple[int, ...] = SWEEP_WINDOWS_S) -> DataFrame:
    """Alert volume for each candidate window time; pairs do not depend on it."""
    t = Tables(spark, tables_dir)
    s = t.sync()
    joined = s.summary.where(F.col("completing").isNotNull()).select("key", F.lit(True).alias("joined"))
    parts = []
    for w in windows_s:
        a = s.alerts(honour_switch=False, window_ms=w * 1000)
        per_key = a.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.join(joined, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("alerts"),
            F.count(F.lit(1)).alias("alerted_keys"),
            F.count("joined").alias("late_joins")).select(F.lit(w).cast("long").alias("window_s"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_counts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record accounting of every valid job: joins, pending, overrides, drops,
    alerts, late joins and orphans."""
    t = Tables(spark, tables_dir)
    specs = t.valid_specs()
    s = t.sync(specs)
    outcome = s.outcomes().groupBy("config_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("key").alias("keys"),
        (F.count_if(F.col("outcome") == "joined") / 2).cast("long").alias("joined"),
        F.count_if(F.col("outcome") == "pending").alias("pending"),
        F.count_if(F.col("outcome") == "overridden").alias("overridden"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"))
    alerted = s.alerts().groupBy("config_id", "key").agg(F.count(F.lit(1)).alias("n"))
    joined = s.summary.where(F.col("completing").isNotNull()).select("config_id", "key", F.lit(1).alias("j"))
    alerts = alerted.join(joined, ["config_id", "key"], "left").groupBy("config_id").agg(
        F.sum("n").alias("alerts"), F.count("j").alias("late_joins"))
    orphans = s.orphans().groupBy("config_id").agg(F.count(F.lit(1)).alias("orphans"))
    zero = F.lit(0).cast("long")
    return (outcome.join(alerts, "config_id", "left").join(orphans, "config_id", "left").select(
        "config_id", "records", "keys", "joined", "pending", "overridden", "dropped",
        F.coalesce(F.col("alerts").cast("long"), zero).alias("alerts"),
        F.coalesce(F.col("late_joins").cast("long"), zero).alias("late_joins"),
        F.coalesce(F.col("orphans").cast("long"), zero).alias("orphans")))


# Wait-age buckets of ``waiting_age_profile``: (label, lower bound in hours).
AGE_BUCKETS = (("<1h", 0), ("1h-6h", 1), ("6h-1d", 6), ("1d-7d", 24), (">=7d", 168))


def waiting_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys still waiting at the end of the log, by waiting side and by how
    long they have waited (from their first record to the latest timestamp),
    to judge the window setting and which upstream stage lags."""
    t = Tables(spark, tables_dir)
    s = t.sync()
    asof = F.broadcast(s.as_of_table)  # one row per configuration
    age = (F.unix_millis("as_of") - F.unix_millis("first_ts")).alias("age_ms")
    pend = s.pending().join(asof, "config_id").select("topic", age)
    bucket = None
    for label, hours in reversed(AGE_BUCKETS):
        cond = F.col("age_ms") >= hours * HOUR_MS
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return pend.groupBy(F.col("topic").alias("waiting_topic"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("keys"), F.min("age_ms").alias("min_age_ms"), F.max("age_ms").alias("max_age_ms"))


def pending_backlog_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per whole UTC hour: keys waiting for their counterpart, keys done, and the
    bytes of the waiting records a live job holds.

    Each key contributes changes at the hour after each of its records; the
    per-hour sums of changes (one row per hour) are accumulated in time order.
    """
    t = Tables(spark, tables_dir)
    s = t.sync()
    def hour_after(ts):
        return (F.floor(F.unix_millis(ts) / HOUR_MS) + 1) * HOUR_MS

    keys = s.summary.select(
        hour_after(F.col("first")["ts"]).alias("first_h"),
        hour_after(F.col("completing")["ts"]).alias("done_h"))
    key_changes = keys.select(F.col("first_h").alias("h"), F.lit(1).alias("dw"), F.lit(0).alias("dd")).unionByName(
        keys.where(F.col("done_h").isNotNull()).select(
            F.col("done_h").alias("h"), F.lit(-1).alias("dw"), F.lit(1).alias("dd")))
    # Bytes held: each waiting record replaces the one before it; the join
    # releases the last waiting record (the pair's first).
    waiting = s.annotated.where(F.col("stage") == "waiting").withColumn(
        "v", F.struct("o", F.coalesce("value_len", F.lit(0)).alias("len"))).withColumn(
        "slice", F.floor(F.unix_millis("ts") / F.lit(s.slice_ms)))
    prev = running_max(waiting, ["config_id", "key"], ["o"], "v", "slice", "prev", inclusive=False)
    byte_changes = prev.select(hour_after(F.col("ts")).alias("h"),
                               (F.col("v.len") - F.coalesce(F.col("prev.len"), F.lit(0))).alias("db"))
    pred = s.predecessors.join(
        waiting.select("config_id", "key", F.col("o").alias("predecessor"), F.col("v.len").alias("len")),
        ["config_id", "key", "predecessor"])
    byte_changes = byte_changes.unionByName(pred.select(
        hour_after(F.col("completing")["ts"]).alias("h"), (-F.col("len")).alias("db")))
    per_hour = (key_changes.groupBy("h").agg(F.sum("dw").alias("dw"), F.sum("dd").alias("dd"))
                .join(byte_changes.groupBy("h").agg(F.sum("db").alias("db")), "h", "full"))
    span = s.records.agg(hour_after(F.min("ts")).alias("lo"), hour_after(F.max("ts")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.lit(HOUR_MS))).alias("h"))
    # One row per hour of the covered span: the running sums run in one task.
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.join(per_hour, "h", "left").select(
        F.timestamp_millis("h").alias("hour"),
        F.sum(F.coalesce("dw", F.lit(0))).over(upto).cast("long").alias("waiting_keys"),
        F.sum(F.coalesce("dd", F.lit(0))).over(upto).cast("long").alias("done_keys"),
        F.sum(F.coalesce("db", F.lit(0))).over(upto).cast("long").alias("waiting_bytes"))
