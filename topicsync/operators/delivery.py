"""The synchronization in the order in which messages were delivered.

A live job meets late messages late: it pairs what it has got, and its clock is
the largest timestamp of all messages so far, whatever their key. This replays
that order on tables.

The clock passes an instant at the first message stamped later than that. So
when a waiting record falls due is a lookup among all messages in descending
order of time, done in slices (``functions.ordered``); nothing is replayed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsync.config import SyncSpec
from topicsync.functions.ordered import running_min
from topicsync.operators.sync import SCOPE, Synchronization
from topicsync.sources.topic_log import POSITION

# Width of the time slices that bound one task of the clock lookup.
CLOCK_SLICE_MS = 10_000


def by_delivery(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keyed records whose order ``o`` starts with their first delivery, or with
    their timestamp where no delivery is known."""
    first = deliveries.groupBy(*POSITION).agg(F.min("delivered_at").alias("first_delivery"))
    at = F.coalesce("first_delivery", "ts").alias("ts")
    return records.join(first, POSITION, "left").withColumn("o", F.struct(at, "offset", "topic", "partition")).drop("first_delivery")


def clock_passes(records: DataFrame, instants: DataFrame, slice_ms: int = CLOCK_SLICE_MS) -> DataFrame:
    """``config_id, reach_ms, passed``: the first record in order with which the
    clock exceeds each instant ``reach_ms``. Instants never exceeded are left out."""
    order = records.schema["o"].dataType
    seen = records.select("config_id", (-F.unix_millis("ts")).alias("back_ms"), F.lit(1).alias("is_record"), "o")
    asked = instants.select("config_id", (-F.col("reach_ms")).alias("back_ms"), F.lit(0).alias("is_record"), F.lit(None).cast(order).alias("o"))
    merged = seen.union(asked).withColumn("slice", F.floor(F.col("back_ms") / F.lit(slice_ms)))
    found = running_min(merged, ["config_id"], ["back_ms", "is_record"], "o", "slice", "passed")
    return (found.where((F.col("is_record") == 0) & F.col("passed").isNotNull())
            .select("config_id", (-F.col("back_ms")).alias("reach_ms"), "passed"))


def delivery_order_states(records: DataFrame, deliveries: DataFrame, spec: SyncSpec) -> DataFrame:
    """What a live job made of each key: ``key``, ``joined``, the pair's records (or
    the latest waiting record as the first) and ``alerts``."""
    delivered = by_delivery(records, deliveries).checkpoint()
    sync = Synchronization(delivered, spec)
    waiting = sync.annotated.where(F.col("stage") == "waiting").select(
        *SCOPE, "o", "completing", (F.unix_millis("ts") + F.lit(spec.horizon_ms)).alias("reach_ms"))
    passed = clock_passes(delivered, waiting.select("config_id", "reach_ms").distinct())
    # A late record can be due at once, with its own delivery.
    due = F.greatest("o", "passed")
    alerts = (waiting.join(passed, ["config_id", "reach_ms"]).withColumn("due", due)
              .where(F.col("completing").isNull() | (F.col("due") < F.col("completing")))
              .select(*SCOPE, "reach_ms", "due").distinct().groupBy(*SCOPE).agg(F.count("*").alias("alerts")))
    pairs = sync.predecessors.select(*SCOPE, "predecessor")
    first, second = F.coalesce("predecessor", "last"), F.col("completing")
    return (sync.summary.join(pairs, SCOPE, "left").join(alerts, SCOPE, "left").select(
        "key", second.isNotNull().alias("joined"), *(first[c].alias(f"first_{c}") for c in POSITION),
        second["partition"].alias("second_partition"), second["offset"].alias("second_offset"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))
