"""Reports and loads for running the synchronization jobs day to day.

They tell what a change or a failure would cost (overlapping jobs, forgotten
state, a lost checkpoint), build the messages that repair a lagging stage, and
carry the joined output on: into typed tables, or into a second synchronization.
Each function takes a session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync import session
from topicsync.functions.json_text import ROOT, decode_columns, is_object
from topicsync.functions.ordered import running_max
from topicsync.operators.shaping import joined_records, message_bodies
from topicsync.operators.sync import DEFAULT_SLICE_MS, Synchronization
from topicsync.plans.context import STORE_CALLGRAPH, Tables
from topicsync.sources.topic_log import POSITION, decode, read_deliveries

HOUR_MS = 3_600_000
RETENTION_HOURS = (1, 6, 24, 72, 168, 336)
#: Where the body of each side's waiting record holds the message that the other
#: side's stage must process again; None for the whole body.
REDRIVE_PATHS = ("input.input", None)
DEPENDENCIES = "$.input.payload.dependencyData.dependencies"


# Overlap of jobs ------------------------------------------------------------------
def config_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics that two valid jobs both read, with the keys and records they share there."""
    t = Tables(spark, tables_dir)
    specs = t.valid_specs()
    # One row for each two jobs with a common topic: bounded by the settings table.
    both = [(topic, *sorted((a.config_id, b.config_id))) for a, b in combinations(specs, 2)
            for topic in set(a.topics) & set(b.topics)]
    pairs = spark.createDataFrame(both, "topic string, config_a long, config_b long")
    if not both:
        return pairs.select("*", *(F.lit(0).cast("long").alias(c)
                                   for c in ("keys_a", "keys_b", "shared_keys", "same_key_records")))
    records = t.keyed(specs)
    # The jobs that give a key, or give a record the same key, are few; equal sets of jobs are counted first.
    by_key = records.groupBy("topic", "key").agg(F.sort_array(F.collect_set("config_id")).alias("jobs"))
    by_record = records.groupBy(*POSITION, "key").agg(F.sort_array(F.collect_set("config_id")).alias("jobs"))
    key_sets = by_key.groupBy("topic", "jobs").count()
    keys = (key_sets.select("topic", F.explode("jobs").alias("config"), "count")
            .groupBy("topic", "config").agg(F.sum("count").alias("keys")))
    out = (pairs.join(_shared(key_sets, "shared_keys"), pairs.columns, "left")
           .join(_shared(by_record.groupBy("topic", "jobs").count(), "same_key_records"), pairs.columns, "left"))
    for side in ("a", "b"):
        own = keys.select("topic", F.col("config").alias(f"config_{side}"), F.col("keys").alias(f"keys_{side}"))
        out = out.join(own, ["topic", f"config_{side}"], "left")
    return out.select("topic", "config_a", "config_b", *(
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("keys_a", "keys_b", "shared_keys", "same_key_records")))


def _shared(sets: DataFrame, name: str) -> DataFrame:
    """How often each two jobs occur together in ``jobs``."""
    return (sets.select("topic", "jobs", F.explode("jobs").alias("config_a"), "count")
            .select("topic", "config_a", F.explode(F.filter("jobs", lambda j: j > F.col("config_a"))).alias("config_b"), "count")
            .groupBy("topic", "config_a", "config_b").agg(F.sum("count").alias(name)))


# Forgotten state ------------------------------------------------------------------
def retention_sweep(records: DataFrame, hours: tuple[int, ...] = RETENTION_HOURS) -> DataFrame:
    """What forgetting a key's state after so many quiet hours costs and frees.

    ``records`` are keyed records of one job. A longer pause than the retention
    splits a key's records into stretches, each synchronized by itself; a stretch
    joins if it holds both sides.
    """
    at = F.unix_millis("ts")
    moments = records.groupBy("key", at.alias("at")).agg(
        F.max(F.col("side") == 0).alias("left"), F.max(F.col("side") == 1).alias("right"))
    sliced = moments.withColumn("slice", F.floor(F.col("at") / F.lit(DEFAULT_SLICE_MS)))
    known = running_max(sliced, ["key"], ["at"], "at", "slice", "before", inclusive=False)
    each = known.withColumn("hours", F.explode(F.array(*map(F.lit, hours))))
    fresh = F.col("before").isNull() | (F.col("at") - F.col("before") > F.col("hours") * F.lit(HOUR_MS).cast("long"))
    started = running_max(each.withColumn("start", F.when(fresh, F.col("at"))), ["hours", "key"], ["at"],
                          "start", "slice", "stretch")
    stretches = started.groupBy("hours", "key", "stretch").agg(
        F.max("left").alias("left"), F.max("right").alias("right"), F.max("at").alias("last"))
    keys = stretches.groupBy("hours", "key").agg(
        F.count_if(F.col("left") & F.col("right")).alias("joined"),
        (F.max("left") & F.max("right")).alias("joins_whole"), F.max("last").alias("last"))
    as_of = records.agg(F.max(at).alias("as_of"))
    held = F.col("as_of") - F.col("last") <= F.col("hours") * F.lit(HOUR_MS).cast("long")
    totals = keys.join(F.broadcast(as_of)).groupBy("hours").agg(
        F.sum("joined").alias("joins"), F.count_if(F.col("joined") > 1).alias("repeated_keys"),
        F.count_if(F.col("joins_whole") & (F.col("joined") == 0)).alias("lost_keys"), F.count_if(held).alias("held_keys"))
    asked = records.sparkSession.createDataFrame([(h,) for h in hours], "hours int")
    return asked.join(totals, "hours", "left").select(F.col("hours").alias("retention_hours"), *(
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("joins", "repeated_keys", "lost_keys", "held_keys")))


def state_retention_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate retention times of the mirror-to-metastore job's per-key state."""
    return retention_sweep(Tables(spark, tables_dir).keyed())


# Lost checkpoint ------------------------------------------------------------------
def checkpoint_loss_impact(spark: SparkSession, tables_dir: str, lost_at: str = "2026-02-19T00:00:00Z") -> DataFrame:
    """Keys that join twice or never if the job loses its state at ``lost_at`` and
    starts again, empty, from the offsets its consumer group had committed."""
    t = Tables(spark, tables_dir)
    spec = t.spec()
    lost = F.to_timestamp(F.lit(lost_at))
    group = t.configs.where(F.col("config_id") == spec.config_id).select("group_id")
    resume = (t.commits.where(F.col("commit_ts") <= lost).join(F.broadcast(group), "group_id")
              .groupBy("topic", "partition")
              .agg(F.max(F.struct("commit_ts", "committed_offset"))["committed_offset"].alias("resume")))
    delivered = read_deliveries(spark, tables_dir).where(F.col("topic").isin(*spec.topics)).groupBy(*POSITION).agg(
        F.min("delivered_at").alias("delivered_at"))
    # One resume row for each partition of the topics, so it can be sent to every task.
    records = (t.keyed(spec).join(delivered, POSITION, "left").join(F.broadcast(resume), ["topic", "partition"], "left")
               .withColumn("in_first", F.coalesce("delivered_at", "ts") <= lost)
               .withColumn("in_second", F.col("resume").isNull() | (F.col("offset") >= F.col("resume"))))

    def joins(when: Column) -> Column:
        """The completing record's timestamp in a run that reads the records ``when``."""
        sides = [F.min(F.when(when & (F.col("side") == side), F.col("o"))) for side in (0, 1)]
        return F.when(sides[0].isNotNull() & sides[1].isNotNull(), F.greatest(*sides)["ts"])

    runs = records.groupBy("key").agg(joins(F.lit(True)).alias("whole"), joins(F.col("in_first")).alias("first_join_ts"),
                                      joins(F.col("in_second")).alias("second_join_ts"))
    one, two = F.col("first_join_ts").isNotNull(), F.col("second_join_ts").isNotNull()
    effect = F.when(one & two, F.lit("repeated")).when(~one & ~two & F.col("whole").isNotNull(), F.lit("lost"))
    return (runs.withColumn("effect", effect).where(F.col("effect").isNotNull())
            .select("key", "effect", "first_join_ts", "second_join_ts"))


# Repair ---------------------------------------------------------------------------
def missing_stage_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message that a lagging stage must process again, for every key that
    raised an alert and still waits. Every stage's body holds the message it
    processed under ``input``."""
    t = Tables(spark, tables_dir)
    spec = t.spec()
    s = t.sync(spec)
    as_of = F.broadcast(s.as_of_table)
    # A waiting key has an alert exactly if its first record is overdue.
    overdue = F.unix_millis("first_ts") + F.lit(spec.horizon_ms) < F.unix_millis("as_of")
    late = s.pending().join(as_of, "config_id").where(overdue).select(F.col("key").alias("key_text"), *POSITION)
    # Only the messages that are needed are parsed.
    found = late.join(t.log.where(F.col("topic").isin(*spec.topics)), POSITION).dropDuplicates(["key_text"])
    found = decode(found, "key_text").withColumnRenamed("key_text", "key")
    missing = [(side, spec.topic(1 - side), _object_text(REDRIVE_PATHS[1 - side])) for side in (0, 1)]
    is_left = F.col("topic") == F.lit(spec.left_topic)
    return found.select("key", F.when(is_left, missing[0][1]).otherwise(missing[1][1]).alias("missing_topic"),
                        F.when(is_left, missing[0][2]).otherwise(missing[1][2]).alias("value"))


def _object_text(path: str | None) -> Column:
    """The JSON object at a path of ``variant`` as text, NULL if there is none."""
    place = ROOT if path is None else f"{ROOT}.{path}"
    text = F.col("body") if path is None else F.try_variant_get("variant", place, "string")
    return F.when(is_object(F.col("variant"), place), text)


# Typed tables ---------------------------------------------------------------------
def load_joined(joined: DataFrame, topic: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the packages and dependencies of joined records (``key, record``) as
    typed tables below ``root``; ``topic`` names the body that holds them."""
    spark = joined.sparkSession
    parsed = joined.select("key", decode_columns(F.encode("record", "UTF-8"))["variant"].alias("whole"))
    bodies = parsed.select("key", F.try_variant_get("whole", f'{ROOT}["{topic}"]', "variant").alias("body"))
    packages = bodies.select("key", _typed("body", "$.payload.repoPath", "string").alias("repo_path"),
                             _typed("body", "$.payload.commitTag", "string").alias("commit_tag"),
                             _typed("body", "$.payload.date", "long").alias("released"))
    packages.write.parquet(f"{root}/packages")
    listed = bodies.select("key", F.posexplode(F.try_variant_get("body", DEPENDENCIES, "array<variant>")).alias("position", "item"))
    dependencies = listed.select(
        "key", "position", _typed("item", "$.groupId", "string").alias("group_id"),
        _typed("item", "$.artifactId", "string").alias("artifact_id"), _typed("item", "$.scope", "string").alias("scope"),
        _typed("item", "$.optional", "boolean").alias("optional"),
        F.size(F.try_variant_get("item", "$.versionConstraints", "array<variant>")).alias("constraints"))
    dependencies.write.parquet(f"{root}/dependencies")
    return spark.read.parquet(f"{root}/packages"), spark.read.parquet(f"{root}/dependencies")


def _typed(variant: str, path: str, kind: str) -> Column:
    """The value at ``path`` if it was written as this kind, not merely readable as it."""
    written = {"string": "STRING", "boolean": "BOOLEAN", "long": "BIGINT"}[kind]
    node = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(node) == written, F.try_variant_get(node, "$", kind))


def _joined(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The pairs of the mirror-to-metastore job and their joined records."""
    spec = t.spec()
    pairs = t.sync(spec).pairs()
    return pairs, joined_records(pairs, message_bodies(t.log.where(F.col("topic").isin(*spec.topics))))


def joined_output_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the joined output into package and dependency tables; returns the dependencies."""
    t = Tables(spark, tables_dir)
    _, records = _joined(t)
    return load_joined(records, t.spec().left_topic, session.scratch_dir(spark, "joined-load"))[1]


# A second synchronization ---------------------------------------------------------
def chained_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release a coordinate once mirror, metastore and call graph have all finished:
    the joined output of the first job is one side of a second one."""
    t = Tables(spark, tables_dir)
    first, last = t.spec(), t.spec(STORE_CALLGRAPH)
    pairs, records = _joined(t)
    # A joined message carries its completing record's time. Negative offsets, one
    # for each message, put it before any other record of the same time.
    path = session.scratch_dir(spark, "chained") + "/joined"
    (records.join(pairs.select("config_id", "key", "second_ts"), ["config_id", "key"])
     .select(F.lit(None).cast("binary").alias("key"), F.encode("record", "UTF-8").alias("value"),
             F.lit(first.joined_sink).alias("topic"), F.lit(0).alias("partition"),
             (-1 - F.monotonically_increasing_id()).alias("offset"), F.col("second_ts").alias("timestamp"),
             F.lit(0).alias("timestampType")).write.parquet(path))
    spec = replace(last, left_topic=first.joined_sink, left_paths=("key",), right_topic=last.right_topic,
                   right_paths=last.right_paths, alerts_enabled=False)
    callgraph = t.log.where(F.col("topic") == F.lit(last.right_topic))
    log = spark.read.parquet(path).unionByName(callgraph)
    found = Synchronization(t.keyed(spec, log), spec).pairs()
    is_second = F.col("second_topic") == F.lit(last.right_topic)
    released = joined_records(found, message_bodies(log)).select("key", "record")
    return found.select(
        "key", F.when(is_second, F.col("second_partition")).otherwise(F.col("first_partition")).alias("callgraph_partition"),
        F.when(is_second, F.col("second_offset")).otherwise(F.col("first_offset")).alias("callgraph_offset"),
        F.col("second_ts").alias("completed_ts")).join(released, "key")
