"""Consumer-group reports over the offset commit log, and job settings checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.config import validate_configs
from topicsync.functions.ordered import running_max
from topicsync.plans.context import Tables

GROUP = ["group_id", "topic", "partition"]
TP = ["topic", "partition"]


def sync_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured job, whether it can run, and why not."""
    return validate_configs(Tables(spark, tables_dir).configs)


def _log_ends(t: Tables) -> DataFrame:
    return t.log.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"),
                                  F.min("offset").alias("start_offset"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's last commit trails the end of each partition."""
    t = Tables(spark, tables_dir)
    last = t.commits.groupBy(*GROUP).agg(F.max(F.struct("commit_ts", "committed_offset")).alias("c"))
    return last.join(_log_ends(t), TP, "left").select(
        *GROUP, F.col("c.committed_offset").alias("committed_offset"),
        F.col("c.commit_ts").alias("last_commit_ts"), "end_offset",
        (F.col("end_offset") - F.col("c.committed_offset")).alias("lag"))


def consumer_resume_positions(spark: SparkSession, tables_dir: str,
                              stop: str = "2026-02-19T00:00:00Z") -> DataFrame:
    """Where each group resumes after a stop at ``stop`` and how many log
    positions it must read from there."""
    t = Tables(spark, tables_dir)
    at = F.to_timestamp(F.lit(stop))
    groups = t.commits.groupBy(*GROUP).agg(
        F.max(F.when(F.col("commit_ts") <= at, F.struct("commit_ts", "committed_offset"))).alias("c"))
    resume = groups.join(_log_ends(t), TP, "left").select(
        *GROUP, F.coalesce(F.col("c.committed_offset"), F.col("start_offset")).alias("resume_offset"),
        F.col("c").isNotNull().alias("from_commit"))
    offsets = t.log.select(*TP, "offset").distinct()
    # Joining all offsets of a partition with its few groups: adaptive
    # execution splits partitions that are far larger than the rest.
    counted = (offsets.join(resume, TP).where(F.col("offset") >= F.col("resume_offset"))
               .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("records_to_read")))
    return resume.join(counted, GROUP, "left").select(
        *GROUP, "resume_offset", "from_commit",
        F.coalesce("records_to_read", F.lit(0)).cast("long").alias("records_to_read"))


def offset_commit_regressions(spark: SparkSession, tables_dir: str, slice_ms: int = 86_400_000) -> DataFrame:
    """Commits that moved a group's position backwards, with the offset before."""
    t = Tables(spark, tables_dir)
    commits = t.commits.select(*GROUP, "commit_ts", "committed_offset").distinct().withColumn(
        "c", F.struct("commit_ts", "committed_offset")).withColumn(
        "slice", F.floor(F.unix_millis("commit_ts") / F.lit(slice_ms)))
    scanned = running_max(commits, GROUP, ["commit_ts", "committed_offset"], "c", "slice", "prev", inclusive=False)
    # The running maximum of (time, offset) is the previous commit itself,
    # since commits are ordered by exactly that pair.
    return scanned.where(F.col("committed_offset") < F.col("prev.committed_offset")).select(
        *GROUP, "commit_ts", "committed_offset", F.col("prev.committed_offset").alias("previous_offset"))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# reports above, used to test them.

CONFIG_VALIDATION_SQL = """
SELECT config_id,
       len(reasons) = 0 AS valid,
       reasons
FROM (
  SELECT config_id, list_filter([
      CASE WHEN topic_one = topic_two THEN 'same_topic' END,
      CASE WHEN topic_one IN ('key', 'error') OR topic_two IN ('key', 'error') THEN 'reserved_topic' END,
      CASE WHEN topic_one_keys IS NULL OR len(topic_one_keys) = 0
                OR topic_two_keys IS NULL OR len(topic_two_keys) = 0
                OR list_contains(topic_one_keys, '') OR list_contains(topic_two_keys, '')
           THEN 'empty_keys' END,
      CASE WHEN window_time_s IS NULL OR window_time_s <= 0 THEN 'bad_window' END,
      CASE WHEN topic_prefix IS NULL OR topic_prefix = '' THEN 'missing_prefix' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM sync_configs)
"""

CONSUMER_LAG_SQL = """
WITH last AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
         max(commit_ts) AS last_commit_ts
  FROM offset_commits GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.last_commit_ts, e.end_offset,
       e.end_offset - l.committed_offset AS lag
FROM last l LEFT JOIN ends e USING (topic, "partition")
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM offset_commits),
s AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                           ORDER BY commit_ts, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset
FROM s WHERE committed_offset < previous_offset
"""
