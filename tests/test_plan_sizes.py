"""Plans stay small and tasks hold few whole messages, however a report mentions the values in them."""

import re

import pytest

from helpers import BASE_MS, LEFT, RIGHT, SPEC, log_df
from topicsync import session
from topicsync.sources import topic_log
from topicsync.sources.topic_log import two_topic_source
from topicsync.streaming import replay


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_left_out_after_messages_are_dealt_out(spark):
    rows = [(topic, 0, n % 5, n % 5, {"k": n % 5}) for topic in (LEFT, RIGHT) for n in range(20)]
    source = two_topic_source(log_df(spark, rows), SPEC)
    assert source.count() == 10
    plan = source._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_a_longer_log_is_sorted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(topic_log, "PART_BYTES", 1000)
    folder = session.scratch_dir(spark, "long-log")
    log_df(spark, [(LEFT, 0, n // 2, BASE_MS, {"k": n // 2}) for n in range(4000)]).coalesce(1).write.parquet(folder)
    found = topic_log.decode_messages(spark.read.parquet(folder))
    assert found.count() == 2000
    assert found.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism


class Started(Exception):
    """Ends a replay where its job would start."""
