"""Whole jobs and their guards: topic refusal, outputs, rerun idempotence."""

import json

import pytest

from helpers import BASE_MS, LEFT, MIN, RIGHT, SPEC, log_df
from topicsync import session
from topicsync.config import SyncSpec, validate_configs
from topicsync.plans.batch_job import joined_output, run_sync_job
from topicsync.sinks.writers import read_sink


def test_foreign_topic_fails_the_job_and_writes_nothing(spark):
    rows = [(LEFT, 0, 1, BASE_MS, {"k": "a"}), ("c.out", 0, 9, BASE_MS, {"k": "a"})]
    root = session.scratch_dir(spark, "guard")
    with pytest.raises(Exception, match="c.out"):
        run_sync_job(spark, log_df(spark, rows), SPEC, root, subscribe=False)
    import os
    assert not os.path.exists(f"{root}/{SPEC.joined_sink}")


def test_batch_job_outputs(spark):
    # Made-up bodies; one right body is truncated and must be quarantined.
    rows = [(LEFT, 0, 1, BASE_MS, {"k": "a", "n": 1.50}), (RIGHT, 1, 7, BASE_MS + MIN, {"k": "a", "x": "é"}),
            (RIGHT, 1, 8, BASE_MS + 2 * MIN, '{"k": "b"'), (LEFT, 0, 2, BASE_MS, {"k": "w"}),
            (LEFT, 0, 3, BASE_MS + 500 * MIN, {"k": "z"})]
    root = session.scratch_dir(spark, "job")
    out = run_sync_job(spark, log_df(spark, rows), SPEC, root)
    joined = joined_output(spark, out).collect()
    assert [json.loads(r.value) for r in joined] == [
        {"key": "a", LEFT: {"k": "a", "n": 1.5}, RIGHT: {"k": "a", "x": "é"}}]
    assert list(json.loads(joined[0].value)) == ["key", LEFT, RIGHT]
    delays = [json.loads(r.value.decode()) for r in read_sink(spark, root, out.delay_topic).collect()]
    assert delays == [{"key": "w", "error": f"Missing information from {RIGHT}", LEFT: {"k": "w"}}]
    assert [r.offset for r in spark.read.parquet(out.quarantine_path).collect()] == [8]
    audit = spark.read.parquet(out.audit_path)
    assert audit.where("event = 'INCOMING'").count() == 4
    assert [r.duration_ms for r in audit.where("event = 'JOIN'").collect()] == [MIN]
    # A rerun leaves each joined record once.
    run_sync_job(spark, log_df(spark, rows), SPEC, root)
    assert read_sink(spark, root, out.joined_topic).count() == 1


def test_config_validation(spark):
    rows = [(1, "a", "b", ["x"], ["y"], 60, "p"), (2, "a", "a", ["x"], ["y"], 60, "p"),
            (3, "key", "b", [], ["y"], 0, None), (4, "a", "error", ["x", ""], ["y"], -5, ""),
            (5, "a", "b", ["x"], ["y", "z"], 1, "p")]
    df = spark.createDataFrame(rows, "config_id long, topic_one string, topic_two string, "
                                     "topic_one_keys array<string>, topic_two_keys array<string>, "
                                     "window_time_s long, topic_prefix string")
    got = {r.config_id: (r.valid, r.reasons) for r in validate_configs(df).collect()}
    assert got == {1: (True, []), 2: (False, ["same_topic"]),
                   3: (False, ["reserved_topic", "empty_keys", "bad_window", "missing_prefix"]),
                   4: (False, ["reserved_topic", "empty_keys", "bad_window", "missing_prefix"]),
                   5: (True, [])}


def test_spec_refuses_invalid_settings():
    with pytest.raises(ValueError, match="same_topic"):
        SyncSpec("a", "a", ("k",), ("k",), 1000)
    assert SPEC.joined_sink == "t.joined.out" and SPEC.delay_sink == "t.delay.out"
