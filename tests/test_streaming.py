"""The streaming job against the table job, restarts, late rows, alerts off."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from helpers import BASE_MS, LEFT, MIN, RIGHT, SPEC, log_df, ms_of
from test_against_model import random_log
from topicsync import session
from topicsync.operators.keying import keyed_records
from topicsync.operators.sync import Synchronization
from topicsync.sinks.writers import read_sink
from topicsync.streaming.job import read_events, start_sync_stream
from topicsync.streaming.replay import read_log_stream, release, replay_slices


def run(spark, rows, spec=SPEC, slice_ms=500 * MIN, arrival="timestamp", parts=None, name="s"):
    work = session.scratch_dir(spark, name)
    log = log_df(spark, rows)
    if arrival != "timestamp":
        log = log.withColumn("arrival", F.col(arrival))
    slices = replay_slices(log, f"{work}/staging", BASE_MS, slice_ms, arrival=arrival)
    out = None
    for part in parts(slices) if parts else [[n] for n in slices]:
        release(spark, f"{work}/staging", f"{work}/input", part)
        query, out = start_sync_stream(read_log_stream(spark, f"{work}/input"), spec, f"{work}/out",
                                       f"{work}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    return out


def test_stream_equals_table_on_random_log(spark):
    rows = random_log(7)
    out = run(spark, rows)
    ev = read_events(spark, out)
    got_pairs = {(r.key, r.first_offset, r.second_offset) for r in ev.where("kind = 'joined'").collect()}
    got_alerts = sorted((r.key, ms_of(r.deadline), r.first_offset) for r in ev.where("kind = 'delay'").collect())
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC)
    assert got_pairs == {(r.key, r.first_offset, r.second_offset) for r in sync.pairs().collect()}
    assert got_alerts == sorted((r.key, ms_of(r.deadline), r.carried_offset) for r in sync.alerts().collect())
    # Both outputs came from the same pass and hold the same records.
    assert read_sink(spark, out.root, out.joined_topic).count() == len(got_pairs)
    assert read_sink(spark, out.root, out.delay_topic).count() == len(got_alerts)


def test_restart_neither_loses_nor_repeats(spark):
    rows = random_log(8)
    whole = run(spark, rows, name="whole")
    halves = run(spark, rows, parts=lambda s: [s[: len(s) // 2], s[len(s) // 2:]], name="halves")
    a = read_sink(spark, whole.root, whole.joined_topic).select("value").collect()
    b = read_sink(spark, halves.root, halves.joined_topic).select("value").collect()
    assert sorted(a) == sorted(b) and len(set(b)) == len(b)
    da = read_sink(spark, whole.root, whole.delay_topic).select("value").distinct().collect()
    db = read_sink(spark, halves.root, halves.delay_topic).select("value").distinct().collect()
    assert sorted(da) == sorted(db)


def test_late_pair_still_joins_and_alerts(spark):
    # The right side of "late" is stamped 10 hours before it is delivered, far
    # behind the watermark that other keys have moved by then.
    rows = [(LEFT, 0, 1, BASE_MS, {"k": "late"}),
            (LEFT, 0, 2, BASE_MS + 600 * MIN, {"k": "x"}), (RIGHT, 0, 3, BASE_MS + 601 * MIN, {"k": "x"}),
            (RIGHT, 0, 4, BASE_MS + 5 * MIN, {"k": "late"})]
    log_arrival = [600 * MIN, 600 * MIN, 601 * MIN, 1200 * MIN]
    spark_rows = rows
    work_rows = [(t, p, o, ms, v) for (t, p, o, ms, v) in spark_rows]
    log = log_df(spark, work_rows)
    arrival = {r[2]: BASE_MS + a for r, a in zip(rows, log_arrival)}
    expr = F.when(F.col("offset") == 1, F.lit(arrival[1]))
    for off in (2, 3, 4):
        expr = expr.when(F.col("offset") == off, F.lit(arrival[off]))
    log = log.withColumn("arrival", F.timestamp_millis(expr))
    work = session.scratch_dir(spark, "late")
    slices = replay_slices(log, f"{work}/staging", BASE_MS, 300 * MIN, arrival="arrival")
    for n in slices:
        release(spark, f"{work}/staging", f"{work}/input", [n])
        query, out = start_sync_stream(read_log_stream(spark, f"{work}/input"), SPEC, f"{work}/out",
                                       f"{work}/checkpoint")
        query.awaitTermination()
    ev = read_events(spark, out)
    joined = {r.key: (r.first_offset, r.second_offset) for r in ev.where("kind = 'joined'").collect()}
    assert joined == {"late": (1, 4), "x": (2, 3)}
    # Its left side waited past window plus disorder before it was answered.
    assert [(r.key, r.first_offset) for r in ev.where("kind = 'delay'").collect()] == [("late", 1)]


def test_alerts_off_writes_an_empty_delay_output(spark):
    spec = replace(SPEC, alerts_enabled=False)
    out = run(spark, [(LEFT, 0, 1, BASE_MS, {"k": "a"}), (LEFT, 0, 2, BASE_MS + 900 * MIN, {"k": "b"})],
              spec=spec, name="off")
    assert os.path.isdir(f"{out.root}/{out.delay_topic}")
    assert read_sink(spark, out.root, out.delay_topic).count() == 0


def test_outputs_go_to_kafka_when_asked(spark, monkeypatch):
    """No broker is needed: a stand-in takes the place of the message writer."""
    from topicsync.streaming import job
    written = []
    monkeypatch.setattr(job, "write_messages", lambda messages, root, topic, kafka=None, batch_id=None:
                        written.append((topic, kafka, messages.count())))
    work = session.scratch_dir(spark, "kafka")
    log = log_df(spark, [(LEFT, 0, 1, BASE_MS, {"k": "a"}), (RIGHT, 0, 1, BASE_MS + MIN, {"k": "a"})])
    slices = replay_slices(log, f"{work}/staging", BASE_MS, 500 * MIN)
    release(spark, f"{work}/staging", f"{work}/input", slices)
    options = {"kafka.bootstrap.servers": "broker:9092"}
    query, _ = start_sync_stream(read_log_stream(spark, f"{work}/input"), SPEC, f"{work}/out", f"{work}/checkpoint",
                                 kafka=options)
    query.awaitTermination()
    assert query.exception() is None
    assert {t for t, _, _ in written} == {SPEC.joined_sink, SPEC.delay_sink}
    assert all(k == options for _, k, _ in written)
    assert sum(n for t, _, n in written if t == SPEC.joined_sink) == 1


def test_copies_of_a_later_batch_are_no_new_records(spark):
    """A repeat of the first waiting record does not replace the second one."""
    rows = [(LEFT, 0, 1, BASE_MS, {"k": "a"}), (LEFT, 0, 2, BASE_MS + MIN, {"k": "a"}),
            (LEFT, 0, 1, BASE_MS, {"k": "a"}), (RIGHT, 0, 3, BASE_MS + 2 * MIN, {"k": "a"})]
    work = session.scratch_dir(spark, "copies")
    for part in (rows[:2], rows[2:3], rows[3:]):
        log_df(spark, part).coalesce(1).write.mode("append").parquet(f"{work}/input")
        query, out = start_sync_stream(read_log_stream(spark, f"{work}/input"), SPEC, f"{work}/out", f"{work}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    joined = read_events(spark, out).where("kind = 'joined'").collect()
    assert [(r.first_offset, r.second_offset) for r in joined] == [(2, 3)]
