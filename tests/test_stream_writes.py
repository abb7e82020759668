"""What a micro-batch costs: its tables are written by many tasks, and a job that is started daily is built once."""

import glob
import threading

from pyspark.sql import Row

from helpers import BASE_MS, LEFT, MIN, RIGHT, SPEC, log_df
from topicsync import session
from topicsync.sources import topic_log
from topicsync.streaming.job import start_sync_stream
from topicsync.streaming.processor import SyncProcessor
from topicsync.streaming.replay import read_log_stream, release, replay_slices


def test_offsets_are_not_gathered_in_one_task(spark):
    rows = [(topic, p, 0, BASE_MS + p, {"k": p}) for topic in (LEFT, RIGHT) for p in range(8)]
    work = session.scratch_dir(spark, "offsets")
    release(spark, f"{work}/staging", f"{work}/input", replay_slices(log_df(spark, rows), f"{work}/staging", BASE_MS))
    query, out = start_sync_stream(read_log_stream(spark, f"{work}/input"), SPEC, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    assert spark.read.parquet(out.offsets_path).count() == 16
    assert len(glob.glob(f"{out.offsets_path}/batch=0/*.parquet")) > 1


class KeyStore:
    """Stands in for the state of one new key and counts the calls on it."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*given):
            self.calls.append(name)
            return self if name in ("getValueState", "getMapState") else [] if name == "listTimers" else None
        return call


class Clock:
    def getCurrentWatermarkInMs(self):
        return 0


def test_a_key_that_joins_at_once_stores_only_its_state():
    store = KeyStore()
    processor = SyncProcessor(60 * MIN, 60 * MIN, True)
    processor.init(store)
    store.calls.clear()
    pair = [Row(side=n, topic=topic, partition=0, offset=n, ts_ms=BASE_MS + n, body="{}") for n, topic in enumerate((LEFT, RIGHT))]
    assert [r.kind for r in processor.handleInputRows(("a", None), iter(pair), Clock())] == ["joined", "status"]
    assert store.calls == ["get", "update"]


def test_all_cores_read_a_released_slice(spark):
    work = session.scratch_dir(spark, "released")
    rows = [(LEFT, 0, n, BASE_MS + n, {"k": n}) for n in range(400)]
    log_df(spark, rows).coalesce(1).write.parquet(f"{work}/staging/slice=0")
    release(spark, f"{work}/staging", f"{work}/input", [0])
    assert len(glob.glob(f"{work}/input/part=000000/*.parquet")) == spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{work}/input/part=000000").count() == 400


def test_a_longer_log_is_staged_in_more_parts(spark, monkeypatch):
    """What a task sorts doesn't grow with the log."""
    monkeypatch.setattr(topic_log, "PART_BYTES", 1000)
    work = session.scratch_dir(spark, "parts")
    log_df(spark, [(LEFT, 0, n, BASE_MS + n, {"k": n}) for n in range(4000)]).coalesce(1).write.parquet(f"{work}/log")
    replay_slices(spark.read.parquet(f"{work}/log"), f"{work}/staging", BASE_MS)
    assert len(glob.glob(f"{work}/staging/slice=0/*.parquet")) > 2 * spark.sparkContext.defaultParallelism
