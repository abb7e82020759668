"""The table synchronization against the brute-force model: on the shipped
tables, on the copy with odd rows, and on seeded random logs."""

import os
import random

import pyarrow.parquet as pq
import pytest

import model
from helpers import BASE_MS, LEFT, MIN, RIGHT, SPEC, log_df, model_rows, model_spec, ms_of
from topicsync.operators.keying import keyed_records
from topicsync.operators.sync import Synchronization
from topicsync.plans.context import Tables

MIRROR = dict(left="eco.repo_mirror.out", right="eco.metastore.out",
              left_paths=["input.input.groupId", "input.input.artifactId", "input.input.version"],
              right_paths=["input.input.input.groupId", "input.input.input.artifactId",
                           "input.input.input.version"])


def compare(sync: Synchronization, m: dict) -> None:
    pairs = {r.key: (r.first_topic, r.first_partition, r.first_offset, ms_of(r.first_ts),
                     r.second_partition, r.second_offset, ms_of(r.second_ts)) for r in sync.pairs().collect()}
    want = {k: (a["topic"], a["partition"], a["offset"], a["ts"], b["partition"], b["offset"], b["ts"])
            for k, (a, b) in m["pairs"].items()}
    assert pairs == want
    alerts = sorted((r.key, ms_of(r.deadline), r.carried_partition, r.carried_offset)
                    for r in sync.alerts(honour_switch=False).collect())
    assert alerts == sorted((k, d, c["partition"], c["offset"]) for k, d, c in m["alerts"])
    orphans = sorted((r.key, ms_of(r.deadline)) for r in sync.orphans(honour_switch=False).collect())
    assert orphans == sorted(m["orphans"])
    outcomes = {(r.topic, r.partition, r.offset): (r.key, r.outcome) for r in sync.outcomes().collect()}
    assert outcomes == m["outcomes"]
    pending = {r.key: (r.offset, ms_of(r.first_ts), r.waiting_records) for r in sync.pending().collect()}
    assert pending == {k: (a["offset"], f, n) for k, (a, f, n) in m["pending"].items()}


def table_rows(folder):
    tab = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    return [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], value=r["value"],
                 ts_ms=int(round(r["timestamp"].timestamp() * 1000))) for r in tab]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_tables_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    m = model.synchronize(model.records(table_rows(folder), MIRROR), 3_600_000)
    compare(t.sync(), m)


def random_log(seed: int, n: int = 300):
    rnd = random.Random(seed)
    keys = [f"k{i}" for i in range(25)] + ["hot"] * 25
    rows, offsets = [], {LEFT: 1000, RIGHT: 5000}
    for _ in range(n):
        topic = rnd.choice([LEFT, RIGHT])
        offsets[topic] += rnd.choice([1, 1, 2])
        minute = rnd.randrange(0, 3000)
        body = rnd.choice([{"k": rnd.choice(keys)}] * 8 + [{}, None, {"k": None}, {"k": 1.0}, "{bad"])
        rows.append((topic, rnd.randrange(2), offsets[topic], BASE_MS + minute * MIN + rnd.randrange(3), body))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a redelivered copy
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_match_model(spark, seed):
    rows = random_log(seed)
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC, slice_ms=7 * MIN)
    m = model.synchronize(model.records(model_rows(rows), model_spec(SPEC)), SPEC.window_ms, SPEC.disorder_ms)
    compare(sync, m)


def test_hot_keys_are_salted_with_equal_results(spark):
    rows = random_log(5, n=400)
    m = model.synchronize(model.records(model_rows(rows), model_spec(SPEC)), SPEC.window_ms, SPEC.disorder_ms)
    # Any key with more than three records is spread over several join tasks.
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC, slice_ms=7 * MIN, hot_key_records=3)
    compare(sync, m)
