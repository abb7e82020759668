"""Streams that start or stop midway, and the order of delivery, against brute-force replays of the tables."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

import model
from helpers import ms_of
from test_against_model import MIRROR, table_rows
from topicsync.plans import sync_reports
from topicsync.sources import topic_log

HOUR = 3_600_000
WINDOW = HOUR
MIDDLE = 1_771_113_600_000  # 2026-02-15T00:00:00Z
STOPPED = 1_771_459_200_000  # 2026-02-19T00:00:00Z


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def records_of(folder):
    return model.records(table_rows(folder), MIRROR)


def by_key(records, order=model.order):
    found = defaultdict(list)
    for r in sorted(records, key=order):
        found[r["key"]].append(r)
    return found


def completing(rows):
    return next((i for i, r in enumerate(rows) if r["topic"] != rows[0]["topic"]), None)


def pairs_of(records):
    return {(k, a["topic"], a["partition"], a["offset"], a["ts"], b["partition"], b["offset"], b["ts"])
            for k, (a, b) in model.synchronize(records, WINDOW)["pairs"].items()}


def pair_rows(found):
    rows = [(r.key, r.first_topic, r.first_partition, r.first_offset, ms_of(r.first_ts), r.second_partition, r.second_offset,
             ms_of(r.second_ts)) for r in found]
    assert len(rows) == len(set(rows))
    return set(rows)


def replay_deliveries(records, deliveries):
    """One message after another, with one clock for all keys."""
    first = {}
    for d in deliveries:
        at = (d["topic"], d["partition"], d["offset"])
        first[at] = min(first.get(at, 1 << 62), int(round(d["delivered_at"].timestamp() * 1000)))

    def order(r):
        return (first.get((r["topic"], r["partition"], r["offset"]), r["ts"]), r["offset"], r["topic"].encode(), r["partition"])

    keys = by_key(records, order)
    ends = {k: completing(rows) for k, rows in keys.items()}
    place, clock, due = defaultdict(int), 0, defaultdict(set)
    waiting = []  # records whose instant the clock has not passed yet
    done = set()
    for n, r in enumerate(sorted(records, key=order)):
        clock = max(clock, r["ts"])
        key = r["key"]
        if ends[key] == place[key]:
            done.add(key)
        place[key] += 1
        if key not in done:
            waiting.append(r)
        still = []
        for w in waiting:
            if w["key"] in done:
                continue
            if clock > w["ts"] + WINDOW + HOUR:
                due[w["key"]].add((w["ts"], n))
            else:
                still.append(w)
        waiting = still
    found = set()
    for key, rows in keys.items():
        end = ends[key]
        one, two = (rows[-1], None) if end is None else (rows[end - 1], rows[end])
        found.add((key, end is not None, one["topic"], one["partition"], one["offset"], two and two["partition"], two and two["offset"], len(due[key])))
    return found


def test_order_of_delivery_equals_a_replay(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = [tuple(r) for r in sync_reports.delivery_order_sync(spark, folder).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == replay_deliveries(records_of(folder), table(folder, "deliveries"))


def test_kafka_starts_name_every_partition(spark):
    starts = spark.createDataFrame([("a", 1, 7)], "topic string, partition int, committed_offset long")
    text = topic_log.kafka_starting_offsets(starts, {"a": 2, "b": 1})
    assert text == '{"a": {"0": -2, "1": 7}, "b": {"0": -2}}'
    assert topic_log.kafka_read_options("h:1", ["a", "b"], text)["startingOffsets"] == text
