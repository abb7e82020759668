"""Log, consumer and monitoring reports against brute-force Python over the
shipped tables (the copy with odd rows: repeated rows, NULLs, broken bodies)."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import model
from helpers import ms_of
from test_against_model import MIRROR, table_rows
from topicsync.plans import consumer_reports as C
from topicsync.plans import sync_metrics as S

HOUR = 3_600_000


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir, table_rows(odd_dir)


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def test_consumer_reports(spark, odd):
    folder, rows = odd
    commits = pq.read_table(os.path.join(folder, "offset_commits.parquet")).to_pylist()
    ends = defaultdict(int)
    starts = {}
    offsets = defaultdict(set)
    for (topic, part, off) in distinct(rows):
        ends[(topic, part)] = max(ends[(topic, part)], off + 1)
        starts[(topic, part)] = min(starts.get((topic, part), off), off)
        offsets[(topic, part)].add(off)
    last = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        cand = (c["commit_ts"], c["committed_offset"])
        last[k] = max(last.get(k, cand), cand)
    got = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.end_offset, r.lag)
           for r in C.consumer_lag(spark, folder).collect()}
    for k, (ts_, off) in last.items():
        end = ends.get((k[1], k[2]))
        assert got[k] == (off, end, None if end is None else end - off)
    stop = datetime(2026, 2, 19, tzinfo=timezone.utc)
    res = {(r.group_id, r.topic, r.partition): r for r in C.consumer_resume_positions(spark, folder).collect()}
    for k in last:
        before = [(c["commit_ts"], c["committed_offset"]) for c in commits
                  if (c["group_id"], c["topic"], c["partition"]) == k and c["commit_ts"] <= stop]
        resume = max(before)[1] if before else starts.get((k[1], k[2]))
        assert res[k].resume_offset == resume and res[k].from_commit == bool(before)
        want = 0 if resume is None else sum(1 for o in offsets[(k[1], k[2])] if o >= resume)
        assert res[k].records_to_read == want
    # Regressions: previous commit in (time, offset) order has a larger offset.
    seq = defaultdict(set)
    for c in commits:
        seq[(c["group_id"], c["topic"], c["partition"])].add((c["commit_ts"], c["committed_offset"]))
    want = set()
    for k, cs in seq.items():
        cs = sorted(cs)
        for (t0, o0), (t1, o1) in zip(cs, cs[1:]):
            if o1 < o0:
                want.add((*k, o1, o0))
    got = {(r.group_id, r.topic, r.partition, r.committed_offset, r.previous_offset)
           for r in C.offset_commit_regressions(spark, folder).collect()}
    assert got == want


def test_sync_summaries(spark, odd):
    folder, rows = odd
    m = model.synchronize(model.records(rows, MIRROR), 3_600_000)
    hot = S.hot_keys_top(spark, folder).collect()
    counts = defaultdict(int)
    for r in model.records(rows, MIRROR):
        counts[r["key"]] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    assert [(r.rank, r.key, r.records) for r in hot] == [(i + 1, k, n) for i, (k, n) in enumerate(want)]
    summary = {r.config_id: r for r in S.sync_counts_summary(spark, folder).collect()}[101]
    outs = defaultdict(int)
    for k, o in m["outcomes"].values():
        outs[o] += 1
    assert (summary.joined, summary.pending, summary.overridden, summary.dropped) == (
        len(m["pairs"]), outs["pending"], outs["overridden"], outs["dropped"])
    assert summary.alerts == len(m["alerts"]) and summary.orphans == len(m["orphans"])
    assert summary.records == 2 * summary.joined + summary.pending + summary.overridden + summary.dropped
    lat = {r.first_topic: r for r in S.join_latency_quantiles(spark, folder).collect()}
    for topic, r in lat.items():
        vals = sorted(b["ts"] - a["ts"] for a, b in m["pairs"].values() if a["topic"] == topic)
        assert r.joins == len(vals) and r.max_ms == vals[-1]
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            rank = math.ceil(q * len(vals))
            tol = max(1, int(0.01 * len(vals)))
            assert got in vals[max(0, rank - 1 - tol): rank + tol]


def test_waiting_age_profile(spark, odd):
    folder, rows = odd
    m = model.synchronize(model.records(rows, MIRROR), 3_600_000)
    as_of = max(r["ts"] for r in model.records(rows, MIRROR))
    want = defaultdict(int)
    for k, (last, first_ts, n) in m["pending"].items():
        age = as_of - first_ts
        label = [lab for lab, h in S.AGE_BUCKETS if age >= h * HOUR][-1]
        want[(last["topic"], label)] += 1
    got = {(r.waiting_topic, r.age_bucket): r.keys for r in S.waiting_age_profile(spark, folder).collect()}
    assert got == dict(want)


def _keyed_model(rows):
    recs = model.records(rows, MIRROR)
    by_key = defaultdict(list)
    for r in recs:
        by_key[r["key"]].append(r)
    for rs in by_key.values():
        rs.sort(key=model.order)
    return recs, by_key


def test_audit_table(spark, odd):
    from topicsync.plans import batch_job
    folder, rows = odd
    recs, by_key = _keyed_model(rows)
    m = model.synchronize(recs, HOUR)
    want = []
    for key, rs in by_key.items():
        comp = next((i for i, r in enumerate(rs) if r["topic"] != rs[0]["topic"]), None)
        waiting = rs if comp is None else rs[:comp]
        for r in rs:
            want.append((key, "INCOMING", r["topic"], r["ts"], r["partition"], r["offset"], -1))
        for prev, r in zip(waiting, waiting[1:]):
            want.append((key, "DUPLICATE-OVERRIDE", r["topic"], r["ts"], r["partition"], r["offset"],
                         r["ts"] - prev["ts"]))
        if comp is not None:
            c, p = rs[comp], rs[comp - 1]
            want.append((key, "JOIN", "BOTH", c["ts"], c["partition"], c["offset"], c["ts"] - p["ts"]))
            for r in rs[comp + 1:]:
                want.append((key, "DUPLICATE", r["topic"], r["ts"], r["partition"], r["offset"], -1))
    for key, deadline, c in m["alerts"]:
        want.append((key, "DELAY", c["topic"], deadline, c["partition"], c["offset"], deadline + HOUR - c["ts"]))
    for key, deadline in m["orphans"]:
        want.append((key, "DELAY", "NONE", deadline, None, None, -1))
    got = [(r.key, r.event, r.topic, ms_of(r.event_ts), r.partition, r.offset, r.duration_ms)
           for r in batch_job.audit_table(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pending_backlog_hourly(spark, odd):
    folder, rows = odd
    recs, by_key = _keyed_model(rows)
    lo = min(r["ts"] for r in recs) // HOUR * HOUR + HOUR
    hi = max(r["ts"] for r in recs) // HOUR * HOUR + HOUR
    info = []
    for rs in by_key.values():
        comp = next((i for i, r in enumerate(rs) if r["topic"] != rs[0]["topic"]), None)
        info.append((rs, None if comp is None else rs[comp]["ts"], rs if comp is None else rs[:comp]))
    want = {}
    for h in range(lo, hi + 1, HOUR):
        waiting = done = size = 0
        for rs, comp_ts, waiting_recs in info:
            if comp_ts is not None and comp_ts < h:
                done += 1
            elif rs[0]["ts"] < h:
                waiting += 1
                last = [r for r in waiting_recs if r["ts"] < h][-1]
                size += len(last["value"]) if last["value"] is not None else 0
        want[h] = (waiting, done, size)
    got = {ms_of(r.hour): (r.waiting_keys, r.done_keys, r.waiting_bytes)
           for r in S.pending_backlog_hourly(spark, folder).collect()}
    assert got == want


def test_alert_derived_reports(spark, odd):
    from topicsync.plans import sync_reports as R
    folder, rows = odd
    recs = model.records(rows, MIRROR)
    m = model.synchronize(recs, HOUR)
    per_key = defaultdict(list)
    for key, deadline, _ in m["alerts"]:
        per_key[key].append(deadline)
    want = {k: (len(d), min(d), m["pairs"][k][1]["ts"], m["pairs"][k][1]["ts"] - m["pairs"][k][0]["ts"])
            for k, d in per_key.items() if k in m["pairs"]}
    got = {r.key: (r.alerts, ms_of(r.first_deadline), ms_of(r.join_ts), r.late_ms)
           for r in R.alert_then_join_keys(spark, folder).collect()}
    assert got == want
    sweep = {r.window_s: (r.alerts, r.alerted_keys, r.late_joins) for r in S.window_time_sweep(spark, folder).collect()}
    for w in S.SWEEP_WINDOWS_S:
        mw = model.synchronize(recs, w * 1000)
        keys = {k for k, _, _ in mw["alerts"]}
        assert sweep[w] == (len(mw["alerts"]), len(keys), len(keys & set(mw["pairs"])))


def test_sync_as_of(spark, odd):
    from topicsync.plans import sync_reports as R
    folder, rows = odd
    cut = int(datetime(2026, 2, 15, tzinfo=timezone.utc).timestamp() * 1000)
    recs = model.records([r for r in rows if r["ts_ms"] < cut], MIRROR)
    m = model.synchronize(recs, HOUR)
    alerts = defaultdict(int)
    for key, _, _ in m["alerts"]:
        alerts[key] += 1
    last = {}
    for r in recs:
        last[r["key"]] = max(last.get(r["key"], 0), r["ts"])
    want = {k: ("joined" if k in m["pairs"] else "waiting", alerts[k], t) for k, t in last.items()}
    got = {r.key: (r.status, r.alerts, ms_of(r.last_ts)) for r in R.sync_as_of(spark, folder).collect()}
    assert got == want


def test_audit_and_alert_summaries(spark, sf0001):
    from topicsync.operators.audit import audit_counts_daily, wait_durations
    from topicsync.plans import batch_job
    from topicsync.plans import sync_reports as R
    audit = batch_job.audit_table(spark, sf0001)
    rows = audit.collect()
    timed = defaultdict(list)
    daily = defaultdict(list)
    for r in rows:
        daily[(r.event_ts.date(), r.event)].append(r.key)
        if r.event in ("JOIN", "DUPLICATE-OVERRIDE") or (r.event == "DELAY" and r.topic != "NONE"):
            timed[r.event].append(r.duration_ms)
    got = {r.event: (r.events, r.min_ms, r.avg_ms, r.max_ms) for r in wait_durations(audit).collect()}
    assert got == {e: (len(v), min(v), sum(v) / len(v), max(v)) for e, v in timed.items()}
    got = {(r.day, r.event): (r.events, r.keys) for r in audit_counts_daily(audit).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in daily.items()}
    alerts = R.overdue_alerts(spark, sf0001).collect()
    per = defaultdict(list)
    for a in alerts:
        per[(a.deadline.date(), a.missing_topic)].append(a.key)
    got = {(r.day, r.missing_topic): (r.alerts, r.keys) for r in S.alert_rate_daily(spark, sf0001).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in per.items()}
