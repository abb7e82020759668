"""Operations reports against brute-force Python over the tables with odd rows."""

import json
import os
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import model
from helpers import ms_of
from test_against_model import MIRROR, table_rows
from topicsync.plans import operations as O
from topicsync.plans.context import Tables

HOUR = 3_600_000


@pytest.fixture(scope="module")
def odd(odd_dir):
    rows = table_rows(odd_dir)
    return odd_dir, rows, model.records(rows, MIRROR)


def by_key(records):
    found = defaultdict(list)
    for r in sorted(records, key=model.order):
        found[r["key"]].append(r)
    return found


def completing(records):
    return next((r["ts"] for r in records if r["side"] != records[0]["side"]), None)


def test_config_overlap(spark, odd):
    folder, rows, _ = odd
    keys = {}
    for s in Tables(spark, folder).valid_specs():
        spec = dict(left=s.left_topic, right=s.right_topic, left_paths=s.left_paths, right_paths=s.right_paths)
        for topic in s.topics:
            keys[topic, s.config_id] = {(r["partition"], r["offset"]): r["key"]
                                        for r in model.records(rows, spec) if r["topic"] == topic}
    want = set()
    for (ta, a), (tb, b) in combinations(sorted(keys), 2):
        if ta == tb:
            ka, kb = keys[ta, a], keys[tb, b]
            want.add((ta, a, b, len(set(ka.values())), len(set(kb.values())),
                      len(set(ka.values()) & set(kb.values())), sum(kb.get(p) == k for p, k in ka.items())))
    assert want and {tuple(r) for r in O.config_overlap(spark, folder).collect()} == want


def test_state_retention_sweep(spark, odd):
    folder, _, records = odd
    as_of = max(r["ts"] for r in records)
    want = set()
    for hours in O.RETENTION_HOURS:
        joins = repeated = lost = held = 0
        for rs in by_key(records).values():
            stretches = [[rs[0]]]
            for a, b in zip(rs, rs[1:]):
                if b["ts"] - a["ts"] > hours * HOUR:
                    stretches.append([])
                stretches[-1].append(b)
            joined = sum(completing(s) is not None for s in stretches)
            joins += joined
            repeated += joined > 1
            lost += completing(rs) is not None and not joined
            held += as_of - rs[-1]["ts"] <= hours * HOUR
        want.add((hours, joins, repeated, lost, held))
    assert {tuple(r) for r in O.state_retention_sweep(spark, folder).collect()} == want


def test_checkpoint_loss_impact(spark, odd):
    folder, _, records = odd
    lost_at = datetime(2026, 2, 19, tzinfo=timezone.utc).timestamp() * 1000
    table = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    delivered, resume = {}, {}
    for d in table("deliveries"):
        pos = (d["topic"], d["partition"], d["offset"])
        if d["delivered_at"] is not None:
            delivered[pos] = min(delivered.get(pos, float("inf")), ms_of(d["delivered_at"]))
    group = next(c["group_id"] for c in table("sync_configs") if c["config_id"] == 101)
    for c in table("offset_commits"):
        if c["group_id"] == group and ms_of(c["commit_ts"]) <= lost_at:
            at = (c["topic"], c["partition"])
            resume[at] = max(resume.get(at, (0, 0)), (ms_of(c["commit_ts"]), c["committed_offset"]))
    want = set()
    for key, rs in by_key(records).items():
        first = [r for r in rs if delivered.get((r["topic"], r["partition"], r["offset"]), r["ts"]) <= lost_at]
        second = [r for r in rs if r["offset"] >= resume.get((r["topic"], r["partition"]), (0, -1))[1]]
        one, two = completing(first) if first else None, completing(second) if second else None
        if one is not None and two is not None:
            want.add((key, "repeated", one, two))
        elif one is None and two is None and completing(rs) is not None:
            want.add((key, "lost", None, None))
    got = {(r.key, r.effect, r.first_join_ts and ms_of(r.first_join_ts), r.second_join_ts and ms_of(r.second_join_ts))
           for r in O.checkpoint_loss_impact(spark, folder).collect()}
    assert want and got == want


def test_missing_stage_redrive(spark, odd):
    folder, _, records = odd
    found = model.synchronize(records, HOUR)
    want = {}
    for key in {k for k, _, _ in found["alerts"]} & set(found["pending"]):
        last = found["pending"][key][0]
        body = json.loads(last["value"].decode("utf-8-sig")) if last["value"] else None
        if last["side"] == 1:
            for name in ("input", "input"):
                body = body.get(name) if isinstance(body, dict) else None
        want[key] = ([MIRROR["right"], MIRROR["left"]][last["side"]], body if isinstance(body, dict) else None)
    got = {r.key: (r.missing_topic, r.value and json.loads(r.value)) for r in O.missing_stage_redrive(spark, folder).collect()}
    assert want and got == want


def test_joined_output_load(spark, odd):
    folder, _, records = odd
    want = set()
    for key, pair in model.synchronize(records, HOUR)["pairs"].items():
        value = next(r["value"] for r in pair if r["side"] == 0)
        node = json.loads(value.decode("utf-8-sig")) if value else None
        for name in ("input", "payload", "dependencyData", "dependencies"):
            node = node.get(name) if isinstance(node, dict) else None
        for n, item in enumerate(node if isinstance(node, list) else []):
            item = item if isinstance(item, dict) else {}
            texts = [v if isinstance(v := item.get(c), str) else None for c in ("groupId", "artifactId", "scope")]
            optional, limits = item.get("optional"), item.get("versionConstraints")
            want.add((key, n, *texts, optional if isinstance(optional, bool) else None,
                      len(limits) if isinstance(limits, list) else None))
    rows = [tuple(r) for r in O.joined_output_load(spark, folder).collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_chained_sync(spark, odd):
    folder, rows, records = odd
    first = {k: b["ts"] for k, (_, b) in model.synchronize(records, HOUR)["pairs"].items()}
    spec = dict(left="none", right="eco.callgraph.out", left_paths=[], right_paths=MIRROR["left_paths"])
    graphs = by_key(model.records(rows, spec))
    want = {}
    for key in set(first) & set(graphs):
        before = [r for r in graphs[key] if r["ts"] < first[key]]
        own = before[-1] if before else graphs[key][0]
        want[key] = (own["partition"], own["offset"], max(first[key], own["ts"]))
    got = O.chained_sync(spark, folder).collect()
    assert want and {r.key: (r.callgraph_partition, r.callgraph_offset, ms_of(r.completed_ts)) for r in got} == want
    for r in got:
        record = json.loads(r.record)
        assert set(record) == {"key", "eco.mirror_store.out", "eco.callgraph.out"}
        assert record["eco.mirror_store.out"]["key"] == record["key"] == r.key
