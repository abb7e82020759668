"""Each case of the per-key state machine on a single key (times in minutes,
window and disorder one hour each)."""

import pytest

from helpers import BASE_MS, LEFT, MIN, RIGHT, SPEC, log_df, ms_of, ts
from topicsync.operators.keying import keyed_records
from topicsync.operators.sync import Synchronization

# (records as (side, minute) or (side, minute, offset)), as_of minute,
# expected pair (first, second), expected alert carried records, orphans
SCENARIOS = {
    "left_then_right": ([("L", 0), ("R", 1)], 300, (0, 1), [], []),
    "right_then_left": ([("R", 0), ("L", 1)], 300, (0, 1), [], []),
    "left_never_answered": ([("L", 0)], 180, None, [(60, 0)], []),
    "right_never_answered": ([("R", 0)], 180, None, [(60, 0)], []),
    "boundary_is_not_overdue": ([("L", 0)], 120, None, [], []),
    "late_within_disorder": ([("L", 0), ("R", 90)], 300, (0, 90), [], []),
    "join_after_alert": ([("L", 0), ("R", 300)], 300, (0, 300), [(60, 0)], []),
    "latest_wins_and_orphan": ([("L", 0), ("L", 10), ("R", 20)], 300, (10, 20), [], [60]),
    "two_alerts_carry_new_body": ([("L", 0), ("L", 10)], 300, None, [(60, 10), (70, 10)], []),
    "override_after_alert": ([("L", 0), ("L", 200)], 400, None, [(60, 0), (260, 200)], []),
    "equal_instants_collapse": ([("L", 0, 1), ("L", 0, 2)], 300, None, [(60, 0)], []),
    "duplicates_after_join": ([("L", 0), ("R", 1), ("L", 2), ("R", 3)], 300, (0, 1), [], []),
}


def _rows(recs):
    rows = []
    for i, r in enumerate(recs):
        side, minute = r[0], r[1]
        off = r[2] if len(r) > 2 else 100 + i
        rows.append((LEFT if side == "L" else RIGHT, 0, off, BASE_MS + minute * MIN, {"k": "g:lib:1.0"}))
    return rows


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenario(spark, name):
    recs, as_of, pair, alerts, orphans = SCENARIOS[name]
    rows = _rows(recs)
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC,
                           as_of=ts(BASE_MS + as_of * MIN).isoformat())
    minute = lambda dt: (ms_of(dt) - BASE_MS) // MIN
    got_pairs = sync.pairs().collect()
    if pair is None:
        assert got_pairs == []
    else:
        assert [(minute(p.first_ts), minute(p.second_ts)) for p in got_pairs] == [pair]
    got_alerts = sorted((minute(a.deadline), minute(a.carried_ts)) for a in sync.alerts().collect())
    assert got_alerts == sorted(alerts)
    assert sorted(minute(o.deadline) for o in sync.orphans().collect()) == orphans


def test_equal_instants_carry_the_later_offset(spark):
    rows = _rows([("L", 0, 1), ("L", 0, 2)])
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC,
                           as_of=ts(BASE_MS + 300 * MIN).isoformat())
    assert [a.carried_offset for a in sync.alerts().collect()] == [2]


def test_alerts_switched_off(spark):
    from dataclasses import replace
    spec = replace(SPEC, alerts_enabled=False)
    rows = _rows([("L", 0)])
    sync = Synchronization(keyed_records(log_df(spark, rows), spec), spec,
                           as_of=ts(BASE_MS + 300 * MIN).isoformat())
    assert sync.alerts().count() == 0
    assert sync.alerts(honour_switch=False).count() == 1


def test_keyless_bodies_share_a_key_and_join(spark):
    # A NULL value and an empty object on opposite sides both key to ''.
    rows = [(LEFT, 0, 1, BASE_MS, None), (RIGHT, 0, 2, BASE_MS + MIN, {})]
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC)
    assert [p.key for p in sync.pairs().collect()] == [""]


def test_outcome_law(spark):
    rows = _rows([("L", 0), ("L", 5), ("R", 9), ("R", 12), ("L", 13)])
    rows += [(RIGHT, 1, 500, BASE_MS, {"k": "other"}), (RIGHT, 1, 501, BASE_MS + MIN, {"k": "other"})]
    sync = Synchronization(keyed_records(log_df(spark, rows), SPEC), SPEC)
    out = {r.offset: r.outcome for r in sync.outcomes().collect()}
    assert out == {100: "overridden", 101: "joined", 102: "joined", 103: "dropped", 104: "dropped",
                   500: "overridden", 501: "pending"}
