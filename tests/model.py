"""A small, slow, obviously-correct model of the synchronization rules.

It works on plain Python rows (one dict per message) and serves as the
brute-force reference the Spark results are compared with.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from collections import defaultdict

BOM = "﻿"
HOUR_MS = 3_600_000


class _Num:
    def __init__(self, text, is_int):
        self.text, self.is_int = text, is_int


def _reject_constant(name):
    raise ValueError(name)


def parse(value: bytes | None):
    """(ok, parsed) for a raw message value; parsed keeps number texts."""
    if value is None:
        return True, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    if text.startswith(BOM):
        text = text[1:]
    try:
        obj = json.loads(text, parse_int=lambda s: _Num(s, True), parse_float=lambda s: _Num(s, False),
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None
    return True, obj


def java_double_text(x: float) -> str:
    """Text of a double as Java prints it: plain in [1e-3, 1e7), else scientific."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign, a = ("-" if x < 0 else ""), abs(x)
    if 1e-3 <= a < 1e7:
        return sign + repr(a)
    t = Decimal(repr(a)).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp = len(digits) - 1 + t.exponent
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def kind_text(obj, path: str):
    node = obj
    if obj is None:
        return "missing", ""
    for seg in path.split("."):
        if isinstance(node, dict) and seg in node:
            node = node[seg]
        elif isinstance(node, list) and seg.isdigit() and int(seg) < len(node):
            node = node[int(seg)]
        else:
            return "missing", ""
    if node is None:
        return "null", "null"
    if isinstance(node, bool):
        return "boolean", "true" if node else "false"
    if isinstance(node, _Num):
        if node.is_int:
            return "integer", str(int(node.text))
        return "decimal", java_double_text(float(node.text))
    if isinstance(node, str):
        return "string", node
    return "container", ""


def key_of(obj, paths) -> str:
    return ":".join(kind_text(obj, p)[1] for p in paths)


def records(rows, spec):
    """Distinct readable records of the spec's two topics, keyed."""
    seen = {}
    for r in rows:
        if r["topic"] not in (spec["left"], spec["right"]):
            continue
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        ok, obj = parse(r["value"])
        seen[pos] = None
        if not ok:
            continue
        side = 0 if r["topic"] == spec["left"] else 1
        paths = spec["left_paths"] if side == 0 else spec["right_paths"]
        seen[pos] = dict(key=key_of(obj, paths), side=side, topic=r["topic"], partition=r["partition"],
                         offset=r["offset"], ts=r["ts_ms"], value=r["value"])
    return [v for v in seen.values() if v is not None]


def order(rec):
    return (rec["ts"], rec["offset"], rec["topic"].encode(), rec["partition"])


def synchronize(recs, window_ms, disorder_ms=HOUR_MS, as_of=None):
    """Pairs, pending keys, drops, alerts, orphans and outcomes, key by key."""
    by_key = defaultdict(list)
    for r in recs:
        by_key[r["key"]].append(r)
    if as_of is None:
        as_of = max((r["ts"] for r in recs), default=0)
    reach = window_ms + disorder_ms
    out = dict(pairs={}, pending={}, dropped=[], alerts=[], orphans=[], outcomes={})
    for key, rs in by_key.items():
        rs.sort(key=order)
        first_topic = rs[0]["topic"]
        comp = next((i for i, r in enumerate(rs) if r["topic"] != first_topic), None)
        waiting = rs if comp is None else rs[:comp]
        if comp is not None:
            out["pairs"][key] = (rs[comp - 1], rs[comp])
            horizon = rs[comp]["ts"]
            for r in rs[comp + 1:]:
                out["dropped"].append((key, r, rs[comp]["ts"]))
        else:
            out["pending"][key] = (rs[-1], rs[0]["ts"], len(rs))
            horizon = as_of
        for i, r in enumerate(rs):
            pos = (r["topic"], r["partition"], r["offset"])
            if comp is not None and i > comp:
                o = "dropped"
            elif comp is not None and i in (comp, comp - 1):
                o = "joined"
            elif comp is None and i == len(rs) - 1:
                o = "pending"
            else:
                o = "overridden"
            out["outcomes"][pos] = (key, o)
        for t in sorted({r["ts"] for r in waiting}):
            if t + reach < horizon:
                carried = [r for r in waiting if r["ts"] <= t + reach][-1]
                out["alerts"].append((key, t + window_ms, carried))
            elif comp is not None and t != rs[comp - 1]["ts"] and horizon <= t + reach < as_of:
                out["orphans"].append((key, t + window_ms))
    return out
