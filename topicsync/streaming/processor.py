"""The per-key state machine of the streaming synchronization.

State per key is one value: ``done`` once the key has joined, otherwise the
waiting record (side, position, timestamp and body). While a key waits, the log
positions it has seen are kept too, so that a copy delivered later is no new record. Event-time timers stand
for alerts: every waiting record at ``t`` arms a timer at ``t + window``; equal
instants collapse. A timer fires once the watermark (largest timestamp seen
minus the allowed disorder minus 1 ms) reaches it and reports the key with its
current waiting record. A join deletes only its predecessor's timer; the
key's other timers later fire as orphans, which produce no output record.

Rows of a key within one micro-batch are applied in the synchronization order
``(ts, offset, topic, partition)``. Before a row is applied, the key's timers
that event time has already passed (``deadline + disorder < row ts``, or the
deadline is behind the watermark) fire, so results do not depend on how the
input is cut into batches, and a late row cannot cancel an alert that was due. Rows behind the
watermark are applied like any other: the watermarked column is dropped before
this operator, so Spark does not filter them out.

Unreadable messages pass through the same operator, each as a group of its own
named by its log position, so one pass over the input yields every output and a
copy delivered later is known. They never touch the state of a key.

A job can start from the state of another one: from a table of history or from
the checkpoint of a stopped job (see ``streaming.state``).
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructType

def _schema(**fields) -> StructType:
    schema = StructType()
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


STATE_SCHEMA = _schema(done="boolean", side="integer", topic="string", partition="integer", offset="long", ts_ms="long",
                       body="string", first_topic="string", alerts="long", join_ts_ms="long", last_ts_ms="long")

POSITION_SCHEMA = _schema(topic="string", partition="integer", offset="long")

# A group is a key with its records, or the position of an unreadable message.
GROUP_COLUMNS = ["key", "unreadable"]
RECORD_COLUMNS = ["side", "topic", "partition", "offset", "ts_ms", "body"]
INPUT_COLUMNS = [*GROUP_COLUMNS, *RECORD_COLUMNS, "value", "reason"]

# ``kind`` is joined, delay, orphan, unreadable or status (the key's state after
# this batch); with an audit log also incoming, duplicate and override.
OUTPUT_SCHEMA = _schema(
    kind="string", key="string",
    first_topic="string", first_partition="integer", first_offset="long", first_ts_ms="long", first_body="string",
    second_topic="string", second_partition="integer", second_offset="long", second_ts_ms="long", second_body="string",
    deadline_ms="long", done="boolean", alerts="long", join_ts_ms="long", last_ts_ms="long", waited_ms="long",
    value="binary", reason="string",
    next_offsets=ArrayType(_schema(topic="string", partition="integer", next_offset="long")))
_OUTPUT = OUTPUT_SCHEMA.fieldNames()
_OUTPUT_ROW = Row(*_OUTPUT)


def _order(r) -> tuple:
    return (r["ts_ms"], r["offset"], r["topic"].encode("utf-8"), r["partition"])


class SyncProcessor(StatefulProcessor):
    """Once-per-key join with alert timers, for ``transformWithState``."""

    def __init__(self, window_ms: int, disorder_ms: int, alerts_enabled: bool, audit: bool = False):
        self.window_ms = window_ms
        self.disorder_ms = disorder_ms
        self.alerts_enabled = alerts_enabled
        self.audit = audit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("key_state", STATE_SCHEMA)
        # Positions of the key's waiting records, one entry each, until it joins;
        # with an audit log, of all its records.
        self.positions = handle.getMapState("positions", POSITION_SCHEMA, "seen boolean")

    def _emit(self, kind, key, first=None, second=None, **others) -> Row:
        row = {"kind": kind, "key": key, **others}
        for name, record in (("first", first), ("second", second)):
            for c in ("topic", "partition", "offset", "ts_ms", "body"):
                row[f"{name}_{c}"] = (record or {}).get(c)
        return _OUTPUT_ROW(*(row.get(c) for c in _OUTPUT))

    def _status(self, key, current, read=None) -> Row:
        waiting = {} if current["done"] else {"topic": current["first_topic"]}
        return self._emit("status", key, first=waiting, next_offsets=read,
                          **{c: current[c] for c in ("done", "alerts", "join_ts_ms", "last_ts_ms")})

    def _decision(self, kind, key, record, waited_ms=None) -> list[Row]:
        """A row of the audit log, if one is kept."""
        return [self._emit(kind, key, first={**record, "body": None}, waited_ms=waited_ms)] if self.audit else []

    def _set_aside(self, rows):
        """Hand on an unreadable message, once however often it is delivered."""
        r = next(iter(rows)).asDict()
        if self.state.exists():
            return iter([])
        self._save({"done": True})
        return iter([self._emit("unreadable", None, first=r, value=r["value"], reason=r["reason"],
                                next_offsets=[(r["topic"], r["partition"], r["offset"] + 1)])])

    def handleInitialState(self, key, initialState, timerValues):
        """Take over one row of another job's state: a key's value, a timer or a position seen."""
        r = initialState.asDict()
        if r["done"] is not None:
            self._save(r)
        if r["timer_ms"] is not None and self.alerts_enabled:
            self.handle.registerTimer(r["timer_ms"])
        if r["seen"] is not None:
            self.positions.updateValue(tuple(r["seen"]), (True,))

    def _current(self):
        v = self.state.get()
        return None if v is None else dict(zip(STATE_SCHEMA.fieldNames(), v))

    def _fire(self, key, expiry, current):
        """Output of a timer expiring at ``expiry`` given the key's state;
        counts the alert in ``current``."""
        if current is None or current["done"]:
            return self._emit("orphan", key, deadline_ms=expiry)
        current["alerts"] = (current["alerts"] or 0) + 1
        return self._emit("delay", key, first=current, deadline_ms=expiry)

    def handleInputRows(self, key, rows, timerValues):
        k, unreadable = key
        if unreadable is not None:
            return self._set_aside(rows)
        current = self._current()
        waited = current is not None and not current["done"]
        # A log of decisions must tell copies from new records after the join too.
        tracked = waited or (self.audit and current is not None)
        latest = current["last_ts_ms"] if tracked else None
        seen = set()
        batch = []
        read = {}
        for r in rows:
            d = r.asDict()
            pos = (d["topic"], d["partition"], d["offset"])
            read[pos[:2]] = max(read.get(pos[:2], 0), pos[2] + 1)
            # Copies of a log position count once; a row later than all before it is none.
            if pos in seen or (tracked and d["ts_ms"] <= latest and self.positions.containsKey(pos)):
                continue
            seen.add(pos)
            batch.append(d)
        batch.sort(key=_order)
        watermark = timerValues.getCurrentWatermarkInMs()
        out = []
        # The key's timers, read once and kept in order. Each call on the state is a round trip, so a
        # new key, which has none, isn't asked for them, and only what changed in the end is stored.
        timers = sorted(self.handle.listTimers()) if self.alerts_enabled and current is not None else []
        stored = set(timers)
        for r in batch:
            while timers and (timers[0] + self.disorder_ms < r["ts_ms"] or timers[0] <= watermark):
                out.append(self._fire(k, timers.pop(0), current))
            if current is not None:
                current["last_ts_ms"] = max(current["last_ts_ms"] or r["ts_ms"], r["ts_ms"])
            out += self._decision("incoming", k, r)
            if current is not None and current["done"]:
                out += self._decision("duplicate", k, r)
                continue  # the key joined already: the record is dropped
            if current is None or current["side"] == r["side"]:
                if current is not None:
                    out += self._decision("override", k, r, r["ts_ms"] - current["ts_ms"])
                kept = current or {"first_topic": r["topic"], "alerts": 0, "join_ts_ms": None,
                                   "last_ts_ms": r["ts_ms"]}
                current = {**kept, "done": False, **{c: r[c] for c in RECORD_COLUMNS}}
                deadline = r["ts_ms"] + self.window_ms
                at = bisect_left(timers, deadline)
                if self.alerts_enabled and timers[at:at + 1] != [deadline]:
                    timers.insert(at, deadline)
                continue
            out.append(self._emit("joined", k, first=current, second=r))
            deadline = current["ts_ms"] + self.window_ms
            if deadline in timers:
                timers.remove(deadline)
            current = {**current, "done": True, "side": None, "topic": None, "partition": None,
                       "offset": None, "ts_ms": None, "body": None, "join_ts_ms": r["ts_ms"]}
        for deadline in stored.difference(timers):
            self.handle.deleteTimer(deadline)
        for deadline in timers:
            if deadline not in stored:
                self.handle.registerTimer(deadline)
        if current is not None:
            self._save(current)
            out.append(self._status(k, current, [(*place, offset) for place, offset in read.items()]))
            if self.audit or not current["done"]:
                for pos in seen:
                    self.positions.updateValue(pos, (True,))
            elif waited:
                self.positions.clear()
        return iter(out)

    def _save(self, current) -> None:
        self.state.update(tuple(current.get(c) for c in STATE_SCHEMA.fieldNames()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        current = self._current()
        out = [self._fire(key[0], expiredTimerInfo.getExpiryTimeInMs(), current)]
        if current is not None and not current["done"]:
            self._save(current)
            out.append(self._status(key[0], current))
        return iter(out)

    def close(self) -> None:
        pass
