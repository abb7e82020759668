"""Once-per-key synchronization of two sides, on tables.

Within a key, records are ordered by ``(ts, offset, topic, partition)``. The
*completing* record is the first whose topic differs from the key's first
record; the records before it are *waiting*, and its predecessor (the latest
waiting record) is the other half of the key's one and only pair. Records after
the completing record are dropped. A key without a completing record keeps its
latest record waiting; earlier ones were overridden.

Alerts: for every distinct timestamp ``t`` of a waiting record with
``t + window + disorder`` before the key's *horizon* (the completing record's
timestamp, or ``as_of`` for a key still waiting) the job reports the key, with
the latest waiting record stamped no later than ``t + window + disorder``. An
alert does not stop a later join. Timers of joined keys that still expire
before ``as_of`` produce only an audit line (*orphans*).

Every result below is built from per-key aggregates (``min``/``max`` of the
order struct, pre-aggregated map-side) and from joins of records with those
aggregates, so a key with a huge number of records never has to fit in one
task. The one ordered lookup (the record an alert carries) uses
``functions.ordered.running_max``, which cuts each key into time slices.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsync.config import SyncSpec
from topicsync.functions.ordered import running_max
from topicsync.operators.keying import as_list

SCOPE = ["config_id", "key"]

# Width of the time slices that bound one task of an ordered lookup.
DEFAULT_SLICE_MS = 60_000
# Records of one key that one task of the records-with-key-state join takes;
# a key with more is spread over several tasks (salted).
DEFAULT_HOT_KEY_RECORDS = 2_000_000


def ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def _by_config(specs: list[SyncSpec], value) -> Column:
    """A per-configuration constant as a column (CASE over ``config_id``)."""
    if len(specs) == 1:
        return F.lit(value(specs[0]))
    expr = None
    for s in specs:
        cond = F.col("config_id") == F.lit(s.config_id)
        expr = F.when(cond, F.lit(value(s))) if expr is None else expr.when(cond, F.lit(value(s)))
    return expr


class Synchronization:
    """Table form of the synchronization over keyed records.

    ``records`` come from ``operators.keying.keyed_records``. ``as_of`` is the
    instant the state is observed at; by default each configuration's largest
    record timestamp.
    """

    def __init__(self, records: DataFrame, specs, as_of: str | None = None,
                 slice_ms: int = DEFAULT_SLICE_MS,
                 hot_key_records: int = DEFAULT_HOT_KEY_RECORDS):
        self.records = records
        self.hot_key_records = hot_key_records
        self.specs = as_list(specs)
        self.as_of = as_of
        self.slice_ms = slice_ms

    # Per-configuration constants --------------------------------------------------
    def window_ms(self) -> Column:
        return _by_config(self.specs, lambda s: s.window_ms).cast("long")

    def disorder_ms(self) -> Column:
        return _by_config(self.specs, lambda s: s.disorder_ms).cast("long")

    def alerts_enabled(self) -> Column:
        return _by_config(self.specs, lambda s: s.alerts_enabled)

    def side_topic(self, side: Column) -> Column:
        left = _by_config(self.specs, lambda s: s.left_topic)
        right = _by_config(self.specs, lambda s: s.right_topic)
        return F.when(side == 0, left).otherwise(right)

    # Per-key state ----------------------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        """One row per key: ``first``, ``completing`` (NULL while waiting),
        ``last`` (order structs) and ``records``."""
        agg = self.records.groupBy(*SCOPE).agg(
            F.min(F.when(F.col("side") == 0, F.col("o"))).alias("min_l"),
            F.min(F.when(F.col("side") == 1, F.col("o"))).alias("min_r"),
            F.max("o").alias("last"),
            F.count(F.lit(1)).alias("records"),
        )
        return agg.select(
            *SCOPE,
            F.least("min_l", "min_r").alias("first"),
            F.when(F.col("min_l").isNotNull() & F.col("min_r").isNotNull(),
                   F.greatest("min_l", "min_r")).alias("completing"),
            F.when(F.col("min_r").isNull() | (F.col("min_l") < F.col("min_r")), F.lit(0))
             .otherwise(F.lit(1)).alias("first_side"),
            "last", "records",
        )

    @cached_property
    def as_of_table(self) -> DataFrame:
        """``config_id, as_of``: one row per configuration."""
        if self.as_of is not None:
            return self.records.select("config_id").distinct().select(
                "config_id", F.lit(self.as_of).cast("timestamp").alias("as_of"))
        return self.records.groupBy("config_id").agg(F.max("ts").alias("as_of"))

    @cached_property
    def hot_keys(self) -> DataFrame:
        """Keys with more than ``hot_key_records`` records and the number of
        tasks (``salts``) their records are spread over. At most (all records
        / ``hot_key_records``) rows: a bound that makes broadcasting it safe."""
        per_task = self.hot_key_records
        return self.summary.where(F.col("records") > per_task).select(
            *SCOPE, F.ceil(F.col("records") / F.lit(per_task)).cast("int").alias("salts"))

    @cached_property
    def has_hot_keys(self) -> bool:
        """Whether any key needs salting (a small job over the per-key summary)."""
        return self.hot_keys.limit(1).count() > 0

    def join_key_state(self, rows: DataFrame, per_key: DataFrame, spread_by: list[str],
                       how: str = "inner") -> DataFrame:
        """Join many ``rows`` per key with one ``per_key`` row per key.

        Rows of a hot key are spread over its salts by a hash of
        ``spread_by``; its per-key row is repeated once per salt. Other keys
        join as usual (one salt), so no task receives all rows of a key.
        Without hot keys the plain join is planned.
        """
        if not self.has_hot_keys:
            return rows.join(per_key, SCOPE, how)
        hot = F.broadcast(self.hot_keys)
        spread = rows.join(hot, SCOPE, "left").withColumn(
            "salt", F.when(F.col("salts").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*spread_by), F.col("salts"))).cast("int")).drop("salts")
        repeated = per_key.join(hot, SCOPE, "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1))).drop("salts")
        return spread.join(repeated, [*SCOPE, "salt"], how).drop("salt")

    @cached_property
    def annotated(self) -> DataFrame:
        """Records with their key's state and ``stage``: waiting, completing or dropped."""
        keys = self.summary.select(*SCOPE, "completing", "first_side", "last")
        joined = self.join_key_state(self.records, keys, ["topic", "partition", "offset"])
        stage = (F.when(F.col("completing").isNull() | (F.col("o") < F.col("completing")), F.lit("waiting"))
                 .when(F.col("o") == F.col("completing"), F.lit("completing"))
                 .otherwise(F.lit("dropped")))
        return joined.withColumn("stage", stage)

    @cached_property
    def predecessors(self) -> DataFrame:
        """``config_id, key, predecessor, completing`` for every joined key."""
        waiting = self.annotated.where(F.col("completing").isNotNull() & (F.col("stage") == "waiting"))
        return (waiting.groupBy(*SCOPE)
                .agg(F.max("o").alias("predecessor"), F.first("completing").alias("completing")))

    # Results ----------------------------------------------------------------------
    def pairs(self) -> DataFrame:
        """One row per joined key, in ``sync_join`` columns, plus ``config_id``
        and ``second_topic``."""
        p, c = F.col("predecessor"), F.col("completing")
        return self.predecessors.select(
            "config_id", "key",
            p["topic"].alias("first_topic"), p["partition"].alias("first_partition"),
            p["offset"].alias("first_offset"), p["ts"].alias("first_ts"),
            c["partition"].alias("second_partition"), c["offset"].alias("second_offset"),
            c["ts"].alias("second_ts"), c["topic"].alias("second_topic"),
        )

    def pending(self) -> DataFrame:
        """Keys still waiting, with their latest record, first timestamp and record count."""
        last = F.col("last")
        return self.summary.where(F.col("completing").isNull()).select(
            "config_id", "key", last["topic"].alias("topic"), last["partition"].alias("partition"),
            last["offset"].alias("offset"), last["ts"].alias("ts"),
            F.col("first")["ts"].alias("first_ts"), F.col("records").alias("waiting_records"))

    def dropped(self) -> DataFrame:
        """Records that arrive after their key joined."""
        return self.annotated.where(F.col("stage") == "dropped").select(
            "config_id", "key", "topic", "partition", "offset", "ts",
            F.col("completing")["ts"].alias("join_ts"))

    def outcomes(self) -> DataFrame:
        """Every record with its outcome: joined, overridden, pending or dropped."""
        pred = self.predecessors.select(*SCOPE, "predecessor")
        rec = self.join_key_state(self.annotated, pred, ["topic", "partition", "offset"], "left")
        outcome = (F.when(F.col("stage") == "dropped", F.lit("dropped"))
                   .when(F.col("stage") == "completing", F.lit("joined"))
                   .when(F.col("o") == F.col("predecessor"), F.lit("joined"))
                   .when(F.col("completing").isNull() & (F.col("o") == F.col("last")), F.lit("pending"))
                   .otherwise(F.lit("overridden")))
        return rec.select("config_id", "key", "topic", "partition", "offset", "ts", "value_len",
                          outcome.alias("outcome"))

    # Alerts -----------------------------------------------------------------------
    @cached_property
    def waiting(self) -> DataFrame:
        """Waiting records with ``t_ms``, ``horizon_ms`` and ``as_of_ms``."""
        asof = F.broadcast(self.as_of_table)  # one row per configuration
        w = self.annotated.where(F.col("stage") == "waiting").join(asof, "config_id")
        return w.select(
            "config_id", "key", "side", "topic", "partition", "offset", "ts", "o", "completing",
            ms(F.col("ts")).alias("t_ms"),
            ms(F.coalesce(F.col("completing")["ts"], F.col("as_of"))).alias("horizon_ms"),
            ms(F.col("as_of")).alias("as_of_ms"),
        )

    def _window(self, window_ms: int | None) -> Column:
        return self.window_ms() if window_ms is None else F.lit(window_ms).cast("long")

    def _timers(self, window_ms: int | None = None) -> DataFrame:
        """Distinct waiting timestamps per key (timers: equal instants collapse),
        with ``reach_ms = t + window + disorder``."""
        cols = ["config_id", "key", "side", "t_ms", "horizon_ms", "as_of_ms", "completing"]
        return self.waiting.select(*cols).distinct().withColumn(
            "reach_ms", F.col("t_ms") + self._window(window_ms) + self.disorder_ms())

    def alerts(self, honour_switch: bool = True, window_ms: int | None = None) -> DataFrame:
        """Overdue alerts: ``config_id, key, deadline, present_topic,
        missing_topic, carried_partition, carried_offset, carried_ts, error``.

        With ``honour_switch``, configurations with alerts switched off give none.
        ``window_ms`` replaces the configured window, to try other settings.
        """
        timers = self._timers(window_ms).where(F.col("reach_ms") < F.col("horizon_ms"))
        if honour_switch:
            timers = timers.where(self.alerts_enabled())
        # The carried record is the latest waiting record stamped no later than
        # the timer's reach: an as-of lookup done as a running maximum over
        # waiting records and timers merged in time order (records first at
        # equal times, so a record at exactly the reach is included).
        events = self.waiting.select("config_id", "key", F.col("t_ms").alias("at_ms"), F.lit(0).alias("kind"),
                                     F.col("o").alias("val"), F.lit(None).cast("long").alias("t_ms"),
                                     F.lit(None).cast("int").alias("side"))
        probes = timers.select("config_id", "key", F.col("reach_ms").alias("at_ms"), F.lit(1).alias("kind"),
                               F.lit(None).cast(events.schema["val"].dataType).alias("val"), "t_ms", "side")
        merged = events.unionByName(probes).withColumn(
            "slice", F.floor(F.col("at_ms") / F.lit(self.slice_ms)))
        found = running_max(merged, SCOPE, ["at_ms", "kind", "val"], "val", "slice", "carried")
        carried = F.col("carried")
        missing = self.side_topic(1 - F.col("side"))
        return found.where(F.col("kind") == 1).select(
            "config_id", "key",
            F.timestamp_millis(F.col("t_ms") + self._window(window_ms)).alias("deadline"),
            self.side_topic(F.col("side")).alias("present_topic"),
            missing.alias("missing_topic"),
            carried["partition"].alias("carried_partition"), carried["offset"].alias("carried_offset"),
            carried["ts"].alias("carried_ts"),
            F.concat(F.lit("Missing information from "), missing).alias("error"),
        )

    def armed_timers(self) -> DataFrame:
        """Timers that have not fired by ``as_of`` (``config_id, key, t_ms`` of their
        records). A join cancels that of its waiting record alone."""
        pred = self.predecessors.select(*SCOPE, ms(F.col("predecessor")["ts"]).alias("pred_ms"))
        timers = self.join_key_state(self._timers(), pred, ["t_ms"], "left")
        return timers.where((F.col("reach_ms") >= F.col("as_of_ms")) & ~F.col("t_ms").eqNullSafe(F.col("pred_ms"))).select(*SCOPE, "t_ms")

    def orphans(self, honour_switch: bool = True) -> DataFrame:
        """Timers of joined keys that expire after the join and before ``as_of``:
        ``config_id, key, deadline``."""
        pred = self.predecessors.select(*SCOPE, ms(F.col("predecessor")["ts"]).alias("pred_ms"))
        timers = self.join_key_state(self._timers().where(F.col("completing").isNotNull()), pred, ["t_ms"])
        found = timers.where(
            (F.col("t_ms") != F.col("pred_ms"))
            & (F.col("horizon_ms") <= F.col("reach_ms")) & (F.col("reach_ms") < F.col("as_of_ms")))
        if honour_switch:
            found = found.where(self.alerts_enabled())
        return found.select("config_id", "key",
                            F.timestamp_millis(F.col("t_ms") + self.window_ms()).alias("deadline"))
