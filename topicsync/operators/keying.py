"""Keyed records: the readable records of a synchronization's two topics with
their join key.

A record is one log position whose value is NULL or readable JSON; unreadable
values are left to the quarantine. Columns:

``config_id, key, side, topic, partition, offset, ts, value_len, o``

``side`` is 0 for the first configured topic and 1 for the second; ``o`` is the
record's place in the synchronization order, ``struct(ts, offset, topic,
partition)``; comparing two ``o`` values compares records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsync.config import SyncSpec
from topicsync.functions.json_text import key_text, with_side_values
from topicsync.sources.topic_log import decode, topic_guard

NARROW = ["config_id", "key", "side", "topic", "partition", "offset", "ts", "value_len"]


def order_struct() -> Column:
    return F.struct("ts", "offset", "topic", "partition")


def as_list(specs) -> list[SyncSpec]:
    return [specs] if isinstance(specs, SyncSpec) else list(specs)


def decoded_and_keyed(log: DataFrame, spec: SyncSpec) -> DataFrame:
    """One pass over the bodies for a whole job: every log position of the
    input (copies once) with its key when readable, and why not otherwise.
    Columns: ``NARROW`` plus ``ok`` and ``reason`` (``key`` NULL when not ok).
    A record of a third topic fails the job."""
    dec = decode(log)
    dec, _, key = with_side_values(dec, topic_guard(F.col("topic"), spec), spec.left_paths, spec.right_paths)
    return dec.select(
        F.lit(spec.config_id).cast("long").alias("config_id"), F.when(F.col("ok"), key).alias("key"),
        F.col("_side").alias("side"), "topic", "partition", "offset", "ts", "value_len", "ok", "reason",
    ).distinct()


def readable_part(decoded: DataFrame) -> DataFrame:
    """The keyed records (``NARROW`` plus ``o``) of ``decoded_and_keyed`` rows."""
    return decoded.where("ok").select(*NARROW).withColumn("o", order_struct())


def keyed_records(log: DataFrame, specs, guard: bool = False) -> DataFrame:
    """Key the records of one or more synchronizations in a single scan.

    A record belongs to every configured side whose topic it carries, so one
    message can feed several jobs. With ``guard`` (one spec only), the log is
    taken as the job's whole input and a record of any third topic fails the
    job instead of being filtered out.
    """
    specs = as_list(specs)
    if guard:
        if len(specs) != 1:
            raise ValueError("the topic guard applies to one synchronization")
        return readable_part(decoded_and_keyed(log, specs[0]))
    topics = sorted({t for s in specs for t in s.topics})
    dec = decode(log.where(F.col("topic").isin(*topics)))
    # Keys are computed in a projection, where Spark evaluates each shared
    # subexpression (the value at a path, its type) once per row; the parse
    # itself happens once, below. Unreadable rows get no key.
    key_cols, members = [], []
    for s in specs:
        for side in (0, 1):
            name = f"_key_{s.config_id}_{side}"
            key_cols.append(F.when(F.col("ok") & (F.col("topic") == F.lit(s.topic(side))),
                                   key_text(F.col("variant"), s.paths(side), F.col("body"))).alias(name))
            members.append(F.struct(F.lit(s.config_id).cast("long").alias("config_id"),
                                    F.col(name).alias("key"), F.lit(side).alias("side")))
    with_keys = dec.select("topic", "partition", "offset", "ts", "value_len", *key_cols)
    keyed = (with_keys.select(F.explode(F.filter(F.array(*members), lambda m: m["key"].isNotNull())).alias("m"),
                              "topic", "partition", "offset", "ts", "value_len")
             .select("m.config_id", "m.key", "m.side", "topic", "partition", "offset", "ts", "value_len"))
    # Copies of a log position are identical, so whole rows deduplicate them;
    # the aggregation runs map-side first.
    return keyed.distinct().withColumn("o", order_struct())
