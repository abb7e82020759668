"""Building small topic logs for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from topicsync.config import SyncSpec
from topicsync.streaming.replay import LOG_SCHEMA

MIN = 60_000
BASE_MS = 1_769_904_000_000  # 2026-02-01T00:00:00Z

LEFT, RIGHT = "a.out", "b.out"
SPEC = SyncSpec(left_topic=LEFT, right_topic=RIGHT, left_paths=("k",), right_paths=("k",),
                window_ms=60 * MIN, disorder_ms=60 * MIN, config_id=1, output_topic="joined",
                delay_topic="delay", topic_prefix="t")


def ts(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def log_df(spark: SparkSession, rows) -> DataFrame:
    """Rows ``(topic, partition, offset, ts_ms, value)``; a dict or list value
    becomes its JSON text, a str is taken as written, bytes as raw bytes."""
    out = []
    for topic, part, off, ms, value in rows:
        if isinstance(value, (dict, list)):
            value = json.dumps(value).encode()
        elif isinstance(value, str):
            value = value.encode()
        out.append((b"{}", value, topic, part, off, ts(ms), 0))
    return spark.createDataFrame(out, LOG_SCHEMA)


def model_rows(rows):
    """The same rows in the form the Python model takes."""
    out = []
    for topic, part, off, ms, value in rows:
        if isinstance(value, (dict, list)):
            value = json.dumps(value).encode()
        elif isinstance(value, str):
            value = value.encode()
        out.append(dict(topic=topic, partition=part, offset=off, ts_ms=ms, value=value))
    return out


def model_spec(spec: SyncSpec) -> dict:
    return dict(left=spec.left_topic, right=spec.right_topic, left_paths=list(spec.left_paths),
                right_paths=list(spec.right_paths))


def ms_of(dt) -> int:
    return int(round(dt.timestamp() * 1000))
