"""Synchronization job settings and their validation.

A synchronization pairs two topics ("sides"). Each side lists dotted paths into
its message bodies; the texts found at those paths, joined by ``:``, form the
join key. ``window_ms`` is how long a waiting record may wait before an alert,
and ``disorder_ms`` is the event-time disorder the job tolerates (its watermark
trails the largest timestamp by that much).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Allowed event-time disorder: one hour.
DEFAULT_DISORDER_MS = 3_600_000

# Output field names that a topic name must not take over.
RESERVED_TOPICS = ("key", "error")

# Largest message the consumer fetches and the producers send, in bytes.
MESSAGE_SIZE_LIMIT = 50_000_000


@dataclass(frozen=True)
class SyncSpec:
    """One synchronization: two sides, their key paths and timing."""

    left_topic: str
    right_topic: str
    left_paths: tuple[str, ...]
    right_paths: tuple[str, ...]
    window_ms: int
    disorder_ms: int = DEFAULT_DISORDER_MS
    alerts_enabled: bool = True
    config_id: int = 0
    output_topic: str = "joined"
    delay_topic: str = "delay"
    topic_prefix: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        reasons = spec_problems(self)
        if reasons:
            raise ValueError(f"invalid synchronization {self.config_id}: {', '.join(reasons)}")

    @property
    def topics(self) -> tuple[str, str]:
        return (self.left_topic, self.right_topic)

    @property
    def horizon_ms(self) -> int:
        """Time after a waiting record at which its alert can fire."""
        return self.window_ms + self.disorder_ms

    def paths(self, side: int) -> tuple[str, ...]:
        return self.left_paths if side == 0 else self.right_paths

    def topic(self, side: int) -> str:
        return self.left_topic if side == 0 else self.right_topic

    def sink_topic(self, name: str) -> str:
        """Written topic name: ``<prefix>.<name>.out``."""
        prefix = f"{self.topic_prefix}." if self.topic_prefix else ""
        return f"{prefix}{name}.out"

    @property
    def joined_sink(self) -> str:
        return self.sink_topic(self.output_topic)

    @property
    def delay_sink(self) -> str:
        return self.sink_topic(self.delay_topic)

    def with_window(self, window_ms: int) -> "SyncSpec":
        return replace(self, window_ms=window_ms)


def spec_problems(spec: SyncSpec) -> list[str]:
    """Reasons a synchronization cannot run (the checks of ``validate_configs``)."""
    reasons = []
    if spec.left_topic == spec.right_topic:
        reasons.append("same_topic")
    if spec.left_topic in RESERVED_TOPICS or spec.right_topic in RESERVED_TOPICS:
        reasons.append("reserved_topic")
    if not spec.left_paths or not spec.right_paths or any(
            p == "" or p is None for p in (*spec.left_paths, *spec.right_paths)):
        reasons.append("empty_keys")
    if spec.window_ms is None or spec.window_ms <= 0:
        reasons.append("bad_window")
    return reasons


def _empty_keys(col: Column) -> Column:
    return (F.col(col).isNull() | (F.size(col) == 0)
            | F.exists(col, lambda p: p.isNull() | (p == F.lit(""))))


def validate_configs(configs: DataFrame) -> DataFrame:
    """Check every configured job: ``config_id, valid, reasons``.

    ``reasons`` lists, in a fixed order, every rule a configuration breaks:
    the same topic on both sides, a topic named like an output field, a side
    without key paths (or with an empty path), a window that is not positive,
    and a missing output topic prefix. A job is valid when nothing is listed.
    """
    checks = [
        ("same_topic", F.col("topic_one") == F.col("topic_two")),
        ("reserved_topic", F.col("topic_one").isin(*RESERVED_TOPICS)
         | F.col("topic_two").isin(*RESERVED_TOPICS)),
        ("empty_keys", _empty_keys("topic_one_keys") | _empty_keys("topic_two_keys")),
        ("bad_window", F.col("window_time_s").isNull() | (F.col("window_time_s") <= 0)),
        ("missing_prefix", F.col("topic_prefix").isNull() | (F.col("topic_prefix") == "")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull())
    return (configs
            .select("config_id", reasons.alias("reasons"))
            .select("config_id", (F.size("reasons") == 0).alias("valid"), "reasons"))


def spec_from_row(row, disorder_ms: int = DEFAULT_DISORDER_MS) -> SyncSpec:
    """Build a spec from one ``sync_configs`` row."""
    return SyncSpec(
        left_topic=row["topic_one"],
        right_topic=row["topic_two"],
        left_paths=tuple(row["topic_one_keys"] or ()),
        right_paths=tuple(row["topic_two_keys"] or ()),
        window_ms=int(row["window_time_s"]) * 1000,
        disorder_ms=disorder_ms,
        alerts_enabled=bool(row["enable_delay"]),
        config_id=int(row["config_id"]),
        output_topic=row["output_topic"],
        delay_topic=row["delay_topic"],
        topic_prefix=row["topic_prefix"],
        extra={"group_id": row["group_id"], "production": row["production"],
               "parallelism": row["parallelism"]},
    )


def load_spec(configs: DataFrame, config_id: int, disorder_ms: int = DEFAULT_DISORDER_MS) -> SyncSpec:
    """Read one job's settings. The settings table is small and fixed in size."""
    rows = configs.where(F.col("config_id") == F.lit(config_id)).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"synchronization {config_id} is not configured exactly once")
    return spec_from_row(rows[0].asDict(), disorder_ms)


def load_valid_specs(configs: DataFrame, disorder_ms: int = DEFAULT_DISORDER_MS) -> list[SyncSpec]:
    """Settings of every job that passes ``validate_configs``, by id."""
    checked = configs.join(validate_configs(configs).where("valid").select("config_id"), "config_id")
    rows = checked.orderBy("config_id").collect()
    return [spec_from_row(r.asDict(), disorder_ms) for r in rows]


def read_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/sync_configs.parquet")
