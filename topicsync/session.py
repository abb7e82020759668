"""Session settings the synchronization jobs rely on.

The jobs are plain DataFrame plans, but a few session settings change their
meaning or their behaviour at scale:

* ``spark.sql.variant.allowDuplicateKeys`` lets ``parse_json`` read bodies that
  repeat a field name (the last occurrence wins, as in most JSON readers).
* Adaptive execution re-plans joins and aggregations from runtime sizes: it
  turns a sort-merge join into a broadcast only when the measured side is small,
  coalesces small shuffle partitions, and splits skewed join partitions (one
  coordinate may carry a large share of all records).
* The session time zone is pinned to UTC so day and hour buckets are UTC.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs; applied to an existing session by ``prepare``.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings recommended for large inputs; applied only where the session has no
# value of its own, so a cluster's choices win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpointed intermediate tables are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to ``spark`` and return it."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    for k, v in RECOMMENDED_CONF.items():
        try:
            current = spark.conf.get(k, None)
        except Exception:
            current = None
        if current in (None, ""):
            try:
                spark.conf.set(k, v)
            except Exception:
                # Static settings (such as the state store provider) can only
                # be given when the session is built.
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    This is the session's ``spark.checkpoint.dir``, or else the folder set on
    the context. Where neither names one, a local session gets a fresh temporary
    folder. On a cluster that fails: executors and driver must share the folder.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None))
    if not root and sc.getCheckpointDir():
        # Spark adds a sub-folder of its own and names local folders "file:/...".
        root = re.sub("^file:/+", "/", sc.getCheckpointDir().rsplit("/", 1)[0])
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
        root = tempfile.mkdtemp(prefix="topicsync-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files, made by its first write."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_session(app: str = "topicsync", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings above, for tests and trials."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**REQUIRED_CONF, **RECOMMENDED_CONF}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
