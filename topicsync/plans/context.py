"""Loading a tables folder and the synchronization it is asked for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicsync import session
from topicsync.config import SyncSpec, load_spec, load_valid_specs, read_configs
from topicsync.operators.keying import keyed_records
from topicsync.operators.sync import Synchronization
from topicsync.sources.topic_log import read_offset_commits, read_topic_log

# The mirror-to-metastore synchronization, the reports' default job.
MIRROR_STORE = 101
# The scanner-to-mirror and metastore-to-call-graph synchronizations.
SCAN_MIRROR = 102
STORE_CALLGRAPH = 103


@dataclass
class Tables:
    spark: SparkSession
    tables_dir: str

    def __post_init__(self):
        session.prepare(self.spark)

    @property
    def log(self) -> DataFrame:
        return read_topic_log(self.spark, self.tables_dir)

    @property
    def configs(self) -> DataFrame:
        return read_configs(self.spark, self.tables_dir)

    @property
    def commits(self) -> DataFrame:
        return read_offset_commits(self.spark, self.tables_dir)

    def spec(self, config_id: int = MIRROR_STORE) -> SyncSpec:
        return load_spec(self.configs, config_id)

    def valid_specs(self) -> list[SyncSpec]:
        return load_valid_specs(self.configs)

    def keyed(self, specs=None, log: DataFrame | None = None) -> DataFrame:
        """Keyed records of the given jobs, written once to the checkpoint
        folder: every result of a job reads them instead of parsing the
        message bodies again."""
        specs = specs if specs is not None else self.spec()
        session.checkpoint_root(self.spark)
        return keyed_records(self.log if log is None else log, specs).checkpoint()

    def sync(self, specs=None, log: DataFrame | None = None, **kw) -> Synchronization:
        specs = specs if specs is not None else self.spec()
        return Synchronization(self.keyed(specs, log), specs, **kw)
