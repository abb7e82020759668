"""The checkpoint folder of sessions that name none."""

import os
import subprocess
import sys

import pytest

from topicsync import session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
REPORT = """
from topicsync.session import local_session
from topicsync.plans import consumer_reports, sync_reports
spark = local_session(cores=2, shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", sync_reports.sync_join(spark, {tables!r}).count())
"""


def test_local_session_makes_its_own_folder(sf0001, tmp_path):
    """An empty configuration folder, as after a plain installation of Spark."""
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", REPORT.format(tables=sf0001)], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert int(done.stdout.split()[-1]) > 0


def test_cluster_session_must_name_a_shared_folder():
    class Stub:
        """Stands for a session on a cluster without any folder set."""
        master = "spark://host:7077"
        conf = property(lambda self: self)
        sparkContext = property(lambda self: self)

        def get(self, name, default=None):
            return default

        def getConf(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Stub())
