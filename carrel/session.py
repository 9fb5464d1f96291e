"""Session construction and the shared work area.

Jobs that write intermediate or final tables put them under the folder that the
cluster names in ``spark.checkpoint.dir``: a location every executor can reach,
which also receives ``DataFrame.checkpoint()`` output.  Only when that setting is
absent on a local-mode session (tests, a laptop) is a private folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC session time (all stored timestamps
# are UTC instants), adaptive execution with skew-join splitting, no web UI,
# and streaming state kept in RocksDB (off the JVM heap, with incremental
# changelog checkpoints) so large state does not grow executor heaps.
BASE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "carrel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  A local
    session without one gets a fresh private folder; a cluster session without
    one is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share before running jobs that write tables"
            )
        configured = tempfile.mkdtemp(prefix="carrel-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work area for one job run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "carrel-work", f"{name}-{uuid.uuid4().hex[:12]}")
