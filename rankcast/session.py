"""Session construction and shared working folders.

Jobs that checkpoint a stream or save a model need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the session and never replaced. Only a local-mode session with no
such setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rankcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and aggregations from runtime sizes: it
    broadcasts a join side only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed partitions of a
    hot key. Streaming state lives in RocksDB so per-key state can outgrow the
    heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and saved models.

    ``spark.checkpoint.dir`` wins when set. A local-mode session without it
    gets one temporary folder per session, registered as its checkpoint dir.
    Any other session without the setting is an error: a machine-local folder
    is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            # Set at runtime rather than at startup: register it so that
            # DataFrame.checkpoint() writes there too.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rankcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
