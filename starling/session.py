"""Session settings and the shared working folder.

Jobs write their tables under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  The setting is read from the session; only a local session with
no setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast choice, partition coalescing
# and skew-join splitting), UTC as the session zone, and RocksDB for streaming state, which keeps
# large de-duplication state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to a session (they are all runtime settings)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    A local session without one gets a fresh folder; on a cluster the setting must exist, because
    a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="starling-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starling/{name}/{uuid.uuid4().hex}"
