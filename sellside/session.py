"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for dates and times, adaptive
# execution for skewed joins and coalesced shuffle partitions, and stream state
# on the executors' disks, since the ids seen so far outgrow their memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare_session(spark: SparkSession) -> None:
    """Pin UTC and adaptive execution; the stored times are UTC instants."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs write their side tables and stream checkpoints below it, so that a
    lost executor never loses a written result. Only a local-mode session
    without a setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sellside/{job}/{uuid.uuid4().hex}"
