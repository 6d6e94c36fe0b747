"""Session settings and the shared work folder.

Streaming checkpoints, keyed result tables, quarantine tables and lineage
cuts are all written below one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder of it, so runs
never clash and nothing is ever cleared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Fallback folders of local-mode sessions without spark.checkpoint.dir, by application.
_LOCAL_ROOTS: dict[str, str] = {}

# Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = 1 << 20

# Settings the jobs are written for: UTC session time, adaptive execution
# (coalescing small shuffle partitions and splitting skewed ones at run time)
# and no UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lanewatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of about ``BATCH_BYTES``, unless the session names a size itself.

    The executor and the worker each hold whole batches of every running task,
    which adds up when the rows are long texts.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, str(BATCH_BYTES))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    SparkContext). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="lanewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/lanewatch/{name}-{uuid.uuid4().hex[:12]}"
