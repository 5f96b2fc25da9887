"""Spark session settings and the shared work folder.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution (runtime partition coalescing, skew-join splitting and join
strategy changes based on measured sizes), UTC session time and no web UI.
``work_dir`` returns a fresh folder under the cluster's shared
``spark.checkpoint.dir`` for outputs that cut lineage or hold job results.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Per-invoice streaming state grows with the number of invoices; RocksDB
    # keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "salesflow", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local scratch folder if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is. Only a session without one (a test or a laptop) gets a fresh local
    folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="salesflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created)."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python file APIs on local paths."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def stage(df, name: str, conf: Mapping[str, str] | None = None):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    and keeps the rows columnar; a lost executor rereads the staged files
    instead of recomputing upstream work. Shuffle files that led to the staged
    rows are removed at once, since nothing needs them any more. The folder stays with the
    other checkpoint data of the application. The settings of ``conf`` hold for this write only.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    settings = {**(conf or {}), SHUFFLE_CLEANUP: "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.parquet(path)
