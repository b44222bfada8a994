"""Session construction and shared scratch locations.

Jobs that write intermediate tables (staging areas, bucketed tables, stream
sinks and checkpoints) put them below the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir``.  Every run takes its own sub-folder so two
runs never share or delete each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "brickyard", master: str | None = None,
                  shuffle_partitions: int = 200, conf: dict | None = None) -> SparkSession:
    """Session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, RocksDB for streaming state, and Arrow for the few
    pandas-backed operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (windows, sessions, dedup keys) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``, and
    on a single-machine session to a new temporary folder.  On a cluster a
    machine-local default would break, so there the caller has to choose.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brickyard-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/brickyard/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """Catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
