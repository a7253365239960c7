"""Spark session defaults and the shared work folder.

Jobs that cut lineage or stage intermediate tables write under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must name a
shared file system; when it is unset and Spark runs in local mode (tests,
single-machine runs) a private temporary folder is created instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keyed streaming state (running counts) lives in RocksDB, so
    # it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "blocksample",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, creating one with sensible defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    the setting gets a fresh temporary folder, which is then recorded as the
    session's checkpoint folder so later calls agree.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="blocksample-")
    spark.sparkContext.setCheckpointDir(folder)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
