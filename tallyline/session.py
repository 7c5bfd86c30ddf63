"""Session construction and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # State of streams grows with the distinct messages and cards, so it is kept on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Applications that already carry the package.
_SHIPPED: set[str] = set()


def build_session(master: str | None = None, app_name: str = "tallyline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, AQE, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder (HDFS, S3, ...);
    only a local-mode session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tallyline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the checkpoint folder for a job's tables."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + f"/tallyline-work/{name}-{uuid.uuid4().hex[:12]}"


def published_dir(spark: SparkSession, name: str) -> str:
    """The folder, the same in every run, where a job publishes a table for others that share the checkpoint folder's parent."""
    parent = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{parent}/tallyline-published/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for writers (such as embedded JDBC) that need a plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_name(prefix: str) -> str:
    """A catalog table name that does not collide with other runs in the same session."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (what ``--py-files`` does), once per application.

    Jobs that run Python functions on executors call this; when the package is
    already installed on the cluster the extra copy is harmless. The archive is written
    to a local file of the driver, whatever file system ``spark.checkpoint.dir`` names:
    Spark itself carries it to the executors.
    """
    application = spark.sparkContext.applicationId
    if application in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="tallyline-py-"), "tallyline.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("tallyline", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(application)
