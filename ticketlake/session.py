"""Session setup and shared storage locations.

The warehouse is defined in UTC: date keys, day boundaries and parsed source
times are UTC. Jobs call ``ensure_utc`` so that a session configured with a
local zone cannot shift results.

Durable intermediate data (published tables, checkpoints, stream state) goes
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "ticketlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the warehouse's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as the warehouse's dates assume."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared durable folder of this cluster (``spark.checkpoint.dir``).

    On a local session without the setting, a private temporary folder is
    created and registered as the checkpoint directory. On a cluster the
    setting is required, because executors must share the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="ticketlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def stored_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark can reach; none if the folder does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(folder)] if system.exists(folder) else []


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    path = os.path.join(shared_dir(spark), purpose, f"run-{uuid.uuid4().hex[:12]}")
    return path
