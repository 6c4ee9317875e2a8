"""Session helpers: building a session, locating shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "vitrine",
                  shuffle_partitions: int | None = 8, partition_bytes: str = "128m",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for the catalogue jobs.

    ``partition_bytes`` sizes both scan splits and the shuffle partitions
    adaptive execution aims for, so a task's input fits executor memory
    however large the tables grow. ``shuffle_partitions`` is the initial
    shuffle width: keep it near the core count locally; on a cluster pass
    ``None`` to start wide (4096) and let adaptive execution coalesce small
    partitions and split skewed ones (a few regions and one museum hold a
    large share of all records). ``master=None`` leaves the master to
    ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or 4096))
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. On a local master with no
    setting, a fresh folder is created and registered, which is what tests
    rely on; on a cluster the setting must name a shared file system.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vitrine-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the shared folder."""
    return f"{shared_dir(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"


def observed_rows(observation, fallback) -> int:
    """The row count an ``Observation`` collected during a write, or a count of ``fallback``.

    Spark removes operators over inputs it proves empty, and with them the
    observation; the fallback count then runs (and is cheap, being empty).
    """
    try:
        value = observation.get.get("rows")
    except Exception:
        value = None
    return value if value is not None else fallback.count()
