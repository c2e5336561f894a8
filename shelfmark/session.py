"""Session construction and the shared working folder for written stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and Arrow for the few Python helpers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shelfmark") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Number of tasks that run at once: the context's default parallelism, or the
    shuffle partition count where the context is not reachable (Spark Connect)."""
    try:
        return max(spark.sparkContext.defaultParallelism, 1)
    except Exception:
        return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return str(spark.conf.get("spark.master", "")).startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system. Only a local
    session without the setting gets a fresh folder of its own.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="shelfmark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/shelfmark/{job}/{uuid.uuid4().hex}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder", "file", or None where nothing is, on any file system Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(place):
        return None
    return "folder" if files.getFileStatus(place).isDirectory() else "file"


def table_path(folder: str, name: str) -> str:
    """Path of one table of a data folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
