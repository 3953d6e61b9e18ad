"""Spark session helpers and the shared scratch area for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "trendlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE on and the UI off.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset: AQE
    coalesces shuffle partitions from the cluster default at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and published tables under it, so every
    executor (and a restarted driver) can read them. When the setting is
    absent and Spark runs in local mode, a fresh private folder is used and
    recorded in the session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trendlake-")
    sc.setCheckpointDir(folder)
    sc.getConf().set("spark.checkpoint.dir", folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:
        pass
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run.

    Only for folders returned by ``new_run_folder`` in this run (staging
    copies); never for paths that came from an argument or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the cluster's filesystem layer."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's filesystem layer."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Change a session setting in this block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query in this block when the query ends.

    Otherwise they stay until the driver collects its garbage, and a job of many
    steps fills the disk with the files of all of them.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield
