"""Session-level helpers: where jobs may write scratch data, and file-system calls.

Scratch data (staging tables, checkpoints) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh temporary folder, so that tests and notebooks still run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
                "staging tables and checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="featurekiln-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/featurekiln/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging only)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a glob pattern, in order."""
    fs, jpattern = _fs_path(spark, pattern)
    return sorted(str(status.getPath().toString()) for status in fs.globStatus(jpattern) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, jpath = _fs_path(spark, path)
    fs.create(jpath, False).close()
