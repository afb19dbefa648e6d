"""Where jobs keep what they write: stores, staging copies, checkpoints.

On a cluster every job writes under the shared folder named by
``spark.checkpoint.dir``. A local session without that setting gets a fresh
folder of its own, so single-machine runs and tests need no set-up; a cluster
session without it is refused rather than given a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set locally if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="revlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; its new parent folder is made if missing."""
    fs, hsource = _fs(spark, source)
    _, htarget = _fs(spark, target)
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself, such as a staging copy."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
