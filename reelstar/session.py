"""Session-level helpers: the shared work folder and file-system moves.

Jobs that write (published dimensions, fact grains, reports, streaming
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by every executor.  Nothing here
uses a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as set on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure SparkContext checkpoints land in the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to the Hadoop file system behind a path (local, HDFS, ...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._Path(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it is absent)."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(
            s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()
        )

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        """Atomic folder rename on HDFS and local disks."""
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the same run (staging only)."""
        self._fs.delete(self._Path(path), True)
