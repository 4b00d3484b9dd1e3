"""Where jobs put intermediate and output tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; every table a job
writes for its own use (stream checkpoints, round-trip exports, merge targets)
goes below it, in a fresh sub-folder per call so that runs never collide.
Only a local session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a temporary
    folder is created and registered as the checkpoint folder; on a cluster the
    setting is required, since a machine-local folder is not visible to the
    other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chisel-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path below the shared root."""
    return "/".join([shared_root(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def _located(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    system, at = _located(spark, path)
    return system.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    system, at = _located(spark, path)
    return system.exists(at) and system.getFileStatus(at).isDirectory()


def folder_sizes(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Bytes and number of data files of every finished table (one with a ``_SUCCESS`` mark) directly below ``path``."""
    system, at = _located(spark, path)
    if not system.exists(at):
        return {}
    folders = [s.getPath() for s in system.listStatus(at) if s.isDirectory()]
    sizes = {}
    for folder in folders:
        files = [s for s in system.listStatus(folder) if not s.getPath().getName().startswith(("_", "."))]
        if path_exists(spark, f"{folder}/_SUCCESS"):
            sizes[folder.getName()] = (sum(s.getLen() for s in files), len(files))
    return sizes


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for callers that have written it themselves in this run."""
    system, at = _located(spark, path)
    system.delete(at, True)


class Scratch:
    """Tables that one piece of work writes for its own use, in a new folder below the shared root.

    Reading a stored table has no lineage: the work behind it is not repeated,
    whichever executors are gone.  Only tables stored here can be dropped here.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._dir, self._paths = spark, fresh_dir(spark, label), {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back; a new ``name`` each time."""
        if name in self._paths:
            raise ValueError(f"{name} is stored already")
        self._paths[name] = f"{self._dir}/{name}"
        df.write.parquet(self._paths[name])
        return self._spark.read.schema(df.schema).parquet(self._paths[name])

    def drop(self, name: str) -> None:
        """Delete a stored table that nothing will read any more."""
        delete_made(self._spark, self._paths.pop(name))
