"""Spark session helpers."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle
# partition counts from measured sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "formcast", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    Keys in ``conf`` use underscores for dots (``spark_sql_shuffle_partitions``)
    or are passed as full keys via a dict expansion.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("_", ".") if "." not in key else key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, so
    the folder must be visible to every executor. There is no fallback to a
    machine-local folder. The context's checkpoint directory is pointed at
    the same folder when it has none, so ``DataFrame.checkpoint`` and the
    tree learners' periodic checkpoints land there too.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for table ``name`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "formcast", f"{name}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder like ``output_dir``'s for tables that only this block reads; it is removed at the end.

    Queries that run in the block free their shuffle files as soon as they are done, so a job in
    several steps holds the files of one step only.
    """
    freed = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, earlier = output_dir(spark, name), spark.conf.get(freed, None)
    spark.conf.set(freed, "true")
    try:
        yield path
    finally:
        spark.conf.unset(freed) if earlier is None else spark.conf.set(freed, earlier)
        fs, made = _fs(spark, path)
        fs.delete(made, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def publish(spark: SparkSession, source: str, target: str) -> str:
    """Move a finished folder ``source`` to ``target`` unless ``target`` exists; return ``target``.

    A rename is atomic on the common cluster file systems, so readers see
    either no ``target`` or a complete one. When another run published
    ``target`` first, that copy is used and ``source`` stays as it is.
    """
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        # Without options, this rename fails if the target exists, also when it appeared just now.
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), sc._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError:
        if not fs.exists(dst):
            raise
    return target


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the path, size and modification time of every file under each path."""
    parts = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
