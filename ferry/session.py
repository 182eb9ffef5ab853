"""Session helpers: where a job may write its scratch and state files.

On a cluster every executor must see the same folder, so jobs write under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh folder of its own (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its state"
        )
    local = tempfile.mkdtemp(prefix="ferry-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    base = shared_dir(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    if "://" in base:
        return base.rstrip("/") + "/" + name
    path = os.path.join(base.removeprefix("file:"), name)
    os.makedirs(path, exist_ok=True)
    return path


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows under ``path``; none if Spark's file system has no such path.

    Any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system that Spark uses for ``path`` has it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; ``path`` must not exist yet."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def delete_new_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made in this run; nothing happens if it was never written."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def read_small_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The text of each file in ``folder`` by name; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(folder)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in files.listStatus(where) if files.exists(where) else ():
        opened = files.open(status.getPath())
        try:
            found[status.getPath().getName()] = jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
        finally:
            opened.close()
    return found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if there is no such folder."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(where)] if files.exists(where) else []
