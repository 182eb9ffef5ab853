"""The old loader's state files, written as plain files in one folder.

The old loader reads ``<table>.hive`` and ``<table>.date``: at most two files
per table, a few bytes each.  The Spark driver writes them, one partition of the
result at a time, to whichever file system the folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_state_files(files: DataFrame, folder: str) -> int:
    """Write each ``(file_name, content)`` row as ``folder/file_name``; returns the count."""
    sc = files.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    file_system = path(folder).getFileSystem(sc._jsc.hadoopConfiguration())
    n = 0
    for row in files.select("file_name", "content").toLocalIterator():
        name = row["file_name"]
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a plain file name: {name!r}")
        out = file_system.create(path(path(folder), name), True)
        try:
            out.write(bytearray(row["content"], "utf-8"))
        finally:
            out.close()
        n += 1
    return n


def read_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``folder`` as ``file_name, content``, byte for byte (UTF-8 text)."""
    df = spark.read.format("binaryFile").load(folder)
    return df.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("content").cast("string").alias("content"),
    )
