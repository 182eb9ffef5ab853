"""Intermediate tables that survive the loss of an executor.

They are Parquet folders under ``spark.checkpoint.dir``, which every executor
of a cluster sees.  Reading one back also cuts the lineage of what follows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return sc.getCheckpointDir()


def saved(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """``df`` written to a new folder and read again."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
