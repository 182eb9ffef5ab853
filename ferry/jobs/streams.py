"""Jobs that read the ledger or the action log as streams, to the end of what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.jobs.common import workspace
from ferry.streaming.closed_days import append_closed_days
from ferry.streaming.ledger_stream import failure_alerts_stream, watermarks_stream


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stream_path(folder: str, name: str) -> str:
    """A glob matching the table's file or folder, which a file stream can watch."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def stream_load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Watermarks kept current while the ledger is read as a stream."""
    ws = workspace(spark, folder, "stream-watermarks")
    out = f"{ws.root}/watermarks"
    q = watermarks_stream(spark, _stream_path(folder, "load_ledger"), out, f"{ws.root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("source_table string, watermark date, loads bigint").parquet(out)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per failed load, raised as the ledger is read as a stream."""
    ws = workspace(spark, folder, "stream-alerts")
    out = f"{ws.root}/alerts"
    q = failure_alerts_stream(spark, _stream_path(folder, "load_ledger"), out, f"{ws.root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(
        "run_id string, run_date date, source_table string, mode string, status string, message string"
    ).parquet(out)


def stream_append_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The action log streamed into the warehouse one closed day at a time."""
    ws = workspace(spark, folder, "stream-days")
    src = _path(folder, "t_op_log")
    schema = spark.read.parquet(src).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(_stream_path(folder, "t_op_log"))
    )
    target = f"{ws.root}/ods_op_log"
    q = append_closed_days(spark, stream, target, f"{ws.root}/pending", f"{ws.root}/checkpoint")
    q.awaitTermination()
    out_schema = schema.add("day", "date")
    return spark.read.schema(out_schema).option("basePath", target).parquet(target).select(*out_schema.names)


