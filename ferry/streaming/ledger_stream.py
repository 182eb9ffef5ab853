"""Watch the load ledger as a stream of appended rows.

Rows may arrive in any order and in any number of micro-batches, and a row may
arrive twice.  Both queries keep only bounded state: the distinct ``(table,
run)`` pairs seen, which grows with the number of runs, never with the rows
the runs copied.  No event-time watermark is used, because a late ledger row
must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators.ledger import failure_message
from ferry.schemas import FAILURE_STATUSES, LEDGER_SCHEMA, STATUS_LOADED


def read_ledger_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def watermarks_stream(
    spark: SparkSession, ledger_path: str, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep ``out_path`` holding ``source_table, watermark, loads`` for the ledger so far.

    Each micro-batch replaces the output with the complete, small result
    (one row per table), so readers always see a consistent state.
    """
    loaded = (
        read_ledger_stream(spark, ledger_path)
        .where((F.col("status") == STATUS_LOADED) & F.col("last_day").isNotNull())
        .select("source_table", "run_id", "last_day")
    )
    per_run = loaded.groupBy("source_table", "run_id").agg(F.max("last_day").alias("last_day"))
    # A streaming query allows one aggregation; the per-table figures are
    # taken from the complete per-run state in each micro-batch.

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("source_table").agg(
            F.max("last_day").alias("watermark"), F.count(F.lit(1)).alias("loads")
        ).write.mode("overwrite").parquet(out_path)

    return (
        per_run.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def failure_alerts_stream(
    spark: SparkSession, ledger_path: str, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Append one alert per failed ``(run_id, source_table)`` to ``out_path``, once."""
    failed = (
        read_ledger_stream(spark, ledger_path)
        .where(F.col("status").isin(*FAILURE_STATUSES))
        .dropDuplicates(["run_id", "source_table"])
        .select(
            "run_id",
            "run_date",
            "source_table",
            "mode",
            "status",
            failure_message().alias("message"),
        )
    )
    return (
        failed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
