"""Append each calendar day's rows to the warehouse once the day is over.

A day is over once a row dated on a later day has arrived.  Rows of days not
yet over wait in a pending table; rows that arrive after their day is over are
appended with the next micro-batch, never dropped (an event-time watermark
would drop them, so none is used).  Rows without a time are never due.

Each micro-batch writes its appended rows under its own batch id and its
pending rows to a new version, so a micro-batch that is run again after a
failure rewrites the same files instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DAY = "day"


def append_closed_days(
    spark: SparkSession,
    stream: DataFrame,
    target_path: str,
    pending_path: str,
    checkpoint: str,
    time_col: str = "ctime",
) -> StreamingQuery:
    """Start the query; the target holds the rows plus ``day``, partitioned by micro-batch."""
    schema = stream.schema.add(DAY, "date")

    def pending_version(batch_id: int) -> str:
        return f"{pending_path.rstrip('/')}/v={batch_id}"

    def load_pending(batch_id: int) -> DataFrame:
        # Every micro-batch leaves a version, so one that can't be read is an error.
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(pending_version(batch_id - 1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col(time_col).isNotNull()).withColumn(DAY, F.to_date(time_col))
        rows = load_pending(batch_id).unionByName(arrived).persist()
        latest = rows.agg(F.max(DAY)).first()[0]
        # Without any dated row nothing is over, and both parts are written empty.
        over = F.col(DAY) < F.lit(latest)
        rows.where(over).write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/batch={batch_id}")
        rows.where(~over).write.mode("overwrite").parquet(pending_version(batch_id))
        rows.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
