"""Source column listings: type mapping and drift between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.time import DateLike, as_date
from ferry.functions.types import mysql_to_spark_type


def _snapshot(columns: DataFrame, day: DateLike) -> DataFrame:
    return columns.where(F.col("snapshot_date") == F.lit(as_date(day).isoformat()).cast("date"))


def map_column_types(columns: DataFrame, snapshot: DateLike) -> DataFrame:
    """Each listed column of one snapshot with the Spark type of its warehouse copy."""
    return _snapshot(columns, snapshot).select(
        "table_name",
        "ordinal",
        "column_name",
        mysql_to_spark_type("column_type").alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )


def detect_schema_drift(columns: DataFrame, old: DateLike, new: DateLike) -> DataFrame:
    """Columns added, dropped or retyped between two snapshots, for tables in both.

    Only names and type texts are compared; a moved column or a changed
    nullability is no change.
    """
    o = _snapshot(columns, old).select(
        "table_name", "column_name", F.col("column_type").alias("old_type")
    ).distinct()
    n = _snapshot(columns, new).select(
        "table_name", "column_name", F.col("column_type").alias("new_type")
    ).distinct()
    both = o.select("table_name").distinct().join(n.select("table_name").distinct(), "table_name")
    pairs = o.join(n, ["table_name", "column_name"], "full_outer").join(both, "table_name")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("dropped"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "table_name", "column_name", "change", "old_type", "new_type"
    )

