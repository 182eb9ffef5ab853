"""Which columns refer to which keys, told from their values alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _values(table: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, value, rows)`` of all whole-number columns, from one reading of the table."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, WHOLE_NUMBERS)]
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("long").alias("value")) for name in names]
    pairs = F.array(*pairs) if pairs else F.array().cast("array<struct<column_name:string,value:bigint>>")
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    return counts.select(F.lit(table).alias("table_name"), "column_name", "value", "rows")


def table_references(tables: dict[str, DataFrame], percent: int = 90) -> DataFrame:
    """One row for each column and key of another table that holds ``percent`` of its distinct values.

    A key is a whole-number column with rows, without NULL and without a value
    twice.  ``distinct_values`` and ``filled_rows`` count the column's values and rows
    that are not NULL, ``orphan_rows`` those of the rows whose value the key lacks.

    Columns are first reduced to their distinct values, so a value that fills half a
    table meets each key once.
    """
    values = None
    for name, df in tables.items():
        own = _values(name, df)
        values = own if values is None else values.unionAll(own)
    totals = values.groupBy("table_name", "column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("filled_rows"),
        F.sum("rows").alias("all_rows"),
    )
    keys = totals.where("distinct_values = all_rows").select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"))
    held = values.select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "value").join(keys, ["key_table", "key_column"])
    met = values.join(held, "value").where("table_name != key_table")
    met = met.groupBy("table_name", "column_name", "key_table", "key_column").agg(F.count("*").alias("shared"), F.sum("rows").alias("found_rows"))
    found = met.join(totals, ["table_name", "column_name"]).where(F.col("shared") * 100 >= F.col("distinct_values") * percent)
    return found.select(
        "table_name", "column_name", "key_table", "key_column", "distinct_values", "filled_rows", (F.col("filled_rows") - F.col("found_rows")).alias("orphan_rows")
    )
