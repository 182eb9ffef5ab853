"""Planning parallel reads of one load window.

A parallel JDBC read divides a split column's range into equal strides.
Computed over the whole table, the bounds would put one day's rows, whose keys
are close together, into one or two splits; computed inside the window, every
split gets part of the day.  Balanced splits go further and cut at quantiles,
so skewed keys still give splits of about equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.time import DateLike, as_date


def scan_bounds(window: DataFrame, split_col: str, first_day: DateLike, last_day: DateLike) -> DataFrame:
    """One row: the window's days, its row count and the split column's bounds."""
    return window.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(split_col).alias("lower"),
        F.max(split_col).alias("upper"),
    ).select(
        F.lit(as_date(first_day).isoformat()).cast("date").alias("first_day"),
        F.lit(as_date(last_day).isoformat()).cast("date").alias("last_day"),
        "rows",
        "lower",
        "upper",
    )


def balanced_cut_points(window: DataFrame, split_col: str, splits: int, accuracy: int = 100000) -> tuple:
    """``(low, high, inner cut points)`` from one approximate-quantile pass.

    Only ``splits + 1`` numbers reach the driver, whatever the window's size.
    """
    fractions = [i / splits for i in range(1, splits)]
    row = window.where(F.col(split_col).isNotNull()).agg(
        F.min(split_col).alias("lo"),
        F.max(split_col).alias("hi"),
        F.percentile_approx(split_col, fractions, accuracy).alias("q"),
    ).first()
    if row is None or row["lo"] is None:
        return None, None, []
    return row["lo"], row["hi"], list(row["q"] or [])


def balanced_splits(
    spark: SparkSession, window: DataFrame, split_col: str, splits: int = 8
) -> DataFrame:
    """``splits`` ranges ``[lower, upper)`` covering the window, with exact row counts.

    Split ``i`` takes the rows from cut point ``i - 1`` up to cut point ``i``;
    the first starts at the smallest value and the last ends one past the
    largest, so together they cover every non-NULL row exactly once.
    """
    lo, hi, cuts = balanced_cut_points(window, split_col, splits)
    schema = T.StructType(
        [
            T.StructField("split", T.IntegerType()),
            T.StructField("lower", T.LongType()),
            T.StructField("upper", T.LongType()),
        ]
    )
    if lo is None:
        ranges = spark.createDataFrame([(i + 1, None, None) for i in range(splits)], schema)
        return ranges.withColumn("rows", F.lit(0).cast("bigint"))
    edges = [int(lo)] + [max(int(lo), min(int(c), int(hi) + 1)) for c in cuts] + [int(hi) + 1]
    for i in range(1, len(edges)):
        edges[i] = max(edges[i], edges[i - 1])
    ranges = spark.createDataFrame(
        [(i + 1, edges[i], edges[i + 1]) for i in range(splits)], schema
    )
    col = F.col(split_col)
    split_of = F.lit(1)
    for c in edges[1:-1]:
        split_of = split_of + (col >= F.lit(c)).cast("int")
    counts = (
        window.where(col.isNotNull())
        .groupBy(split_of.cast("int").alias("split"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        ranges.join(counts, "split", "left")
        .select("split", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )
