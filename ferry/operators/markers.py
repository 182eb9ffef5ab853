"""The old loader's state files: ``<table>.hive`` (created flag) and ``<table>.date``.

These files let the new loader take over from the old one, and the reverse
(``ferry.operators.ledger.marker_files_from_ledger``).  Contents are trimmed of
spaces, tabs, ``\\r`` and ``\\n``; dates are ``year-month-day`` with a
four-digit year and one- or two-digit month and day, and impossible dates such
as ``2024-01-32`` count as no date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.time import DateLike, as_date
from ferry.schemas import MODE_INCREMENTAL, MODE_INITIAL, MODE_SKIP

_TRIM = "^[ \t\r\n]+|[ \t\r\n]+\\z"
_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _trimmed(col: str) -> Column:
    return F.regexp_replace(F.col(col), _TRIM, "")


def _parse_day(text: Column) -> Column:
    """A real calendar date from ``y-m-d`` text, else NULL (no exception)."""
    y = F.regexp_extract(text, _DATE, 1)
    m = F.regexp_extract(text, _DATE, 2)
    d = F.regexp_extract(text, _DATE, 3)
    built = F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(_DATE), built.cast("date"))


def import_marker_state(markers: DataFrame) -> DataFrame:
    """Per table with a ``.hive`` or ``.date`` file: ``source_table, created, watermark``."""
    files = markers.select(
        "file_name",
        _trimmed("content").alias("text"),
        F.regexp_extract("file_name", r"^(.*)\.(hive|date)$", 1).alias("table"),
        F.regexp_extract("file_name", r"^(.*)\.(hive|date)$", 2).alias("kind"),
    ).where((F.col("kind") != "") & (F.col("table") != ""))
    return files.groupBy(F.col("table").alias("source_table")).agg(
        F.max(F.when(F.col("kind") == "hive", F.col("text") == "1")).alias("_flag"),
        F.max(F.when(F.col("kind") == "date", _parse_day(F.col("text")))).alias("watermark"),
        F.max((F.col("kind") == "hive").cast("int")).alias("has_flag"),
    ).select(
        "source_table",
        F.coalesce(F.col("_flag"), F.lit(False)).alias("created"),
        "watermark",
        (F.col("has_flag") == 1).alias("has_flag"),
    )


def due_loads_from_markers(markers: DataFrame, run_date: DateLike) -> DataFrame:
    """The old loader's decision per table with a flag file.

    Flag not ``1``: initial load through yesterday.  Flag ``1`` with a date on
    or after yesterday: skip.  Flag ``1`` with an earlier date: the days after
    it through yesterday.  Flag ``1`` without a valid date: ``bad_state``.
    """
    yesterday = F.date_sub(F.lit(as_date(run_date).isoformat()).cast("date"), 1)
    state = import_marker_state(markers).where("has_flag")
    mode = (
        F.when(~F.col("created"), F.lit(MODE_INITIAL))
        .when(F.col("watermark").isNull(), F.lit(None).cast("string"))
        .when(F.col("watermark") >= yesterday, F.lit(MODE_SKIP))
        .otherwise(F.lit(MODE_INCREMENTAL))
    )
    return state.withColumn("mode", mode).select(
        "source_table",
        "mode",
        F.when(F.col("mode") == MODE_INCREMENTAL, F.date_add("watermark", 1)).alias("first_day"),
        F.when(F.col("mode").isin(MODE_INITIAL, MODE_INCREMENTAL), yesterday).alias("last_day"),
        F.when(F.col("mode").isNull(), F.lit("bad_state")).otherwise(F.lit("ok")).alias("state"),
    )
