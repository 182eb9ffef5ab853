"""Land rows as \\x01-separated text that reads back to the same rows.

Plain delimited text loses data: embedded line breaks split records, the
default timestamp format drops microseconds and NULL cannot be told from text.
The options below make the encoding exact: every field is quoted, so
separators, quotes and line breaks inside values survive; NULL is written as
the bare marker ``\\N`` and timestamps keep six fraction digits.  A string that
starts with a backslash gets one more backslash in front when written, and
loses it when read, so the text ``\\N`` stays distinct from NULL.  Column types
the text format cannot hold (binary, arrays, maps, structs) fail the write
instead of being changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

# Options used on both write and read; together they round-trip every value
# except a string equal to the NULL marker.
DELIMITED_OPTIONS = {
    "sep": "\u0001",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

FILE_RECORDS = 1_000_000


def run_stamp(now: dt.datetime | None = None) -> str:
    """A run folder name: ``yyMMddHHmmss`` of the start time plus a unique suffix."""
    now = now or dt.datetime.now()
    return f"{now:%y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"


def _escape_strings(df: DataFrame) -> DataFrame:
    """Double a leading backslash in every string value (reversible)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def _unescape_strings(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.startswith("\\"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


_UNSUPPORTED = (T.BinaryType, T.ArrayType, T.MapType, T.StructType)


def write_delimited(df: DataFrame, base_dir: str, stamp: str, table: str) -> str:
    """Write ``df`` under ``<base_dir>/<stamp>/<table>`` and return that path.

    The folder must not exist yet, so a run never mixes its files with another's.
    """
    bad = [f.name for f in df.schema.fields if isinstance(f.dataType, _UNSUPPORTED)]
    if bad:
        raise TypeError(f"delimited text cannot hold columns {', '.join(bad)}")
    path = f"{base_dir.rstrip('/')}/{stamp}/{table}"
    # A file with line breaks in its values is read by one task, so none may grow too long.
    writer = _escape_strings(df).write.mode("errorifexists").option("maxRecordsPerFile", FILE_RECORDS)
    for k, v in DELIMITED_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_delimited`` back with the given schema."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for k, v in DELIMITED_OPTIONS.items():
        reader = reader.option(k, v)
    return _unescape_strings(reader.csv(path))


def plain_lines(df: DataFrame) -> DataFrame:
    """Each row as one ``line``: its values joined by ``\\x01`` with no quoting or escaping, NULL as ``\\N``.

    Times have six fraction digits.  Text is kept as it is, so rows with values
    that break such a line must be set aside first (``split_text_safe``).
    """
    bad = [f.name for f in df.schema.fields if isinstance(f.dataType, _UNSUPPORTED)]
    if bad:
        raise TypeError(f"delimited text cannot hold columns {', '.join(bad)}")
    values = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        values.append(F.coalesce(value.cast("string"), F.lit(NULL_MARKER)))
    return df.select(F.concat_ws(DELIMITED_OPTIONS["sep"], *values).alias("line"))


def parse_plain_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that ``plain_lines`` wrote, typed by ``schema``; other columns than ``line`` are kept."""
    parts = F.split("line", DELIMITED_OPTIONS["sep"], -1)
    values = [
        F.when(F.get(parts, F.lit(i)) != NULL_MARKER, F.get(parts, F.lit(i))).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.select(*values, *[F.col(f"`{name}`") for name in lines.columns if name != "line"])
