"""MySQL column types as the Spark types their warehouse copies get.

The mapping follows Spark's JDBC dialect for MySQL: display widths are ignored,
``tinyint(1)`` and ``bit(1)`` are booleans, unsigned integers widen, zoneless
``datetime`` becomes ``TIMESTAMP_NTZ`` and ``timestamp`` stays zoned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mysql_to_spark_type(column_type: Column | str) -> Column:
    """Spark SQL type name for a MySQL column type text such as ``int(10) unsigned``."""
    raw = F.col(column_type) if isinstance(column_type, str) else column_type
    t = F.lower(F.trim(raw))
    base = F.regexp_extract(t, r"^([a-z]+)", 1)
    unsigned = t.contains("unsigned")
    width = F.regexp_extract(t, r"^[a-z]+\s*\(\s*(\d+)\s*\)", 1)
    precision = F.regexp_extract(t, r"^(?:decimal|numeric)\s*\(\s*(\d+)", 1)
    scale = F.regexp_extract(t, r"^(?:decimal|numeric)\s*\(\s*\d+\s*,\s*(\d+)\s*\)", 1)
    decimal = F.concat(
        F.lit("DECIMAL("),
        F.when(precision == "", F.lit("10")).otherwise(precision),
        F.lit(","),
        F.when(scale == "", F.lit("0")).otherwise(scale),
        F.lit(")"),
    )
    return (
        F.when((base == "tinyint") & (width == "1"), F.lit("BOOLEAN"))
        .when((base == "bit") & ((width == "1") | (width == "")), F.lit("BOOLEAN"))
        .when(base == "bit", F.lit("BINARY"))
        .when((base == "tinyint") & unsigned, F.lit("SMALLINT"))
        .when(base == "tinyint", F.lit("TINYINT"))
        .when((base == "smallint") & unsigned, F.lit("INT"))
        .when(base == "smallint", F.lit("SMALLINT"))
        .when(base.isin("mediumint", "int", "integer") & unsigned, F.lit("BIGINT"))
        .when(base.isin("mediumint", "int", "integer"), F.lit("INT"))
        .when((base == "bigint") & unsigned, F.lit("DECIMAL(20,0)"))
        .when(base == "bigint", F.lit("BIGINT"))
        .when(base == "float", F.lit("FLOAT"))
        .when(base.isin("double", "real"), F.lit("DOUBLE"))
        .when(base.isin("decimal", "numeric"), decimal)
        .when(
            base.isin("char", "varchar", "text", "tinytext", "mediumtext", "longtext", "json", "enum", "set"),
            F.lit("STRING"),
        )
        .when(
            base.isin("blob", "tinyblob", "mediumblob", "longblob", "binary", "varbinary"),
            F.lit("BINARY"),
        )
        .when(base == "date", F.lit("DATE"))
        .when(base == "datetime", F.lit("TIMESTAMP_NTZ"))
        .when(base == "timestamp", F.lit("TIMESTAMP"))
        .when(base == "year", F.lit("DATE"))
        .when(base == "time", F.lit("TIMESTAMP"))
    )


# Digits of each whole-number type, narrow to wide.
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def holds_every_value(wide: T.DataType, narrow: T.DataType) -> bool:
    """Whether each value of ``narrow`` has the same value in ``wide``, so that a column may grow into it."""
    if wide == narrow:
        return True
    if type(narrow) in _DIGITS:
        if type(wide) in _DIGITS:
            return _DIGITS[type(wide)] > _DIGITS[type(narrow)]
        if isinstance(wide, T.DecimalType):
            return wide.precision - wide.scale >= _DIGITS[type(narrow)]
        return isinstance(wide, T.DoubleType) and not isinstance(narrow, T.LongType)
    if isinstance(narrow, T.DecimalType) and isinstance(wide, T.DecimalType):
        return wide.scale >= narrow.scale and wide.precision - wide.scale >= narrow.precision - narrow.scale
    return isinstance(narrow, T.FloatType) and isinstance(wide, T.DoubleType)
