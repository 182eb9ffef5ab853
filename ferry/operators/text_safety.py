"""String values that a ``\\x01``-delimited text table cannot hold.

A text table ends a record at a line break, ends a field at ``\\x01`` and
reads the two characters ``\\N`` as NULL.  Such values must be found, and the
rows holding them diverted, before loading into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

# The reasons a value is unsafe, with the test for each.
_REASONS = (
    ("line_break", lambda c: c.contains("\n") | c.contains("\r")),
    ("delimiter", lambda c: c.contains("\u0001")),
    ("null_marker", lambda c: c == NULL_MARKER),
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _problems(columns: Sequence[str]) -> Column:
    """An array of ``(column_name, reason)`` structs, one per problem found."""
    items = []
    for name in columns:
        c = F.col(f"`{name}`")
        for reason, test in _REASONS:
            items.append(
                F.when(
                    test(c),
                    F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")),
                )
            )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def find_text_unsafe_values(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(key, column_name, reason)`` found; one pass, no shuffle."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.select(key, F.explode(_problems(cols)).alias("p")).select(
        key, "p.column_name", "p.reason"
    )


def split_text_safe(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(safe rows, diverted rows with a reason column)`` for a text target."""
    cols = list(columns) if columns is not None else string_columns(df)
    problems = _problems(cols)
    flagged = df.withColumn("_problems", problems)
    safe = flagged.where(F.size("_problems") == 0).drop("_problems")
    diverted = flagged.where(F.size("_problems") > 0).select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.array_join(
            F.transform("_problems", lambda p: F.concat(p["column_name"], F.lit(":"), p["reason"])), ","
        ).alias("divert_reason"),
    )
    return safe, diverted


def observe_unsafe(df: DataFrame, columns: Sequence[str] | None = None):
    """``(safe rows, observation)``: the observation counts diverted rows as the safe rows are written.

    One pass over the data serves both; ``observation.get["diverted"]`` is
    available once the safe rows have been written.
    """
    import uuid

    from pyspark.sql import Observation

    cols = list(columns) if columns is not None else string_columns(df)
    obs = Observation(f"unsafe_{uuid.uuid4().hex[:12]}")
    flagged = df.withColumn("_unsafe", F.size(_problems(cols)) > 0).observe(
        obs, F.count(F.when(F.col("_unsafe"), F.lit(1))).alias("diverted")
    )
    return flagged.where(~F.col("_unsafe")).drop("_unsafe"), obs
