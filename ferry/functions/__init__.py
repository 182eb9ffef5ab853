"""Column expressions used by the operators; all run inside Spark's codegen."""

from ferry.functions.names import target_name
from ferry.functions.time import (
    as_date,
    day_start,
    half_open_window,
    history_window,
    legacy_day_window,
    legacy_history_window,
)
from ferry.functions.types import mysql_to_spark_type

__all__ = [
    "as_date",
    "day_start",
    "half_open_window",
    "history_window",
    "mysql_to_spark_type",
    "legacy_day_window",
    "legacy_history_window",
    "target_name",
]
