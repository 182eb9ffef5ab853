"""Where source rows come from.

A source lists its tables and scans one table, optionally restricted to a load
window and divided into parallel splits.  ``JdbcSource`` reads a relational
database over JDBC; ``ParquetSource`` reads a folder holding one Parquet table
per source table plus a table listing, which is how an exported copy of a
database is usually shipped.
"""

from ferry.sources.base import (
    Source,
    SourceReadError,
    SourceUnavailable,
    split_predicates,
)
from ferry.sources.jdbc import JdbcSource
from ferry.sources.parquet import ParquetSource

__all__ = [
    "JdbcSource",
    "ParquetSource",
    "Source",
    "SourceReadError",
    "SourceUnavailable",
    "split_predicates",
]
