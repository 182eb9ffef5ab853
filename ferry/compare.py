"""Compare a job's result with a reference statement run in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as view ``<name>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.toLocalIterator())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the job's rows and the statement's (empty if equal)."""
    cols, expected = sql_rows(con, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns {df.columns} != {cols}")
        return problems
    got = rows_of(df)
    extra = got - expected
    missing = expected - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} extra, {sum(missing.values())} missing rows")
        for r in list(extra)[:limit]:
            problems.append(f"  extra   {r}")
        for r in list(missing)[:limit]:
            problems.append(f"  missing {r}")
    return problems
