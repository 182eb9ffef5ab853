"""A relational source read over JDBC.

Credentials travel as JDBC properties, never inside the URL or a command line,
and the caller owns the URL (TLS settings included).  Filters on the returned
DataFrame are pushed into each split's ``WHERE`` clause by Spark's JDBC reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.base import SourceReadError, SourceUnavailable, clean_error

# Table listings per database product: (query, name column, type column).
_LISTINGS = {
    "mysql": (
        "SELECT table_name AS source_table, table_type FROM information_schema.tables "
        "WHERE table_schema = DATABASE()",
    ),
    "derby": (
        "SELECT t.tablename AS source_table, "
        "CASE t.tabletype WHEN 'V' THEN 'VIEW' ELSE 'BASE TABLE' END AS table_type "
        "FROM sys.systables t JOIN sys.sysschemas s ON t.schemaid = s.schemaid "
        "WHERE t.tabletype IN ('T', 'V') AND s.schemaname = CURRENT SCHEMA",
    ),
}


class JdbcSource:
    """Tables of one database reached through ``url``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        product: str | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.product = product or _product_of(url)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader

    def list_tables(self) -> DataFrame:
        try:
            (query,) = _LISTINGS[self.product]
        except KeyError as exc:
            raise SourceUnavailable(f"no table listing for {self.product}") from exc
        try:
            df = self._reader().option("query", query).load()
        except Exception as exc:
            raise SourceUnavailable(clean_error(exc)) from exc
        cols = {c.lower(): c for c in df.columns}
        return df.select(
            F.col(cols["source_table"]).cast("string").alias("source_table"),
            F.col(cols["table_type"]).cast("string").alias("table_type"),
        )

    def table(self, name: str) -> DataFrame:
        try:
            return self._reader().option("dbtable", _quote(name, self.product)).load()
        except Exception as exc:
            raise SourceReadError(clean_error(exc)) from exc

    def scan(
        self,
        name: str,
        where: Column | None = None,
        split_column: str | None = None,
        num_splits: int = 1,
    ) -> DataFrame:
        """Rows matching ``where`` in ``num_splits`` JDBC connections.

        The split column's bounds are computed inside the window (one small
        aggregate the database answers), so a day's rows are spread over all
        splits instead of landing in the last one.  Numeric columns use
        Spark's own strides; time and date columns get equal time strides as
        explicit predicates.  Either way the first split also takes NULLs and
        the end splits are open, so every row is read exactly once.
        """
        base = self.table(name)
        window = base.where(where) if where is not None else base
        if not split_column or num_splits <= 1:
            return window
        bounds = window.agg(F.min(split_column).alias("lo"), F.max(split_column).alias("hi")).first()
        if bounds is None or bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
            return window
        lo, hi = bounds["lo"], bounds["hi"]
        dtype = base.schema[split_column].dataType
        if isinstance(dtype, T.NumericType):
            df = (
                self._reader()
                .option("dbtable", _quote(name, self.product))
                .option("partitionColumn", split_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", str(num_splits))
                .load()
            )
        elif isinstance(lo, (dt.date, dt.datetime)):
            column = _quote(split_column, self.product)
            cuts = [lo + (hi - lo) * i / num_splits for i in range(1, num_splits)]
            cuts = sorted(set(cuts))
            preds = [f"{column} < {_literal(cuts[0])} OR {column} IS NULL"]
            preds += [f"{column} >= {_literal(a)} AND {column} < {_literal(b)}" for a, b in zip(cuts, cuts[1:])]
            preds.append(f"{column} >= {_literal(cuts[-1])}")
            props = dict(self.properties)
            df = self.spark.read.jdbc(self.url, _quote(name, self.product), predicates=preds, properties=props)
        else:
            # No stride exists for other types (text keys): one connection.
            return window
        return df.where(where) if where is not None else df


def _literal(value) -> str:
    """A JDBC escape literal, understood by every JDBC driver."""
    if isinstance(value, dt.datetime):
        return "{ts '" + value.isoformat(sep=" ", timespec="microseconds") + "'}"
    if isinstance(value, dt.date):
        return "{d '" + value.isoformat() + "'}"
    return str(value)


def _product_of(url: str) -> str:
    parts = url.split(":")
    return parts[1].lower() if len(parts) > 1 else "unknown"


def _quote(name: str, product: str) -> str:
    if product == "mysql":
        return "`" + name.replace("`", "``") + "`"
    return '"' + name.replace('"', '""') + '"'
