"""A source stored as one Parquet table per source table in a folder."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ferry.sources.base import SourceReadError, SourceUnavailable, balanced_bounds, split_predicates


class ParquetSource:
    """Tables at ``<base_dir>/<name>.parquet``.

    The table listing comes from ``catalog`` (a DataFrame with ``table_name``
    and ``table_type``, or already ``source_table``/``table_type``); without
    one, the listing is read from ``<base_dir>/<catalog_table>.parquet``.  A
    listed table without a readable file raises ``SourceReadError`` when read.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalog: DataFrame | None = None,
        catalog_table: str = "src_catalog",
    ) -> None:
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._catalog = catalog
        self.catalog_table = catalog_table

    def _path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def list_tables(self) -> DataFrame:
        cat = self._catalog
        if cat is None:
            try:
                cat = self.spark.read.parquet(self._path(self.catalog_table))
            except AnalysisException as exc:
                raise SourceUnavailable(f"the source cannot list its tables ({_error_class(exc)})") from exc
        if "source_table" not in cat.columns:
            cat = cat.withColumnRenamed("table_name", "source_table")
        if "table_type" not in cat.columns:
            cat = cat.withColumn("table_type", F.lit("BASE TABLE"))
        return cat.select("source_table", "table_type")

    def table(self, name: str) -> DataFrame:
        path = self._path(name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            raise SourceReadError(f"rows of {name} cannot be read ({_error_class(exc)})") from exc

    def scan(
        self,
        name: str,
        where: Column | None = None,
        split_column: str | None = None,
        num_splits: int = 1,
    ) -> DataFrame:
        """Rows matching ``where``; with a split column, one bounded read per split.

        Without a split column the table is read once and its rows are spread
        evenly over the splits.

        Each split is its own filtered scan whose range predicate reaches the
        Parquet reader, so row groups outside the split are skipped when the
        files are clustered on the split column.  Cut points are computed
        inside the window, so a one-day window is divided evenly even when the
        key grows with time.
        """
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        if num_splits <= 1:
            return df
        if not split_column:
            return df.repartition(num_splits)
        bounds = balanced_bounds(df, split_column, num_splits)
        parts = [df.where(p) for p in split_predicates(split_column, bounds)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionAll(p)
        return out


def _error_class(exc: BaseException) -> str:
    """The error's class name (e.g. ``PATH_NOT_FOUND``), without paths or values."""
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    try:
        value = cond() if cond else None
    except Exception:
        value = None
    return value or type(exc).__name__

