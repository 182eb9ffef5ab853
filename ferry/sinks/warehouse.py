"""Warehouse tables: catalog tables with the source's columns plus a batch column.

Every table is partitioned by ``load_batch`` and each load writes exactly one
batch with a static ``INSERT OVERWRITE ... PARTITION (load_batch = ...)``.
Writing a batch again replaces it (and clears it when the new batch is empty),
so a retried load never duplicates rows, while other batches stay untouched.
A batch is named after where its window starts: ``initial`` for the history
load, else the ISO date of its first day.  That name does not change until the
load is recorded in the ledger, so a retry on a later day with a wider window
still replaces the same batch.

What a table is made of (its columns, its format and which batches were merged)
is also kept in small files under ``_tables``, so that a session with a new
catalog finds every table as it was left and not as the source looks today.

Tables live in one database per warehouse, located under the warehouse root,
so several warehouses (and repeated test runs) never share table names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.types import holds_every_value
from ferry.session import path_exists, read_or_empty, read_small_files, write_new_file
from ferry.sinks.delimited import parse_plain_lines, plain_lines

BATCH_COLUMN = "load_batch"

# The batch of a table's history load; incremental batches are ISO dates.
INITIAL_BATCH = "initial"

# Batches that hold the rows of several others start with this.
MERGED_PREFIX = "merged-"

FIRST_LOAD_SCHEMA = "run_id string, recorded boolean"

# Options of the delimited text format of warehouse tables: \x01 between
# fields, \N for NULL, microsecond timestamps, blanks kept as they are.
TEXT_TABLE_OPTIONS = {
    "sep": "\u0001",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class SchemaMismatch(ValueError):
    """The source's columns differ from the target's by name or type."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_differences(target: T.StructType, source: T.StructType) -> list[str]:
    """Human-readable differences: columns added, dropped or retyped in the source."""
    tgt = {f.name: f.dataType for f in target.fields}
    src = {f.name: f.dataType for f in source.fields}
    out = []
    for name, dtype in src.items():
        if name not in tgt:
            out.append(f"column {name} {dtype.simpleString()} is new in the source")
        elif tgt[name] != dtype:
            out.append(
                f"column {name} is {dtype.simpleString()} in the source but "
                f"{tgt[name].simpleString()} in the target"
            )
    for name in tgt:
        if name not in src:
            out.append(f"column {name} is missing from the source")
    return out


class Warehouse:
    """Catalog tables under ``root``, in database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"wh_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_q(self.database)} LOCATION {_sql_str(self.root)}"
        )

    def qualified(self, table: str) -> str:
        return f"{_q(self.database)}.{_q(table)}"

    def exists(self, table: str) -> bool:
        """Whether the warehouse has the table, in this catalog or left by a session with another one."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            return True
        noted = self._noted(table)
        if noted:
            self._register(table, T.StructType.fromJson(noted["schema"]), noted["format"])
        return bool(noted)

    def _noted(self, table: str) -> dict:
        """What was last noted about the table; nothing if it is unknown."""
        files = read_small_files(self.spark, f"{self.root}/_tables/{table}")
        for name in sorted(files, reverse=True):
            try:
                return {**json.loads(files[name]), "number": int(name.split(".")[0])}
            except ValueError:  # its writer stopped halfway
                continue
        return {}

    def _note(self, table: str, **changes) -> None:
        noted = self._noted(table)
        number = noted.pop("number", 0) + 1
        while path_exists(self.spark, f"{self.root}/_tables/{table}/{number:08d}.json"):
            number += 1
        write_new_file(self.spark, f"{self.root}/_tables/{table}/{number:08d}.json", json.dumps(noted | changes))

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self, table: str, schema: T.StructType, fmt: str = "parquet") -> bool:
        """Create an empty target with ``schema``'s columns; True if it was created.

        If the table exists with the same columns nothing changes; if its
        columns differ, ``SchemaMismatch`` is raised and nothing changes.
        """
        if self.exists(table):
            diffs = schema_differences(self.columns(table), schema)
            if diffs:
                raise SchemaMismatch("; ".join(diffs))
            return False
        if fmt not in ("parquet", "text", "plain"):
            raise ValueError(f"unknown table format {fmt}")
        self._note(table, format=fmt, schema=schema.jsonValue())
        self._register(table, schema, fmt)
        return True

    def _register(self, table: str, schema: T.StructType, fmt: str) -> None:
        """Enter the table and the batches its folder holds into the catalog."""
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        using = "USING parquet"
        if fmt == "text":
            opts = ", ".join(f"{_sql_str(k)} = {_sql_str(v)}" for k, v in TEXT_TABLE_OPTIONS.items())
            using = f"USING csv OPTIONS ({opts})"
        elif fmt == "plain":
            cols, using = "line STRING", "USING text"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({cols}, {_q(BATCH_COLUMN)} STRING) "
            f"{using} PARTITIONED BY ({_q(BATCH_COLUMN)}) "
            f"LOCATION {_sql_str(self.location(table))}"
        )
        if path_exists(self.spark, self.location(table)):
            self.spark.catalog.recoverPartitions(self.qualified(table))
            self.settle_merges(table)

    def columns(self, table: str) -> T.StructType:
        """The target's data columns, without the batch column."""
        if self._is_plain(table):
            return T.StructType.fromJson(self._noted(table)["schema"])
        schema = self.spark.table(self.qualified(table)).schema
        return T.StructType([f for f in schema.fields if f.name != BATCH_COLUMN])

    def _is_plain(self, table: str) -> bool:
        return self.spark.table(self.qualified(table)).columns == ["line", BATCH_COLUMN]

    def describe(self, table: str) -> DataFrame:
        """The target's data columns: ``position, column_name, data_type`` (Spark SQL names)."""
        rows = [
            (i + 1, f.name, f.dataType.simpleString().upper())
            for i, f in enumerate(self.columns(table).fields)
        ]
        return self.spark.createDataFrame(rows, "position int, column_name string, data_type string")

    def batches(self, table: str) -> list[str]:
        """Names of the batches the table holds (catalog metadata, no data scan)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        prefix = BATCH_COLUMN + "="
        return [r[0][len(prefix):] if r[0].startswith(prefix) else r[0] for r in rows]

    def has_rows(self, table: str, batches: list[str] | None = None) -> bool:
        """Whether the table (or the given batches) holds at least one row."""
        df = self.spark.table(self.qualified(table))
        if batches is not None:
            df = df.where(F.col(BATCH_COLUMN).isin(*batches))
        return bool(df.limit(1).count())

    def write_batch(self, table: str, df: DataFrame, batch: str) -> int:
        """Replace batch ``batch`` of ``table`` with ``df``'s rows; returns the row count.

        Columns are matched by name and must agree in type with the target, else
        ``SchemaMismatch`` is raised before anything is written.  The row count
        is observed while the rows are written, so the data is read only once.
        """
        target = self.columns(table)
        diffs = schema_differences(target, df.schema)
        if diffs:
            raise SchemaMismatch("; ".join(diffs))
        obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        rows = df.select([F.col(_q(f.name)) for f in target.fields])
        rows = plain_lines(rows) if self._is_plain(table) else rows
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(table)} "
            f"PARTITION ({_q(BATCH_COLUMN)} = {_sql_str(batch)}) SELECT * FROM {{src}}",
            src=observed,
        )
        return int(obs.get.get("rows", 0))

    def rewrite_batches(self, table: str, df: DataFrame) -> None:
        """Replace every batch that ``df``, which has the batch column too, holds rows of.

        ``df`` may read the table itself.  Its files are written in full before
        they take the place of the old ones, so a job that fails changes nothing.
        """
        columns = [*(f.name for f in self.columns(table).fields), BATCH_COLUMN]
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        # Spark lets an insert read its own target only in this mode, and takes it from the session alone.
        self.spark.conf.set(mode, "dynamic")
        try:
            rows = df.select([F.col(_q(c)) for c in columns]).hint("rebalance", BATCH_COLUMN)
            rows.write.mode("overwrite").insertInto(self.qualified(table))
        finally:
            self.spark.conf.set(mode, before)

    def adopt_columns(self, table: str, schema: T.StructType) -> list[str]:
        """Add the columns of ``schema`` that the target lacks; returns their names.

        Rows loaded before have NULL there.  If any other column differs,
        ``SchemaMismatch`` is raised and nothing changes.  Text targets are
        refused, since their fields are told apart by position.
        """
        target = self.columns(table)
        new = [f for f in schema.fields if f.name not in target.names]
        diffs = schema_differences(T.StructType([*target.fields, *new]), schema)
        if diffs:
            raise SchemaMismatch("; ".join(diffs))
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        if new and details.where("col_name = 'Provider'").first()["data_type"].lower() != "parquet":
            raise SchemaMismatch(f"text target {table} cannot take new columns")
        if new:
            self._note(table, schema=T.StructType([*target.fields, *new]).jsonValue())
            added = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({added})")
        return [f.name for f in new]

    def widen_columns(self, table: str, schema: T.StructType) -> list[str]:
        """Give columns the wider types they have in ``schema``; returns their names.

        Rows loaded before keep their values and are read with the new types.  If
        a type would lose values, or columns differ otherwise, ``SchemaMismatch``
        is raised and nothing changes.
        """
        source = {f.name: f.dataType for f in schema.fields}
        target = self.columns(table)
        wider = [
            T.StructField(f.name, source[f.name]) if f.name in source and holds_every_value(source[f.name], f.dataType) else f
            for f in target.fields
        ]
        diffs = schema_differences(T.StructType(wider), schema)
        if diffs:
            raise SchemaMismatch("; ".join(diffs))
        changed = [new.name for old, new in zip(target.fields, wider) if old.dataType != new.dataType]
        if changed:
            self._note(table, schema=T.StructType(wider).jsonValue())
            # The files stay where they are; only the catalog's entry is made anew.
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            self.exists(table)
        return changed

    # -- merged batches ---------------------------------------------------------------

    def merge_batches(self, table: str, batches: list[str]) -> str:
        """Store the rows of ``batches`` as one batch in one file and read them from there; returns its name.

        The new batch is written where nobody reads yet, then noted, then the
        catalog follows.  If that stops halfway, ``settle_merges`` ends it or leaves
        the old batches in force.  Their files are kept, see ``unused_batches``.
        """
        name = f"{MERGED_PREFIX}{min(batches)}-{uuid.uuid4().hex[:8]}"
        rows = self.spark.table(self.qualified(table)).where(F.col(BATCH_COLUMN).isin(*batches)).drop(BATCH_COLUMN)
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        if details.where("col_name = 'Provider'").first()["data_type"].lower() != "parquet":
            raise ValueError(f"only Parquet targets can be merged, not {table}")
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.location(table)}/{BATCH_COLUMN}={name}")
        self._note(table, merged={**self._noted(table).get("merged", {}), name: sorted(batches)})
        self.settle_merges(table)
        return name

    def settle_merges(self, table: str) -> None:
        """Let the catalog read each merged batch and none of those it replaced."""
        merged, held = self._noted(table).get("merged", {}), set(self.batches(table))
        gone = set(self.unused_batches(table))
        spec = lambda name: f"PARTITION ({_q(BATCH_COLUMN)} = {_sql_str(name)})"
        stale = [name for name in held if name in gone or (name.startswith(MERGED_PREFIX) and name not in merged)]
        if stale:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP {', '.join(map(spec, sorted(stale)))}")
        missing = set(merged) - held - gone
        if missing:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {' '.join(map(spec, sorted(missing)))}")

    def unused_batches(self, table: str) -> list[str]:
        """Batches whose rows a merged one holds now.  Their folders can be deleted once no reader needs them."""
        return sorted({old for olds in self._noted(table).get("merged", {}).values() for old in olds})

    def batch_sizes(self, table: str) -> dict[str, int]:
        """Bytes of each batch's files."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        found = {}
        for batch in self.batches(table):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.location(table)}/{BATCH_COLUMN}={batch}")
            found[batch] = path.getFileSystem(conf).getContentSummary(path).getLength()
        return found

    def read(self, table: str, with_batch: bool = False) -> DataFrame:
        df = self.spark.table(self.qualified(table))
        if df.columns == ["line", BATCH_COLUMN]:
            df = parse_plain_lines(df, self.columns(table))
        return df if with_batch else df.drop(BATCH_COLUMN)

    def note_first_load(self, table: str, run_id: str, recorded: bool) -> None:
        """Keep on file that a first load of ``table`` starts, or that the ledger has its outcome."""
        row = self.spark.createDataFrame([(run_id, recorded)], FIRST_LOAD_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_first_loads/{table}")

    def has_unrecorded_load(self, table: str) -> bool:
        """Whether a first load of ``table`` started whose outcome never reached the ledger."""
        noted = read_or_empty(self.spark, f"{self.root}/_first_loads/{table}", T._parse_datatype_string(FIRST_LOAD_SCHEMA))
        runs = noted.groupBy("run_id").agg(F.max("recorded").alias("recorded"))
        return not runs.where("not recorded").isEmpty() and runs.where("recorded").isEmpty()
