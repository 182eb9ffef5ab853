"""The load ledger: one append-only row per table per run.

It replaces the old loader's flag/date files and log files.  Watermarks are an
aggregate over it (``ferry.operators.ledger.load_watermarks``), so a failed or
skipped run can never move one.  Rows are appended after each table, not at the
end of the run, so a crash loses at most the table in flight; that table's
batch name is unchanged until its row lands, so its retry replaces it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, STATUS_LOADED
from ferry.session import file_names, read_or_empty, read_small_files, write_new_file

# Appended files that are merged into one.
MERGE_FILES = 32

KEYS_SCHEMA = "run_id string, source_table string, highest_key long"


class Ledger:
    """Ledger rows stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """All rows so far; a ledger nothing was appended to yet is empty."""
        merged = self._merged()
        if not merged:
            return read_or_empty(self.spark, self.path, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(merged["rows"], *self._later_files(merged))

    def _merged(self) -> dict:
        """The latest merge: a folder with ``rows`` and the ``files`` they came from; nothing before the first."""
        notes = read_small_files(self.spark, f"{self.path}_merged/notes")
        for name in sorted(notes, reverse=True):
            try:
                return json.loads(notes[name])
            except ValueError:  # its writer stopped halfway
                continue
        return {}

    def _later_files(self, merged: dict) -> list[str]:
        """Files that were appended since the merge."""
        known = set(merged.get("files", ()))
        return [f"{self.path}/{name}" for name in file_names(self.spark, self.path) if name.endswith(".parquet") and name not in known]

    def _merge_files(self) -> None:
        """Copy the rows of many small files into one, so that a run's planning reads few, however old the ledger is.

        Files stay where they are, for streams that follow them.  Rows that others
        append meanwhile are read as later files.
        """
        merged = self._merged()
        later = self._later_files(merged)
        if len(later) < MERGE_FILES:
            return
        stamp = f"{len(merged.get('files', ())) + len(later):010d}-{uuid.uuid4().hex[:8]}"
        rows = f"{self.path}_merged/{stamp}"
        held = [merged["rows"]] if merged else []
        self.spark.read.schema(LEDGER_SCHEMA).parquet(*held, *later).coalesce(1).write.parquet(rows)
        files = [*merged.get("files", ()), *(path.rsplit("/", 1)[1] for path in later)]
        write_new_file(self.spark, f"{self.path}_merged/notes/{stamp}.json", json.dumps({"rows": rows, "files": files}))

    def append_rows(self, rows: Iterable[Mapping]) -> DataFrame:
        """Append ledger rows given as mappings; returns them as a DataFrame."""
        df = self.spark.createDataFrame(
            [tuple(r.get(c) for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA
        )
        self.append(df)
        return df

    def append(self, df: DataFrame) -> None:
        df.select(*LEDGER_COLUMNS).coalesce(1).write.mode("append").parquet(self.path)
        self._merge_files()

    def note_key(self, run_id: str, source_table: str, highest_key: int | None) -> None:
        """Keep the highest key that a load saw.  It counts once the load itself is recorded."""
        row = self.spark.createDataFrame([(run_id, source_table, highest_key)], KEYS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}_keys")

    def highest_keys(self) -> DataFrame:
        """``run_id, source_table, highest_key`` of each recorded load that noted one."""
        noted = read_or_empty(self.spark, f"{self.path}_keys", T._parse_datatype_string(KEYS_SCHEMA)).distinct()
        loaded = self.read().where(F.col("status") == STATUS_LOADED).select("run_id", "source_table").distinct()
        return noted.join(loaded, ["run_id", "source_table"])

    def highest_key(self, source_table: str) -> int | None:
        return self.highest_keys().where(F.col("source_table") == source_table).agg(F.max("highest_key")).first()[0]
