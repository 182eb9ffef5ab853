"""The daily sync: bring warehouse copies of source tables up to date.

For each requested table the sync checks that the source lists it, derives the
target name, reads the table's state from the ledger and then does one of:

* ``initial``: create the target from the source schema and load all history
  before the run date (batch ``initial``);
* ``incremental``: append the days after the watermark up to yesterday (batch
  named after the first day, so a retry replaces it);
* ``skip``: nothing, the day is already loaded.

Every successful load is appended to the ledger as soon as it finishes, so a
crash loses at most the table in flight, and that table's retry rewrites the
same batch; outcomes that wrote nothing are recorded together.  A failing
table never stops the others.  Table rows move from the
source scan to the target files inside one Spark stage each; only the list of
tables and their outcomes pass through the driver.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import SOURCE_PREFIX, TARGET_PREFIX, target_name_py
from ferry.functions.time import (
    DateLike,
    as_date,
    day_start,
    half_open_window,
    history_window,
    legacy_day_window,
    legacy_history_window,
)
from ferry.operators.ledger import due_loads, load_watermarks, run_alerts
from ferry.operators.manifests import manifest_names, read_manifest_files
from ferry.operators.text_safety import observe_unsafe, split_text_safe
from ferry.schemas import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    MODE_INCREMENTAL,
    MODE_INITIAL,
    MODE_SKIP,
    STATUS_ALREADY_LOADED,
    STATUS_CREATE_FAILED,
    STATUS_LOAD_FAILED,
    STATUS_LOADED,
    STATUS_MISSING_SOURCE,
    STATUS_SOURCE_ERROR,
)
from ferry.session import delete_new_folder, read_or_empty, shared_dir
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import BATCH_COLUMN, INITIAL_BATCH, SchemaMismatch, Warehouse
from ferry.sources.base import Source, SourceReadError, SourceUnavailable, clean_error


@dataclass
class SyncOptions:
    """How tables are loaded.

    ``legacy_windows`` reproduces the old loader: history through
    ``23:59:59`` of yesterday, then yesterday alone (``00:00:00`` to
    ``23:59:59``, both inclusive), even after missed runs.  The default is
    half-open windows from the day after the watermark, which lose no row.

    ``fmt`` is how new targets are stored: ``parquet``, ``text`` (delimited, with
    quotes where needed) or ``plain`` (delimited, never quoted, for readers that
    know no quotes).  Rows that text can't hold go to ``divert_folder``.  With
    ``widen_types`` a target takes on wider column types of the source.  Each run
    writes its alerts to ``alert_folder``, if one is named.

    ``late_key`` names a column that grows with every row inserted.  Each load then
    also brings the rows inserted since the last one, whatever day they are dated on.
    """

    time_col: str = "ctime"
    catch_up: bool = True
    legacy_windows: bool = False
    split_column: str | None = None
    num_splits: int = 1
    fmt: str = "parquet"
    source_prefix: str = SOURCE_PREFIX
    target_prefix: str = TARGET_PREFIX
    divert_folder: str | None = None
    widen_types: bool = False
    alert_folder: str | None = None
    late_key: str | None = None
    parallel_tables: int = 4
    split_columns: dict[str, str] = field(default_factory=dict)

    @property
    def effective_catch_up(self) -> bool:
        return self.catch_up and not self.legacy_windows


@dataclass
class LoadPlan:
    """One table's decision for one run (small; lives on the driver)."""

    source_table: str
    target_table: str
    exists: bool
    mode: str | None = None
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    source_error: str | None = None
    taken_by: str | None = None


@dataclass
class DaysAhead:
    """Days of one source table that several runs are to load, from ``first_day`` up to ``run_date``.

    They are read from the source together, when the first of them is due, and kept in ``folder``.
    """

    first_day: dt.date
    run_date: dt.date
    folder: str
    rows: DataFrame | None = None


def new_run_id(run_date: DateLike) -> str:
    return f"r{as_date(run_date):%Y%m%d}_{uuid.uuid4().hex[:10]}"


def _row(run_id: str, run_date: DateLike, plan: LoadPlan, status: str, rows=None, error=None) -> dict:
    keep_window = plan.mode in (MODE_INITIAL, MODE_INCREMENTAL)
    return {
        "run_id": run_id,
        "run_date": as_date(run_date),
        "source_table": plan.source_table,
        "target_table": plan.target_table,
        "mode": plan.mode,
        "status": status,
        "first_day": plan.first_day if keep_window else None,
        "last_day": plan.last_day if keep_window else None,
        "rows_loaded": rows,
        "error": error,
    }


def batch_name(plan: LoadPlan) -> str:
    """Batches are named after where their window starts, which a retry keeps."""
    return INITIAL_BATCH if plan.mode == MODE_INITIAL else plan.first_day.isoformat()


class Sync:
    """Runs loads from ``source`` into ``warehouse`` and records them in ``ledger``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        warehouse: Warehouse,
        ledger: Ledger,
        options: SyncOptions | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.warehouse = warehouse
        self.ledger = ledger
        self.options = options or SyncOptions()
        self._ledger_lock = threading.Lock()
        self._ahead: dict[str, DaysAhead] = {}

    # -- planning ---------------------------------------------------------------------

    def plan(self, names: Sequence[str], run_date: DateLike) -> list[LoadPlan]:
        """Decide every named table's load in one query: catalog check and ledger state together."""
        opts = self.options
        targets = {n: target_name_py(n, opts.source_prefix, opts.target_prefix) for n in names}
        if not names:
            return []
        try:
            listed = self.source.list_tables().select("source_table").distinct().withColumn("_listed", F.lit(True))
            # The catalog ignores case in table names.
            tables = self.spark.createDataFrame([(n, targets[n].lower()) for n in names], "source_table string, target string")
            ledger = self.ledger.read()
            owners = ledger.where(F.col("status") == STATUS_LOADED).groupBy(F.lower("target_table").alias("target"))
            owners = owners.agg(F.min("source_table").alias("_first"), F.max("source_table").alias("_last"))
            checked = tables.join(listed, "source_table", "left").join(owners, "target", "left")
            due = due_loads(checked, load_watermarks(ledger), run_date, opts.effective_catch_up)
            decided = {r["source_table"]: r for r in due.collect()}
        except SourceUnavailable as exc:
            return [LoadPlan(n, targets[n], False, source_error=clean_error(exc)) for n in names]
        plans = []
        for n in names:
            r = decided[n]
            p = LoadPlan(n, targets[n], bool(r["_listed"]))
            if p.exists:
                p.mode, p.first_day, p.last_day = r["mode"], r["first_day"], r["last_day"]
                p.taken_by = next((owner for owner in (r["_first"], r["_last"]) if owner not in (None, n)), None)
            plans.append(p)
        return plans

    # -- one table --------------------------------------------------------------------

    def execute(self, plan: LoadPlan, run_id: str, run_date: DateLike) -> dict:
        """Carry out one plan and return its ledger row, without recording it."""
        opts = self.options
        if plan.source_error is not None:
            return _row(run_id, run_date, plan, STATUS_SOURCE_ERROR, error=plan.source_error)
        if not plan.exists:
            return _row(run_id, run_date, plan, STATUS_MISSING_SOURCE, error="not listed by the source")
        if plan.mode == MODE_SKIP:
            return _row(run_id, run_date, plan, STATUS_ALREADY_LOADED)
        if plan.taken_by is not None:
            error = f"target {plan.target_table} holds the rows of {plan.taken_by}"
            return _row(run_id, run_date, plan, STATUS_LOAD_FAILED, error=error)
        try:
            probe = self.source.table(plan.source_table)
            where = window_condition(probe, plan, opts)
            if opts.late_key:
                highest = probe.agg(F.max(opts.late_key)).first()[0]
                where = self._with_late_rows(probe, plan, where, highest)
            rows = self._due_rows(probe, plan, where)
        except KeyError as exc:
            return _row(run_id, run_date, plan, STATUS_LOAD_FAILED, error=f"no time column {exc}")
        except SourceReadError as exc:
            failed = LoadPlan(plan.source_table, plan.target_table, plan.exists)
            return _row(run_id, run_date, failed, STATUS_SOURCE_ERROR, error=clean_error(exc))
        if plan.mode == MODE_INITIAL:
            try:
                self.warehouse.create(plan.target_table, probe.schema, opts.fmt)
            except Exception as exc:  # any catalog failure is this table's outcome
                return _row(run_id, run_date, plan, STATUS_CREATE_FAILED, error=clean_error(exc))
            held = self.warehouse.batches(plan.target_table)
            later = [b for b in held if b != INITIAL_BATCH]
            filled = bool(later) and self.warehouse.has_rows(plan.target_table, later)
            if not filled and INITIAL_BATCH in held and self.warehouse.has_rows(plan.target_table):
                # Only what a crashed first load left behind may be replaced.
                filled = not self.warehouse.has_unrecorded_load(plan.target_table)
            if filled:
                return _row(
                    run_id,
                    run_date,
                    plan,
                    STATUS_LOAD_FAILED,
                    error=f"target {plan.target_table} already holds loaded batches but the ledger has no load",
                )
            self.warehouse.note_first_load(plan.target_table, run_id, recorded=False)
        elif not self.warehouse.exists(plan.target_table):
            # State came from another warehouse (a ledger carried over): start the
            # target here; its earlier batches stay where they were loaded.
            try:
                self.warehouse.create(plan.target_table, probe.schema, opts.fmt)
            except Exception as exc:  # any catalog failure is this table's outcome
                return _row(run_id, run_date, plan, STATUS_CREATE_FAILED, error=clean_error(exc))
        try:
            if opts.widen_types:
                self.warehouse.widen_columns(plan.target_table, probe.schema)
            if opts.fmt != "parquet":
                # Both outputs come from one read, as a live source may change between two.
                shared_dir(self.spark)
                source_rows = rows.checkpoint()
                rows, unsafe = observe_unsafe(source_rows)
            count = self.warehouse.write_batch(plan.target_table, rows, batch_name(plan))
            if opts.fmt != "parquet" and unsafe.get.get("diverted", 0):
                folder = opts.divert_folder or f"{self.warehouse.root}/_diverted"
                _, diverted = split_text_safe(source_rows)
                diverted.write.mode("errorifexists").parquet(
                    f"{folder.rstrip('/')}/{plan.target_table}/{batch_name(plan)}/{run_id}"
                )
        except SchemaMismatch as exc:
            return _row(run_id, run_date, plan, STATUS_LOAD_FAILED, error=str(exc))
        except Exception as exc:  # a failed job is this table's outcome, not the run's
            return _row(run_id, run_date, plan, STATUS_LOAD_FAILED, error=clean_error(exc))
        if opts.late_key:
            with self._ledger_lock:
                self.ledger.note_key(run_id, plan.source_table, highest)
        return _row(run_id, run_date, plan, STATUS_LOADED, rows=count)

    def _due_rows(self, probe: DataFrame, plan: LoadPlan, where: Column) -> DataFrame:
        """The rows that ``plan`` loads, from the source or from the days that were read ahead."""
        ahead = self._ahead.get(plan.source_table)
        if ahead and plan.mode == MODE_INCREMENTAL and ahead.first_day <= plan.first_day:
            if ahead.rows is None:
                self._read_ahead(probe, plan.source_table, ahead)
            if ahead.rows is not None:
                days = F.col(BATCH_COLUMN).between(F.lit(plan.first_day), F.lit(plan.last_day))
                return ahead.rows.where(days & where).drop(BATCH_COLUMN)
        return self._scan(plan.source_table, where)

    def _scan(self, name: str, where: Column) -> DataFrame:
        split_col = self.options.split_columns.get(name, self.options.split_column)
        return self.source.scan(
            name,
            where=where,
            split_column=split_col,
            num_splits=self.options.num_splits if split_col else 1,
        )

    def _read_ahead(self, probe: DataFrame, name: str, ahead: DaysAhead) -> None:
        """Copy the days to their folder, each row with its day, by which a run skips most rows of other days.

        If that fails, every run reads the source itself and has its own outcome.
        """
        time_col = self.options.time_col
        window = half_open_window(time_col, ahead.first_day, ahead.run_date, probe.schema[time_col].dataType)
        try:
            # No source column has the batch column's name, or the target could not have been created.
            rows = self._scan(name, window).withColumn(BATCH_COLUMN, F.col(time_col).cast("date"))
            rows.write.parquet(ahead.folder)
            ahead.rows = self.spark.read.schema(rows.schema).parquet(ahead.folder)
        except Exception:
            del self._ahead[name]

    def _with_late_rows(self, probe: DataFrame, plan: LoadPlan, where: Column, highest: int | None) -> Column:
        """Add the rows above the highest key of the last load, and leave out those inserted after ``highest`` was read."""
        key = F.col(self.options.late_key)
        seen = self.ledger.highest_key(plan.source_table)
        if plan.mode == MODE_INCREMENTAL and seen is not None:
            due = day_start(plan.last_day + dt.timedelta(days=1), probe.schema[self.options.time_col].dataType)
            where = where | ((F.col(self.options.time_col) < due) & (key > seen))
        return where if highest is None else where & (key <= highest)

    def record(self, rows: Iterable[dict]) -> None:
        with self._ledger_lock:
            self.ledger.append_rows(list(rows))

    # -- entry points -----------------------------------------------------------------

    def sync_tables(self, names: Sequence[str], run_date: DateLike, run_id: str | None = None) -> DataFrame:
        """Sync every name (in order, repeats removed); returns the run's ledger rows."""
        run_id = run_id or new_run_id(run_date)
        ordered = list(dict.fromkeys(names))
        _reject_colliding(ordered, self.options)
        plans = self.plan(ordered, run_date)
        # Outcomes known without touching data are recorded together, up front;
        # every load is recorded as soon as it finishes.
        decided = {p.source_table: self.execute(p, run_id, run_date) for p in plans if not _does_work(p)}
        if decided:
            self.record(decided.values())
        work = [p for p in plans if _does_work(p)]

        # A successful load is recorded the moment it finishes, so later tables'
        # failures cannot lose it; a failed one wrote nothing a retry would not
        # rewrite, so failures are recorded together once every load is done.
        def one(plan: LoadPlan) -> dict:
            row = self.execute(plan, run_id, run_date)
            if row["status"] == STATUS_LOADED:
                self.record([row])
                if plan.mode == MODE_INITIAL:
                    self.warehouse.note_first_load(plan.target_table, run_id, recorded=True)
            return row

        workers = max(1, min(self.options.parallel_tables, len(work)))
        if workers == 1:
            done = [one(p) for p in work]
        else:
            with ThreadPoolExecutor(max_workers=workers) as pool:
                done = list(pool.map(one, work))
        failed = [r for r in done if r["status"] != STATUS_LOADED]
        if failed:
            self.record(failed)
        by_name = {**decided, **{r["source_table"]: r for r in done}}
        rows = [by_name[p.source_table] for p in plans]
        result = self.spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA)
        if self.options.alert_folder and any(r["status"] not in (STATUS_LOADED, STATUS_ALREADY_LOADED) for r in rows):
            with self._ledger_lock:
                run_alerts(result).coalesce(1).write.mode("append").parquet(self.options.alert_folder)
        return result

    def alerts(self) -> DataFrame:
        """The alerts of all runs so far, for the caller to send: one per table that a run could not load."""
        if not self.options.alert_folder:
            raise ValueError("name an alert_folder to keep alerts")
        return read_or_empty(self.spark, self.options.alert_folder, run_alerts(self.ledger.read()).schema)

    def sync_manifest(self, path: str, run_date: DateLike, run_id: str | None = None) -> DataFrame:
        """Sync every table that the manifest file at ``path`` names, one per line."""
        lines = manifest_names(read_manifest_files(self.spark, path)).orderBy("position").collect()
        return self.sync_tables([r["source_table"] for r in lines], run_date, run_id)

    def sync_run_dates(self, names: Sequence[str], run_dates: Sequence[DateLike]) -> DataFrame:
        """Sync every name on every run date, as if day by day; returns the ledger rows.

        Tables are loaded at the same time, ``parallel_tables`` of them, while each
        table's own runs follow each other.  All runs of a date share their id.

        The source is read once for a table's first run and once for all later ones,
        unless late rows or the old loader's windows are asked for.
        """
        ordered = list(dict.fromkeys(names))
        _reject_colliding(ordered, self.options)
        runs = [(day, new_run_id(day)) for day in sorted(map(as_date, run_dates))]

        def replay(name: str) -> list[dict]:
            folder = f"{self.warehouse.root}/_ahead/{uuid.uuid4().hex}"
            if len(runs) > 2 and self.options.effective_catch_up and not self.options.late_key:
                self._ahead[name] = DaysAhead(runs[0][0], runs[-1][0], folder)
            try:
                return [row.asDict() for day, run_id in runs for row in self.sync_table(name, day, run_id).collect()]
            finally:
                self._ahead.pop(name, None)
                delete_new_folder(self.spark, folder)

        with ThreadPoolExecutor(max_workers=max(1, min(self.options.parallel_tables, len(ordered)))) as pool:
            rows = [row for done in pool.map(replay, ordered) for row in done]
        return self.spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA)

    def sync_table(self, name: str, run_date: DateLike, run_id: str | None = None) -> DataFrame:
        """The single-table entry point: the same state and outcome as in a manifest run."""
        return self.sync_tables([name], run_date, run_id)


def _does_work(plan: LoadPlan) -> bool:
    """Whether carrying out the plan reads or writes table data."""
    return plan.source_error is None and plan.exists and plan.mode in (MODE_INITIAL, MODE_INCREMENTAL)


def window_condition(df: DataFrame, plan: LoadPlan, options: SyncOptions):
    """The predicate selecting the rows ``plan`` loads from ``df``.

    Bounds are literals of the time column's type, so the predicate is pushed
    into the source scan unchanged.
    """
    dtype = df.schema[options.time_col].dataType
    col = options.time_col
    if options.legacy_windows:
        if plan.mode == MODE_INITIAL:
            return legacy_history_window(col, plan.last_day, dtype)
        if plan.first_day == plan.last_day:
            return legacy_day_window(col, plan.last_day, dtype)
        return (F.col(col) >= F.lit(plan.first_day.isoformat()).cast("date").cast(dtype)) & (
            legacy_history_window(col, plan.last_day, dtype)
        )
    run_day = plan.last_day + dt.timedelta(days=1)
    if plan.mode == MODE_INITIAL:
        return history_window(col, run_day, dtype)
    return half_open_window(col, plan.first_day, run_day, dtype)


class TargetCollision(ValueError):
    """Two requested names would write the same target table."""


def _reject_colliding(names: Sequence[str], options: SyncOptions) -> None:
    seen: dict[str, str] = {}
    for n in names:
        # The catalog ignores case in table names.
        t = target_name_py(n, options.source_prefix, options.target_prefix).lower()
        if t in seen and seen[t] != n:
            raise TargetCollision(f"{seen[t]} and {n} both map to {t}; nothing was written")
        seen[t] = n
