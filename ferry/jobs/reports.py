"""Jobs that read source, manifest and state tables and report on them; none writes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ferry.jobs.common import ALL_TABLES, READABLE_TABLES, source, table
from ferry.operators import ledger as L
from ferry.operators import manifests as M
from ferry.operators import markers as K
from ferry.operators import schemas as S
from ferry.operators import references as R
from ferry.operators import splits as P
from ferry.operators import text_safety as X
from ferry.operators import windows as W


def list_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The source's tables and views, names exactly as listed."""
    return source(spark, folder).list_tables()


def map_target_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed source table with the warehouse name it gets."""
    return M.map_target_names(source(spark, folder).list_tables().select("source_table"))


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The orders a first load on 2024-01-16 copies: all history before that day."""
    return W.initial_load(table(spark, folder, "t_trade_order"), "2024-01-16")


def daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The orders the daily load of 2024-01-17 appends: those of 2024-01-16."""
    return W.daily_increment(table(spark, folder, "t_trade_order"), "2024-01-17")


def scan_source_table(spark: SparkSession, folder: str) -> DataFrame:
    """All orders, read in eight bounded splits on ``order_id``."""
    return source(spark, folder).scan("t_trade_order", split_column="order_id", num_splits=8)


def scan_keyless_table(spark: SparkSession, folder: str) -> DataFrame:
    """The action log (no key, repeated rows), read once and spread over eight splits."""
    return source(spark, folder).scan("t_op_log", num_splits=8)


def validate_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest's kept names, marked present or missing in the source."""
    return M.validate_manifest(table(spark, folder, "manifest_files"), source(spark, folder).list_tables())


def manifest_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest line, kept or dropped and why."""
    return M.manifest_lines(table(spark, folder, "manifest_files"))


def check_target_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest names that would share a warehouse table; syncing such a manifest writes nothing."""
    from ferry.jobs.common import manifest, workspace
    from ferry.plans.sync import TargetCollision

    collisions = M.target_collisions(table(spark, folder, "manifest_files"))
    for row in collisions.select("manifest").distinct().collect():
        ws = workspace(spark, folder, "collisions")
        try:
            ws.sync.sync_tables(manifest(spark, folder, row["manifest"]), "2024-01-16")
        except TargetCollision:
            pass
        else:
            raise RuntimeError(f"manifest {row['manifest']} was synced despite colliding targets")
        if ws.ledger.read().limit(1).count() or spark.catalog.listTables(ws.warehouse.database):
            raise RuntimeError(f"the refused manifest {row['manifest']} left state behind")
    return collisions


def unmanaged_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables no manifest asks to copy."""
    return M.unmanaged_tables(source(spark, folder).list_tables(), table(spark, folder, "manifest_files"))


def select_due_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The loads the run of 2024-02-01 owes each table of manifest ``full``."""
    names = M.manifest_names(table(spark, folder, "manifest_files").where("manifest = 'full'"))
    ledger = table(spark, folder, "load_ledger")
    return L.due_loads(names.select("source_table"), L.load_watermarks(ledger), "2024-02-01").select(
        "source_table", "watermark", "mode", "first_day", "last_day"
    )


def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's last loaded day from the ledger of earlier runs."""
    return L.load_watermarks(table(spark, folder, "load_ledger"))


def failed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """One alert record per failed load in the ledger."""
    return L.failed_load_report(table(spark, folder, "load_ledger"))


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and rows written per run."""
    return L.run_status_summary(table(spark, folder, "load_ledger"))


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How current each table is on 2024-02-01 and what its latest run did."""
    return L.table_freshness(table(spark, folder, "load_ledger"), "2024-02-01")


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current streak of failed loads per table."""
    return L.failure_streaks(table(spark, folder, "load_ledger"))


def find_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Days two or more incremental loads copied."""
    return L.find_duplicate_loads(table(spark, folder, "load_ledger"))


def find_missed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside a table's loaded range that no load copied."""
    return L.find_missed_days(table(spark, folder, "load_ledger"))


def retry_failed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The retry the run of 2024-02-02 owes each table whose latest attempt failed."""
    return L.retry_plan(table(spark, folder, "load_ledger"), "2024-02-02")


def source_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of every readable source table (one small aggregate per table)."""
    parts = [W.daily_counts(table(spark, folder, t), t) for t in READABLE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def check_reported_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful load's reported row count against the source as it is now."""
    return L.check_reported_counts(
        table(spark, folder, "load_ledger"), source_daily_counts(spark, folder), READABLE_TABLES
    )


def import_marker_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table state read from the old loader's flag and date files."""
    return K.import_marker_state(table(spark, folder, "marker_files")).drop("has_flag")


def select_due_loads_from_markers(spark: SparkSession, folder: str) -> DataFrame:
    """The old loader's decision for the run of 2024-01-20, from its state files."""
    return K.due_loads_from_markers(table(spark, folder, "marker_files"), "2024-01-20")


def detect_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped between the two column-listing snapshots."""
    return S.detect_schema_drift(table(spark, folder, "src_columns"), "2023-12-01", "2024-01-20")


def map_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse type of every source column listed on 2024-01-20."""
    return S.map_column_types(table(spark, folder, "src_columns"), "2024-01-20")


def profile_time_column(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, missing and future times, range and day count per readable table."""
    parts = [W.profile_time_column(table(spark, folder, t), t, "2024-02-05") for t in READABLE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def unloadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders no daily load picks up as of 2024-02-05."""
    return W.unloadable_rows(table(spark, folder, "t_trade_order"), "2024-02-05", "order_id")


def find_backdated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders inserted after a later day had begun, which their day's load missed."""
    return W.backdated_rows(table(spark, folder, "t_trade_order"), "order_id", "2024-02-05")


def stale_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders changed after the daily load of their day."""
    return W.stale_rows(table(spark, folder, "t_trade_order"), "2024-02-05", "order_id")


def find_text_unsafe_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order values a delimited text table cannot hold."""
    return X.find_text_unsafe_values(
        table(spark, folder, "t_trade_order"), "order_id", ["order_no", "order_state", "remark"]
    )


def plan_scan_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The ``order_id`` bounds of the load window of 2024-01-17."""
    window = W.daily_increment(table(spark, folder, "t_trade_order"), "2024-01-17")
    return P.scan_bounds(window, "order_id", "2024-01-16", "2024-01-16")


def plan_balanced_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Eight ``order_id`` ranges of about equal size over the load window of 2024-01-17."""
    window = W.daily_increment(table(spark, folder, "t_trade_order"), "2024-01-17")
    return P.balanced_splits(spark, window.select("order_id"), "order_id", 8)


def export_marker_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger's state as the old loader's files and return them as written."""
    from ferry.jobs.common import workspace
    from ferry.sinks.state_files import read_state_files, write_state_files

    ws = workspace(spark, folder, "markers")
    files = L.marker_files_from_ledger(table(spark, folder, "load_ledger"))
    state_dir = f"{ws.root}/state"
    write_state_files(files, state_dir)
    return read_state_files(spark, state_dir)


def find_table_references(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the source tables refer to which keys, and how many rows point to nothing."""
    return R.table_references({name: table(spark, folder, name) for name in ALL_TABLES})
