"""Jobs that run the sync against the folder's source tables.

Each job starts from a fresh warehouse and ledger (unless it says otherwise),
runs one or more syncs with readable run ids and returns what the runs wrote:
their ledger rows or a target read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.jobs.common import ALL_TABLES, days, manifest, run_id, source, table, workspace
from ferry.operators import windows as W
from ferry.operators.text_safety import split_text_safe
from ferry.plans.maintenance import compact_batches
from ferry.plans.sync import SyncOptions
from ferry.sinks.delimited import plain_lines, read_delimited, run_stamp, write_delimited

REPORT_COLUMNS = ["run_date", "source_table", "target_table", "mode", "status", "first_day", "last_day", "rows_loaded"]


def sync_tables(spark: SparkSession, folder: str) -> DataFrame:
    """First run of manifest ``daily`` on 2024-01-16: one ledger row per table."""
    ws = workspace(spark, folder, "sync-tables")
    return ws.sync.sync_tables(manifest(spark, folder, "daily"), "2024-01-16", run_id("2024-01-16"))


def sync_table(spark: SparkSession, folder: str) -> DataFrame:
    """``t_member`` synced alone on 2024-01-16 and 2024-01-17; its target read back."""
    ws = workspace(spark, folder, "sync-table")
    for day in ("2024-01-16", "2024-01-17"):
        ws.sync.sync_table("t_member", day, run_id(day))
    return ws.warehouse.read("ods_member")


def rerun_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ``daily`` on 2024-01-16, 2024-01-17 and 2024-01-17 again: the rerun's rows."""
    ws = workspace(spark, folder, "rerun")
    names = manifest(spark, folder, "daily")
    ws.sync.sync_tables(names, "2024-01-16", run_id("2024-01-16"))
    ws.sync.sync_tables(names, "2024-01-17", run_id("2024-01-17"))
    rerun = ws.sync.sync_tables(names, "2024-01-17", run_id("2024-01-17", 2))
    return rerun.select(*REPORT_COLUMNS)


def catch_up_missed_days(spark: SparkSession, folder: str) -> DataFrame:
    """``t_op_log`` synced on 2024-01-16 and, after three missed runs, 2024-01-20."""
    ws = workspace(spark, folder, "catch-up")
    for day in ("2024-01-16", "2024-01-20"):
        ws.sync.sync_table("t_op_log", day, run_id(day))
    return ws.warehouse.read("ods_op_log")


def legacy_window_sync(spark: SparkSession, folder: str) -> DataFrame:
    """``t_op_log`` synced on 2024-01-16 and 2024-01-20 with the old loader's windows."""
    ws = workspace(spark, folder, "legacy-windows", SyncOptions(legacy_windows=True))
    for day in ("2024-01-16", "2024-01-20"):
        ws.sync.sync_table("t_op_log", day, run_id(day))
    return ws.warehouse.read("ods_op_log")


def replay_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ``hourly`` replayed for every run date from 2024-01-16 to 2024-02-06."""
    ws = workspace(spark, folder, "replay")
    names = manifest(spark, folder, "hourly")
    for day in days("2024-01-16", "2024-02-06"):
        ws.sync.sync_tables(names, day, run_id(day))
    return ws.ledger.read().select(*REPORT_COLUMNS)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ``daily`` over four runs (a rerun and a gap): every ledger row with its run number."""
    ws = workspace(spark, folder, "audit")
    names = manifest(spark, folder, "daily")
    runs = ["2024-01-16", "2024-01-17", "2024-01-17", "2024-01-20"]
    ids = []
    for seq, day in enumerate(runs, start=1):
        rid = run_id(day, seq)
        ids.append((rid, seq))
        ws.sync.sync_tables(names, day, rid)
    seqs = spark.createDataFrame(ids, "run_id string, run_seq int")
    return ws.ledger.read().join(seqs, "run_id").select("run_seq", *REPORT_COLUMNS)


def daily_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run of 2024-02-02 over manifest ``daily``, resuming from the ledger of earlier runs."""
    ws = workspace(spark, folder, "daily")
    ws.ledger.append(table(spark, folder, "load_ledger"))
    return ws.sync.sync_tables(manifest(spark, folder, "daily"), "2024-02-02", run_id("2024-02-02"))


def sync_unknown_table(spark: SparkSession, folder: str) -> DataFrame:
    """The single-table entry point for a name the source does not list."""
    ws = workspace(spark, folder, "unknown")
    out = ws.sync.sync_table("t_coupon_gone", "2024-01-16", run_id("2024-01-16"))
    if ws.warehouse.exists("ods_coupon_gone"):
        raise RuntimeError("a target was created for a missing source table")
    return out


def sync_listed_only_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ``full`` on 2024-01-16: listed tables whose rows cannot be read fail alone."""
    ws = workspace(spark, folder, "full")
    return ws.sync.sync_tables(manifest(spark, folder, "full"), "2024-01-16", run_id("2024-01-16"))


def target_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and first-column sum of each target the first ``daily`` run wrote."""
    ws = workspace(spark, folder, "counts")
    out = ws.sync.sync_tables(manifest(spark, folder, "daily"), "2024-01-16", run_id("2024-01-16"))
    written = [r["target_table"] for r in out.where("status = 'loaded'").select("target_table").collect()]
    parts = []
    for t in written:
        df = ws.warehouse.read(t)
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(F.col(first).cast("decimal(38,0)")).cast("decimal(38,0)").alias("key_sum"),
            ).select(F.lit(t).alias("target_table"), "row_count", "key_sum")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def daily_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of ``ods_op_log`` after its first load and first increment."""
    ws = workspace(spark, folder, "day-counts")
    for day in ("2024-01-16", "2024-01-17"):
        ws.sync.sync_table("t_op_log", day, run_id(day))
    target = ws.warehouse.read("ods_op_log")
    return target.groupBy(F.to_date("ctime").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def guard_existing_target(spark: SparkSession, folder: str) -> DataFrame:
    """A first load refused because the target already holds loaded rows the ledger lost."""
    ws = workspace(spark, folder, "guard")
    for day in ("2024-01-16", "2024-01-17"):
        ws.sync.sync_table("t_trade_order", day, run_id(day))
    # The same warehouse with a new, empty ledger: the state of the earlier runs is lost.
    lost = workspace(spark, folder, "guard-lost")
    lost.sync.warehouse = ws.warehouse
    out = lost.sync.sync_table("t_trade_order", "2024-01-18", run_id("2024-01-18"))
    return out.select(*REPORT_COLUMNS, "error")


def load_text_target(spark: SparkSession, folder: str) -> DataFrame:
    """History of the orders loaded into a delimited text target; unsafe rows diverted."""
    ws = workspace(spark, folder, "text-target")
    ws.sync.options.fmt, ws.sync.options.divert_folder = "text", f"{ws.root}/diverted"
    ws.sync.sync_table("t_trade_order", "2024-01-16", run_id("2024-01-16"))
    return ws.warehouse.read("ods_trade_order")


def clone_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create the empty order target from the source schema (twice) and list its columns."""
    ws = workspace(spark, folder, "clone")
    schema = source(spark, folder).table("t_trade_order").schema
    ws.warehouse.create("ods_trade_order", schema)
    ws.warehouse.create("ods_trade_order", schema)
    if ws.warehouse.has_rows("ods_trade_order"):
        raise RuntimeError("a cloned target must start empty")
    return ws.warehouse.describe("ods_trade_order")


def append_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Batches ``initial`` and ``2024-01-16`` of the members, the second written twice."""
    ws = workspace(spark, folder, "append")
    members = table(spark, folder, "t_member")
    ws.warehouse.create("ods_member", members.schema)
    ws.warehouse.write_batch("ods_member", W.initial_load(members, "2024-01-16"), "initial")
    day = W.daily_increment(members, "2024-01-17")
    ws.warehouse.write_batch("ods_member", day, "2024-01-16")
    ws.warehouse.write_batch("ods_member", day, "2024-01-16")
    return ws.warehouse.read("ods_member")


def write_delimited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All orders landed as ``\\x01``-separated text under a run folder, then read back."""
    ws = workspace(spark, folder, "landing")
    orders = table(spark, folder, "t_trade_order")
    path = write_delimited(orders, f"{ws.root}/stage", run_stamp(), "t_trade_order")
    return read_delimited(spark, path, orders.schema)


def export_warehouse_text(spark: SparkSession, folder: str) -> DataFrame:
    """The orders' history as plain text files for the old warehouse, read back line by line.

    Rows that such text cannot hold are written to a quarantine with the reason.
    """
    ws = workspace(spark, folder, "text-export")
    safe, unsafe = split_text_safe(W.initial_load(table(spark, folder, "t_trade_order"), "2024-01-16"))
    unsafe.write.mode("errorifexists").parquet(f"{ws.root}/quarantine")
    path = f"{ws.root}/export/t_trade_order"
    plain_lines(safe).write.mode("errorifexists").text(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.substring_index("value", "\u0001", 1).cast("bigint").alias("order_id"), F.col("value").alias("line"))


def compact_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``t_op_log`` synced for 20 days, compacted, and synced on: its target read back."""
    ws = workspace(spark, folder, "compact")
    for day in days("2024-01-16", "2024-02-04"):
        ws.sync.sync_table("t_op_log", day, run_id(day))
    compact_batches(ws.sync, "t_op_log")
    for day in ("2024-02-04", "2024-02-05"):
        ws.sync.sync_table("t_op_log", day, run_id(day, 2))
    return ws.warehouse.read("ods_op_log")


def append_plain_text_daily(spark: SparkSession, folder: str) -> DataFrame:
    """``t_op_log`` kept current as plain text for the old warehouse, over four runs: every line of its files."""
    ws = workspace(spark, folder, "plain-text", SyncOptions(fmt="plain"))
    for seq, day in enumerate(("2024-01-16", "2024-01-17", "2024-01-17", "2024-01-20"), start=1):
        ws.sync.sync_table("t_op_log", day, run_id(day, seq))
    return spark.read.option("lineSep", "\n").text(ws.warehouse.location("ods_op_log")).select(F.col("value").alias("line"))


def sync_many_run_dates_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ``full`` replayed over three weeks, tables at the same time: the readable tables' ledger rows in order."""
    ws = workspace(spark, folder, "parallel", SyncOptions(parallel_tables=8))
    listed = {r[0] for r in ws.sync.source.list_tables().select("source_table").collect()}
    names = [name for name in manifest(spark, folder, "full") if name in listed and name in ALL_TABLES]
    ws.sync.sync_run_dates(names, days("2024-01-16", "2024-02-05"))
    seq = F.row_number().over(Window.partitionBy("source_table").orderBy("run_date")).alias("table_seq")
    return ws.ledger.read().select(*REPORT_COLUMNS, seq)
