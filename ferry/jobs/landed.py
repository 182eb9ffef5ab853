"""Jobs over the old loader's staged text copy of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs.common import table, workspace
from ferry.operators import landed as T
from ferry.operators.versions import state_versions
from ferry.schemas import ORDER_COLUMNS, ORDER_SCHEMA

# The staged copy covers these days of orders.
STAGED_FIRST_DAY = "2024-01-01"
STAGED_LAST_DAY = "2024-01-14"


def read_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows of the staged lines; other lines are written to a quarantine."""
    ws = workspace(spark, folder, "landed")
    records, quarantine = T.read_landed_text(table(spark, folder, "landed_text"))
    quarantine.write.mode("errorifexists").parquet(f"{ws.root}/quarantine")
    return records


def find_restaged_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days the old loader staged more than once."""
    records, _ = T.read_landed_text(table(spark, folder, "landed_text"))
    return T.restaged_days(records)


def dedupe_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """One staged record per order, from the latest staging run."""
    records, _ = T.read_landed_text(table(spark, folder, "landed_text"))
    return T.dedupe_records(records)


def recover_split_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records rebuilt across line breaks; unrecoverable lines are quarantined."""
    ws = workspace(spark, folder, "recover")
    records, quarantine = T.recover_split_records(table(spark, folder, "landed_text"))
    quarantine.write.mode("errorifexists").parquet(f"{ws.root}/quarantine")
    return records


def reconcile_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Source against staged copy, day by day."""
    return T.reconcile_days(
        table(spark, folder, "landed_text"),
        table(spark, folder, "t_trade_order"),
        STAGED_FIRST_DAY,
        STAGED_LAST_DAY,
    )


def _seeded_target(spark: SparkSession, folder: str, label: str):
    """A warehouse whose order table holds the deduplicated staged copy, recorded in its ledger."""
    from ferry.plans.migrate import seed_target

    ws = workspace(spark, folder, label)
    records, _ = T.read_landed_text(table(spark, folder, "landed_text"))
    seed_target(
        ws,
        "t_trade_order",
        "ods_trade_order",
        T.dedupe_records(records).select(*ORDER_COLUMNS),
        ORDER_SCHEMA,
        STAGED_LAST_DAY,
        run_id="r20240115_0000",
        run_date="2024-01-15",
    )
    return ws


def backfill_unlanded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append the orders staging never landed to the warehouse copy, as one recorded batch."""
    from ferry.plans.migrate import append_backfill

    ws = _seeded_target(spark, folder, "backfill")
    missing = T.unlanded_orders(
        table(spark, folder, "landed_text"), table(spark, folder, "t_trade_order"), STAGED_FIRST_DAY, STAGED_LAST_DAY
    )
    batch = f"backfill-{STAGED_FIRST_DAY}-{STAGED_LAST_DAY}"
    append_backfill(ws, "t_trade_order", "ods_trade_order", missing, batch, run_id="r20240115_0100", run_date="2024-01-15")
    return ws.warehouse.read("ods_trade_order", with_batch=True).where(F.col("load_batch") == batch).drop(
        "load_batch"
    )


def merge_changed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source's current orders of the staged days into the staged copy by key."""
    from ferry.plans.migrate import merge_by_key

    ws = _seeded_target(spark, folder, "merge")
    landed = table(spark, folder, "landed_text")
    source = table(spark, folder, "t_trade_order")
    actions = T.merge_actions(landed, source, STAGED_FIRST_DAY, STAGED_LAST_DAY)
    day = F.to_date("ctime")
    current = source.where(
        F.col("ctime").isNotNull()
        & (day >= F.lit(STAGED_FIRST_DAY).cast("date"))
        & (day <= F.lit(STAGED_LAST_DAY).cast("date"))
    )
    merge_by_key(ws, "t_trade_order", "ods_trade_order", current, "order_id", run_id="r20240115_0200", run_date="2024-01-15")
    return actions


def migrate_legacy_target(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the order table from the staged copy, then continue it with the sync of 2024-01-16."""
    ws = _seeded_target(spark, folder, "migrate")
    ws.sync.sync_table("t_trade_order", "2024-01-16", run_id="r20240116_0100")
    return ws.warehouse.read("ods_trade_order")


def repair_shifted_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records whose text holds the separator; lines that stay unclear are quarantined with the reason."""
    ws = workspace(spark, folder, "shifted")
    records, quarantine = T.repair_shifted_fields(table(spark, folder, "landed_text"))
    quarantine.write.mode("errorifexists").parquet(f"{ws.root}/quarantine")
    return records


def track_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state an order had in the staging runs and in the source on 2024-02-05, with the time it held."""
    extracts = T.order_extracts(table(spark, folder, "landed_text"), table(spark, folder, "t_trade_order"), "240205060000")
    return state_versions(extracts, "order_id", "stamp")
