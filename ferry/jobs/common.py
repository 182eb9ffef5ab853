"""Helpers shared by the jobs: reading the folder's tables and making scratch state."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ferry.operators.manifests import manifest_names
from ferry.plans.sync import Sync, SyncOptions
from ferry.session import new_run_dir
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import Warehouse
from ferry.sources.parquet import ParquetSource

# Tables that most reports cover, and all whose rows this copy of the shop database holds.
READABLE_TABLES = ("t_trade_order", "t_member", "t_op_log")
ALL_TABLES = (*READABLE_TABLES, "t_coupon", "t_coupon_use", "t_pay_flow", "t_refund_apply", "t_review")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source(spark: SparkSession, folder: str) -> ParquetSource:
    """The shop database as exported to ``folder``, listed by ``src_catalog``."""
    return ParquetSource(spark, folder, catalog_table="src_catalog")


def manifest(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The kept names of one manifest, in file order (a short list)."""
    rows = (
        manifest_names(table(spark, folder, "manifest_files").where(f"manifest = '{name}'"))
        .orderBy("position")
        .collect()
    )
    return [r["source_table"] for r in rows]


@dataclass
class Workspace:
    """A fresh warehouse and ledger for one job run."""

    root: str
    warehouse: Warehouse
    ledger: Ledger
    sync: Sync


def workspace(
    spark: SparkSession, folder: str, label: str, options: SyncOptions | None = None, src=None
) -> Workspace:
    root = new_run_dir(spark, label)
    wh = Warehouse(spark, f"{root}/warehouse")
    ledger = Ledger(spark, f"{root}/ledger")
    options = options or SyncOptions()
    options.alert_folder = options.alert_folder or f"{root}/alerts"
    sync = Sync(spark, src or source(spark, folder), wh, ledger, options)
    return Workspace(root, wh, ledger, sync)


def run_id(day: str, seq: int = 1) -> str:
    """A readable run id, ``rYYYYMMDD_HH00``, for runs the jobs replay."""
    d = dt.date.fromisoformat(day)
    return f"r{d:%Y%m%d}_{seq:02d}00"


def days(first: str, last: str) -> list[str]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
