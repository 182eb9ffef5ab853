"""Upkeep of warehouse tables: fewer files for old batches, and days loaded again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import functions as F

from ferry.functions.names import target_name_py
from ferry.functions.time import DateLike, as_date
from ferry.plans.sync import Sync, new_run_id
from ferry.schemas import MODE_INCREMENTAL, STATUS_LOADED
from ferry.sinks.warehouse import BATCH_COLUMN, MERGED_PREFIX

MODE_RELOAD = "reload"
# A merged batch is stored in one file of about this size at most.
FILE_BYTES = 128 << 20


def _target(sync: Sync, source_table: str) -> str:
    return target_name_py(source_table, sync.options.source_prefix, sync.options.target_prefix)


def compact_batches(sync: Sync, source_table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the table's small daily batches, oldest first, into files of ``file_bytes`` at most.

    Returns the new batches' names.  Rows, watermark and load history stay as they
    are.  Only batches whose load the ledger has recorded take part, as a retry
    would write the others again.  Repeating a compaction that stopped, or running
    it when there is nothing to merge, is safe.
    """
    warehouse, target = sync.warehouse, _target(sync, source_table)
    warehouse.settle_merges(target)
    loads = sync.ledger.read().where((F.col("source_table") == source_table) & (F.col("status") == STATUS_LOADED) & (F.col("mode") == MODE_INCREMENTAL))
    recorded = {r["first_day"].isoformat() for r in loads.select("first_day").distinct().collect()}
    groups, size = [[]], 0
    for batch, own in sorted(warehouse.batch_sizes(target).items(), key=lambda held: held[0].removeprefix(MERGED_PREFIX)):
        if (batch not in recorded and not batch.startswith(MERGED_PREFIX)) or own >= file_bytes:
            continue
        if size + own > file_bytes:
            groups, size = [*groups, []], 0
        groups[-1].append(batch)
        size += own
    return [warehouse.merge_batches(target, group) for group in groups if len(group) > 1]


def reload_days(sync: Sync, source_table: str, days: Iterable[DateLike], run_date: DateLike, run_id: str | None = None) -> int:
    """Replace the target's rows of ``days`` by those the source has now; returns how many it has.

    Rows go whichever load brought them.  New ones are stored in the batch that held
    most of their day, or in one named for the run.  Only batches with rows of
    these days are written again, all in one step, so a reload that failed changes
    nothing and one that stopped can be repeated.  The ledger records it; the
    watermark stays.  Days the daily loads have not reached are refused.
    """
    warehouse, target, time_col = sync.warehouse, _target(sync, source_table), sync.options.time_col
    wanted = sorted({as_date(day) for day in days})
    (plan,) = sync.plan([source_table], wanted[-1] + dt.timedelta(days=1))
    if plan.mode != "skip":
        raise ValueError(f"{source_table} is not loaded through {wanted[-1]} yet")
    run_id = run_id or new_run_id(run_date)
    day = F.to_date(time_col)
    chosen = day.isin(wanted)
    held = warehouse.read(target, with_batch=True)
    sizes = held.where(chosen).groupBy(day.alias("_day"), BATCH_COLUMN).count()
    homes = sizes.groupBy("_day").agg(F.max_by(BATCH_COLUMN, F.struct("count", BATCH_COLUMN)).alias("_home")).persist()
    touched = [r[0] for r in sizes.select(BATCH_COLUMN).distinct().collect()]
    # Bounds on the time itself reach the source's scan, the exact days follow.
    source = sync.source.scan(source_table, where=F.col(time_col).between(F.lit(wanted[0]), F.lit(wanted[-1] + dt.timedelta(days=1))))
    fresh = source.where(chosen).withColumn("_day", day).join(homes, "_day", "left")
    fresh = fresh.withColumn(BATCH_COLUMN, F.coalesce("_home", F.lit(f"{MODE_RELOAD}-{run_id}"))).drop("_day", "_home")
    kept = held.where(F.col(BATCH_COLUMN).isin(touched) & ~F.coalesce(chosen, F.lit(False)))
    rows = fresh.count()
    left = {r[0] for r in kept.select(BATCH_COLUMN).union(fresh.select(BATCH_COLUMN)).distinct().collect()}
    warehouse.rewrite_batches(target, kept.unionByName(fresh))
    for batch in set(touched) - left:  # all its rows are gone
        warehouse.write_batch(target, warehouse.spark.createDataFrame([], warehouse.columns(target)), batch)
    named = ", ".join(map(str, wanted)) if len(wanted) <= 31 else f"{len(wanted)} days from {wanted[0]} to {wanted[-1]}"
    sync.record([{
        "run_id": run_id, "run_date": as_date(run_date), "source_table": source_table, "target_table": target, "mode": MODE_RELOAD,
        "status": STATUS_LOADED, "rows_loaded": rows, "error": f"loaded again: {named}",
    }])
    return rows
