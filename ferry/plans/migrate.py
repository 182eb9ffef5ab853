"""Moving a table from the old loader's staged copy to the new warehouse.

* ``seed_target`` writes rows taken from the old copy as the target's first
  batch and records them as a load through a given day, so the next sync
  continues from the day after it.
* ``append_backfill`` adds rows earlier loads missed as one recorded batch.
* ``merge_by_key`` replaces the target's rows for the keys of a newer extract
  and inserts the keys it lacks, keeping all other rows.

Warehouse tables are plain partitioned Parquet (no transaction log).  A merge
writes all its files before any old one is replaced; repeating it gives the
same target.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.time import DateLike, as_date, day_start
from ferry.operators.ledger import load_watermarks
from ferry.schemas import MODE_INCREMENTAL, MODE_INITIAL, STATUS_LOADED
from ferry.sinks.warehouse import BATCH_COLUMN, INITIAL_BATCH

SEED_BATCH = "seed"
MODE_BACKFILL = "backfill"
MODE_MERGE = "merge"


def _record(ws, source_table, target_table, mode, rows, run_id, run_date, first_day=None, last_day=None, error=None) -> None:
    ws.sync.record(
        [
            {
                "run_id": run_id,
                "run_date": as_date(run_date),
                "source_table": source_table,
                "target_table": target_table,
                "mode": mode,
                "status": STATUS_LOADED,
                "first_day": first_day,
                "last_day": last_day,
                "rows_loaded": rows,
                "error": error,
            }
        ]
    )


def seed_target(
    ws,
    source_table: str,
    target_table: str,
    rows: DataFrame,
    schema: T.StructType,
    loaded_through: DateLike,
    run_id: str,
    run_date: DateLike,
) -> int:
    """Create the target, write ``rows`` as its seed batch and record the watermark."""
    ws.warehouse.create(target_table, schema)
    count = ws.warehouse.write_batch(target_table, rows, SEED_BATCH)
    _record(
        ws, source_table, target_table, MODE_INITIAL, count, run_id, run_date,
        last_day=as_date(loaded_through), error="seeded from the staged text copy",
    )
    return count


def append_backfill(
    ws,
    source_table: str,
    target_table: str,
    rows: DataFrame,
    batch: str,
    run_id: str,
    run_date: DateLike,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
) -> int:
    """Write ``rows`` as batch ``batch`` (replacing it on a rerun) and record it.

    The ledger row has mode ``backfill``; its window never moves the watermark
    past days the regular loads have not reached.
    """
    count = ws.warehouse.write_batch(target_table, rows, batch)
    _record(
        ws, source_table, target_table, MODE_BACKFILL, count, run_id, run_date,
        first_day=as_date(first_day) if first_day else None,
    )
    return count


class UnrecordedLoad(RuntimeError):
    """The target holds a load the ledger doesn't know yet, whose retry would undo a merge."""


def _refuse_unrecorded(ws, target_table: str) -> None:
    loads = ws.ledger.read().where((F.col("target_table") == target_table) & (F.col("status") == STATUS_LOADED))
    known = {
        INITIAL_BATCH if r["mode"] == MODE_INITIAL else r["first_day"].isoformat()
        for r in loads.where(F.col("mode").isin(MODE_INITIAL, MODE_INCREMENTAL)).select("mode", "first_day").distinct().collect()
    }
    dated = re.compile(r"\d{4}-\d{2}-\d{2}")
    lost = [b for b in ws.warehouse.batches(target_table) if (b == INITIAL_BATCH or dated.fullmatch(b)) and b not in known]
    if lost:
        raise UnrecordedLoad(f"sync {target_table} first: the ledger has no load for {', '.join(lost)}")


def merge_by_key(
    ws, source_table: str, target_table: str, current: DataFrame, key: str, run_id: str, run_date: DateLike
) -> int:
    """Upsert ``current`` into the target by ``key`` and record it; returns the number of rows merged.

    ``current`` holds each key once and none is NULL, else ``ValueError`` is
    raised.  A row stays in the batch that held its key (the first by name, if
    several did), and new keys go to a batch named for the run.  Only batches
    with changes are rewritten.  Keys are matched with shuffle joins.  A merge
    that stopped can be repeated.

    Rows of days that the daily loads have not reached are left to the next load,
    which would insert them again; an older copy of such a key goes.  The ledger
    row tells how many there were.
    """
    wh = ws.warehouse
    _refuse_unrecorded(ws, target_table)
    reached = load_watermarks(ws.ledger.read()).where(F.col("source_table") == source_table).first()
    time_col, later = ws.sync.options.time_col, F.lit(False)
    if reached and reached["watermark"] and time_col in current.columns:
        next_day = reached["watermark"] + dt.timedelta(days=1)
        later = F.coalesce(F.col(time_col) >= day_start(next_day, current.schema[time_col].dataType), F.lit(False))
    counts = current.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    checked = counts.agg(F.count_if((F.col("n") > 1) | F.col(key).isNull()).alias("bad")).first()
    if checked["bad"]:
        raise ValueError(f"{checked['bad']} values of {key} are repeated or NULL")
    own = f"merge-{run_id}"
    columns = [*(f.name for f in wh.columns(target_table).fields), BATCH_COLUMN]
    target = wh.read(target_table, with_batch=True)
    keys = current.select(key, later.alias("_later"))
    homes = target.join(keys, key).groupBy(key).agg(F.min(BATCH_COLUMN).alias("home"), F.first("_later").alias("_later"))
    stays = F.col("home").isNull() | ((F.col("home") == F.col(BATCH_COLUMN)) & ~F.col("_later"))
    held = (
        target.select(key, BATCH_COLUMN)
        .join(homes, key, "left")
        .groupBy(BATCH_COLUMN)
        .agg(F.count("home").alias("changed"), F.count_if(stays).alias("staying"))
        .collect()
    )
    touched = [r[BATCH_COLUMN] for r in held if r["changed"] or r[BATCH_COLUMN] == own]
    kept = target.where(F.col(BATCH_COLUMN).isin(touched)).join(keys, key, "left_anti")
    placed = current.where(~later).join(homes.drop("_later"), key, "left").withColumn(BATCH_COLUMN, F.coalesce("home", F.lit(own)))
    wh.rewrite_batches(target_table, kept.select(*columns).unionByName(placed.select(*columns)))
    for r in held:
        if not r["staying"]:  # its rows repeated keys of earlier batches, or wait for the next load
            wh.write_batch(target_table, wh.spark.createDataFrame([], wh.columns(target_table)), r[BATCH_COLUMN])
    left, rows = current.agg(F.count_if(later), F.count_if(~later)).first()
    note = f"{left} rows dated {next_day} or later are left to the next load" if left else None
    _record(ws, source_table, target_table, MODE_MERGE, rows, run_id, run_date, error=note)
    return rows
