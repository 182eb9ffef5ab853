import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import types as T

from ferry.jobs import landed
from ferry.jobs.common import table
from ferry.plans import migrate
from ferry.plans.sync import Sync
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import Warehouse
from ferry.sources.parquet import ParquetSource

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("ctime", T.TimestampNTZType())]
)


@pytest.fixture
def shop(spark, tmp_folder):
    """A made-up source table of 60 rows, six a day, synced through 2024-01-06 in two batches."""
    rows = [(i, "old", dt.datetime(2024, 1, 1 + i // 6, 12)) for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_folder}/src/t_a.parquet")
    listing = spark.createDataFrame([("t_a", "BASE TABLE")], "table_name string, table_type string")
    warehouse, ledger = Warehouse(spark, f"{tmp_folder}/wh"), Ledger(spark, f"{tmp_folder}/ledger")
    sync = Sync(spark, ParquetSource(spark, f"{tmp_folder}/src", listing), warehouse, ledger)
    for day in ("2024-01-05", "2024-01-07"):
        sync.sync_table("t_a", day)
    return rows, SimpleNamespace(root=tmp_folder, warehouse=warehouse, ledger=ledger, sync=sync)


def merge(spark, ws, rows, run_id="m1"):
    return migrate.merge_by_key(ws, "t_a", "ods_a", spark.createDataFrame(rows, SCHEMA), "id", run_id, "2024-01-07")


def held(ws):
    return sorted(map(tuple, ws.warehouse.read("ods_a").collect()))


def test_merge_keeps_batches_and_can_be_repeated(spark, shop, monkeypatch):
    rows, ws = shop
    before = held(ws)
    newer = [(i, "new", dt.datetime(2024, 1, 2)) for i in (3, 30, 100)]
    want = sorted([r for r in before if r[0] not in (3, 30)] + newer)
    with monkeypatch.context() as stop:  # the process ends after the rows are written, before they are recorded
        stop.setattr(migrate, "_record", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(spark, ws, newer)
    assert merge(spark, ws, newer) == 3
    assert held(ws) == want
    batches = {r["id"]: r["load_batch"] for r in ws.warehouse.read("ods_a", with_batch=True).collect()}
    assert (batches[3], batches[30], batches[100]) == ("initial", "2024-01-05", "merge-m1")
    assert ws.ledger.read().where("mode = 'merge'").count() == 1
    merge(spark, ws, [(101, "new", None)])  # another key for the same batch keeps what it holds
    assert held(ws) == sorted(want + [(101, "new", None)], key=lambda r: r[0])
    ws.sync.sync_table("t_a", "2024-01-08")
    assert len(held_ids(ws)) == len(set(held_ids(ws))) == 42 + 2


def held_ids(ws):
    return [r["id"] for r in ws.warehouse.read("ods_a").collect()]


def test_failed_merge_changes_nothing(spark, shop):
    _, ws = shop
    before = held(ws)
    for bad in ([(1, "a", None), (1, "b", None)], [(None, "a", None)]):
        with pytest.raises(ValueError):
            merge(spark, ws, bad)
    assert held(ws) == before


def test_crash_then_merge_then_retry(spark, shop):
    rows, ws = shop
    (plan,) = ws.sync.plan(["t_a"], "2024-01-08")
    ws.sync.execute(plan, "crashed", "2024-01-08")  # rows written, outcome never recorded
    newer = [(0, "new", dt.datetime(2024, 1, 1)), (40, "new", dt.datetime(2024, 1, 7))]
    with pytest.raises(migrate.UnrecordedLoad):
        merge(spark, ws, newer)
    ws.sync.sync_table("t_a", "2024-01-08")
    merge(spark, ws, newer)
    assert held(ws) == sorted([r for r in rows[:42] if r[0] not in (0, 40)] + newer)


def test_repeated_keys_end_up_once(spark, shop):
    rows, ws = shop
    ws.warehouse.write_batch("ods_a", spark.createDataFrame([rows[2]], SCHEMA), "seed")  # a second copy of one row
    merge(spark, ws, [(2, "new", None)])
    assert sorted(held_ids(ws)) == list(range(36))


def test_merged_orders_equal_the_source(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(landed, "workspace", lambda *args, make=landed.workspace: seen.append(make(*args)) or seen[-1])
    landed.merge_changed_orders(spark, small)
    source = table(spark, small, "t_trade_order").where("ctime >= '2024-01-01' and ctime < '2024-01-15'")
    merged = seen[0].warehouse.read("ods_trade_order").select(source.columns)
    inside = merged.where("ctime >= '2024-01-01' and ctime < '2024-01-15'")
    assert inside.exceptAll(source).isEmpty() and source.exceptAll(inside).isEmpty()
    assert merged.select("order_id").distinct().count() == merged.count()


def test_rows_of_days_not_loaded_yet_come_with_the_next_load(spark, shop):
    rows, ws = shop
    ahead = [(40, "new", dt.datetime(2024, 1, 7, 12)), (3, "moved", dt.datetime(2024, 1, 7)), (4, "new", dt.datetime(2024, 1, 1, 12))]
    spark.createDataFrame([r for r in rows if r[0] not in (3, 4, 40)] + ahead, SCHEMA).write.mode("overwrite").parquet(f"{ws.root}/src/t_a.parquet")
    assert merge(spark, ws, ahead) == 1
    assert "2 rows" in ws.ledger.read().where("mode = 'merge'").first()["error"]
    ws.sync.sync_table("t_a", "2024-01-08")
    assert held(ws) == sorted([r for r in rows[:42] if r[0] not in (3, 4, 40)] + ahead)
