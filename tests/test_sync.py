import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from ferry.operators.ledger import run_alerts
from ferry.plans.sync import Sync, SyncOptions, TargetCollision
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import SchemaMismatch, Warehouse
from ferry.sources.base import SourceReadError
from ferry.sources.parquet import ParquetSource

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ctime", T.TimestampNTZType())])


def day(d, h=12):
    return dt.datetime(2024, 1, d, h)


@pytest.fixture
def shop(spark, tmp_folder):
    """A made-up source folder: two readable tables, one listed but unreadable."""
    rows = [(i, day(1 + i % 20)) for i in range(200)] + [(1000, None), (1001, dt.datetime(2099, 12, 31))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_folder}/src/t_a.parquet")
    spark.createDataFrame(rows + rows[:10], SCHEMA).write.parquet(f"{tmp_folder}/src/t_b.parquet")
    spark.createDataFrame(
        [("t_a", "BASE TABLE"), ("t_b", "BASE TABLE"), ("t_gone", "BASE TABLE")], "table_name string, table_type string"
    ).write.parquet(f"{tmp_folder}/src/src_catalog.parquet")
    src = ParquetSource(spark, f"{tmp_folder}/src")
    return rows, src, tmp_folder


def make_sync(spark, src, root, **opts):
    return Sync(spark, src, Warehouse(spark, f"{root}/wh"), Ledger(spark, f"{root}/ledger"), SyncOptions(**opts))


def before(rows, d):
    return sorted(r for r in rows if r[1] is not None and r[1] < dt.datetime(2024, 1, d))


def test_first_run_rerun_and_catch_up(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root)
    first = {r["source_table"]: r for r in sync.sync_tables(["t_a", "t_b", "t_x", "t_gone"], "2024-01-10").collect()}
    assert first["t_a"]["mode"] == "initial" and first["t_a"]["rows_loaded"] == len(before(rows, 10))
    assert first["t_x"]["status"] == "missing_source" and first["t_x"]["mode"] is None
    assert first["t_gone"]["status"] == "source_error"
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == before(rows, 10)
    again = {r["source_table"]: r["status"] for r in sync.sync_tables(["t_a", "t_b"], "2024-01-10").collect()}
    assert again == {"t_a": "already_loaded", "t_b": "already_loaded"}
    later = {r["source_table"]: r for r in sync.sync_tables(["t_a", "t_b"], "2024-01-15").collect()}
    assert (later["t_a"]["first_day"], later["t_a"]["last_day"]) == (dt.date(2024, 1, 10), dt.date(2024, 1, 14))
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == before(rows, 15)
    assert sync.warehouse.read("ods_b").count() == len(before(rows + rows[:10], 15))


def test_crash_before_record_is_repaired(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root)
    sync.sync_table("t_a", "2024-01-05")
    (plan,) = sync.plan(["t_a"], "2024-01-06")
    sync.execute(plan, "crashed", "2024-01-06")  # rows written, outcome never recorded
    sync.sync_table("t_a", "2024-01-09")
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == before(rows, 9)


def test_legacy_windows_skip_missed_days(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root, legacy_windows=True)
    sync.sync_table("t_a", "2024-01-05")
    out = sync.sync_table("t_a", "2024-01-09").first()
    assert (out["first_day"], out["last_day"]) == (dt.date(2024, 1, 8), dt.date(2024, 1, 8))
    want = sorted(r for r in rows if r[1] is not None and (r[1].date() <= dt.date(2024, 1, 4) or r[1].date() == dt.date(2024, 1, 8)))
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == want


def test_collisions_write_nothing(spark, shop):
    _, src, root = shop
    sync = make_sync(spark, src, root)
    with pytest.raises(TargetCollision):
        sync.sync_tables(["t_a", "ods_a"], "2024-01-05")
    assert not sync.warehouse.exists("ods_a")
    assert sync.ledger.read().count() == 0


def test_existing_target_without_state_is_refused(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root)
    sync.sync_table("t_a", "2024-01-05")
    sync.sync_table("t_a", "2024-01-06")
    lost = Sync(spark, src, sync.warehouse, Ledger(spark, f"{root}/ledger2"))
    out = lost.sync_table("t_a", "2024-01-07").first()
    assert (out["mode"], out["status"]) == ("initial", "load_failed")
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == before(rows, 6)


def test_unreachable_source_is_a_failure(spark, shop):
    _, _, root = shop
    down = ParquetSource(spark, f"{root}/src", catalog_table="no_such_listing")
    out = make_sync(spark, down, root).sync_tables(["t_a", "t_x"], "2024-01-05").collect()
    assert {r["status"] for r in out} == {"source_error"}
    assert all(r["mode"] is None for r in out)


def test_text_target_diverts_unsafe_rows_with_reason(spark, tmp_folder):
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("ctime", T.TimestampNTZType())]
    )
    # Made-up notes: two that a delimited text table cannot hold.
    rows = [(1, "fine", day(2)), (2, "line\nbreak", day(2)), (3, "\\N", day(3)), (4, None, day(3)), (5, "", day(4))]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/src/t_n.parquet")
    spark.createDataFrame([("t_n", "BASE TABLE")], "table_name string, table_type string").write.parquet(
        f"{tmp_folder}/src/src_catalog.parquet"
    )
    sync = make_sync(spark, ParquetSource(spark, f"{tmp_folder}/src"), tmp_folder, fmt="text", divert_folder=f"{tmp_folder}/div")
    out = sync.sync_table("t_n", "2024-01-10", run_id="r1").first()
    assert out["rows_loaded"] == 3
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_n").collect()) == sorted([rows[0], rows[3], rows[4]])
    diverted = spark.read.parquet(f"{tmp_folder}/div/ods_n/initial/r1").collect()
    assert {(r["id"], r["divert_reason"]) for r in diverted} == {(2, "note:line_break"), (3, "note:null_marker")}


def test_a_new_catalog_sees_earlier_batches(spark, shop):
    rows, src, root = shop
    for run_date in ("2024-01-05", "2024-01-06"):  # each sync registers its own database over the same folder
        sync = make_sync(spark, src, root)
        assert sync.sync_table("t_a", run_date).first()["status"] == "loaded"
    assert sorted(map(tuple, sync.warehouse.read("ods_a").collect())) == before(rows, 6)


def test_first_load_over_a_filled_target_needs_a_crash(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root)
    plan = sync.plan(["t_a"], "2024-01-05")[0]
    assert sync.execute(plan, "crashed", "2024-01-05")["status"] == "loaded"  # never recorded
    assert make_sync(spark, src, root).sync_table("t_a", "2024-01-05").first()["status"] == "loaded"
    lost = Sync(spark, src, Warehouse(spark, f"{root}/wh"), Ledger(spark, f"{root}/other-ledger"))
    refused = lost.sync_table("t_a", "2024-01-07").first()
    assert refused["status"] == "load_failed" and "already holds" in refused["error"]
    assert sorted(map(tuple, lost.warehouse.read("ods_a").collect())) == before(rows, 5)


def test_names_that_differ_in_case_never_share_a_target(spark, shop):
    rows, _, root = shop
    catalog = spark.createDataFrame([("t_a", "BASE TABLE"), ("t_A", "BASE TABLE")], "table_name string, table_type string")
    spark.createDataFrame(rows[:5], SCHEMA).write.parquet(f"{root}/src/t_A.parquet")
    sync = make_sync(spark, ParquetSource(spark, f"{root}/src", catalog), root)
    with pytest.raises(TargetCollision):
        sync.sync_tables(["t_a", "t_A"], "2024-01-05")
    assert sync.sync_table("t_a", "2024-01-05").first()["status"] == "loaded"
    refused = sync.sync_table("t_A", "2024-01-05").first()
    assert refused["status"] == "load_failed" and "t_a" in refused["error"]
    assert sorted(map(tuple, sync.warehouse.read("ods_a").collect())) == before(rows, 5)


def test_manifest_file_and_alerts(spark, shop):
    _, src, root = shop
    with open(f"{root}/daily.table", "w") as out:
        out.write("t_a\r\n\n t_gone\nt_nowhere\nt_a")
    done = make_sync(spark, src, root).sync_manifest(f"{root}/daily.table", "2024-01-05")
    assert [(r["source_table"], r["status"]) for r in done.collect()] == [("t_a", "loaded"), ("t_gone", "source_error"), ("t_nowhere", "missing_source")]
    assert {r["source_table"] for r in run_alerts(done).collect()} == {"t_gone", "t_nowhere"}


def test_adopted_columns_are_null_in_earlier_rows(spark, shop):
    rows, src, root = shop
    sync = make_sync(spark, src, root)
    sync.sync_table("t_a", "2024-01-05")
    wider = T.StructType([SCHEMA[0], T.StructField("flag", T.BooleanType()), SCHEMA[1]])
    assert sync.warehouse.adopt_columns("ods_a", wider) == ["flag"]
    assert sync.warehouse.adopt_columns("ods_a", wider) == []
    got = sync.warehouse.read("ods_a").select("id", "ctime", "flag").collect()
    assert sorted((r["id"], r["ctime"]) for r in got) == before(rows, 5) and {r["flag"] for r in got} == {None}
    with pytest.raises(SchemaMismatch):  # id is gone
        sync.warehouse.adopt_columns("ods_a", T.StructType([*wider[1:], T.StructField("more", T.LongType())]))
    assert sync.warehouse.columns("ods_a").names == ["id", "ctime", "flag"]


def replayed(rows, dates):
    """What each run of a replay loads: all before the first date, then the day before each other one."""
    counts = [len(before(rows, d)) for d in dates]
    return [counts[0], *(b - a for a, b in zip(counts, counts[1:]))]


def test_a_replay_reads_the_source_twice(spark, shop, monkeypatch):
    rows, src, root = shop
    scan, scanned = src.scan, []
    monkeypatch.setattr(src, "scan", lambda name, **how: scanned.append(name) or scan(name, **how))
    sync = make_sync(spark, src, root)
    dates = range(5, 11)
    found = sync.sync_run_dates(["t_a", "t_b", "t_gone"], [f"2024-01-{d:02d}" for d in dates]).collect()
    assert sorted(scanned) == ["t_a", "t_a", "t_b", "t_b"]
    for name, held in (("t_a", rows), ("t_b", rows + rows[:10])):
        own = [r for r in sync.ledger.read().where(f"source_table = '{name}'").orderBy("run_date").collect()]
        assert [r["rows_loaded"] for r in own] == replayed(held, dates)
        assert sorted(tuple(r) for r in sync.warehouse.read(name.replace("t_", "ods_")).collect()) == before(held, 10)
    assert [r["status"] for r in found if r["source_table"] == "t_gone"] == ["source_error"] * len(dates)
    assert not os.listdir(f"{root}/wh/_ahead")


@pytest.mark.parametrize("failing, first", [(1, 6), (2, 5)])
def test_a_replay_goes_on_after_a_failed_read(spark, shop, monkeypatch, failing, first):
    rows, src, root = shop
    scan, scanned = src.scan, []

    def fails_once(name, **how):
        scanned.append(name)
        if len(scanned) == failing:
            raise SourceReadError("made up for the test")
        return scan(name, **how)

    monkeypatch.setattr(src, "scan", fails_once)
    sync = make_sync(spark, src, root)
    sync.sync_run_dates(["t_a"], [f"2024-01-{d:02d}" for d in range(5, 9)])
    loaded = [r["rows_loaded"] for r in sync.ledger.read().where("status = 'loaded'").orderBy("run_date").collect()]
    assert loaded == replayed(rows, range(first, 9))
    assert sorted(tuple(r) for r in sync.warehouse.read("ods_a").collect()) == before(rows, 8)
