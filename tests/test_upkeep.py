"""Comparison, history and upkeep of tables, on rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ferry.operators.landed import repair_shifted_fields
from ferry.operators.references import table_references
from ferry.operators.verify import differing_keys
from ferry.operators.versions import add_extract, state_versions
from ferry.operators.windows import unusual_sizes
from ferry.plans import maintenance
from ferry.plans.sync import Sync, SyncOptions
from ferry.sinks import ledger as ledgers
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import Warehouse
from ferry.sources.parquet import ParquetSource


def compared(source, target):
    keys = {r[0] for r in source + target}
    rows = lambda side, key: sorted(repr(r) for r in side if r[0] == key)
    kind = lambda key: "missing" if not rows(target, key) else "extra" if not rows(source, key) else "changed"
    return {(key, kind(key)) for key in keys if rows(source, key) != rows(target, key)}


@pytest.mark.parametrize("seed,spread,leaf", [(1, 1, 10), (2, 10**15, 50), (3, 7, 1)])
def test_differing_keys(spark, seed, spread, leaf):
    rng = random.Random(seed)
    source = [((i - 500) * spread, rng.choice(["a", "A", "a ", "", None]), rng.choice([None, "x"])) for i in range(2000)]
    source += [source[7], (None, "a", None), (None, "b", None)]
    target = [r if rng.random() > 0.01 else (r[0], r[2], r[1]) for r in source if rng.random() > 0.01] + [(10**17, "a", None), source[9], source[9]]
    schema = "id long, one string, two string"
    ask = lambda a, b: differing_keys(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema).select("two", "one", "id"), "id", 3, leaf)
    got = ask(source, target).collect()
    assert {tuple(r) for r in got} == compared(source, target) and len(got) == len(compared(source, target))
    assert ask(source, source[::-1]).collect() == [] and ask([], []).collect() == []
    assert ask(source[:1], []).collect() == [(source[0][0], "missing")]


def test_versions_grow_by_extracts(spark):
    rng = random.Random(5)
    extracts = [{k: (rng.choice("xyz"), rng.choice([None, 1])) for k in range(30) if rng.random() > 0.2} for _ in range(6)]
    rows = [(k, f"t{at}", *state) for at, extract in enumerate(extracts) for k, state in extract.items()]
    whole = state_versions(spark.createDataFrame(rows, "id int, at string, name string, n int"), "id", "at")
    expected = []
    for k in range(30):
        own = [(f"t{at}", extract[k]) for at, extract in enumerate(extracts) if k in extract]
        own = [(at, state) for i, (at, state) in enumerate(own) if not i or own[i - 1][1] != state]
        expected += [(k, at, own[i + 1][0] if i + 1 < len(own) else None, *state) for i, (at, state) in enumerate(own)]
    order = lambda found: sorted(map(tuple, found), key=lambda r: r[:2])
    assert order(whole.collect()) == order(expected)
    versions = whole.limit(0)
    for at, extract in enumerate(extracts):
        versions = add_extract(versions, spark.createDataFrame([(k, *state) for k, state in extract.items()], "id int, name string, n int"), "id", f"t{at}")
        versions = spark.createDataFrame(versions.collect(), versions.schema)
    assert order(versions.collect()) == order(expected)


def test_shifted_fields(spark):
    line = lambda *texts: "\x01".join(("7", "N7", "5", "3", "1.50", "1", " paid ", *texts, "false", "2024-01-02 10:00:00.0", "null"))
    rows = [
        ("f", 1, line("null")), ("f", 2, line("a", "", "b")), ("f", 3, line("a", "b")[:-4] + "x"),
        # The number may hold the separator, or the remark: both readings are valid.
        ("f", 4, "\x01".join(("7", "1", "2", "3", "4", "1", "null", "null", "r", "true", "null", "null"))),
    ]
    records, quarantine = repair_shifted_fields(spark.createDataFrame(rows, "path string, line_no long, line string"))
    assert [(r.line_no, r.order_no, r.order_state, r.remark, r.mtime) for r in records.collect()] == [(2, "N7", " paid ", "a\x01\x01b", None)]
    assert {(r.line_no, r.reason) for r in quarantine.collect()} == {(3, "unreadable"), (4, "ambiguous")}


def test_references(spark):
    orders = spark.createDataFrame([(i, i % 7, None) for i in range(50)], "order_id long, kind int, empty int")
    lines = spark.createDataFrame([(i % 45 if i else None, i + 1000) for i in range(200)] + [(99, 1)] * 3, "order_ref int, line long")
    got = {tuple(r) for r in table_references({"orders": orders, "lines": lines}).collect()}
    assert got == {("lines", "order_ref", "orders", "order_id", 46, 202, 3)}


def test_unusual_sizes(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), 10 if day(n).weekday() > 4 else 100) for n in range(42) if n != 31] + [(day(33), 15)]
    got = {r.day: (r.loaded_rows, r.expected_rows, r.flag) for r in unusual_sizes(spark.createDataFrame(rows, "day date, rows long"), day(28), day(41)).collect()}
    assert len(got) == 14 and {d: r for d, r in got.items() if r[2]} == {day(31): (0, 100.0, "short"), day(33): (25, 10.0, "large")}


@pytest.fixture
def shop(spark, tmp_folder):
    """A source table of ten rows a day, and a way to sync it."""
    rows = spark.range(100).select("id", F.expr("timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(cast(id div 10 as int))").alias("ctime"), F.lit("old").alias("note"))
    rows.write.parquet(f"{tmp_folder}/src/t_a.parquet")
    listing = spark.createDataFrame([("t_a",)], "table_name string")
    sync = Sync(spark, ParquetSource(spark, f"{tmp_folder}/src", listing), Warehouse(spark, f"{tmp_folder}/wh"), Ledger(spark, f"{tmp_folder}/ledger"), SyncOptions())
    return tmp_folder, sync


def held(sync):
    return sorted((r.id, r.note) for r in sync.warehouse.read("ods_a").collect())


def stopped(*args, **kwargs):
    raise InterruptedError


@pytest.mark.parametrize("step", [None, "_note", "settle_merges"])
def test_compaction_that_stops_is_repeated(spark, shop, monkeypatch, step):
    root, sync = shop
    for day in range(3, 9):
        sync.sync_table("t_a", f"2024-01-0{day}")
    (plan,) = sync.plan(["t_a"], "2024-01-09")
    sync.execute(plan, "crashed", "2024-01-09")  # a load that is never recorded stays apart
    before, files = held(sync), len(sync.warehouse.read("ods_a").inputFiles())
    if step:
        with monkeypatch.context() as stop, pytest.raises(InterruptedError):
            settle = Warehouse.settle_merges
            calls = []
            stop.setattr(Warehouse, step, stopped if step == "_note" else lambda *args: calls.append(1) or (settle(*args) if len(calls) == 1 else stopped()))
            maintenance.compact_batches(sync, "t_a")
        assert held(sync) == before
        later = Warehouse(spark, f"{root}/wh")
        assert later.exists("ods_a") and sorted((r.id, r.note) for r in later.read("ods_a").collect()) == before
    maintenance.compact_batches(sync, "t_a")
    assert held(sync) == before and len(sync.warehouse.read("ods_a").inputFiles()) < files
    assert "2024-01-08" in sync.warehouse.batches("ods_a") and maintenance.compact_batches(sync, "t_a") == []
    sync.sync_table("t_a", "2024-01-10")
    assert held(sync) == [(i, "old") for i in range(90)]


def test_days_loaded_again(spark, shop):
    root, sync = shop
    for day in (5, 6, 7):
        sync.sync_table("t_a", f"2024-01-0{day}")
    changed = spark.read.parquet(f"{root}/src/t_a.parquet").where("id not in (50, 51, 52, 53, 54, 55, 56, 57, 58, 59, 11)").withColumn("note", F.lit("new")).collect()
    spark.createDataFrame(changed, "id long, ctime timestamp_ntz, note string").write.mode("overwrite").parquet(f"{root}/src/t_a.parquet")
    with pytest.raises(ValueError):
        maintenance.reload_days(sync, "t_a", ["2024-01-09"], "2024-01-07")
    for _ in range(2):
        assert maintenance.reload_days(sync, "t_a", ["2024-01-02", "2024-01-06"], "2024-01-07") == 9
        assert held(sync) == [(i, "new" if 10 <= i < 20 else "old") for i in range(50) if i != 11]
    assert sync.sync_table("t_a", "2024-01-08").first()["first_day"] == dt.date(2024, 1, 7)


def test_late_rows_come_once(spark, shop):
    root, sync = shop
    sync.options.late_key = "id"
    sync.sync_table("t_a", "2024-01-05")
    late = spark.createDataFrame([(200, dt.datetime(2024, 1, 2), "late"), (201, None, "late")], "id long, ctime timestamp_ntz, note string")
    late.write.mode("append").parquet(f"{root}/src/t_a.parquet")
    (plan,) = sync.plan(["t_a"], "2024-01-06")
    sync.execute(plan, "crashed", "2024-01-06")  # its highest key doesn't count
    sync.sync_table("t_a", "2024-01-07")
    sync.sync_table("t_a", "2024-01-08")
    assert held(sync) == [(i, "old") for i in range(70)] + [(200, "late")]


def test_an_old_ledger_is_read_from_few_files(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(ledgers, "MERGE_FILES", 5)
    ledger = Ledger(spark, f"{tmp_folder}/ledger")
    for n in range(23):
        ledger.append_rows([{"run_id": f"r{n}", "source_table": "t_a", "status": "loaded"}])
        assert len(ledger.read().inputFiles()) <= 6
    assert sorted(r.run_id for r in ledger.read().collect()) == sorted(f"r{n}" for n in range(23))
