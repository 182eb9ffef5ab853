"""A warehouse used by several sessions, each with a catalog of its own.  All rows are made up for the test."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.types import holds_every_value
from ferry.plans.sync import Sync, SyncOptions
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import Warehouse
from ferry.sources.parquet import ParquetSource


def session(spark, root, **options):
    """A sync whose catalog knows no table yet."""
    listing = spark.createDataFrame([("t_a",)], "table_name string")
    return Sync(spark, ParquetSource(spark, f"{root}/src", listing), Warehouse(spark, f"{root}/wh"), Ledger(spark, f"{root}/ledger"), SyncOptions(**options))


@pytest.fixture
def shop(spark, tmp_folder):
    """Writes the source table with the given columns; 40 rows over eight days."""

    def write(*columns):
        rows = spark.range(40).select(
            F.col("id").cast("int"), (F.col("id") * 3).cast("tinyint").alias("n"), (F.col("id") / 4).cast("decimal(18,2)").alias("price"),
            F.expr("timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(cast(id div 5 as int))").alias("ctime"),
        )
        rows.select(*(F.expr(c) for c in columns)).write.mode("overwrite").parquet(f"{tmp_folder}/src/t_a.parquet")

    write("id", "n", "price", "ctime")
    session(spark, tmp_folder).sync_table("t_a", "2024-01-04")
    return tmp_folder, write


@pytest.mark.parametrize("columns,named", [
    (("id", "n", "price", "ctime", "'x' as added"), "added"),
    (("id", "price", "ctime"), "n"),
    (("id", "cast(n as string) as n", "price", "ctime"), "n"),
    (("id", "cast(n as int) as n", "price", "ctime"), "n"),
])
def test_changed_columns_are_refused_in_every_session(spark, shop, columns, named):
    root, write = shop
    write(*columns)
    later = session(spark, root)
    out = later.sync_table("t_a", "2024-01-05").first()
    assert (out["mode"], out["status"]) == ("incremental", "load_failed") and f"column {named} " in out["error"]
    target = later.warehouse.read("ods_a")
    assert target.columns == ["id", "n", "price", "ctime"] and sorted(r.id for r in target.collect()) == list(range(15))


def test_widened_types(spark, shop):
    root, write = shop
    wide = ("cast(id as bigint) as id", "cast(n as smallint) as n", "cast(price as decimal(20,2)) as price", "ctime")
    write(*wide)
    assert session(spark, root).sync_table("t_a", "2024-01-05").first()["status"] == "load_failed"
    assert session(spark, root, widen_types=True).sync_table("t_a", "2024-01-05").first()["rows_loaded"] == 5
    write("id", *wide[1:])
    last = session(spark, root, widen_types=True)
    out = last.sync_table("t_a", "2024-01-06").first()
    assert out["status"] == "load_failed" and "column id " in out["error"]
    rows = sorted(last.warehouse.read("ods_a").collect())
    assert [tuple(r)[:3] for r in rows] == [(i, 3 * i, decimal.Decimal(i) / 4) for i in range(20)]
    assert [f.dataType for f in last.warehouse.columns("ods_a")][:3] == [T.LongType(), T.ShortType(), T.DecimalType(20, 2)]


def test_types_that_hold_every_value():
    decimals = T.DecimalType
    assert holds_every_value(T.LongType(), T.IntegerType()) and not holds_every_value(T.IntegerType(), T.LongType())
    assert holds_every_value(decimals(20, 2), decimals(18, 2)) and not holds_every_value(decimals(20, 4), decimals(19, 2))
    assert holds_every_value(decimals(12, 2), T.IntegerType()) and not holds_every_value(decimals(11, 2), T.IntegerType())
    assert not holds_every_value(T.DoubleType(), T.LongType()) and not holds_every_value(T.StringType(), T.IntegerType())


def test_merged_batches(spark, shop):
    root, _ = shop
    sync = session(spark, root)
    for day in (5, 6, 7):
        sync.sync_table("t_a", f"2024-01-0{day}")
    before = sorted(map(tuple, sync.warehouse.read("ods_a").collect()))
    sync.warehouse.merge_batches("ods_a", ["2024-01-04", "2024-01-05"])
    again = session(spark, root).warehouse
    assert again.exists("ods_a") and again.unused_batches("ods_a") == ["2024-01-04", "2024-01-05"]
    for warehouse in (sync.warehouse, again):
        assert sorted(map(tuple, warehouse.read("ods_a").collect())) == before and len(warehouse.batches("ods_a")) == 3


def test_alerts_are_kept(spark, shop):
    root, write = shop
    write("id", "ctime")
    sync = session(spark, root, alert_folder=f"{root}/alerts")
    assert sync.alerts().isEmpty()
    sync.sync_tables(["t_a", "t_none"], "2024-01-05")
    got = {r["source_table"]: (r["status"], r["first_day"]) for r in sync.alerts().collect()}
    assert got == {"t_a": ("load_failed", dt.date(2024, 1, 4)), "t_none": ("missing_source", None)}
