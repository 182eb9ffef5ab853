"""The JDBC source against embedded Derby, which ships with Spark (no server)."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from ferry.plans.sync import Sync, SyncOptions
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import Warehouse
from ferry.sources.jdbc import JdbcSource

SCHEMA = T.StructType(
    [
        T.StructField("ORDER_ID", T.LongType()),
        T.StructField("REMARK", T.StringType()),
        T.StructField("CTIME", T.TimestampNTZType()),
    ]
)


@pytest.fixture
def derby(spark, tmp_folder):
    url = f"jdbc:derby:{tmp_folder}/db;create=true"
    # Spark binds NULL strings as CLOB, which Derby cannot store in VARCHAR, so remarks are never NULL here.
    rows = [(i, "" if i % 7 == 0 else f"r{i}", dt.datetime(2024, 1, 1 + i % 10, i % 24)) for i in range(1, 301)]
    rows.append((999, "no time", None))
    (
        spark.createDataFrame(rows, SCHEMA)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", "T_ORDERS")
        .option("createTableColumnTypes", "REMARK VARCHAR(100)")
        .mode("overwrite")
        .save()
    )
    return JdbcSource(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "preferTimestampNTZ": "true"}), rows


def test_lists_tables(derby):
    src, _ = derby
    names = {r["source_table"] for r in src.list_tables().collect()}
    assert "T_ORDERS" in names


def test_split_scan_reads_each_row_once_with_pushed_window(spark, derby):
    src, rows = derby
    from ferry.functions.time import half_open_window

    where = half_open_window("CTIME", "2024-01-03", "2024-01-06", T.TimestampNTZType())
    df = src.scan("T_ORDERS", where=where, split_column="ORDER_ID", num_splits=4)
    assert df.rdd.getNumPartitions() == 4
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(CTIME" in plan and "LessThan(CTIME" in plan
    want = sorted(
        r[0] for r in rows if r[2] is not None and dt.datetime(2024, 1, 3) <= r[2] < dt.datetime(2024, 1, 6)
    )
    assert sorted(r["ORDER_ID"] for r in df.collect()) == want


def test_sync_from_jdbc(spark, derby, tmp_folder):
    src, rows = derby
    sync = Sync(
        spark,
        src,
        Warehouse(spark, f"{tmp_folder}/wh"),
        Ledger(spark, f"{tmp_folder}/ledger"),
        SyncOptions(time_col="CTIME", split_column="ORDER_ID", num_splits=3),
    )
    out = sync.sync_table("T_ORDERS", "2024-01-05").first()
    assert out["status"] == "loaded"
    assert out["rows_loaded"] == sum(1 for r in rows if r[2] is not None and r[2] < dt.datetime(2024, 1, 5))
    missing = sync.sync_table("t_orders", "2024-01-05").first()
    assert missing["status"] == "missing_source"


def test_keyless_split_on_time_keeps_repeats_and_nulls(spark, tmp_folder):
    url = f"jdbc:derby:{tmp_folder}/keyless;create=true"
    schema = T.StructType([T.StructField("ACTION", T.StringType()), T.StructField("CTIME", T.TimestampNTZType())])
    # Made-up action log rows: identical repeats and a row without a time.
    rows = [("view", dt.datetime(2024, 1, 1 + i % 5, i % 24, 30, 0, 250000)) for i in range(60)]
    rows += rows[:9] + [("login", None)]
    (
        spark.createDataFrame(rows, schema)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", "T_LOG")
        .option("createTableColumnTypes", "ACTION VARCHAR(20)")
        .save()
    )
    src = JdbcSource(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "preferTimestampNTZ": "true"})
    df = src.scan("T_LOG", split_column="CTIME", num_splits=4)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)
