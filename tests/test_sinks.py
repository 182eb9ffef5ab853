import datetime as dt
import decimal

from pyspark.sql import types as T

from ferry.sinks.delimited import read_delimited, write_delimited
from ferry.sinks.warehouse import SchemaMismatch, Warehouse

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("flag", T.BooleanType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

# Made-up values that plain delimited text would damage.
ODD = [
    (1, None, None, None, None),
    (2, "", decimal.Decimal("0.00"), True, dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
    (3, "null", decimal.Decimal("-1.50"), False, dt.datetime(2024, 1, 1, 23, 59, 59, 999999)),
    (4, "NULL", decimal.Decimal("7.00"), True, dt.datetime(2024, 1, 2)),
    (5, "\\N", None, None, None),
    (6, "\\\\N and \\x", None, None, None),
    (7, "a\nb\r\nc\x01d \"q\" ", None, None, None),
    (8, "  lead and trail  ", None, None, None),
    (9, "中文 😀", None, None, None),
    (10, '"', None, None, None),
]


def test_delimited_round_trip(spark, tmp_folder):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = write_delimited(df, tmp_folder, "240101010000_x", "t")
    back = read_delimited(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    raw = spark.read.text(path).collect()
    assert any("\x01" in r["value"] for r in raw)


def test_batches_replace_and_keep_others(spark, tmp_folder):
    wh = Warehouse(spark, f"{tmp_folder}/wh")
    df = spark.createDataFrame(ODD, SCHEMA)
    assert wh.create("t", SCHEMA) is True
    assert wh.create("t", SCHEMA) is False
    assert wh.write_batch("t", df.where("id <= 5"), "initial") == 5
    assert wh.write_batch("t", df.where("id > 5"), "2024-01-02") == 5
    assert wh.write_batch("t", df.where("id > 5"), "2024-01-02") == 5
    assert sorted(wh.read("t").collect()) == sorted(df.collect())
    assert wh.write_batch("t", df.where("id > 100"), "2024-01-02") == 0
    assert wh.read("t").count() == 5
    try:
        wh.write_batch("t", df.drop("flag"), "x")
    except SchemaMismatch as exc:
        assert "flag" in str(exc)
    else:
        raise AssertionError("a missing column must be refused")


def test_text_table_keeps_safe_values(spark, tmp_folder):
    from ferry.operators.text_safety import split_text_safe

    wh = Warehouse(spark, f"{tmp_folder}/wh")
    df = spark.createDataFrame(ODD, SCHEMA)
    wh.create("t", SCHEMA, fmt="text")
    safe, diverted = split_text_safe(df)
    wh.write_batch("t", safe, "initial")
    assert sorted(r["id"] for r in diverted.collect()) == [5, 7]
    assert sorted(wh.read("t").collect()) == sorted(safe.collect())


def test_cloned_columns(spark, small):
    from ferry.jobs.syncs import clone_table_schema

    got = [tuple(r) for r in clone_table_schema(spark, small).orderBy("position").collect()]
    names = "order_id order_no member_id shop_id amount pay_status order_state remark is_deleted ctime mtime".split()
    types = "BIGINT STRING BIGINT INT DECIMAL(18,2) TINYINT STRING STRING BOOLEAN TIMESTAMP_NTZ TIMESTAMP_NTZ".split()
    assert got == list(zip(range(1, 12), names, types))


def test_delimited_files_stay_short(spark, tmp_folder, monkeypatch):
    from ferry.sinks import delimited

    monkeypatch.setattr(delimited, "FILE_RECORDS", 10)
    path = delimited.write_delimited(spark.range(95).coalesce(1), tmp_folder, "run", "t_a")
    back = delimited.read_delimited(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 10 and back.count() == 95
