import datetime as dt

from pyspark.sql import types as T

from ferry.schemas import LEDGER_SCHEMA
from ferry.streaming.closed_days import append_closed_days
from ferry.streaming.ledger_stream import failure_alerts_stream, watermarks_stream

LOG = T.StructType([T.StructField("action", T.StringType()), T.StructField("ctime", T.TimestampNTZType())])


def t(d, h=9):
    return dt.datetime(2024, 1, d, h)


def test_closed_days_across_batches(spark, tmp_folder):
    # Made-up action log arriving as four files, out of day order, with a repeat and a late row.
    batches = [
        [("a", t(2)), ("b", t(3))],
        [("c", t(1)), ("c", t(1)), ("n", None)],
        [("d", t(5))],
        [("late", t(2, 23)), ("e", t(5, 10))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{tmp_folder}/in/{i:02d}")
    stream = (
        spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .parquet(f"{tmp_folder}/in")
    )
    q = append_closed_days(spark, stream, f"{tmp_folder}/out", f"{tmp_folder}/pending", f"{tmp_folder}/ck")
    q.awaitTermination()
    got = sorted(
        (r["action"], r["ctime"]) for r in spark.read.option("basePath", f"{tmp_folder}/out").parquet(f"{tmp_folder}/out").collect()
    )
    assert got == sorted([("a", t(2)), ("b", t(3)), ("c", t(1)), ("c", t(1)), ("late", t(2, 23))])


def test_a_log_without_rows(spark, tmp_folder):
    spark.createDataFrame([], LOG).coalesce(1).write.parquet(f"{tmp_folder}/in")
    stream = spark.readStream.schema(LOG).parquet(f"{tmp_folder}/in")
    append_closed_days(spark, stream, f"{tmp_folder}/out", f"{tmp_folder}/pending", f"{tmp_folder}/ck").awaitTermination()
    assert spark.read.parquet(f"{tmp_folder}/out").collect() == []


def ledger_row(run, table, status, last=None, mode="incremental"):
    return (run, dt.date(2024, 1, 10), table, "ods" + table[1:], mode, status, None, last, None, None)


def test_ledger_streams_across_batches(spark, tmp_folder):
    batches = [
        [ledger_row("r2", "t_a", "loaded", dt.date(2024, 1, 2)), ledger_row("r1", "t_b", "load_failed")],
        [ledger_row("r1", "t_a", "loaded", dt.date(2024, 1, 1)), ledger_row("r1", "t_b", "load_failed")],
        [ledger_row("r2", "t_a", "loaded", dt.date(2024, 1, 2)), ledger_row("r3", "t_b", "source_error", mode=None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(f"{tmp_folder}/ledger/{i:02d}")
    path = f"{tmp_folder}/ledger/*"
    watermarks_stream(spark, path, f"{tmp_folder}/wm", f"{tmp_folder}/ck1").awaitTermination()
    wm = {r["source_table"]: (r["watermark"], r["loads"]) for r in spark.read.parquet(f"{tmp_folder}/wm").collect()}
    assert wm == {"t_a": (dt.date(2024, 1, 2), 2)}
    failure_alerts_stream(spark, path, f"{tmp_folder}/alerts", f"{tmp_folder}/ck2").awaitTermination()
    alerts = sorted((r["run_id"], r["source_table"]) for r in spark.read.parquet(f"{tmp_folder}/alerts").collect())
    assert alerts == [("r1", "t_b"), ("r3", "t_b")]
