import datetime as dt

from pyspark.sql import types as T

from ferry.operators import windows as W
from ferry.plans.sync import LoadPlan, SyncOptions, window_condition

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ctime", T.TimestampNTZType())])

# Boundary times around the run date 2024-01-17, plus NULL and a far-future row.
ROWS = [
    (1, dt.datetime(2024, 1, 15, 23, 59, 59)),
    (2, dt.datetime(2024, 1, 15, 23, 59, 59, 400000)),
    (3, dt.datetime(2024, 1, 16, 0, 0, 0)),
    (4, dt.datetime(2024, 1, 16, 12, 0, 0, 1)),
    (5, dt.datetime(2024, 1, 16, 23, 59, 59, 999999)),
    (6, dt.datetime(2024, 1, 17, 0, 0, 0)),
    (7, None),
    (8, dt.datetime(2099, 12, 31)),
    (9, dt.datetime(2019, 3, 1)),
]


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_initial_load_is_everything_before_midnight(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = sorted(i for i, t in ROWS if t is not None and t < dt.datetime(2024, 1, 17))
    assert ids(W.initial_load(df, "2024-01-17")) == want


def test_daily_increment_is_yesterday_half_open(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert ids(W.daily_increment(df, "2024-01-17")) == [3, 4, 5]


def test_catch_up_window_spans_missed_days(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert ids(W.daily_increment(df, "2024-01-17", first_day="2024-01-15")) == [1, 2, 3, 4, 5]


def test_legacy_windows_drop_fractional_last_second(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    opts = SyncOptions(legacy_windows=True)
    initial = LoadPlan("t", "ods", True, "initial", None, dt.date(2024, 1, 15))
    day = LoadPlan("t", "ods", True, "incremental", dt.date(2024, 1, 16), dt.date(2024, 1, 16))
    assert ids(df.where(window_condition(df, initial, opts))) == [1, 9]
    assert ids(df.where(window_condition(df, day, opts))) == [3, 4]


def test_window_predicate_reaches_parquet_scan(spark, tmp_folder):
    path = f"{tmp_folder}/t.parquet"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    plan = W.daily_increment(spark.read.parquet(path), "2024-01-17")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ctime), GreaterThanOrEqual(ctime" in plan


def test_unloadable_and_stale_rows(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("ctime", T.TimestampNTZType()),
            T.StructField("mtime", T.TimestampNTZType()),
        ]
    )
    rows = [
        (1, dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 10, 10)),  # same day: fresh
        (2, dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 11, 0)),  # at the load moment: stale
        (3, dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 14, 5)),  # three days late
        (4, None, dt.datetime(2024, 1, 14)),
        (5, dt.datetime(2024, 2, 5), None),
        (6, dt.datetime(2024, 1, 10, 9), None),
    ]
    df = spark.createDataFrame(rows, schema)
    stale = {(r["id"], r["days_late"]) for r in W.stale_rows(df, "2024-02-05", "id").collect()}
    assert stale == {(2, 0), (3, 3)}
    unload = {(r["id"], r["reason"]) for r in W.unloadable_rows(df, "2024-02-05", "id").collect()}
    assert unload == {(4, "no_time"), (5, "not_due")}


def test_backdated_rows(spark):
    # Made-up orders: ids grow with insert time, 20 per day; id 95 (dated day 2) and id 61 (day 1) arrived late.
    rows = [(d * 20 + i, dt.datetime(2024, 1, 1 + d, 1 + i % 20)) for d in range(5) for i in range(20)]
    rows = [(i, dt.datetime(2024, 1, 2, 9) if i == 95 else dt.datetime(2024, 1, 1, 9) if i == 61 else t) for i, t in rows]
    rows.append((3, dt.datetime(2099, 12, 31)))  # a future date with a small id changes nothing
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["id"], r["day"]) for r in W.backdated_rows(df, "id", "2024-02-05").collect()}
    assert got == {(95, dt.date(2024, 1, 2)), (61, dt.date(2024, 1, 1))}
