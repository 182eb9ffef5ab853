import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from ferry.operators import ledger as L
from ferry.schemas import LEDGER_SCHEMA

D = dt.date


def row(run_id, run_date, table, mode, status, first, last, rows=None):
    return (run_id, run_date, table, "ods" + table[1:], mode, status, first, last, rows, None)


def sample(spark):
    rows = [
        row("r1", D(2024, 1, 2), "t_a", "initial", "loaded", None, D(2024, 1, 1), 10),
        row("r2", D(2024, 1, 3), "t_a", "incremental", "load_failed", D(2024, 1, 2), D(2024, 1, 2)),
        row("r3", D(2024, 1, 4), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 3), 3),
        row("r3", D(2024, 1, 4), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 3), 3),
        row("r4", D(2024, 1, 5), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 4), 5),
        row("r1", D(2024, 1, 2), "t_b", None, "source_error", None, None),
        row("r2", D(2024, 1, 3), "t_b", None, "source_error", None, None),
        row("r3", D(2024, 1, 4), "t_b", "initial", "loaded", None, D(2024, 1, 3), 0),
        row("r4", D(2024, 1, 5), "t_b", "skip", "already_loaded", None, None),
        row("r1", D(2024, 1, 2), "t_c", None, "missing_source", None, None),
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_watermarks_ignore_failures_and_repeats(spark):
    got = {r["source_table"]: (r["watermark"], r["successful_runs"]) for r in L.load_watermarks(sample(spark)).collect()}
    assert got == {"t_a": (D(2024, 1, 4), 3), "t_b": (D(2024, 1, 3), 1)}


def test_due_loads(spark):
    tables = spark.createDataFrame([("t_a",), ("t_b",), ("t_new",)], "source_table string")
    due = L.due_loads(tables, L.load_watermarks(sample(spark)), "2024-01-06")
    got = {r["source_table"]: (r["mode"], r["first_day"], r["last_day"]) for r in due.collect()}
    assert got == {
        "t_a": ("incremental", D(2024, 1, 5), D(2024, 1, 5)),
        "t_b": ("incremental", D(2024, 1, 4), D(2024, 1, 5)),
        "t_new": ("initial", None, D(2024, 1, 5)),
    }
    once = L.due_loads(tables, L.load_watermarks(sample(spark)), "2024-01-05")
    assert {r["source_table"]: r["mode"] for r in once.collect()}["t_a"] == "skip"
    narrow = L.due_loads(tables, L.load_watermarks(sample(spark)), "2024-01-06", catch_up=False)
    assert {r["source_table"]: r["first_day"] for r in narrow.collect()}["t_b"] == D(2024, 1, 5)


def test_duplicate_and_missed_days(spark):
    dup = {(r["source_table"], r["day"], r["loads"]) for r in L.find_duplicate_loads(sample(spark)).collect()}
    assert dup == {("t_a", D(2024, 1, 3), 2)}
    missed = {(r["source_table"], r["day"]) for r in L.find_missed_days(sample(spark)).collect()}
    assert missed == {("t_a", D(2024, 1, 2))}


def streaks_brute(statuses):
    fail = [s in ("load_failed", "create_failed", "source_error") for s in statuses]
    longest = max((len(list(g)) for k, g in itertools.groupby(fail) if k), default=0)
    current = 0
    for f in reversed(fail):
        if not f:
            break
        current += 1
    return longest, current


def test_failure_streaks_match_brute_force(spark):
    rnd = random.Random(7)
    statuses = ["loaded", "load_failed", "source_error", "already_loaded", "create_failed"]
    rows, expect = [], {}
    for t in range(12):
        seq = [rnd.choice(statuses) for _ in range(rnd.randint(1, 15))]
        for i, s in enumerate(seq):
            rows.append(row(f"r{i:03d}", D(2024, 1, 1) + dt.timedelta(days=i), f"t_{t}", "incremental", s, None, None))
        expect[f"t_{t}"] = streaks_brute(seq)
    got = {
        r["source_table"]: (r["longest_streak"], r["current_streak"])
        for r in L.failure_streaks(spark.createDataFrame(rows + rows[:5], LEDGER_SCHEMA)).collect()
    }
    assert got == expect


def test_reports(spark):
    summary = {r["run_id"]: tuple(r)[2:] for r in L.run_status_summary(sample(spark)).collect()}
    assert summary["r3"] == (2, 2, 0, 0, 0, 3)
    assert summary["r1"] == (3, 1, 0, 1, 1, 10)
    alerts = L.failed_load_report(sample(spark)).collect()
    assert {(r["run_id"], r["source_table"]) for r in alerts} == {("r2", "t_a"), ("r1", "t_b"), ("r2", "t_b")}
    assert all(r["message"] for r in alerts)
    retry = L.retry_plan(sample(spark), "2024-01-06").collect()
    assert retry == []
    fresh = {r["source_table"]: (r["lag_days"], r["last_status"]) for r in L.table_freshness(sample(spark), "2024-01-06").collect()}
    assert fresh == {"t_a": (1, "loaded"), "t_b": (2, "already_loaded"), "t_c": (None, "missing_source")}


def test_marker_files_from_ledger(spark):
    files = {r["file_name"]: r["content"] for r in L.marker_files_from_ledger(sample(spark)).collect()}
    assert files == {"t_a.hive": "1\n", "t_a.date": "2024-01-04\n", "t_b.hive": "1\n", "t_b.date": "2024-01-03\n"}


def test_recount_per_distinct_load_row(spark):
    counts = spark.createDataFrame(
        [("t_a", D(2024, 1, 1), 4), ("t_a", D(2024, 1, 2), 5), ("t_a", D(2024, 1, 4), 7)],
        "source_table string, day date, rows bigint",
    )
    rows = [
        row("r1", D(2024, 1, 3), "t_a", "initial", "loaded", None, D(2024, 1, 2), 9),
        row("r2", D(2024, 1, 4), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 3), 1),
        # The same run recorded twice with different windows: each is recounted.
        row("r3", D(2024, 1, 5), "t_a", "incremental", "loaded", D(2024, 1, 4), D(2024, 1, 4), 7),
        row("r3", D(2024, 1, 5), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 4), 7),
        row("r3", D(2024, 1, 5), "t_a", "incremental", "loaded", D(2024, 1, 3), D(2024, 1, 4), 7),
        row("r4", D(2024, 1, 5), "t_x", "initial", "loaded", None, D(2024, 1, 4), 3),
    ]
    got = sorted(
        (r["run_id"], r["first_day"], r["source_rows"], r["difference"])
        for r in L.check_reported_counts(spark.createDataFrame(rows, LEDGER_SCHEMA), counts, ["t_a"]).collect()
    )
    assert got == [
        ("r1", None, 9, 0),
        ("r2", D(2024, 1, 3), 0, -1),
        ("r3", D(2024, 1, 3), 7, 0),
        ("r3", D(2024, 1, 4), 7, 0),
    ]


def test_watermark_counts_runs_without_a_last_day(spark):
    rows = [("r1", "t_a", "loaded", "2024-01-02"), ("r2", "t_a", "loaded", None), ("r3", "t_a", "load_failed", "2024-01-09"), ("r4", "t_b", "loaded", None)]
    ledger = spark.createDataFrame(rows, "run_id string, source_table string, status string, last_day string").withColumn("last_day", F.col("last_day").cast("date"))
    got = {r["source_table"]: (str(r["watermark"]), r["successful_runs"]) for r in L.load_watermarks(ledger).collect()}
    assert got == {"t_a": ("2024-01-02", 2), "t_b": ("None", 1)}
