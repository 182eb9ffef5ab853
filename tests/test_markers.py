import datetime as dt

from ferry.operators import markers as K


def test_import_and_due_loads(spark):
    # Made-up state files of the old loader, with its typical damage.
    files = [
        ("t_a.hive", "1\n"), ("t_a.date", "2024-1-5\r\n"),
        ("t_b.hive", " 1 "), ("t_b.date", "2024-01-32\n"),
        ("t_c.hive", "0\n"),
        ("t_d.date", "2024-01-19"),
        ("t_e.hive", "1"), ("t_e.date", ""),
        ("t_f.hive", "1\n"), ("t_f.date", "2024-01-19\n"),
        ("t_a.hive.bak", "1\n"), ("README", "notes"),
    ]
    df = spark.createDataFrame([(f, c, dt.datetime(2024, 1, 1)) for f, c in files], "file_name string, content string, modified timestamp_ntz")
    state = {r["source_table"]: (r["created"], r["watermark"]) for r in K.import_marker_state(df).collect()}
    assert state == {
        "t_a": (True, dt.date(2024, 1, 5)),
        "t_b": (True, None),
        "t_c": (False, None),
        "t_d": (False, dt.date(2024, 1, 19)),
        "t_e": (True, None),
        "t_f": (True, dt.date(2024, 1, 19)),
    }
    due = {r["source_table"]: tuple(r)[1:] for r in K.due_loads_from_markers(df, "2024-01-20").collect()}
    assert due == {
        "t_a": ("incremental", dt.date(2024, 1, 6), dt.date(2024, 1, 19), "ok"),
        "t_b": (None, None, None, "bad_state"),
        "t_c": ("initial", None, dt.date(2024, 1, 19), "ok"),
        "t_e": (None, None, None, "bad_state"),
        "t_f": ("skip", None, None, "ok"),
    }
