"""Every job with a reference statement returns exactly that statement's rows."""

import os

import pytest

from ferry.compare import differences, duckdb_views
from ferry.jobs import landed, reports, streams, syncs
from ferry.sql import reference_sql

JOBS = {}
for module in (reports, syncs, landed, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn
JOBS["write_delimited"] = syncs.write_delimited_orders
JOBS["reference_window_sync"] = syncs.legacy_window_sync

STATEMENTS = reference_sql()


@pytest.fixture(scope="module")
def views(small):
    return duckdb_views(small)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_reference(spark, small, views, name):
    assert name in JOBS, f"no job for statement {name}"
    problems = differences(JOBS[name](spark, small), views, STATEMENTS[name])
    assert not problems, "\n".join(problems)


def test_odd_tables_where_present(spark, data_root):
    """The same check over the copy with nulls and repeats, when the data folder has it."""
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables next to the data folder")
    views = duckdb_views(odd)
    for name in ("validate_manifest", "failed_load_report", "check_reported_counts", "import_marker_state", "read_landed_text"):
        problems = differences(JOBS[name](spark, odd), views, STATEMENTS[name])
        assert not problems, name + "\n" + "\n".join(problems)
