"""Reports over the load ledger: state, due loads, failures and history checks.

The ledger is append-only and may hold a row twice (a retried append), so every
report first reduces it to distinct rows or distinct ``(run_id, source_table)``
pairs.  All of them are aggregations over the ledger, whose size grows with
runs times tables, never with the data copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.time import DateLike, as_date
from ferry.session import shared_dir
from ferry.schemas import (
    FAILURE_STATUSES,
    MODE_INCREMENTAL,
    MODE_INITIAL,
    MODE_SKIP,
    STATUS_LOADED,
    STATUS_MISSING_SOURCE,
)


def _date(day: DateLike) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def _is_failure(status: Column | str = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*FAILURE_STATUSES)


def load_watermarks(ledger: DataFrame) -> DataFrame:
    """Per table with a successful load: ``source_table, watermark, successful_runs``.

    The watermark is the latest ``last_day`` of a loaded row; failed, skipped
    and missing-source rows never move it, and a row written twice counts once.
    A loaded row without a ``last_day`` counts as a run.
    """
    loaded = ledger.where(F.col("status") == STATUS_LOADED)
    return loaded.groupBy("source_table").agg(
        F.max("last_day").alias("watermark"),
        F.countDistinct("run_id").alias("successful_runs"),
    )


def due_loads(
    tables: DataFrame,
    watermarks: DataFrame,
    run_date: DateLike,
    catch_up: bool = True,
) -> DataFrame:
    """Decide each table's load for ``run_date``.

    No watermark gives ``initial`` (history through yesterday).  A watermark on
    or after yesterday gives ``skip``.  Otherwise ``incremental``: from the day
    after the watermark to yesterday, or yesterday alone with ``catch_up=False``
    (the old loader's one-day window, which leaves gaps after missed runs).
    """
    yesterday = F.date_sub(_date(run_date), 1)
    wm = watermarks.select("source_table", "watermark")
    joined = tables.join(wm, "source_table", "left")
    mode = (
        F.when(F.col("watermark").isNull(), F.lit(MODE_INITIAL))
        .when(F.col("watermark") >= yesterday, F.lit(MODE_SKIP))
        .otherwise(F.lit(MODE_INCREMENTAL))
    )
    first = F.date_add(F.col("watermark"), 1) if catch_up else yesterday
    return (
        joined.withColumn("mode", mode)
        .withColumn(
            "first_day", F.when(F.col("mode") == MODE_INCREMENTAL, first).cast("date")
        )
        .withColumn("last_day", F.when(F.col("mode") != MODE_SKIP, yesterday).cast("date"))
    )


def failure_message(
    table: Column | str = "source_table",
    status: Column | str = "status",
    mode: Column | str = "mode",
    first_day: Column | str = "first_day",
    last_day: Column | str = "last_day",
) -> Column:
    """One line of alert text naming the table, the outcome, the load kind and its window."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    window = (
        F.when(c(mode) == MODE_INITIAL, F.concat(F.lit("all history through "), c(last_day).cast("string")))
        .when(
            c(mode) == MODE_INCREMENTAL,
            F.concat(c(first_day).cast("string"), F.lit(" to "), c(last_day).cast("string")),
        )
    )
    window = F.coalesce(window, F.lit("no window"))
    return F.format_string(
        "%s: %s of %s load (%s)",
        c(table),
        c(status),
        F.coalesce(c(mode), F.lit("no")),
        window,
    )


def failed_load_report(ledger: DataFrame) -> DataFrame:
    """One alert record per failed ``(run_id, source_table)``."""
    # One record per pair; if the ledger holds differing rows for a pair, the
    # latest by run date (then status, mode and window) is reported.
    failed = ledger.where(_is_failure()).groupBy("run_id", "source_table").agg(
        F.max(F.struct("run_date", "status", "mode", "first_day", "last_day")).alias("r"),
    )
    return failed.select(
        "run_id",
        "r.run_date",
        "source_table",
        "r.mode",
        "r.status",
        "r.first_day",
        "r.last_day",
        failure_message("source_table", "r.status", "r.mode", "r.first_day", "r.last_day").alias(
            "message"
        ),
    )


def run_alerts(ledger: DataFrame) -> DataFrame:
    """What a run's caller should be told: ``failed_load_report`` and each table missing from the source."""
    report = failed_load_report(ledger)
    missing = ledger.where(F.col("status") == STATUS_MISSING_SOURCE).dropDuplicates(["run_id", "source_table"])
    message = F.concat(F.col("source_table"), F.lit(": not listed by the source, nothing was loaded"))
    return report.unionByName(missing.select(*report.columns[:-1], message.alias("message")))


def run_status_summary(ledger: DataFrame) -> DataFrame:
    """Per run: tables seen, outcome counts and rows written, over distinct rows."""
    rows = ledger.distinct()

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return rows.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"),
        F.countDistinct("source_table").alias("tables"),
        n(F.col("status") == STATUS_LOADED).alias("loaded"),
        n(F.col("status") == "already_loaded").alias("already_loaded"),
        n(_is_failure()).alias("failed"),
        n(F.col("status") == "missing_source").alias("missing"),
        F.coalesce(
            F.sum(F.when(F.col("status") == STATUS_LOADED, F.col("rows_loaded"))), F.lit(0)
        ).cast("bigint").alias("rows_loaded"),
    )


def table_freshness(ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """How current each table is on ``as_of`` and what its latest run did."""
    yesterday = F.date_sub(_date(as_of), 1)
    agg = ledger.groupBy("source_table").agg(
        F.max(F.when(F.col("status") == STATUS_LOADED, F.col("last_day"))).alias("watermark"),
        F.max(F.struct("run_date", "run_id", "status")).alias("last"),
    )
    return agg.select(
        "source_table",
        "watermark",
        F.when(
            F.col("watermark").isNotNull(), F.greatest(F.datediff(yesterday, F.col("watermark")), F.lit(0))
        ).cast("int").alias("lag_days"),
        F.col("last.run_id").alias("last_run"),
        F.col("last.status").alias("last_status"),
    )


def failure_streaks(ledger: DataFrame) -> DataFrame:
    """Longest and current run of consecutive failed loads per table.

    Distinct rows are ordered by ``run_date`` then ``run_id``; a row that is not
    a failure ends a streak.  Each streak is identified by the number of
    non-failures before it (a running count), so one window pass and one
    aggregation give both figures.
    """
    rows = ledger.select("source_table", "run_date", "run_id", "status").distinct()
    order = Window.partitionBy("source_table").orderBy("run_date", "run_id", "status")
    flagged = rows.withColumn("fail", _is_failure().cast("int")).withColumn(
        "streak_id", F.sum(1 - F.col("fail")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    streaks = flagged.groupBy("source_table", "streak_id").agg(
        F.sum("fail").alias("fails"),
    )
    last = flagged.groupBy("source_table").agg(
        F.max(F.struct("run_date", "run_id", "status", "streak_id", "fail")).alias("last")
    )
    longest = streaks.groupBy("source_table").agg(F.max("fails").alias("longest_streak"))
    current = last.join(
        streaks, (last["source_table"] == streaks["source_table"]) & (F.col("last.streak_id") == streaks["streak_id"])
    ).select(
        last["source_table"],
        F.when(F.col("last.fail") == 1, F.col("fails")).otherwise(F.lit(0)).alias("current_streak"),
    )
    return longest.join(current, "source_table").select(
        "source_table",
        F.col("longest_streak").cast("int").alias("longest_streak"),
        F.col("current_streak").cast("int").alias("current_streak"),
    )


def _covered_days(ledger: DataFrame) -> DataFrame:
    """Days each distinct loaded incremental run covered: ``source_table, day, run_id``."""
    inc = (
        ledger.where(
            (F.col("status") == STATUS_LOADED)
            & (F.col("mode") == MODE_INCREMENTAL)
            & F.col("first_day").isNotNull()
            & F.col("last_day").isNotNull()
        )
        .select("run_id", "source_table", "first_day", "last_day")
        .distinct()
    )
    return inc.select(
        "source_table",
        "run_id",
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def find_duplicate_loads(ledger: DataFrame) -> DataFrame:
    """Days that two or more successful incremental runs loaded for one table."""
    days = _covered_days(ledger)
    return (
        days.groupBy("source_table", "day")
        .agg(
            F.countDistinct("run_id").alias("loads"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
        .where("loads >= 2")
    )


def find_missed_days(ledger: DataFrame) -> DataFrame:
    """Days after a table's first initial load, up to its watermark, that no load covered."""
    loaded = ledger.where(F.col("status") == STATUS_LOADED)
    bounds = loaded.groupBy("source_table").agg(
        F.min(
            F.when(
                (F.col("mode") == MODE_INITIAL) & F.col("last_day").isNotNull(),
                F.struct("run_date", "run_id", "last_day"),
            )
        ).alias("first_initial"),
        F.max(F.when(F.col("mode") == MODE_INITIAL, F.col("last_day"))).alias("initial_through"),
        F.max("last_day").alias("watermark"),
    ).where(F.col("first_initial").isNotNull())
    candidates = bounds.where(F.col("first_initial.last_day") < F.col("watermark")).select(
        "source_table",
        "initial_through",
        F.explode(
            F.sequence(
                F.date_add("first_initial.last_day", 1), F.col("watermark"), F.expr("INTERVAL 1 DAY")
            )
        ).alias("day"),
    )
    open_days = candidates.where(F.col("day") > F.col("initial_through")).select("source_table", "day")
    covered = _covered_days(ledger).select("source_table", "day").distinct()
    return open_days.join(covered, ["source_table", "day"], "left_anti")


def retry_plan(ledger: DataFrame, run_date: DateLike) -> DataFrame:
    """Tables whose latest attempt failed, with the window a retry must load.

    The latest attempt is the row with the largest ``run_id``.  The retry
    starts the day after the watermark, or loads all history if there is none.
    """
    per_table = ledger.groupBy("source_table").agg(
        F.max(F.struct("run_id", "status")).alias("last"),
        F.max(F.when(F.col("status") == STATUS_LOADED, F.col("last_day"))).alias("watermark"),
    )
    failed = per_table.where(_is_failure("last.status"))
    yesterday = F.date_sub(_date(run_date), 1)
    return failed.select(
        "source_table",
        F.col("last.run_id").alias("last_run"),
        F.col("last.status").alias("last_status"),
        "watermark",
        F.when(F.col("watermark").isNull(), F.lit(MODE_INITIAL)).otherwise(F.lit(MODE_INCREMENTAL)).alias("mode"),
        F.date_add("watermark", 1).alias("first_day"),
        yesterday.alias("last_day"),
    )


def check_reported_counts(ledger: DataFrame, daily_counts: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Recount every successful load of ``tables`` against the source as it is now.

    ``daily_counts`` has ``source_table, day, rows``: the source rows per time
    column date (NULL times excluded), built with one partial aggregation per
    source.  It is tiny (tables times days) and is checkpointed once, so the
    sources are scanned a single time however many loads are checked.  Each
    distinct loaded row is expanded into its days and joined to the counts on
    ``(source_table, day)``; initial windows start at the table's first day
    with rows.  A run holding two different rows for one table gets one
    recount per row.
    """
    shared_dir(daily_counts.sparkSession)
    counts = daily_counts.checkpoint()
    load_cols = ["run_id", "source_table", "mode", "first_day", "last_day", "rows_loaded"]
    loads = (
        ledger.where(
            (F.col("status") == STATUS_LOADED)
            & F.col("last_day").isNotNull()
            & F.col("source_table").isin(*tables)
        )
        .select(*load_cols)
        .distinct()
    )
    start = counts.groupBy("source_table").agg(F.min("day").alias("first_data_day"))
    from_day = F.when(F.col("mode") == MODE_INCREMENTAL, F.col("first_day")).otherwise(F.col("first_data_day"))
    days = loads.join(start, "source_table", "left").select(
        *load_cols,
        F.explode_outer(
            F.when(from_day <= F.col("last_day"), F.sequence(from_day, F.col("last_day"), F.expr("INTERVAL 1 DAY")))
        ).alias("day"),
    )
    counted = (
        days.join(counts, ["source_table", "day"], "left")
        .groupBy(*load_cols)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("source_rows"))
    )
    return counted.select(
        "run_id",
        "source_table",
        "mode",
        "first_day",
        "last_day",
        F.col("rows_loaded").alias("reported"),
        "source_rows",
        (F.col("source_rows") - F.col("rows_loaded")).alias("difference"),
    )


def marker_files_from_ledger(ledger: DataFrame) -> DataFrame:
    """The old loader's state files for the ledger's state: ``file_name, content``.

    Tables with any row of non-NULL mode get ``<table>.hive`` (``1`` once a load
    succeeded, else ``0``); tables with a successful load also get
    ``<table>.date`` holding the watermark.  Every file ends with a newline.
    """
    state = ledger.groupBy("source_table").agg(
        F.max(F.col("mode").isNotNull().cast("int")).alias("has_mode"),
        F.max((F.col("status") == STATUS_LOADED).cast("int")).alias("has_load"),
        F.max(F.when(F.col("status") == STATUS_LOADED, F.col("last_day"))).alias("watermark"),
    )
    files = F.array(
        F.when(
            F.col("has_mode") == 1,
            F.struct(
                F.concat("source_table", F.lit(".hive")).alias("file_name"),
                F.concat(F.col("has_load").cast("string"), F.lit("\n")).alias("content"),
            ),
        ),
        F.when(
            F.col("watermark").isNotNull(),
            F.struct(
                F.concat("source_table", F.lit(".date")).alias("file_name"),
                F.concat(F.date_format("watermark", "yyyy-MM-dd"), F.lit("\n")).alias("content"),
            ),
        ),
    )
    return (
        state.select(F.explode(files).alias("f"))
        .where(F.col("f").isNotNull())
        .select("f.file_name", "f.content")
    )
