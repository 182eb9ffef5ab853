"""Load windows over a source table and the checks that go with them.

Every window is a plain comparison of the time column with literals of its
own type, so it is pushed into the source scan (a JDBC ``WHERE`` clause, or a
Parquet row-group filter) and never wraps the column in a function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.time import (
    DateLike,
    as_date,
    day_start,
    half_open_window,
    history_window,
)

TIME_COLUMN = "ctime"


def _dtype(df: DataFrame, time_col: str):
    return df.schema[time_col].dataType


def initial_load(df: DataFrame, run_date: DateLike, time_col: str = TIME_COLUMN) -> DataFrame:
    """All history before the run date's midnight; NULL times never match."""
    return df.where(history_window(time_col, run_date, _dtype(df, time_col)))


def daily_increment(
    df: DataFrame,
    run_date: DateLike,
    time_col: str = TIME_COLUMN,
    first_day: DateLike | None = None,
) -> DataFrame:
    """Rows from ``first_day`` (default: the day before the run date) to the run date's midnight."""
    run = as_date(run_date)
    start = as_date(first_day) if first_day is not None else run.fromordinal(run.toordinal() - 1)
    return df.where(half_open_window(time_col, start, run, _dtype(df, time_col)))


def unloadable_rows(
    df: DataFrame, run_date: DateLike, key: str, time_col: str = TIME_COLUMN
) -> DataFrame:
    """Rows no daily load picks up as of ``run_date``: no time, or not yet due."""
    t = F.col(time_col)
    due = day_start(run_date, _dtype(df, time_col))
    return df.where(t.isNull() | (t >= due)).select(
        key, time_col, F.when(t.isNull(), F.lit("no_time")).otherwise(F.lit("not_due")).alias("reason")
    )


def stale_rows(
    df: DataFrame,
    before: DateLike,
    key: str,
    time_col: str = TIME_COLUMN,
    update_col: str = "mtime",
) -> DataFrame:
    """Rows changed after the daily load of their day copied them.

    The load of day ``d`` runs at midnight of ``d + 1``; a row whose update time
    is at or after that moment differs from its warehouse copy.
    """
    t, m = F.col(time_col), F.col(update_col)
    ctime_day = F.to_date(t)
    load_moment = F.date_add(ctime_day, 1).cast(_dtype(df, update_col))
    return df.where(
        t.isNotNull() & m.isNotNull() & (t < day_start(before, _dtype(df, time_col))) & (m >= load_moment)
    ).select(
        key,
        ctime_day.alias("ctime_day"),
        update_col,
        F.datediff(F.to_date(m), F.date_add(ctime_day, 1)).cast("int").alias("days_late"),
    )


def profile_time_column(
    df: DataFrame, table_name: str, future_from: DateLike, time_col: str = TIME_COLUMN
) -> DataFrame:
    """One row describing a table's time column; one partial-aggregation pass.

    ``days`` is an exact distinct count of dates, whose cardinality is bounded
    by the calendar span, not by the rows.
    """
    t = F.col(time_col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t.isNull(), F.lit(1))).alias("null_ctime"),
        F.min(t).alias("min_ctime"),
        F.max(t).alias("max_ctime"),
        F.count(F.when(t >= day_start(future_from, _dtype(df, time_col)), F.lit(1))).alias("future_rows"),
        F.countDistinct(F.to_date(t)).alias("days"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def daily_counts(df: DataFrame, table_name: str, time_col: str = TIME_COLUMN) -> DataFrame:
    """Rows per time-column date: ``source_table, day, rows`` (NULL times left out)."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("source_table"), "day", "rows")
    )


# The part of a day's keys that may lie before the day has begun.
DAY_START_SHARE = 0.02


def backdated_rows(
    df: DataFrame, key: str, before: DateLike, time_col: str = TIME_COLUMN, accuracy: int = 10000
) -> DataFrame:
    """Rows inserted after the next day had begun: ``key, day, next_day, next_day_start``.

    Keys grow with insert time, so a row dated on day ``d`` whose key is above
    where the next day with rows starts was inserted late: the daily load of
    ``d`` had already run.  A day starts at a low quantile of its keys, so a few
    rows dated ahead don't count.  Quantiles are approximate, one
    bounded-memory partial aggregate per day (a day holding a third of the
    rows costs no more), so a few late or future-dated rows cannot move them.
    Only days before ``before`` count, which keeps far-future dates out.
    """
    due = day_start(before, _dtype(df, time_col))
    dated = df.where(F.col(time_col).isNotNull() & F.col(key).isNotNull() & (F.col(time_col) < due)).select(
        key, F.to_date(time_col).alias("day")
    )
    per_day = dated.groupBy("day").agg(F.percentile_approx(key, DAY_START_SHARE, accuracy).alias("start"))
    nxt = Window.orderBy("day")
    following = per_day.select(
        "day",
        F.lead("day").over(nxt).alias("next_day"),
        F.lead("start").over(nxt).alias("next_day_start"),
    ).where(F.col("next_day").isNotNull())
    return dated.join(following, "day").where(F.col(key) > F.col("next_day_start")).select(
        key, "day", "next_day", "next_day_start"
    )


def unusual_sizes(sizes: DataFrame, first_day: DateLike, last_day: DateLike, weeks: int = 4) -> DataFrame:
    """``day, loaded_rows, expected_rows, flag`` for each day from ``first_day`` to ``last_day``.

    ``sizes`` has ``day`` and ``rows`` of daily loads; a day without a row had none.  A
    day is expected to have the median of the same weekday in the weeks before.  It
    is flagged ``short`` below half of that and ``large`` above one and a half times it.
    """
    first, last = as_date(first_day), as_date(last_day)
    calendar = sizes.sparkSession.range(1).select(
        F.explode(F.expr(f"sequence(date'{first}' - interval {7 * weeks} days, date'{last}')")).alias("day")
    )
    known = sizes.groupBy("day").agg(F.sum("rows").alias("rows"))
    known = calendar.join(known, "day", "left").select("day", F.coalesce("rows", F.lit(0)).alias("rows"))
    later = known.select(F.explode(F.array(*(F.date_add("day", 7 * n) for n in range(1, weeks + 1)))).alias("day"), "rows")
    expected = later.groupBy("day").agg(F.median("rows").alias("expected_rows"))
    loaded, usual = F.col("loaded_rows"), F.col("expected_rows")
    flag = F.when(loaded < usual / 2, "short").when(loaded > usual * 1.5, "large")
    days = known.where(F.col("day") >= F.lit(first)).select("day", F.col("rows").alias("loaded_rows"))
    return days.join(expected, "day").select("day", "loaded_rows", "expected_rows", flag.alias("flag"))
