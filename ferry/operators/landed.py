"""The old loader's staged text copies: parse, repair, deduplicate and reconcile.

Each staged line holds one order's fields joined by ``\\x01``, NULL written as
``null`` and timestamps as ``yyyy-MM-dd HH:mm:ss.f``.  A remark holding a line
break splits its record over several lines, and a remark holding ``\\x01``
gives a line with too many fields.  Lines are identified by ``(path,
line_no)``; a path is ``stage/<run stamp>/<table>/<file>``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.time import as_date
from ferry.schemas import ORDER_SCHEMA
from ferry.session import shared_dir

SEP = "\u0001"
NULL_TEXT = "null"

_INT = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"
_BOOL = r"^(true|false)$"


def fields(line: Column | str = "line") -> Column:
    """The ``\\x01``-separated fields of a line, empty fields kept."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, SEP, -1)


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """``(value, ok)``: the field typed, and whether its text is valid for the type."""
    is_null = raw == NULL_TEXT
    if isinstance(dtype, T.StringType):
        return F.when(~is_null, raw), F.lit(True)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ByteType, T.ShortType)):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_INT) & value.isNotNull()
    elif isinstance(dtype, T.DecimalType):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_DECIMAL) & value.isNotNull()
    elif isinstance(dtype, T.BooleanType):
        value = raw == "true"
        ok = raw.rlike(_BOOL)
    elif isinstance(dtype, T.TimestampNTZType):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_TS) & value.isNotNull()
    else:
        raise TypeError(f"no text form for {dtype.simpleString()}")
    return F.when(~is_null & ok, value), is_null | ok


def parse_records(
    df: DataFrame, text_col: str = "line", schema: T.StructType = ORDER_SCHEMA, parts: Column | None = None
) -> DataFrame:
    """Add ``schema``'s typed columns and ``_ok`` (exactly one parsable record).

    The fields are ``parts`` if given, else those of the text.
    """
    parts = fields(text_col) if parts is None else parts
    n = len(schema.fields)
    values, oks = [], []
    for i, f in enumerate(schema.fields):
        v, ok = _typed(F.get(F.col("_f"), i), f.dataType)
        values.append(v.alias(f.name))
        oks.append(ok)
    ok_all = F.lit(True)
    for ok in oks:
        ok_all = ok_all & ok
    staged = df.withColumn("_f", parts)
    return staged.select(
        *[F.col(c) for c in df.columns],
        *values,
        ((F.size("_f") == n) & ok_all).alias("_ok"),
    )


def read_landed_text(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: typed order rows per good line, and the other lines.

    A line gives a record when it has exactly 11 fields that all parse to the
    order table's types; every other line goes to the quarantine with its
    ``path``, ``line_no`` and text.
    """
    parsed = parse_records(landed)
    records = parsed.where("_ok").select("path", "line_no", *[f.name for f in ORDER_SCHEMA.fields])
    quarantine = parsed.where(~F.col("_ok")).select(
        "path",
        "line_no",
        "line",
        F.size(fields("line")).cast("int").alias("fields"),
    )
    return records, quarantine


# Values of an order's state, apart from case and surrounding blanks.
ORDER_STATES = ("CREATED", "PAID", "SHIPPED", "DONE", "CLOSED", "REFUNDED")


def _readings(fits: list, stretches: list[bool]) -> tuple[int, list[int] | None]:
    """How many ways (two stand for more) lead through all fields, and where each column ends if there is one.

    ``fits`` tells for each column which fields it can hold; one that stretches can
    hold any number of neighbouring fields.
    """
    n = len(fits[0])
    steps = [[1] + [0] * n]  # ways to fill the columns so far with the first 0, 1, ... fields
    for fit, stretch in zip(fits, stretches):
        before, ways = steps[-1], [0] * (n + 1)
        for end in range(1, n + 1):
            if stretch:
                ways[end] = min(2, ways[end - 1] + before[end - 1])
            elif fit[end - 1]:
                ways[end] = before[end - 1]
        steps.append(ways)
    if steps[-1][n] != 1:
        return steps[-1][n], None
    ends = [n]
    for column in range(len(fits) - 1, 0, -1):
        start = ends[0] - 1
        while stretches[column] and not steps[column][start]:
            start -= 1
        ends.insert(0, start)
    return 1, ends


def repair_shifted_fields(landed: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` of the lines with more fields than columns, because a text held the separator.

    Neighbouring fields are joined again so that every column gets a value of its
    type and the state is a known one.  If there is just one way to do so, the line
    gives a record.  Other lines go to the quarantine, with ``reason`` ``ambiguous`` or
    ``unreadable``.
    """
    shifted = landed.select("path", "line_no", "line", fields("line").alias("_f")).where(F.size("_f") > len(schema.fields))
    stretches = [isinstance(f.dataType, T.StringType) and f.name != "order_state" for f in schema.fields]

    def fitting(column: T.StructField) -> Column:
        """Which fields can be the column's value, by the same rules as in well-formed lines."""
        if column.name == "order_state":
            return F.transform("_f", lambda raw: F.upper(F.trim(raw)).isin(*ORDER_STATES) | (raw == NULL_TEXT))
        return F.transform("_f", lambda raw: F.coalesce(_typed(raw, column.dataType)[1], F.lit(False)))

    @F.pandas_udf("ways int, ends array<int>")
    def align(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_readings(row, stretches) for row in rows], columns=["ways", "ends"])

    aligned = shifted.withColumn("_a", align(F.array(*map(fitting, schema.fields))))
    starts = F.concat(F.array(F.lit(0)), F.col("_a.ends"))
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(len(schema.fields) - 1)),
        lambda i: F.array_join(F.slice("_f", F.get(starts, i) + 1, F.get(starts, i + 1) - F.get(starts, i)), SEP),
    )
    one = aligned.where("_a.ways = 1").select("path", "line_no", parts.alias("_parts"))
    records = parse_records(one, schema=schema, parts=F.col("_parts")).drop("_parts", "_ok")
    reason = F.when(F.col("_a.ways") == 0, "unreadable").otherwise("ambiguous")
    return records, aligned.where("_a.ways != 1").select("path", "line_no", "line", reason.alias("reason"))


def order_extracts(landed: DataFrame, source: DataFrame, source_stamp: str) -> DataFrame:
    """``(stamp, order columns)``: every order as each staging run, and at last the source, had it.

    If a run staged an order more than once, the record furthest on in its files
    counts.  The text ``null`` is NULL in the source too, as staging could not tell them apart.
    """
    columns = [f.name for f in ORDER_SCHEMA.fields]
    records = read_landed_text(landed)[0].where("order_id is not null").withColumn("stamp", run_stamp())
    latest = records.groupBy("stamp", "order_id").agg(F.max_by(F.struct(*columns), F.struct("path", "line_no")).alias("r"))
    texts = {f.name for f in ORDER_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    now = [F.when(F.col(c) != NULL_TEXT, F.col(c)).alias(c) if c in texts else F.col(c) for c in columns]
    return latest.select("stamp", "r.*").unionByName(source.select(F.lit(source_stamp).alias("stamp"), *now))


def run_stamp(path: Column | str = "path") -> Column:
    """The run stamp of a staged file: the second ``/``-separated part of its path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.get(F.split(col, "/", -1), 1)


def restaged_days(records: DataFrame) -> DataFrame:
    """Days whose records come from two or more staging runs."""
    return (
        records.withColumn("stamp", run_stamp())
        .groupBy(F.to_date("ctime").alias("day"))
        .agg(
            F.countDistinct("stamp").alias("stamps"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
            F.count(F.lit(1)).alias("records"),
        )
        .where("stamps >= 2")
        .where(F.col("day").isNotNull())
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per order: the copy from the latest staging run.

    ``max_by`` over the stamp is a plain aggregation, combined map-side, so an
    order staged many times never collects its copies into one list.
    """
    cols = [f.name for f in ORDER_SCHEMA.fields]
    with_stamp = records.where(F.col("order_id").isNotNull()).withColumn("stamp", run_stamp())
    best = with_stamp.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "order_id"], "stamp"), "stamp").alias("r")
    )
    return best.select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "order_id"], "r.stamp")


def landed_ids(landed: DataFrame) -> DataFrame:
    """Lines with exactly 11 fields and an integer first field: ``path, line_no, order_id, day, mtime_text``.

    ``day`` is the date part of the ctime field and ``mtime_text`` the raw
    mtime field; neither needs the rest of the line to parse.
    """
    f = fields("line")
    first = F.get(F.col("_f"), 0)
    ctime_text = F.get(F.col("_f"), 9)
    return (
        landed.select("path", "line_no", f.alias("_f"))
        .where((F.size("_f") == len(ORDER_SCHEMA.fields)) & first.rlike(_INT))
        .select(
            "path",
            "line_no",
            first.try_cast("bigint").alias("order_id"),
            F.substring(ctime_text, 1, 10).try_cast("date").alias("day"),
            F.get(F.col("_f"), 10).alias("mtime_text"),
        )
        .where(F.col("order_id").isNotNull())
    )


def reconcile_days(landed: DataFrame, source: DataFrame, first_day, last_day) -> DataFrame:
    """Per day: source rows, landed lines, distinct landed ids and source ids landed nowhere."""
    lo, hi = as_date(first_day), as_date(last_day)
    days = (
        source.sparkSession.range(1)
        .select(
            F.explode(
                F.sequence(F.lit(lo.isoformat()).cast("date"), F.lit(hi.isoformat()).cast("date"))
            ).alias("day")
        )
    )
    ids = landed_ids(landed)
    src = source.where(F.col("ctime").isNotNull()).select("order_id", F.to_date("ctime").alias("day"))
    src = src.where((F.col("day") >= F.lit(lo.isoformat()).cast("date")) & (F.col("day") <= F.lit(hi.isoformat()).cast("date")))
    all_landed = ids.select("order_id").distinct()
    missing = (
        src.join(all_landed, "order_id", "left_anti").groupBy("day").agg(F.count(F.lit(1)).alias("missing_ids"))
    )
    src_counts = src.groupBy("day").agg(F.count(F.lit(1)).alias("source_rows"))
    landed_counts = ids.groupBy("day").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.countDistinct("order_id").alias("landed_ids")
    )
    out = days.join(src_counts, "day", "left").join(landed_counts, "day", "left").join(missing, "day", "left")
    return out.select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("source_rows", "landed_rows", "landed_ids", "missing_ids")],
    )


def unlanded_orders(landed: DataFrame, source: DataFrame, first_day, last_day) -> DataFrame:
    """Source orders dated in the days whose id no well-formed staged line holds."""
    lo, hi = as_date(first_day), as_date(last_day)
    day = F.to_date("ctime")
    src = source.where(
        F.col("ctime").isNotNull()
        & (day >= F.lit(lo.isoformat()).cast("date"))
        & (day <= F.lit(hi.isoformat()).cast("date"))
    )
    ids = landed_ids(landed).select("order_id").distinct()
    return src.join(ids, "order_id", "left_anti")


def merge_actions(landed: DataFrame, source: DataFrame, first_day, last_day) -> DataFrame:
    """``order_id, action`` for the source orders of the days against the staged copy.

    ``insert``: no staged record; ``update``: the latest staging run's mtime
    differs from the source's (NULL against a value differs); else ``same``.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    day = F.to_date("ctime")
    src = source.where(
        F.col("ctime").isNotNull()
        & (day >= F.lit(lo.isoformat()).cast("date"))
        & (day <= F.lit(hi.isoformat()).cast("date"))
    ).select("order_id", "mtime")
    staged = (
        landed_ids(landed)
        .withColumn("stamp", run_stamp())
        .groupBy("order_id")
        .agg(F.max_by("mtime_text", "stamp").alias("mtime_text"))
        .select(
            "order_id",
            F.lit(True).alias("_staged"),
            F.when(F.col("mtime_text") != NULL_TEXT, F.col("mtime_text").try_cast("timestamp_ntz")).alias(
                "staged_mtime"
            ),
        )
    )
    joined = src.join(staged, "order_id", "left")
    action = (
        F.when(F.col("_staged").isNull(), F.lit("insert"))
        .when(~F.col("mtime").eqNullSafe(F.col("staged_mtime")), F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return joined.select("order_id", action.alias("action"))


# --- Records split over several lines ------------------------------------------------
#
# Joining lines is a left-to-right scan: a record takes lines until they hold ten
# separators or more.  The scan's state is the number of separators met since the
# last record closed, 0 to 9.  A line with ten separators closes any record, so only
# the lines after the last such line decide the state at the end of a chunk.  That
# state is found for every possible state at the chunk's start, the chunks of a file
# are put in order, and each chunk then knows where its first record began.  A
# record is named by the line that closed the one before it.

_NEED = len(ORDER_SCHEMA.fields) - 1  # separators a complete record holds
CHUNK_LINES = 10_000

_END_OF_CHUNK = f"""
transform(sequence(0, {_NEED - 1}), entry -> aggregate(
  filter(steps, x -> x.line_no >= last_full),
  named_struct('seps', entry, 'closed_at', cast(null as bigint)),
  (a, x) -> if(a.seps + x.seps >= {_NEED},
    named_struct('seps', 0, 'closed_at', x.line_no),
    named_struct('seps', a.seps + x.seps, 'closed_at', a.closed_at))))
"""

_CHUNK_ENTRIES = """
aggregate(
  chunks,
  named_struct('seps', 0, 'closed_at', 0L, 'entries', cast(array() as array<struct<chunk: bigint, seps: int, closed_at: bigint>>)),
  (a, x) -> named_struct(
    'seps', x.ends[a.seps].seps,
    'closed_at', coalesce(x.ends[a.seps].closed_at, a.closed_at),
    'entries', concat(a.entries, array(named_struct('chunk', x.chunk, 'seps', a.seps, 'closed_at', a.closed_at)))),
  a -> a.entries)
"""

# Lines that close a record together with lines before them.
_LATE_CLOSES = f"""
aggregate(
  steps,
  named_struct('seps', seps, 'closes', cast(array() as array<bigint>)),
  (a, x) -> if(a.seps + x.seps < {_NEED},
    named_struct('seps', a.seps + x.seps, 'closes', a.closes),
    named_struct('seps', 0, 'closes', if(x.seps >= {_NEED}, a.closes, concat(a.closes, array(x.line_no))))),
  a -> a.closes)
"""


def _lines_with_record(landed: DataFrame, chunk_lines: int) -> DataFrame:
    """``path, line_no, line, seps, record``: lines of one record share ``record``."""
    lines = landed.select(
        "path",
        "line_no",
        "line",
        (F.size(fields("line")) - 1).alias("seps"),
        F.floor((F.col("line_no") - 1) / chunk_lines).cast("long").alias("chunk"),
    )
    full = F.col("seps") >= _NEED
    chunks = lines.groupBy("path", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "seps"))).alias("steps"),
        F.coalesce(F.max(F.when(full, F.col("line_no"))), F.lit(0)).alias("last_full"),
    )
    ends = chunks.select("path", "chunk", F.expr(_END_OF_CHUNK).alias("ends"))
    files = ends.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("chunk", "ends"))).alias("chunks"))
    entries = files.select("path", F.inline(F.expr(_CHUNK_ENTRIES)))
    closes = chunks.join(entries, ["path", "chunk"]).select("path", "chunk", "closed_at", F.expr(_LATE_CLOSES).alias("late"))

    earlier = Window.partitionBy("path", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.when(full | F.array_contains("late", F.col("line_no")), F.col("line_no"))
    record = F.coalesce(F.max(closing).over(earlier), "closed_at")
    return lines.join(closes, ["path", "chunk"]).select("path", "line_no", "line", "seps", record.alias("record"))


def recover_split_records(landed: DataFrame, chunk_lines: int = CHUNK_LINES) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: records rebuilt from split lines, and lines of the others.

    A record is recovered when its joined text has exactly 11 fields that parse
    to the order types; it carries ``path``, ``first_line_no`` and ``lines``.
    Lines of records with too many fields, of records cut short at the end of
    their file, or that do not parse, go to the quarantine.  Only records with
    the right number of separators are joined.
    """
    shared_dir(landed.sparkSession)
    tagged = _lines_with_record(landed, chunk_lines).checkpoint()
    totals = tagged.groupBy("path", "record").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).cast("int").alias("lines"), F.sum("seps").alias("total")
    )
    whole = tagged.join(totals.where(F.col("total") == _NEED), ["path", "record"])
    joined = whole.groupBy("path", "record", "first_line_no", "lines").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("text")
    )
    good = parse_records(joined, "text").where("_ok")
    records = good.select("path", "first_line_no", "lines", *[f.name for f in ORDER_SCHEMA.fields])
    quarantine = (
        tagged.join(good.select("path", "record"), ["path", "record"], "left_anti")
        .join(totals, ["path", "record"])
        .select("path", "line_no", "line", "first_line_no")
    )
    return records, quarantine
