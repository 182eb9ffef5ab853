"""Compare two copies of a table by ranges of their key.

Both copies are summed up range by range: how many rows, and what their hashes add up
to.  A range whose sums agree is settled.  Only ranges that differ are divided further,
and single rows are looked at only in the last of them, so two equal copies cost one
aggregation and never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each range is divided into two to the power of this many.
SPLIT_BITS = 10
# Differing ranges with no more rows than this are compared row by row.
LEAF_ROWS = 100_000
# So many ranges are also given to the scan as conditions on the key.
PUSHED_RANGES = 64


def _sums() -> dict[str, Column]:
    """What a range's rows amount to; all are zero if both sides hold the same rows."""
    return {
        "hashes": F.bit_xor("hash"),
        # Rows that one side holds twice vanish from the exclusive or, but not from these.
        "rest": F.sum(F.col("side") * F.col("hash").bitwiseAND(F.lit((1 << 20) - 1))),
        "surplus": F.sum("side"),
    }


def differing_keys(source: DataFrame, target: DataFrame, key: str, split_bits: int = SPLIT_BITS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``(key, difference)`` for each key whose rows are not the same in both copies.

    ``missing`` keys are only in the source, ``extra`` ones only in the target, and
    ``changed`` ones in both with other values or another number of rows.  All of the
    source's columns are compared exactly: NULL differs from an empty string, and case,
    blanks and microseconds count.  ``key`` is a whole number; rows without one are
    compared together, as the key NULL.
    """
    columns = source.columns
    empty = F.concat(*(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns))

    def side(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("key"), F.xxhash64(*(F.col(f"`{c}`") for c in columns), empty).alias("hash"), F.lit(sign).alias("side"))

    rows = side(source, 1).unionAll(side(target, -1))
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    shift = max(0, ((high or 0) - (low or 0)).bit_length() - split_bits)
    # Ranges count from the least key; a shift of zero makes every key a range.
    place = lambda by: F.shiftrightunsigned(F.col("key") - F.lit(low or 0), by)
    while shift:
        ranges = rows.groupBy(place(shift).alias("place")).agg(F.count("*").alias("rows"), *(total.alias(name) for name, total in _sums().items()))
        differ = ranges.where("hashes != 0 or rest != 0 or surplus != 0").select("place", "rows").persist()
        found, most = differ.agg(F.count("*"), F.max("rows")).first()
        few = differ.collect() if found <= PUSHED_RANGES else []
        if not found:
            return rows.where("false").select(F.col("key").alias(key), F.lit("").alias("difference"))
        if few:  # known bounds let the scan skip what it has statistics for
            spans = [
                F.col("key").isNull() if r.place is None else F.col("key").between(low + (r.place << shift), low + ((r.place + 1) << shift) - 1)
                for r in few
            ]
            inside = spans[0]
            for span in spans[1:]:
                inside = inside | span
            rows = rows.where(inside)
        else:
            rows = rows.join(differ.select(F.col("place").alias("_place")), place(shift).eqNullSafe(F.col("_place")), "left_semi")
        if most <= leaf_rows:
            break
        shift = max(0, shift - split_bits)

    each = rows.groupBy("key").agg(F.count_if(F.col("side") > 0).alias("held"), F.count_if(F.col("side") < 0).alias("copied"), *(total.alias(name) for name, total in _sums().items()))
    kind = F.when(F.col("copied") == 0, "missing").when(F.col("held") == 0, "extra").otherwise("changed")
    return each.where("hashes != 0 or rest != 0 or surplus != 0").select(F.col("key").alias(key), kind.alias("difference"))
