"""The source interface and the split predicates shared by every source."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_error(exc: BaseException) -> str:
    """The whole text of an error, with password values masked."""
    text = str(exc).strip() or type(exc).__name__
    lowered = text.lower()
    for key in ("password=", "pwd="):
        pos = lowered.find(key)
        while pos >= 0:
            end = len(text)
            for sep in (";", "&", " ", ",", "\n"):
                nxt = text.find(sep, pos)
                if nxt >= 0:
                    end = min(end, nxt)
            text = text[: pos + len(key)] + "***" + text[end:]
            lowered = text.lower()
            pos = lowered.find(key, pos + len(key) + 3)
    return text


class SourceUnavailable(RuntimeError):
    """The source cannot be reached or listed; no table can be judged missing."""


class SourceReadError(RuntimeError):
    """A table is listed by the source but its rows cannot be read."""


class Source(Protocol):
    """What the sync needs from a source database."""

    def list_tables(self) -> DataFrame:
        """One row per table or view: ``source_table STRING, table_type STRING``."""
        ...

    def table(self, name: str) -> DataFrame:
        """The whole table, read lazily; raises ``SourceReadError`` if unreadable."""
        ...

    def scan(
        self,
        name: str,
        where: Column | None = None,
        split_column: str | None = None,
        num_splits: int = 1,
    ) -> DataFrame:
        """Rows of ``name`` matching ``where``, read in ``num_splits`` parallel splits."""
        ...


def split_predicates(column: str, bounds: Sequence[Any]) -> list[Column]:
    """Predicates that give every row to exactly one split.

    ``bounds`` are the inner cut points b1 <= b2 <= ... <= b(n-1) for n splits.
    Split 1 takes ``col < b1`` and NULLs, split i takes ``b(i-1) <= col < b(i)``
    and the last split takes ``col >= b(n-1)``.  The first and last splits are
    open-ended, so rows outside the planned range are never lost, and no row can
    satisfy two predicates, so none is read twice.
    """
    col = F.col(column)
    if not bounds:
        return [F.lit(True)]
    preds: list[Column] = [(col < F.lit(bounds[0])) | col.isNull()]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        preds.append((col >= F.lit(lo)) & (col < F.lit(hi)))
    preds.append(col >= F.lit(bounds[-1]))
    return preds


def balanced_bounds(df: DataFrame, column: str, num_splits: int, accuracy: int = 10000) -> list[Any]:
    """Inner cut points that give each split about the same number of rows.

    One distributed ``percentile_approx`` pass; only ``num_splits - 1`` values
    reach the driver.  Equal cut points (few distinct values) yield empty splits,
    never lost rows.
    """
    if num_splits <= 1:
        return []
    fractions = [i / num_splits for i in range(1, num_splits)]
    row = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, fractions, accuracy).alias("q")
    ).first()
    qs = row["q"] if row is not None else None
    if not qs:
        return []
    return [q for q in qs if q is not None]
