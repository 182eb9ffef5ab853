"""The history of a table's rows, made from successive extracts.

A version is a state that a row kept over one or more extracts: it holds from the first
of them until another state replaces it.  An extract without the row changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changes(states: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """States that differ from the key's state before, with ``valid_from`` and ``valid_to``."""
    order = Window.partitionBy(key).orderBy(at)
    state = F.struct(*columns)
    changed = states.withColumn("_same", F.lag(state).over(order).eqNullSafe(state) & F.lag(F.lit(1)).over(order).isNotNull()).where("not _same")
    return changed.select(key, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"), *columns)


def state_versions(extracts: DataFrame, key: str, at: str) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and the other columns, one row per version.

    ``extracts`` has a key's state once for each value of ``at``, which orders the
    extracts.  The last version of a key has no ``valid_to``.
    """
    return _changes(extracts, key, at, [c for c in extracts.columns if c not in (key, at)])


def add_extract(versions: DataFrame, extract: DataFrame, key: str, at: str) -> DataFrame:
    """``versions`` after one more extract, later than all before; ``at`` is its time.

    Only the open version of a key can change: it is closed if the extract holds
    another state, which becomes the open one.
    """
    columns = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    still = versions.where("valid_to is null").select(key, "valid_from", *columns)
    states = still.unionByName(extract.select(key, F.lit(at).alias("valid_from"), *columns))
    return versions.where("valid_to is not null").unionByName(_changes(states, key, "valid_from", columns))
