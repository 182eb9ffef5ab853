"""The target naming rule: swap a literal source prefix for the target prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default prefixes: source tables start with 't', warehouse copies with 'ods'.
SOURCE_PREFIX = "t"
TARGET_PREFIX = "ods"


def target_name(
    name: Column | str, source_prefix: str = SOURCE_PREFIX, target_prefix: str = TARGET_PREFIX
) -> Column:
    """``t_x`` becomes ``ods_x``; names not starting with the prefix stay as they are.

    The prefix is a literal, matched case-sensitively at the start only, and it
    needs no separator, so ``topic`` becomes ``odsopic``.
    """
    col = F.col(name) if isinstance(name, str) else name
    rest = col.substr(F.lit(len(source_prefix) + 1), F.length(col))
    return F.when(col.startswith(source_prefix), F.concat(F.lit(target_prefix), rest)).otherwise(col)


def target_name_py(
    name: str, source_prefix: str = SOURCE_PREFIX, target_prefix: str = TARGET_PREFIX
) -> str:
    """The same rule for a single name known on the driver (one table's sync)."""
    if name.startswith(source_prefix):
        return target_prefix + name[len(source_prefix):]
    return name
