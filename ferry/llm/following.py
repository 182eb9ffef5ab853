"""The text that follows each one, in the order of ids."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import saved

# Ids in one range.
RANGE_IDS = 1000


def _packed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text.encode("utf-8", "surrogatepass"), 1), na_action="ignore")


def unpacked(text: bytes) -> str:
    """A text that ``with_next_packed`` gave."""
    return zlib.decompress(text).decode("utf-8", "surrogatepass")


def with_next_text(documents: DataFrame, **more: Column) -> DataFrame:
    """``documents(doc_id, text)`` with ``next_text``, that of the next id and after the last one that of the first.

    ``more`` are columns of a document's text, which are computed once for each
    document; the result also has the next document's, as ``next_`` and their name.
    """
    texts = F.pandas_udf(lambda texts: texts.map(unpacked, na_action="ignore"), "string")
    return with_next_packed(documents, **more).withColumns({"text": texts("text"), "next_text": texts("next_text")})


def with_next_packed(documents: DataFrame, **more: Column) -> DataFrame:
    """``with_next_text`` with both texts compressed, for functions that read them one at a time by ``unpacked``.

    A range of ids is put in order on its own and also gets the first document of
    the next range that has any.  Only ranges, never documents, are ordered as a whole.
    Texts are compressed while they move, so that less is written to disk.
    """
    ranged = documents.withColumns({"range": F.floor(F.col("doc_id") / RANGE_IDS), "lent": F.lit(False)})
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    lent = saved(firsts.select("doc_id", before.alias("range")), "lent")
    lent = documents.join(lent, "doc_id").select("doc_id", "text", "range", F.lit(True).alias("lent"))
    after = Window.partitionBy("range").orderBy("lent", "doc_id")
    rows = ranged.unionByName(lent).withColumns(more) if more else ranged.unionByName(lent)
    rows = rows.withColumn("text", F.pandas_udf(_packed, "binary")("text"))
    names = ["text", *more]
    return rows.select("*", *(F.lead(name).over(after).alias(f"next_{name}") for name in names)).where("not lent").drop("range", "lent")
