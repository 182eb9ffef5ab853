"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, documents, folder)``, where ``folder`` holds the labels,
and works on all that the stage before it kept.  ``run`` writes every stage's
result to the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import jobs
from ferry.llm.jaccard_join import jaccard_components
from ferry.llm.mixing import mix_sources
from ferry.llm.packing import pack
from ferry.llm.personal_data import redact
from ferry.llm.storage import saved


def _beside(documents: DataFrame, added: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents' own columns after a step that adds the columns ``added``, which they may have already."""
    aside = {name: f"own {name}" if name in added else name for name in documents.columns}
    done = step(documents.withColumnsRenamed(aside))
    return done.select(*(F.col(f"`{held}`").alias(name) for name, held in aside.items()))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    good = lambda held: jobs.quality_of(spark, held, folder).where(F.col("quality") >= jobs.GOOD)
    return _beside(documents, {"quality", "own_score"}, good)


def keep_one_copy(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id stay or go together; a document without an id stays.
    """
    copies = jaccard_components(documents).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    hidden = documents.withColumn("text", redact("text"))
    return hidden.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of small sources again as far as the mixture reads them.

    Rows are in the mixture's order, so that the readings of a document lie apart.
    """
    return _beside(documents, {"mix_pass", "mix_order"}, lambda held: mix_sources(held).orderBy("mix_order"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return pack(documents, with_ids=True, remembered=1 << 18)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces."""
    documents = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        documents = saved(stage(spark, documents, sf_dir), "stage")
    return documents
