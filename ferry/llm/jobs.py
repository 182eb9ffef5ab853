"""The corpus operators applied to whole tables of a folder, one job ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.jaccard_join import jaccard_components
from ferry.llm.language import fit_languages, identify_language
from ferry.llm.mixing import mix_sources
from ferry.llm.packing import pack
from ferry.llm.personal_data import BASE_KINDS, find_personal_data
from ferry.llm.quality import fit_classifier, score_quality
from ferry.llm.repeated_passages import repeated_passages
from ferry.llm.shared_words import without_shared_words
from ferry.llm.vector_search import nearest

# Documents below this probability of being good are rejected.
GOOD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under links of at least 75% shared 5-word shingles."""
    return jaccard_components(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document; ``base_sha256`` covers the base kinds."""
    found = table(spark, folder, "documents").select("doc_id", find_personal_data("text").alias("found"))
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.expr(f"size(filter(found, span -> span.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def quality_of(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with their quality, learned from labels: good is of quality and not toxic."""
    labels = table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return score_quality(documents, fit_classifier(table(spark, folder, "documents"), labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's own and final quality, and whether it is kept."""
    scored = quality_of(spark, table(spark, folder, "documents"), folder)
    return scored.select("doc_id", "own_score", "quality", (F.col("quality") >= GOOD).alias("keep"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens, one row per piece."""
    return pack(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The reading list of a mixture whose smallest source is read one and a half times."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_order")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in exact arithmetic on multiples of 1/256."""
    vectors = table(spark, folder, "embeddings")
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    vectors = vectors.select("vec_id", scaled.alias("embedding"))
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of 50 words or more, by document, that occurs elsewhere too."""
    return repeated_passages(table(spark, folder, "documents"))


def unshared_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier one has too."""
    left = without_shared_words(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "remaining.n_words", "remaining.n_removed", F.sha2("remaining.kept", 256).alias("kept_sha256"))
