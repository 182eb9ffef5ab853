"""The stages on documents made up for the test, with personal data, copies and junk that are made up too."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = "the river ran past quiet fields where people worked and children sang about summer rain".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 labelled documents; those of uneven ids are junk."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        text = " ".join(rng.choices(WORDS, k=60)) + "." if i % 2 == 0 else " ".join(f"$$#{rng.randrange(10**6)}@@" for _ in range(60))
        rows.append((i, text, "en", f"site{i % 3}", len(text), "mine", "mine", i, i))
        labels.append((i, 1 - i % 2, 0))
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality string, own_score string, mix_order long, mix_pass long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_good_documents_stay_as_they_are(spark, folder, documents):
    kept = pipeline.keep_good(spark, documents, folder)
    assert kept.schema == documents.schema and kept.exceptAll(documents).isEmpty()
    even = kept.where("doc_id % 2 = 0").count()
    assert even >= 195 and kept.count() - even <= 5


def test_one_copy_stays(spark, folder, documents):
    copies = documents.where("doc_id < 20").withColumns({"doc_id": F.col("doc_id") + 1000, "text": F.concat("text", F.lit(" end"))})
    nameless = documents.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    kept = pipeline.keep_one_copy(spark, documents.union(copies).union(nameless), folder)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == list(range(400)) and kept.count() == 401


def test_personal_data_is_hidden(spark, folder, documents):
    told = documents.where("doc_id < 3").withColumn("text", F.when(F.col("doc_id") < 2, F.lit("Write to ann@example.org now")))
    assert sorted((r.doc_id, r.text, r.n_chars) for r in pipeline.hide_personal_data(spark, told, folder).collect() if r.text) == [
        (0, "Write to [EMAIL] now", 20), (1, "Write to [EMAIL] now", 20)
    ]


def test_every_document_is_mixed_in(spark, folder, documents):
    mixed = pipeline.mix(spark, documents, folder)
    assert mixed.schema == documents.schema and documents.exceptAll(mixed).isEmpty() and mixed.distinct().count() == 400


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_run(spark, folder):
    packed = pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert sum(i % 2 == 0 for i in ids) >= 190 and sum(i % 2 for i in ids) <= 5
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
