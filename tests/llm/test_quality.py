"""Documents, sites and labels are made up for the test."""

import random

from pyspark.sql import functions as F

from ferry.llm.quality import fit_classifier, score_quality


def made_up(seed, n=1200):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        site = rng.choice(["good.example"] * 5 + ["bad.example"])
        good = rng.random() < (0.9 if site == "good.example" else 0.1)
        words = rng.choices([f"word{j}" for j in range(300)], k=40)
        if not good and rng.random() < 0.7:
            words[rng.randrange(40)] = "spamword"
        rows.append((i, " ".join(words), site, good))
    return rows


def test_held_out_documents_gain_from_their_site(spark):
    df = spark.createDataFrame(made_up(4), "doc_id int, text string, site string, good boolean")
    weights = fit_classifier(df.drop("good"), df.where("doc_id % 2 = 0").select("doc_id", "good"))
    scored = score_quality(df, weights, levels=["site"]).where("doc_id % 2 = 1")
    own, both = scored.agg(F.avg(((F.col("own_score") > 0.5) == F.col("good")).cast("int")), F.avg(((F.col("quality") > 0.5) == F.col("good")).cast("int"))).first()
    assert both > 0.88 and both >= own


def test_odd_rows(spark):
    schema = "doc_id int, text string, site string, own string, quality_of string, good boolean"
    rows = [(1, None, None, "x", None, True), (1, None, None, "x", None, True), (None, "", "s", None, "y", None), (2, "some words", "s", None, None, True)]
    df = spark.createDataFrame(rows, schema)
    weights = fit_classifier(df.drop("good"), df.select("doc_id", "good"))
    assert not len(weights)  # one class can't train anything
    got = score_quality(df, weights, ["site", "own"]).collect()
    assert sorted((r.text or "", r.own_score) for r in got) == [("", 0.0)] * 3 + [("some words", 1.0)]
    assert score_quality(df.limit(0), weights, ["site"]).collect() == []
