"""All credentials here are made up for the test."""

import random

from pyspark.sql import functions as F

from ferry.llm.secret_scan import fit_forest, score_secrets, secret_candidates


def made_up(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        token = "".join(rng.choices("0123456789abcdef", k=32))
        kind = rng.randrange(4)
        piece = [f'api_key = "{token}"', f"mail joe.{i}@mail{i % 9}.example.org now", f"build-{i}-of-the-release-branch", f"secret={token}"][kind]
        rows.append((i, f"some words here {piece} and more words", "src/main", kind in (0, 3)))
    return rows


def test_held_out_false_positives_go(spark):
    df = spark.createDataFrame(made_up(1, 600), "doc_id int, text string, source string, truth boolean")
    found = secret_candidates(df).join(df.select("doc_id", "truth"), "doc_id")
    forest = fit_forest(found.where("doc_id % 2 = 0").withColumn("is_secret", F.col("truth")))
    right, n = score_secrets(found.where("doc_id % 2 = 1"), forest).agg(F.avg(((F.col("score") > 0.5) == F.col("truth")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n == 300


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "x"), (2, "12", None), (None, 'token: "abcdef123456789"', None), (3, "abcdef123456789," * 3, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = secret_candidates(df)
    got = {(r.doc_id, r.word_no, r.value, r.before) for r in found.collect()}
    assert (None, 1, "abcdef123456789", ' token: "') in got or (None, 1, "abcdef123456789", 'token: "') in got
    assert fit_forest(found.withColumn("is_secret", F.lit(True))) is None
    assert {r.score for r in score_secrets(found, None).collect()} == {1.0}
    assert secret_candidates(df.limit(0)).collect() == []


def test_every_value_of_a_word(spark):
    texts = {
        '{"key":"abcdef123456789","n":1}': "abcdef123456789", "token=abcdef1234567890;user=1": "abcdef1234567890",
        "see https://example.org/a?token=abcdef0123456789&state=1": "abcdef0123456789", 'token = "abcdef0123456789"###': "abcdef0123456789",
        "password: hunter2": "hunter2", "the API_KEY='onlyletters' here": "onlyletters", "secret:swordfish": "swordfish",
    }
    df = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id int, text string, source string")
    found = {(r.doc_id, r.value): r for r in secret_candidates(df).collect()}
    for i, value in enumerate(texts.values()):
        assert found[i, value].named == found[i, value].assigned == 1


def test_dictionary_counts_all_words(spark):
    rows = [(0, "see release-branch-12 now", None)] + [(i, "a release of this branch follows", None) for i in range(1, 4)]
    found = secret_candidates(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert [(r.value, r.covered) for r in found] == [("release-branch-12", 13 / 17)]


def test_what_follows_a_value(spark):
    texts = {
        'key = "abcdef123456789"': ('" ', 1, 0, 0), "abcdef123456789 is our token": (" is our", 0, 0, 1), "abcdef123456789, the password": (", the password", 0, 1, 1),
        '{"a":"abcdef123456789","key":1}': ('","key', 1, 1, 0), "abcdef123456789": (" ", 0, 0, 0), "abcdef123456789 4 5": (" 4 5", 0, 0, 0),
    }
    df = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id int, text string, source string")
    found = {r.doc_id: (r.after, r.closed, r.called, r.in_prose) for r in secret_candidates(df).where("value = 'abcdef123456789'").collect()}
    assert found == dict(enumerate(texts.values()))
