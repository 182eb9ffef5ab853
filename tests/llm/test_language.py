"""Three invented languages, each with letters of its own liking."""

import random

from ferry.llm.language import fit_languages, identify_language

LETTERS = {"aa": "aeioklmn  ", "bb": "aeioprst  ", "cc": "äöükzvns  "}


def texts(seed, n):
    rng = random.Random(seed)
    return [("".join(rng.choices(LETTERS[lang], k=rng.randrange(40, 400))), lang) for lang in rng.choices(list(LETTERS), k=n)]


def test_held_out_accuracy_and_odd_texts(spark):
    known = texts(1, 400) + [(None, "aa"), ("kept out", None), ("", "aa")]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = texts(2, 300) + [(None, "und"), ("", "und"), ("12 $$", "und"), ("é" * 600_000, None)]
    df = spark.createDataFrame(asked, "text string, truth string")
    rows = df.select("truth", identify_language("text", model).alias("found")).collect()
    assert sum(r.truth == r.found.lang for r in rows[:300]) > 290
    assert [r.found.lang for r in rows[300:303]] == ["und"] * 3 and rows[303].found.lang in LETTERS
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("text", None)], "text string, lang string")
    assert df.select(identify_language("text", fit_languages(df)).alias("x")).first().x.lang == "und"


def test_number_signs_are_no_letters(spark):
    model = fit_languages(spark.createDataFrame([("guten tag", "de"), ("good day", "en")], "text string, lang string"))
    texts = spark.createDataFrame([("½",), ("² Ⅷ 12",), ("ª",), ("día",)], "text string")
    assert [r.found.lang == "und" for r in texts.select(identify_language("text", model).alias("found")).collect()] == [True, True, False, False]
