"""Secrets in texts: candidates by shape, false positives removed by a random forest.

A candidate is a value of at least 12 characters in a word with a digit, or any
value assigned to the name of a credential.  A word may hold several, as JSON and
query strings do.  The forest learns
from labelled findings and sees a candidate's length and character mix, how often
its characters change kind, how much of it dictionary words cover, the path of its
document and the words before and after it.  All of it are column expressions and
Spark's own tree ensembles.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import saved

SHORTEST = 12
TREES = 40
# Findings that the forest is fitted to, at most, chosen by hash.
TRAINING_ROWS = 100_000
# Times a letter-only neighbour word must occur to count as a dictionary word.
DICTIONARY_USES = 3

_NAME = r"(?i:key|token|secret|pass|pwd|credential|auth)"
# What stands in a sentence after a value that it calls a credential.
_CALLED = r"(?i)\b(key|token|secret|passw(or)?d|passphrase|pwd|credentials?)\b"
# What may close a word after its last value.
_CLOSING = r"""(?<!["'`=<>(){}\[\],;&?:])["'`=<>(){}\[\],;&?:]++$"""
_ASSIGNMENT = _NAME + r"""[\w-]{0,40}["'`\]]{0,2}\s*+(?:=>|:=|[:=])"""
# What stands before a value that is assigned to the name of a credential.
ASSIGNED = _ASSIGNMENT + r"""\s*+["'`(\[{]*$"""
# Characters of a value: & and ? end it before the next name of a query string, a colon after the name of a credential.
_PART = r"""(?:[^\s"'`=<>(){}\[\],;&?:]|[&?](?![\w.-]{1,60}=)|(?<=\w)(?<!(?i:key|token|secret|pass|password|pwd|credential|credentials|auth)):(?=[\w/]))"""
_VALUE = rf"((?:(?!{_PART})[\s\S])*+)({_PART}++)"
FEATURES = [
    "length", "digits", "uppers", "lowers", "symbols", "changes", "distinct", "covered", "named", "assigned", "quoted", "closed", "called", "in_prose", "dotted", "try_out_path", "settings_path",
]


def secret_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``word_no`` in the text, ``value``, what stands ``before`` and ``after`` it, and the features.

    Null and empty texts have none.  Rows without an id are kept, with a null id.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"), F.col(text_column).alias("text"))
    names = F.col("text").rlike(_ASSIGNMENT)
    words = texts.where(F.col("text").rlike("[0-9]") | names).select("doc_id", "path", F.split("text", r"\s+").alias("words"), names.alias("names"))

    def may_hold(i):
        word = F.get("words", i)
        near = F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), word)
        return ((F.length(word) >= SHORTEST) & word.rlike("[0-9]")) | (F.col("names") & near.rlike(_ASSIGNMENT))

    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), may_hold)
    found = words.withColumn("word_no", F.explode(at)).select(
        "doc_id", "path", "word_no", F.expr("words[word_no]").alias("word"),
        F.expr("concat_ws(' ', get(words, word_no - 2), get(words, word_no - 1))").alias("left"),
        F.expr("concat_ws(' ', get(words, word_no + 1), get(words, word_no + 2))").alias("right"),
    )
    found = found.withColumns({name: F.regexp_extract_all("word", F.lit(_VALUE), F.lit(n)) for n, name in ((1, "gaps"), (2, "values"))})

    def with_context(value, i):
        """A value with what stands before it, from the second value before it on, and after it, up to the next value or two words."""
        earlier = [F.coalesce(F.get(name, i - n), F.lit("")) for n in (2, 1) for name in ("gaps", "values")]
        left = F.when(i < 2, F.concat("left", F.lit(" "))).otherwise("")
        after = F.coalesce(F.concat(F.get("gaps", i + 1), F.get("values", i + 1)), F.concat(F.regexp_extract("word", _CLOSING, 0), F.lit(" "), "right"))
        return F.struct(F.regexp_replace(value, "[.:!?]+$", "").alias("value"), F.concat(left, *earlier, F.get("gaps", i)).alias("before"), after.alias("after"))

    found = found.select("doc_id", "path", "word_no", F.col("word").rlike("[0-9]").alias("digit"), F.inline(F.transform("values", with_context)))
    long = (F.length("value") >= SHORTEST) & F.col("digit")
    found = saved(found.where(long | ((F.length("value") > 0) & F.col("before").rlike(ASSIGNED))).drop("digit"), "candidates")

    words = texts.select(F.explode(F.split("text", r"\s+")).alias("word"))
    words = words.select(F.lower(F.regexp_replace("word", r"[^\p{L}]+$", "")).alias("word")).where(F.col("word").rlike(r"^\p{L}{3,}$"))
    dictionary = words.groupBy("word").count().where(F.col("count") >= DICTIONARY_USES).select("word")
    runs = found.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    cover = runs.distinct().join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))

    def share(pattern: str):
        return F.regexp_count("value", F.lit(pattern)) / F.col("length")

    kinds = ("a-z", "A-Z", "0-9")
    changes = "|".join(f"[{a}](?=[{b}])" for a in kinds for b in kinds if a != b)
    found = found.join(cover, "value", "left").withColumn("length", F.length("value").cast("double"))
    return found.select(
        "doc_id", "word_no", "value", "before", "after", "length",
        share("[0-9]").alias("digits"), share("[A-Z]").alias("uppers"), share("[a-z]").alias("lowers"), share("[^A-Za-z0-9]").alias("symbols"),
        share(changes).alias("changes"), (F.size(F.array_distinct(F.split("value", ""))) / F.least("length", F.lit(64.0))).alias("distinct"),
        F.least(F.coalesce("known", F.lit(0)) / F.col("length"), F.lit(1.0)).alias("covered"),
        F.col("before").rlike("(?i)(key|token|secret|passw|pwd|credential|auth)").cast("double").alias("named"),
        F.col("before").rlike("[=:][ \"'`]*$").cast("double").alias("assigned"), F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"),
        F.col("after").rlike("^[\"'`]").cast("double").alias("closed"), F.col("after").rlike(_CALLED).cast("double").alias("called"),
        F.col("after").rlike(r"^[,;]? \p{L}+[.,;!?]?( |$)").cast("double").alias("in_prose"),
        F.regexp_count("value", F.lit("[.@]")).cast("double").alias("dotted"),
        F.col("path").rlike("(?i)(test|example|sample|mock|fixture)").cast("double").alias("try_out_path"),
        F.col("path").rlike("(?i)([.]env|config|settings|deploy|secret)").cast("double").alias("settings_path"),
    )


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(candidates)


def fit_forest(labelled: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """The forest learned from candidates with ``is_secret``; none unless both answers occur."""
    sample = labelled.where("is_secret is not null").withColumn("label", F.col("is_secret").cast("double"))
    sample = saved(sample.orderBy(F.xxhash64("doc_id", "word_no", "value")).limit(rows), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=8, seed=7, maxMemoryInMB=64).fit(_assembled(sample))


def score_secrets(candidates: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability; without a forest all stay, at 1."""
    if forest is None:
        return candidates.withColumn("score", F.lit(1.0))
    scored = forest.transform(_assembled(candidates))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))
