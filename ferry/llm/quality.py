"""Quality of documents by hierarchical empirical Bayes.

A classifier of words and text shape, trained from labels, gives each document's
own evidence.  Documents of one site, and of one path on it, tend to be alike, so
the mean evidence of each level is a prior for the level below.  A level's mean is
shrunk towards the level above by as many pseudo-documents as the spread between
sites calls for, so sites with few documents keep the prior of all.

The means come from grouped sums, no group is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.shingles import word_hashes
from ferry.llm.storage import saved

# The classifier is fitted to at most this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 12_000
WORDS = 1 << 18
SHAPES = 8
# Standard deviations from chance at which a word counts as telling.
LEAN = 4.0
_NO_LETTER = bytes(32 if chr(i).isascii() and not chr(i).isalnum() else i for i in range(256))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_{|}~"


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words as numbers, and the text's shape as values around 0 to 1."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
    words = next(word_hashes([raw.translate(_NO_LETTER)]))
    lines = raw.splitlines()
    n = max(1, len(raw))
    shape = [
        (n - len(raw.translate(None, _UPPER))) / n * 3,
        (n - len(raw.translate(None, _SYMBOLS))) / n * 10,
        (n - len(raw.translate(None, b"0123456789"))) / n * 5,
        min(2.0, n / max(1, len(words)) / 8),
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words)) / 8,
    ]
    distinct = np.unique((words % np.uint64(WORDS)).astype(np.int64))
    shape.append(len(np.unique(words)) / max(1, len(words)))
    return distinct, np.array([*shape, 1.0], np.float32)


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Logistic regression on shape and on words that lean to one class beyond chance."""
    good = rows["good"].to_numpy(np.float64)
    if len(set(good)) < 2:
        return pd.DataFrame({"weights": [np.zeros(0, np.float32).tobytes()]})
    words, shapes = zip(*map(_features, rows["text"]))
    shape = np.stack(shapes).astype(np.float64)
    owner, flat = np.repeat(np.arange(len(words)), [len(own) for own in words]), np.concatenate(words)
    seen, liked = np.bincount(flat, minlength=WORDS), np.bincount(flat, good[owner], WORDS)
    chance = seen * good.mean()
    telling = (seen >= 5) & (np.abs(liked - chance) > LEAN * np.sqrt(chance * (1 - good.mean()) + 1))
    owner, flat = owner[telling[flat]], flat[telling[flat]]
    weights, bias = np.zeros(WORDS), np.zeros(SHAPES)
    pace, pace_shape = np.full(WORDS, 1e-8), np.full(SHAPES, 1e-8)
    for _ in range(150):  # gradient steps, each weight at its own pace
        z = np.bincount(owner, weights[flat], len(words)) + shape @ bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - good
        slope = np.bincount(flat, error[owner], WORDS) + 0.1 * weights
        slope_shape = shape.T @ error + 0.01 * bias
        pace += slope**2
        pace_shape += slope_shape**2
        weights -= 0.3 * slope / np.sqrt(pace)
        bias -= 0.3 * slope_shape / np.sqrt(pace_shape)
    return pd.DataFrame({"weights": [np.concatenate([weights, bias]).astype(np.float32).tobytes()]})


def fit_classifier(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels(id_column, good)``; none if only one class has labels."""
    chosen = labels.where("good is not null").orderBy(F.xxhash64(id_column), id_column).limit(rows)
    texts = documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen.select(id_column, "good")), id_column)
    fitted = texts.select("text", F.col("good").cast("double").alias("good"), F.lit(0).alias("all")).groupBy("all").applyInPandas(_fit, "weights binary").first()
    return np.frombuffer(fitted.weights if fitted else b"", np.float32)


def _logit(name: str) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col(name)))
    return F.log(p / (1 - p))


def score_quality(
    documents: DataFrame,
    weights: np.ndarray,
    levels: Sequence[str] = ("source", "lang"),
    text_column: str = "text",
) -> DataFrame:
    """``documents`` with ``own_score``, the text's probability to be good, and ``quality``, that with its site's evidence.

    ``levels`` names the columns of site and path, coarse to fine; a null is a
    site of its own.  Null and empty texts score 0, and without a trained
    classifier all others score 1.  Columns that had these two names give way.
    """

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            if not isinstance(text, str) or not text.strip():
                found.append(0.0)
            elif not len(weights):
                found.append(1.0)
            else:
                words, shape = _features(text)
                found.append(1 / (1 + np.exp(-np.clip(weights[words].sum() + shape @ weights[WORDS:], -30, 30))))
        return pd.Series(found, dtype="float64")

    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in ("own_score", "quality")))
    keys = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for name in levels]
    names = [f"level_{i}" for i in range(len(levels))]
    scored = documents.select(row.alias("row"), *(key.alias(name) for key, name in zip(keys, names)), F.pandas_udf(score, "double")(text_column).alias("own"))
    scored = saved(scored, "scores")

    total, mean = scored.agg(F.count("*"), F.avg("own")).first()
    mean = min(max(mean if total else 0.5, 1e-3), 1 - 1e-3)
    prior = None
    for depth in range(1, len(names) + 1):
        by = names[:depth]
        level = scored.groupBy(*by).agg(F.count("*").alias("n"), F.sum("own").alias("good"))
        level = level.withColumn("above", F.lit(mean)) if prior is None else level.join(prior.withColumnRenamed("prior", "above"), by[:-1])
        # Method of moments: sites that differ by chance alone get a strong prior.
        spread, n = level.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2)), F.count("*")).first()
        noise = mean * (1 - mean)
        between = max((spread or 0) - noise * n, 0) / max(total, 1)
        strength = float(min(1e6, max(10.0, noise / max(between, 1e-9))))
        shrunk = (F.col("good") + strength * F.col("above")) / (F.col("n") + strength)
        prior = saved(level.select(*by, shrunk.alias("prior")), "priors")
    joined = scored.join(prior, names) if names else scored.withColumn("prior", F.lit(mean))
    evidence = _logit("own") + _logit("prior") - float(np.log(mean / (1 - mean)))
    quality = F.when(F.col("own") > 0, 1 / (1 + F.exp(-evidence))).otherwise(0.0)
    return joined.select("row.*", F.col("own").alias("own_score"), quality.alias("quality"))
