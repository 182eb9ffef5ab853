"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams, of lengths 1 to 3, that
both contain.  A few hundred landmark texts span the kernel (Nyström), and one
ridge regression per language separates it from the rest.  Scores of a batch of
texts are products of their n-gram table with the landmarks' weights.

The model is fitted to a sample of labelled texts, at most ``PER_LANGUAGE`` of each
language on average, so it grows with the languages and not with the texts.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import saved

PER_LANGUAGE = 600
LANDMARKS = 256
GRAMS = 1 << 13
RIDGE = 1e-2
# Characters of a text looked at together, and texts scored together.
SLICE = 1 << 18
TOGETHER = 256


def _gram_table(texts) -> np.ndarray:
    """A row per text: which n-grams it contains, at length 1."""
    table = np.zeros((len(texts), GRAMS), np.float32)
    for row, text in zip(table, texts):
        text = " " + text.lower()
        for start in range(0, len(text), SLICE):
            codes = np.frombuffer(text[start : start + SLICE + 2].encode("utf-32-le", "surrogatepass"), "<u4")
            grams = codes * np.uint32(0x9E3779B1)
            for n in (1, 2, 3):
                row[(grams ^ (grams >> np.uint32(15))) % np.uint32(GRAMS)] = 1
                grams = (grams[:-1] ^ np.uint32(n)) * np.uint32(0x85EBCA6B) + codes[n:] * np.uint32(0x9E3779B1)
        row /= np.sqrt(row.sum())
    return table


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["chance", "text"])
    names = sorted(set(rows["lang"]))
    table = _gram_table(rows["text"].to_list())
    landmarks = table[:LANDMARKS]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    spanned = (table @ landmarks.T) @ root
    wanted = np.where(rows["lang"].to_numpy()[:, None] == np.array(names, object), 1.0, -1.0)
    solved = np.linalg.solve(spanned.T @ spanned + RIDGE * len(rows) * np.eye(spanned.shape[1]), spanned.T @ wanted)
    return pd.DataFrame({"model": [pickle.dumps((names, (landmarks.T @ (root @ solved)).astype(np.float32)))]})


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", per_language: int = PER_LANGUAGE):
    """Languages and weights learned from texts with a language; none from an empty table."""
    known = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("lang is not null and text is not null")
    # Written first, so that its size decides how it is joined.
    share = saved(known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")), "languages")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sample = known.join(share, "lang").withColumn("chance", chance / F.col("share")).where("chance < 1")
    fitted = sample.select("text", "lang", "chance", F.lit(0).alias("all")).groupBy("all").applyInPandas(_fit, "model binary").first()
    return pickle.loads(fitted.model) if fitted else ([], np.zeros((GRAMS, 0), np.float32))


def identify_language(text, model):
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column; ``und`` and 0 for null and for texts without a letter."""
    names, weights = model

    def identify(texts: pd.Series) -> pd.DataFrame:
        found, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        told = [i for i, text in enumerate(texts) if names and isinstance(text, str) and any(map(str.isalpha, text))]
        for start in range(0, len(told), TOGETHER):
            part = told[start : start + TOGETHER]
            score = _gram_table([texts.iloc[i] for i in part]) @ weights
            found[part] = np.array(names, object)[score.argmax(axis=1)]
            scores[part] = np.clip((score.max(axis=1) + 1) / 2, 0, 1)
        return pd.DataFrame({"lang": found, "score": scores})

    return F.pandas_udf(identify, "lang string, score double")(text)
