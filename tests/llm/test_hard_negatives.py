import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import hard_negatives as H


def by_hand(ids, vectors, labels, every):
    grid = np.floor(vectors * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = grid @ grid[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("dims,block", [(64, 16384), (7, 60), (1, 50)])
def test_equals_brute_force(spark, monkeypatch, dims, block):
    monkeypatch.setattr(H, "VECTOR_BLOCK", block)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", max(8, block // 8))
    rng = np.random.default_rng(dims)
    vectors, labels, ids = rng.normal(0, 0.2, (400, dims)), rng.integers(0, 4, 400), np.arange(400)
    vectors[50:90] = vectors[50]  # many ties
    vectors[100] = 0
    labels[399] = 9  # alone with its label
    rows = [(int(i), v.tolist(), int(l)) for i, v, l in zip(ids, vectors, labels)]
    own = vectors[0].tolist()
    odd = [(500, None, 1), (505, own, None), (510, [None] * dims, 1), (515, [float("nan")] * dims, 1), (520, [float("inf")] * dims, 1), (None, own, 1), (525, [], 1), (530, [0.1] * (dims + 3), 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("anchor_id", F.lit("clash"))
    got = H.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_hand(ids, vectors, labels, 5)
    assert H.hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_intervals_hold_every_score_and_tell_vectors_apart():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 30, (3000, 64)))
    coded = H._code(list(vectors))
    codes = np.frombuffer(b"".join(coded["code"]), np.uint64).reshape(len(vectors), -1)
    middle, half = H.score_intervals(vectors[:50], codes, *(coded[name].to_numpy() for name in ("aligned", "turned", "norm")))
    score = vectors[:50] @ vectors.T
    assert (np.abs(score - middle) <= half).all()
    # Most vectors need no exact score when the best ones are looked for.
    fifth = np.sort(score, axis=1)[:, -6, None]
    assert (middle + half >= fifth).mean() < 0.3
