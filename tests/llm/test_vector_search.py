import numpy as np
import pytest

from ferry.llm.vector_search import nearest


@pytest.mark.parametrize("seed,block", [(1, 16384), (2, 40)])
def test_equals_brute_force(spark, seed, block):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-6, 7, (300, 19)).astype(float)
    vectors[50:90] = vectors[50]  # many ties
    vectors[100] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 19), (303, [float("inf")] * 19), (None, vectors[0].tolist()), (304, []), (305, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in nearest(df, df.where("vec_id % 7 = 0"), 5, query_block=block, candidate_block=block).collect()}
    expected = {}
    for i in range(0, 300, 7):
        scores = vectors @ vectors[i]
        best = sorted((-scores[j], j) for j in range(300) if j != i)[:5]
        expected |= {(i, n + 1): (j, -s) for n, (s, j) in enumerate(best)}
    assert got == expected
    assert nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), 5).count() == 2
    assert nearest(df.limit(0), df.limit(0), 5).collect() == []
