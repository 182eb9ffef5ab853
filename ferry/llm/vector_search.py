"""Exact nearest vectors by inner product, with columnar branch and bound.

Queries and candidates are dealt into blocks of bounded size, and every block of
queries meets every block of candidates in a task.  Vectors lie there dimension by
dimension.  Products are summed over a few dimensions at a time; a pair is given up
once what it has, plus the most that the remaining dimensions can add (the product
of the remaining lengths), stays below the k-th best score its query already has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
# Dimensions summed between two looks at the bounds, and queries looked at together.
STEP = 8
TOGETHER = 64


def _best(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """``(query, vector, score)`` of each query's best, ties to smaller ids; both come dimension by dimension."""
    rest_q = np.sqrt(np.cumsum(queries[::-1] ** 2, axis=0))[::-1]
    rest_v = np.sqrt(np.cumsum(vectors[::-1] ** 2, axis=0))[::-1]
    dims = len(queries)
    score = queries[:STEP].T @ vectors[:STEP]
    score[own[:, None] == ids] = -np.inf
    # A first bound: the true scores of those ahead after the first dimensions.
    ahead = np.argpartition(-score, min(4 * k, len(ids)) - 1, axis=1)[:, : 4 * k]
    full = np.einsum("dq,dqa->qa", queries, vectors[:, ahead])
    full[np.take_along_axis(score, ahead, 1) == -np.inf] = -np.inf
    bound = np.sort(full, axis=1)[:, -k] if full.shape[1] >= k else np.full(len(own), -np.inf)
    q, v = np.nonzero(score > -np.inf)
    score = score[q, v]
    for start in range(STEP, dims + STEP, STEP):
        most = score + (rest_q[start, q] * rest_v[start, v] * (1 + 1e-9) + 1e-6 if start < dims else 0)
        kept = most >= bound[q]
        q, v, score = q[kept], v[kept], score[kept]
        for d in range(start, min(start + STEP, dims)):
            score = score + queries[d, q] * vectors[d, v]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    nth = np.arange(len(q)) - np.searchsorted(q, q)
    return q[nth < k], v[nth < k], score[nth < k]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the highest product for each query.

    A query never meets rows with its own id, and only vectors of its length.
    Ties go to the smaller id.  Rows without an id, null vectors and vectors with
    null or non-finite components take no part.
    """

    def valid(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>").alias("vector")
        sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.select(F.col(id_column).cast("long").alias("id"), vector).where(F.col("id").isNotNull() & sound).withColumn("dims", F.size("vector"))

    vectors, queries = valid(vectors), valid(queries)
    rows = -(-max(1, vectors.count()) // candidate_block)
    columns = -(-max(1, queries.count()) // query_block)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    candidates = vectors.withColumn("row", spread(rows)).withColumn("column", every(columns))
    asked = queries.withColumn("column", spread(columns)).withColumn("row", every(rows))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(asked) and len(held) and asked["dims"].iloc[0]:
            block, ids = np.ascontiguousarray(np.stack(held["vector"]).T), held["id"].to_numpy()
            for start in range(0, len(asked), TOGETHER):
                part = asked.iloc[start : start + TOGETHER]
                own = part["id"].to_numpy()
                q, v, score = _best(np.ascontiguousarray(np.stack(part["vector"]).T), block, own, ids, k)
                found.append(pd.DataFrame({"query_id": own[q], "id": ids[v], "score": score}))
        return pd.concat(found[1:] or found)

    keys = ["dims", "row", "column"]
    met = asked.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(meet, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
