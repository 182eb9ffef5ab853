"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Every vector is stored with a one-bit code: several rotations of it, of which only the
signs are kept.  Turned back, the signs are a vector too, and the code's alignment is
the cosine between the two.  An anchor's product with the signs is estimated by counting
bits, and what the vector may hold beside its signs is bounded by Cauchy-Schwarz, so every
score lies in an interval that is certain.  Only vectors whose interval reaches the best
scores found, or the range asked for, are scored in whole numbers.

Anchors and vectors are dealt into blocks of bounded size, and each block of anchors meets
each block of vectors in a task: twice, for the positives and then for the negatives.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import saved

ROTATIONS = 8
# Bits of an anchor's rotated components when bits are counted.
PLANES = 6
ANCHOR_BLOCK = 16384
VECTOR_BLOCK = 16384
# Anchors whose scores are estimated together, and vectors scored ahead for a first bound.
TOGETHER = 64
AHEAD = 48
LEAST, MOST = -(1 << 62), 1 << 62

_CODED = "code binary, aligned double, turned double, norm double"


@lru_cache(maxsize=4)
def _rotations(dims: int) -> np.ndarray:
    rng = np.random.Generator(np.random.PCG64([dims, 13]))
    return np.concatenate([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(ROTATIONS)])


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def _code(vectors: pd.Series) -> pd.DataFrame:
    """The signs of each vector's rotations, their alignment with it and both lengths."""
    found = []
    for vector in vectors:
        own = np.asarray(vector, np.float64)
        signs = _rotations(len(own)) @ own >= 0
        turned = np.where(signs, 1.0, -1.0) @ _rotations(len(own))
        norm, length = np.linalg.norm(own), np.linalg.norm(turned)
        aligned = min(1.0, turned @ own / (norm * length)) if norm and length else 1.0
        found.append((_words(signs[None]).tobytes(), aligned, length or 1.0, norm))
    return pd.DataFrame(found, columns=["code", "aligned", "turned", "norm"])


def score_intervals(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray, turned: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The middle and half the width of an interval that holds each anchor's product with each coded vector."""
    rotated = anchors @ _rotations(anchors.shape[1]).T
    low = rotated.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-300) / ((1 << PLANES) - 1)
    level = np.rint((rotated - low) / step).astype(np.int64)
    lost = np.linalg.norm(rotated - low - step * level, axis=1)[:, None] * np.sqrt(rotated.shape[1]) / turned
    levels = np.zeros((len(anchors), len(codes)), np.int32)
    for plane in range(PLANES):
        bits = _words(level >> plane & 1 == 1)
        for word in range(codes.shape[1]):
            levels += np.bitwise_count(bits[:, word, None] & codes[:, word]).astype(np.int32) << plane
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    # Components with a positive sign count once, the others as often less.
    along = (2 * (low * ones + step * levels) - (low * rotated.shape[1] + step * level.sum(axis=1, keepdims=True))) / turned
    length = np.linalg.norm(anchors, axis=1)[:, None]
    beside = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - lost, 0) ** 2, 0) * (1 - aligned**2))
    return norm * aligned * along, norm * (beside + aligned * lost + 1e-9 * length) + 1e-6


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _scorer(k: int, differ: bool):
    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best vectors of a block in each range of each anchor."""
        found = [pd.DataFrame({"anchor_id": [], "for_id": [], "id": [], "score": []}, dtype="int64")]
        if not len(asked) or not len(held):
            return found[0]
        ids, labels, vectors = held["id"].to_numpy(), held["label"].to_numpy(), np.stack(held["vector"])
        codes = np.frombuffer(b"".join(held["code"]), np.uint64).reshape(len(held), -1)
        known = [held[name].to_numpy() for name in ("aligned", "turned", "norm")]
        for start in range(0, len(asked), TOGETHER):
            part = asked.iloc[start : start + TOGETHER]
            anchors = np.stack(part["vector"])
            for anchor, own, middle, half in zip(anchors, part.itertuples(), *score_intervals(anchors.astype(np.float64), codes, *known)):
                open_to = ids != own.id
                if differ:
                    open_to &= labels != own.label
                at = np.flatnonzero(open_to)
                if not len(at):
                    continue
                middle, half, wanted = middle[at], half[at], np.zeros(len(at), bool)
                for span in own.ranges:
                    # The scores of those that seem nearest to the range's upper end give a first bound.
                    near = np.abs(middle - min(span["high"], middle.max()))
                    near = np.argpartition(near, AHEAD)[:AHEAD] if len(at) > AHEAD else np.arange(len(at))
                    score = vectors[at[near]] @ anchor
                    score = np.sort(score[(score >= span["low"]) & (score <= span["high"])])
                    bound = score[-k] if len(score) >= k else span["low"]
                    wanted |= (middle + half >= bound) & (middle - half <= span["high"])
                at = at[wanted]
                score = vectors[at] @ anchor
                for span in own.ranges:
                    inside = np.flatnonzero((score >= span["low"]) & (score <= span["high"]))
                    best = inside[_best(score[inside], ids[at[inside]], k)]
                    found.append(pd.DataFrame({"anchor_id": own.id, "for_id": span["for_id"], "id": ids[at[best]], "score": score[best]}))
        return pd.concat(found[1:] or found)

    return meet


def _met(asked: DataFrame, vectors: DataFrame, by: list[str], k: int, differ: bool) -> DataFrame:
    """``(anchor_id, for_id, rank, id, score)``: each range's ``k`` best among the vectors that are equal in ``by``."""
    sizes = vectors.groupBy(by).agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("rows"))
    sizes = sizes.join(asked.groupBy(by).agg(F.ceil(F.count("*") / ANCHOR_BLOCK).alias("columns")), by)
    spread = lambda name: F.pmod(F.xxhash64("id"), name)
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    vectors = vectors.join(sizes, by).withColumn("row", spread("rows")).withColumn("column", every("columns"))
    asked = asked.join(sizes, by).withColumn("column", spread("columns")).withColumn("row", every("rows"))
    asked = asked.toDF(*asked.columns)  # so that Spark can tell the two sides apart
    keys = [*by, "row", "column"]
    met = asked.groupBy(keys).cogroup(vectors.groupBy(keys)).applyInPandas(_scorer(k, differ), "anchor_id long, for_id long, id long, score long")
    best = Window.partitionBy("anchor_id", "for_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down; it has to fit a long.  An anchor's positives are the
    other rows of its label that score best.  For each of them come the best rows of
    other labels whose score is at least ``low`` and at most ``high`` percent of the
    positive's.  Ties go to the smaller id, and there are fewer rows if no more fit.
    Rows without an id or label, null and empty vectors and vectors with null or
    non-finite components take no part; vectors of different lengths never meet.
    Rows with the anchor's own id are neither.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(F.col(vector_column), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound & (F.size(vector_column) > 0))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.withColumns({"dims": F.size("vector"), "coded": F.pandas_udf(_code, _CODED)("vector")})
    rows = saved(rows.select("id", "label", "anchor", "dims", "vector", "coded.*"), "codes")
    anchors, held = rows.where("anchor").select("id", "label", "dims", "vector"), rows.drop("anchor")

    def span(for_id, least, most):
        return F.struct(for_id.cast("long").alias("for_id"), least.cast("long").alias("low"), most.cast("long").alias("high"))

    anyone = anchors.withColumn("ranges", F.array(span(F.lit(0), F.lit(LEAST), F.lit(MOST))))
    liked = saved(_met(anyone, held, ["dims", "label"], positives, False).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    least, most = -_hundredth(-score * low), _hundredth(score * high)
    ranges = liked.where(least <= most).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(span(F.col("positive_id"), least, most)).alias("ranges"))
    found = _met(anchors.join(ranges, "id"), held, ["dims"], negatives, True)
    found = found.select("anchor_id", F.col("for_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(liked, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
