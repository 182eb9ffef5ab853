"""Mixing sources by temperature, without dropping a document.

Each source's share of the tokens is raised to one exponent and normalised: at
1 the mixture is the corpus as it is, at 0 all sources weigh the same.  The
exponent is bisected: as low as a limit on repetition allows, or at the entropy
asked for.  The token budget is the smallest at which every source is read at
least once, so small sources repeat and none is cut.

A source is read in whole passes, then in part: its documents lie in blocks by a
seeded hash, and blocks follow each other until the budget is met.  Only the
block on the border is looked at document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import saved

MAX_REPETITION = 1.5
BLOCK_ROWS = 4096
STEPS = 24


def token_count(text: Column | str) -> Column:
    """Words of a text and one for its end; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def source_weights(totals: DataFrame, max_repetition: float | None = MAX_REPETITION, target_entropy: float | None = None) -> DataFrame:
    """``totals(key, tokens)`` with each source's ``weight`` and its ``passes`` through its documents.

    ``target_entropy`` is in nats and overrides the limit; out of reach, it gives
    the nearest mixture.
    """
    # Only sums over all sources come to the driver.
    whole, least, most = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not whole:
        return totals.withColumns({"weight": F.lit(0.0), "passes": F.lit(1.0)})
    share = F.col("tokens") / F.lit(float(whole))

    def met(exponent: float) -> bool:
        """Whether the mixture may be as flat as this."""
        if target_entropy is None:
            return (most / least) ** (1 - exponent) <= (max_repetition or math.inf)
        power = F.pow(share, F.lit(exponent))
        total, logs = totals.agg(F.sum(power), F.sum(power * F.log(share))).first()
        return math.log(total) - exponent * logs / total <= target_entropy

    low, high = 0.0, 1.0
    if met(low):
        high = low
    for _ in range(STEPS):
        if high - low > 1e-6:
            middle = (low + high) / 2
            low, high = (low, middle) if met(middle) else (middle, high)
    power = F.pow(share, F.lit(high))
    total = totals.agg(F.sum(power)).first()[0]
    return totals.withColumns({"weight": power / total, "passes": F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1 - high))})


def mix_sources(
    documents: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    max_repetition: float | None = MAX_REPETITION,
    target_entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents``, each row as often as the mixture reads it.

    Adds ``mix_pass`` (1 for the first reading) and ``mix_order``: sorted by it,
    every stretch of the result holds the sources in their weights.  A null
    source is a source of its own.  Texts may be null, rows may repeat, and
    columns keep their names and values, but those named like the new ones give way.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in ("mix_pass", "mix_order")))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    chance = F.xxhash64(row, F.lit(seed))
    read = documents.select(row.alias("row"), key.alias("key"), token_count(text_column).alias("tokens"), chance.alias("chance"))
    sizes = saved(read.groupBy("key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "sources")
    weights = source_weights(sizes, max_repetition, target_entropy)
    weights = weights.select("key", "passes", (F.col("tokens") * (F.col("passes") % 1)).alias("budget"), F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    weights = saved(weights, "weights")
    placed = read.join(weights, "key").withColumn("block", F.pmod("chance", "blocks"))

    order = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("key", "block").agg(F.sum("tokens").alias("held"))
    blocks = saved(blocks.withColumn("before", F.coalesce(F.sum("held").over(order), F.lit(0))), "blocks")
    placed = placed.join(blocks, ["key", "block"])
    border = (F.col("before") < F.col("budget")) & (F.col("before") + F.col("held") > F.col("budget"))
    inside = Window.partitionBy("key", "block").orderBy("chance").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = F.when(F.col("before") + F.sum("tokens").over(inside) <= F.col("budget"), 1).otherwise(0)
    cut = placed.where(border).withColumn("again", again)
    whole = placed.where(~border).withColumn("again", F.when(F.col("before") < F.col("budget"), 1).otherwise(0))
    times = F.floor("passes").cast("int") + F.col("again")
    mixed = whole.unionByName(cut).withColumn("mix_pass", F.explode(F.sequence(F.lit(1), times)))
    within = (F.col("block") + F.col("chance") / 2.0**64 + 0.5) / F.col("blocks")
    return mixed.select("row.*", "mix_pass", ((F.col("mix_pass") - 1 + within) / F.col("passes")).alias("mix_order"))
