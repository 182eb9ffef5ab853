"""Exact Jaccard join of texts by their word shingles, answered as components.

Two texts link when their sets of distinct 5-word shingles have a Jaccard
similarity of at least ``percent`` / 100.  The join returns every text's
component, that is what remains of all links when only reachability counts, so
a large group of copies costs rows in proportion to its size.

* Texts with equal sets are one set from the start.
* Each set orders its shingles by how common they are and indexes only as many
  of the rarest as it takes for any two similar sets to share one.  Index lists
  keep each shingle's place in its set.  A set whose first place in any list is
  too late for a partner of some size skips all such partners.  So do pairs that
  meet in too few lists: what the two sets could still share beyond their
  indexed shingles would not be enough.  Long lists are kept in blocks of sets
  of one component, and a block that can't hold a partner is skipped whole.
* Each set is first compared with one leader, a set of common shingles that
  shares most of its index lists.  Sets that link to a common leader need no
  comparison among themselves.  Pairs that remain lie in different components; their answers
  follow from the leaders' similarity where the triangle inequality settles
  them, and only the others are compared.

How common a shingle is comes from counters that many shingles share.  They
only steer the order, which may be any as long as all sets agree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.shingles import mix, shingle_set, word_hashes
from ferry.llm.storage import saved

PERCENT = 75
COUNTERS = 1 << 17
# Index entries that one group of lists holds on average.
GROUP_ENTRIES = 1 << 19
# Sets in a block of an index list, on average.
BLOCK_SETS = 512
# Bits of the filter on texts to read again.
FILTER_BITS = 1 << 22
# Shingles that may be in this many more sets than most have their lists spread over groups.
LONG_LIST = 1 << 20


def _counters(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> np.uint64(32)) % np.uint64(COUNTERS)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(len(shingles))).sum().astype(np.int64))


def _read_profiles(batches):
    """Id, size and set of every text; at last how often each counter was met."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        sizes, sets = [], []
        for words in word_hashes(batch["text"]):
            found = shingle_set(words)
            np.add.at(counts, _counters(found), 1)
            sizes.append(len(found))
            sets.append(_set_id(found))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": sets, "counter": None, "n": None})
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"doc_id": None, "n_shingles": None, "set_id": None, "counter": used, "n": counts[used]})


def index_length(n: int, percent: int) -> int:
    """How many of its rarest shingles a set of ``n`` indexes; similar sets share one of them."""
    return n - -(-percent * n // 100) + 1


def _index_reader(counts: np.ndarray, percent: int, groups: int, long_list: int):
    often = counts > np.median(counts) + long_list

    def read(batches):
        for batch in batches:
            seen, parts = set(), []
            for words in word_hashes(batch["text"]):
                found = shingle_set(words)
                if not len(found) or (own := _set_id(found)) in seen:
                    continue
                seen.add(own)
                n = index_length(len(found), percent)
                counter = counts[_counters(found)]
                rare = np.argsort(counter, kind="stable")[:n]
                common = np.full(n, counter.mean(), np.float32)
                parts.append((found[rare], np.full(n, own), np.arange(n, dtype=np.int32), common, often[_counters(found[rare])]))
            if not parts:
                continue
            shingles, sets, places, common, spread = map(np.concatenate, zip(*parts))
            dealt = np.where(spread, mix(shingles ^ sets.astype(np.uint64)), mix(shingles)) % np.uint64(groups)
            dealt = dealt.astype(np.int64) * 2 + spread
            order = np.argsort(dealt, kind="stable")
            keys, at = np.unique(dealt[order], return_index=True)
            yield pd.DataFrame(
                {
                    "lists": keys // 2,
                    "spread": keys % 2 == 1,
                    "shingles": np.split(shingles[order].astype(np.int64), at[1:]),
                    "sets": np.split(sets[order], at[1:]),
                    "places": np.split(places[order], at[1:]),
                    "common": np.split(common[order], at[1:]),
                }
            )

    return read


def _shared_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """Entries of the lists that hold at least two sets, each with the list's leader."""
    shingles = np.concatenate(rows["shingles"].to_list())
    sets = np.concatenate(rows["sets"].to_list())
    places = np.concatenate(rows["places"].to_list())
    common = np.concatenate(rows["common"].to_list())
    order = np.lexsort((sets, -common, shingles))
    shingles, sets, places = shingles[order], sets[order], places[order]
    once = np.ones(len(sets), bool)  # a set comes once from each batch that has a copy of it
    once[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
    shingles, sets, places = shingles[once], sets[once], places[once]
    starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
    size = np.diff(starts, append=len(shingles))
    kept = np.repeat((size > 1) | bool(rows["spread"].iloc[0]), size)
    leader = np.repeat(sets[starts], size)
    return pd.DataFrame({"shingle": shingles[kept], "set_id": sets[kept], "place": places[kept], "leader": leader[kept]})


def _fetched(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_id, shingles)`` of the sets in ``wanted(set_id, doc_id)``.

    Most texts are left out while they are read, by a bitmap of fixed size.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = wanted.select(place.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")
    )
    found = words.toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)

    def read(batches):
        for batch in batches:
            batch = batch[(bitmap[batch["bit"].to_numpy() >> 5] >> (batch["bit"].to_numpy() & 31)) & 1 == 1]
            sets = [shingle_set(words) for words in word_hashes(batch["text"])]
            if sets:
                own = [_set_id(found) for found in sets]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": own, "shingles": [found.astype(np.int64) for found in sets]})

    sets = texts.withColumn("bit", place).mapInPandas(read, "doc_id long, set_id long, shingles array<long>")
    return saved(sets.join(wanted, ["doc_id", "set_id"], "left_semi").select("set_id", "shingles"), "sets")


def _meets_enough(lists, one, two, percent: int):
    """Whether sets of these sizes that meet in so many lists can be similar."""
    size = np.minimum(one, two) * 100 >= np.maximum(one, two) * percent
    return size & (lists > -(-percent * (one + two) // (100 + percent)) - -(-percent * np.maximum(one, two) // 100))


def _pair_counter(percent: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of a set and the members of blocks, if they meet in enough lists."""
        each = rows["sets"].map(len)
        two, size_two = (np.concatenate(rows[name].to_list()).astype(np.int64) for name in ("sets", "sizes"))
        one, size_one = np.repeat(rows["set_id"].to_numpy(), each), np.repeat(rows["size"].to_numpy(np.int64), each)
        pairs = pd.DataFrame({"set_a": one, "set_b": two, "one": size_one, "two": size_two})
        pairs = pairs.groupby(["set_a", "set_b", "one", "two"], as_index=False, sort=False).size()
        return pairs[_meets_enough(pairs["size"], pairs["one"], pairs["two"], percent)][["set_a", "set_b"]]

    return count


def _too_few(one: str, two: str, percent: int) -> str:
    """In so many lists or fewer, similar sets of these sizes can't meet, in SQL."""
    return f"(ceil({percent} * ({one} + {two}) / {100 + percent}) - ceil({percent} * greatest({one}, {two}) / 100))"


def _enough(lists: str, one: str, two: str, percent: int) -> str:
    """``_meets_enough`` in SQL."""
    return f"least({one}, {two}) * 100 >= greatest({one}, {two}) * {percent} and {lists} > {_too_few(one, two, percent)}"


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Each set with the members of other components' blocks that it meets in a list, ``(set_id, size, component, block, held)``.

    ``placed(shingle, set_id, size, component, members, reach, lists)`` has the lists.  A set
    meets no other one more often than either is in ``lists``, so members that it can't meet
    often enough are left out here, before anything is moved to count the meetings.

    The join looks at a block's members last, as that costs most, and only if its bounds
    leave room for a partner.  Sets of a middle size have to meet more often than the
    smallest or the largest of the block, but for one list that rounding can make up.
    """
    blocks = (
        placed.groupBy("shingle", "component", "members", F.expr(f"pmod(xxhash64(set_id), ceil(members / {BLOCK_SETS}))").alias("block"))
        .agg(F.collect_list(F.struct("set_id", "size", "reach", "lists")).alias("held"), F.min("size").alias("low"), F.max("size").alias("high"), F.max("reach").alias("reach"), F.max("lists").alias("lists"))
    )
    meets = (
        f"x.shingle = y.shingle and struct(x.members, x.component) < struct(y.members, y.component) and x.size * 100 >= y.low * {percent} "
        f"and y.high * 100 >= x.size * {percent} and least(x.reach, y.reach) * {100 + percent} >= (x.size + y.low) * {percent} "
        f"and least(x.lists, y.lists) + int(y.low < y.high) > least({_too_few('x.size', 'y.low', percent)}, {_too_few('x.size', 'y.high', percent)})"
    )
    similar = f"least(x.reach, z.reach) * {100 + percent} >= (x.size + z.size) * {percent} and {_enough('least(x.lists, z.lists)', 'x.size', 'z.size', percent)}"
    # A filter after the join would be moved into it, in front of the other conditions.
    met = placed.alias("x").join(blocks.alias("y"), F.expr(f"{meets} and exists(y.held, z -> {similar})"))
    return met.select("x.set_id", "x.size", "y.component", "y.block", F.expr(f"filter(y.held, z -> {similar})").alias("held"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with the similarity of the two sets, exact as ``common`` and ``either``."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", common)
    return both.withColumn("either", F.size("_a") + F.size("_b") - F.col("common")).drop("_a", "_b")


def jaccard_components(
    texts: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = PERCENT,
    group_entries: int = GROUP_ENTRIES,
    long_list: int = LONG_LIST,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``texts``.

    ``component_id`` is the smallest id that links reach.  A null or empty text
    has no shingles and stands alone, and so does a row without an id, whose
    component is null.  Repeated rows give repeated results.
    """
    linked = F.col("common") * 100 >= F.col("either") * percent
    texts = texts.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    read = saved(texts.mapInPandas(_read_profiles, "doc_id long, n_shingles long, set_id long, counter long, n long"), "profiles")
    profiles = read.where("counter is null").select("doc_id", "n_shingles", "set_id")
    totals = read.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["counter"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)

    named = texts.where("doc_id is not null")
    groups = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) * (100 - percent) // 100 // group_entries)
    index = named.mapInPandas(
        _index_reader(counts, percent, groups, long_list), "lists long, spread boolean, shingles array<long>, sets array<long>, places array<int>, common array<float>"
    )
    entries = saved(
        index.groupBy("lists", "spread").applyInPandas(_shared_entries, "shingle long, set_id long, place int, leader long"), "entries"
    )

    firsts = profiles.where("doc_id is not null and n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")
    )
    firsts = saved(firsts.join(entries.select("set_id").distinct(), "set_id", "left_semi"), "firsts")

    sizes = firsts.select("set_id", "size")
    chosen = entries.where("set_id != leader").groupBy("set_id", "leader").count()
    chosen = chosen.groupBy("set_id").agg(F.max_by(F.struct("leader", "count"), F.struct("count", "leader")).alias("best"))
    chosen = chosen.select("set_id", "best.*").join(sizes, "set_id")
    chosen = chosen.join(sizes.toDF("leader", "leader_size"), "leader").where(_enough("count", "size", "leader_size", percent))
    chosen = saved(chosen.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), "leaders")
    wanted = chosen.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _fetched(named, firsts.join(wanted, "set_id", "left_semi"))
    led = _compared(chosen, sets).where(linked)
    led = saved(led.select("a", "b", (1 - F.col("common") / F.col("either")).alias("far")), "led")
    groups_of = saved(connected_components(led), "components")

    # What is left to compare: pairs whose components differ.
    member = saved(
        firsts.join(groups_of.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(led.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "far"), "set_id", "left")
        .select("set_id", "size", F.coalesce("component", "set_id").alias("component"), F.coalesce("leader", "set_id").alias("leader"), F.coalesce("far", F.lit(0.0)).alias("far")),
        "member",
    )
    # Both are written first: a join of finished tables can split a component that holds a large part of all sets.
    members = saved(member.groupBy("component").agg(F.count("*").alias("members")), "members")
    sized = saved(member.select("set_id", "size", "component").join(members, "component"), "sized")
    placed = entries.drop("leader").join(sized, "set_id")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    own_lists = Window.partitionBy("set_id")
    placed = placed.join(mixed.select("shingle"), "shingle", "left_semi")
    placed = placed.withColumns({"reach": F.col("size") - F.min("place").over(own_lists), "lists": F.count("*").over(own_lists)})
    met = _meetings(saved(placed.drop("place"), "placed"), percent).select(
        F.pmod(F.xxhash64("set_id", "component", "block"), F.lit(groups)).alias("part"), "set_id", "size",
        F.col("held.set_id").alias("sets"), F.col("held.size").alias("sizes"),
    )
    pairs = met.groupBy("part").applyInPandas(_pair_counter(percent), "set_a long, set_b long")
    pairs = saved(pairs.select("set_a", "set_b"), "pairs")
    if not pairs.isEmpty():
        side = member.select("set_id", "leader", "far")
        pairs = pairs.join(side.toDF("set_a", "a", "far_a"), "set_a").join(side.toDF("set_b", "b", "far_b"), "set_b")
        pairs = saved(pairs.withColumn("slack", F.col("far_a") + F.col("far_b")), "pairs")
        wanted = reduce(DataFrame.union, [pairs.select(F.col(side).alias("set_id")) for side in ("a", "b", "set_a", "set_b")]).distinct()
        sets = _fetched(named, firsts.join(wanted, "set_id", "left_semi"))
        leaders = saved(_compared(pairs.select("a", "b").distinct(), sets), "leader-pairs")
        apart = 1 - F.col("common") / F.col("either")
        unsettled = pairs.join(leaders.where(~linked), ["a", "b"]).where((F.col("slack") > 0) & (apart - F.col("slack") <= 1 - percent / 100 + 1e-9))
        rest = _compared(unsettled.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")), sets).where(linked)
        late = leaders.where(linked).select("a", "b").union(rest.select("a", "b"))
        groups_of = saved(connected_components(led.select("a", "b").union(late)), "components")

    placed = firsts.join(groups_of.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "doc_id", "component")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answers = saved(placed.join(smallest, "component").select("set_id", "component_id"), "answers")
    alone = profiles.where("doc_id is not null and n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    alone = saved(alone.where("copies > 1").join(answers, "set_id", "left_anti").select("set_id", F.col("first_id").alias("component_id")), "copies")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return profiles.join(answers.union(alone), "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
