"""Fingerprints of texts whose likeness follows edit distance.

A random walk shared by all texts reads each text character by character: at every
step it notes the character under it with the next one and, by a coin that depends on the step and
the character, stays or moves on.  After an edit two walks soon fall into step
again, so the notes of similar texts differ in few places (edit distance becomes
Hamming distance).

The fingerprint takes all notes of the first steps, then samples as many steps of
each power-of-two range, so that long and short texts both have enough.  A
fingerprint is a string of digits, one of 64 for each pair of characters, with ``.`` where the text had ended.
Time is in proportion to the longest text of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.storage import saved

# Sampled steps in each range: the first is [0, 2^FIRST), then [2^k, 2^(k+1)) from k = FIRST on.
SAMPLES = 32
FIRST = 5
# Bands of the search for near copies, half of them for each range, and the samples in each.
BANDS = 24
BAND_SAMPLES = 5
# Further samples that divide the texts of a crowded band.
FURTHER = 10
LIKENESS = 0.75
# The search for the remaining pairs: where the parts of a range start, up to how many digits in its last range
# a text needs the parts of the fourth last one too, and the pairs compared at once by sketches and by all digits.
PARTS = [0, 3, 6, 9, 12, 15, 18, 21, 24, 28, 32]
SHORT_RANGE = 16
PAIRS = 1 << 16
COMPARED = 1 << 13

_rng = np.random.Generator(np.random.PCG64(77))
_PERIOD = 2048
_MOVES = _rng.integers(0, 2, (_PERIOD, 256), dtype=np.int64)
_MOVES[:, 0] = 0  # the end of a text holds the walk
_DIGIT = np.frombuffer(b".0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", np.uint8)
_VALUE = np.zeros(256, np.int64)  # of each digit; 0 for the end
_VALUE[_DIGIT] = np.arange(65)


def _sampled_steps(k: int) -> np.ndarray:
    if k < FIRST:
        return np.arange(SAMPLES)
    rng = np.random.Generator(np.random.PCG64([k, 78]))
    return np.sort(rng.choice(1 << k, SAMPLES, replace=False)) + (1 << k)


def _kinds(text: str) -> np.ndarray:
    """Each character as one of 255 kinds, and 0 for the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(0x9E3779B1)
    return np.append((codes >> np.uint32(12)) % np.uint32(255) + np.uint32(1), 0).astype(np.uint8)


def _notes(kinds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each place's character and the next as one of 64 numbers, and 0 for the end."""
    here, after = kinds.take(at), kinds.take(at + 1, mode="clip")
    pair = (here.astype(np.uint32) << np.uint32(8) | after) * np.uint32(0x9E3779B1) >> np.uint32(26)
    return np.where(here == 0, 0, pair + 1).astype(np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; an empty one has none but the end."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    coded = [_kinds(texts[i]) for i in order]
    kinds = np.concatenate(coded) if coded else np.zeros(0, np.uint8)
    ends = np.cumsum([len(own) for own in coded]) - 1
    at = ends + 1 - np.array([len(own) for own in coded], np.int64)
    notes: list[np.ndarray] = []
    step, k, walking = 0, FIRST - 1, len(texts)
    while walking:
        steps = _sampled_steps(k)
        seen = np.zeros((SAMPLES, len(texts)), np.uint8)
        place = at[:walking]
        for n, until in enumerate([*steps, 2 << k]):
            while step < until:
                place += _MOVES[step % _PERIOD].take(kinds.take(place))
                step += 1
                if step % 4096 == 0:  # the shortest texts come last and end first
                    while walking and kinds[at[walking - 1]] == 0:
                        walking -= 1
                    place = at[:walking]
            if n < SAMPLES:
                seen[n] = _notes(kinds, at)
        notes.append(seen)
        k += 1
        while walking and kinds[at[walking - 1]] == 0:
            walking -= 1
    table = _DIGIT[np.concatenate(notes)].T if notes else np.zeros((0, 0), np.uint8)
    found = [""] * len(texts)
    for i, row in zip(order, table):
        found[i] = row.tobytes().decode().rstrip(".") + "."
    return found


def likeness(one: str, two: str) -> float:
    """Estimated share of steps at which two walks met the same character, 1 for equal fingerprints."""
    if one == two:
        return 1.0
    n = max(len(one), len(two))
    a, b = (np.frombuffer(own.ljust(n, ".").encode(), np.uint8) for own in (one, two))
    weight = 2.0 ** np.maximum(np.arange(n) // SAMPLES - 1, 0) * ((a != ord(".")) | (b != ord(".")))
    return float((weight * (a == b)).sum() / weight.sum()) if weight.any() else 1.0


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; null counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(fingerprints_in_parts(texts.fillna("").to_list()), dtype=object), "string")(text)


def fingerprints_in_parts(texts: list[str], together: int = 1 << 22) -> list[str]:
    """Fingerprints of a batch, taking texts of like length together."""
    found, part, size = [""] * len(texts), [], 0
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    for nth, i in enumerate(order, 1):
        part.append(i)
        size += len(texts[i])
        if size >= together or nth == len(order):
            for j, own in zip(part, fingerprints([texts[j] for j in part])):
                found[j] = own
            part, size = [], 0
    return found


def alike(one: Column | str, two: Column | str) -> Column:
    """The likeness of two fingerprint columns, 0 to 1."""
    return F.pandas_udf(lambda a, b: pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64"), "double")(one, two)


def _bands(prints: pd.Series) -> pd.Series:
    """The bands of each fingerprint: a key made of the band, its range and the digits there, and further digits."""
    places = np.stack([np.random.Generator(np.random.PCG64([79, n])).choice(SAMPLES, BAND_SAMPLES + FURTHER, replace=False) for n in range(BANDS // 2)])
    last = np.array([max(len(own) // SAMPLES - 1, 0) for own in prints], np.int64)
    keys, others = [], []
    # Of the last range, and of the one before in case the copy's walk ended there.
    for ranges in (last, np.maximum(last - 1, 0)):
        parts = [own[SAMPLES * at : SAMPLES * (at + 1)].ljust(SAMPLES, ".") for own, at in zip(prints, ranges)]
        digits = _VALUE[np.frombuffer("".join(parts).encode(), np.uint8)].reshape(-1, SAMPLES)[:, places]
        key, further = np.arange(BANDS // 2) * 64 + ranges[:, None], np.zeros(digits.shape[:2], np.int64)
        for nth in range(BAND_SAMPLES):
            key = key * 128 + digits[:, :, nth]
        for nth in range(BAND_SAMPLES, BAND_SAMPLES + FURTHER):
            further = further * 64 + digits[:, :, nth] % 64
        # Many unlike texts end at about the same step, so the end tells nothing; all but the shortest have a whole range before it.
        ended = digits[:, :, :BAND_SAMPLES] == 0
        keys.append(np.where(np.where(ranges[:, None] > 0, ended.any(axis=2), ended.all(axis=2)), -1, key))
        others.append(further)
    found = []
    for own, further in zip(np.hstack(keys), np.hstack(others)):
        own, first = np.unique(own, return_index=True)
        found.append([{"band": band, "further": more} for band, more in zip(own.tolist(), further[first].tolist()) if band >= 0])
    return pd.Series(found, dtype=object)


def _parts(prints: pd.Series, fine: bool) -> pd.DataFrame:
    """The parts of each fingerprint's last ranges, keys made of the place and the digits there, and a sketch of it.

    Two different fingerprints with a likeness of 0.75 or more have a part in common: a
    difference in each part would weigh more than a quarter of the whole.  With
    ``fine``, and for texts of up to 8 steps, each digit is a part too.

    The sketch is the length and two bits for each digit of the last range and of the one before.
    """
    length = np.array([len(own.rstrip(".")) for own in prints], np.int64)
    last = (length - 1) // SAMPLES
    rows, keys, sketches = [], [], []
    for nth_last in range(4):
        at = last - nth_last
        cut = "".join(one[SAMPLES * k : SAMPLES * (k + 1)].ljust(SAMPLES, ".") if k >= 0 else "." * SAMPLES for one, k in zip(prints, at))
        digits = _VALUE[np.frombuffer(cut.encode(), np.uint8)].reshape(-1, SAMPLES)
        if nth_last < 2:
            sketches.append(np.bitwise_or.reduce(digits % 4 << 2 * np.arange(SAMPLES), axis=1))
        needed = nth_last < 3 or length - SAMPLES * last <= SHORT_RANGE
        for nth, (start, end) in enumerate(zip(PARTS, PARTS[1:])):
            own = np.flatnonzero((digits[:, start:end] > 0).all(axis=1) & needed)
            key = (at[own] * 64 + nth) << 24
            for place in range(start, end):
                key = key + ((digits[own, place] - 1) << 6 * (place - start))
            rows.append(own)
            keys.append(key)
        for place in range(SAMPLES):
            own = np.flatnonzero((digits[:, place] > 0) & (fine | (length <= 8)))
            rows.append(own)
            keys.append(-1 - ((at[own] * 64 + place) * 64 + digits[own, place]))
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    found = np.split(key[order], np.searchsorted(row[order], np.arange(1, len(prints))))
    return pd.DataFrame({"parts": pd.Series(found[: len(prints)], dtype=object), "length": length, "last": sketches[0], "before": sketches[1]})


def _weight(length: np.ndarray) -> np.ndarray:
    """The weight of the first digits of a fingerprint, as ``likeness`` counts them."""
    last = np.maximum(length - 1, 0) // SAMPLES
    return np.where(last == 0, length, 2.0 ** (last - 1) * (SAMPLES + length - SAMPLES * last))


def _may_be_alike(rows: pd.DataFrame, threshold: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells whether the sketches of two of the rows leave room for a likeness of ``threshold``."""
    length, last, before = (rows[name].to_numpy() for name in ("length", "last", "before"))
    weight, at = _weight(length), (length - 1) // SAMPLES
    held = ~np.where(length % SAMPLES, np.int64(-1) << 2 * (length % SAMPLES), 0) & 0x5555555555555555  # the digits that the last range has

    def tell(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = np.where(length[a] < length[b], a, b), np.where(length[a] < length[b], b, a)
        room = (1 - threshold + 1e-9) * weight[b] - (weight[b] - weight[a])
        same = at[a] == at[b]
        differ = last[a] ^ np.where(same, last[b], before[b])
        room -= 2.0 ** np.maximum(at[a] - 1, 0) * np.where(at[b] - at[a] < 2, np.bitwise_count((differ | differ >> 1) & held[a]), 0)
        differ = before[a] ^ before[b]
        room -= 2.0 ** np.maximum(at[a] - 2, 0) * np.where(same, np.bitwise_count((differ | differ >> 1) & 0x5555555555555555), 0)
        return room >= 0

    def tell_most_by_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        one, two, least = weight[a], weight[b], threshold - 1e-9
        found = (one >= least * two) & (two >= least * one)
        left = np.flatnonzero(found)
        found[left] = tell(a[left], b[left])
        return found

    return tell_most_by_length


def _whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows again, which are in the order of their parts, with all rows of a part together."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        start = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
        if start or waiting and len(parts) and waiting[-1]["part"].iloc[-1] != parts[0]:
            yield pd.concat([*waiting, batch.iloc[:start]], ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[start:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _pairs(rows: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same part and different components that may be alike."""
    part, component = rows["part"].to_numpy(), rows["component"].to_numpy()
    changed = part[1:] != part[:-1]
    ends = np.append(np.flatnonzero(changed) + 1, len(part))
    stop = ends[np.searchsorted(ends, np.arange(len(part)), side="right")] if len(part) else ends[:0]
    ends = np.append(np.flatnonzero(changed | (component[1:] != component[:-1])) + 1, len(part))
    begin = ends[np.searchsorted(ends, np.arange(len(part)), side="right")] if len(part) else ends[:0]
    before = np.append(0, np.cumsum(stop - begin))
    may_be_alike = _may_be_alike(rows, threshold)
    at = 0
    while at < len(part):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS, side="right")) - 1)
        size = (stop - begin)[at:to]
        a = np.repeat(np.arange(at, to), size)
        b = np.arange(before[at], before[to]) + np.repeat(begin[at:to] - before[at:to], size)
        close = may_be_alike(a, b)
        yield a[close], b[close]
        at = to


def _met(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """The rows that may be alike to another one of their part: at most all, however many pairs they make."""
    for rows in _whole_parts(batches):
        met = np.zeros(len(rows), bool)
        for a, b in _pairs(rows, threshold):
            met[a] = met[b] = True
        yield rows[met]


def _links(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links between the components of rows that are alike and share a part, no more than it takes to join them."""
    for rows in _whole_parts(batches):
        width = int(rows["fingerprint"].str.len().max()) if len(rows) else 0
        digits = np.frombuffer("".join(rows["fingerprint"].str.ljust(width, ".")).encode(), np.uint8).reshape(len(rows), width)
        weight = 2.0 ** np.maximum(np.arange(width) // SAMPLES - 1, 0)
        whole, held = weight.sum(), _weight(rows["length"].to_numpy())
        components, own = np.unique(rows["component"].to_numpy(), return_inverse=True)
        joined = np.arange(len(components))  # the smallest component that each one is linked with so far
        for a, b in _pairs(rows, threshold):
            for start in range(0, len(a), COMPARED):
                one, two = a[start : start + COMPARED], b[start : start + COMPARED]
                apart = joined[own[one]] != joined[own[two]]
                one, two = one[apart], two[apart]
                # After the end of the longer one all digits are equal and don't count.
                some = np.maximum(held[one], held[two])
                alike = (digits[one] == digits[two]) @ weight - (whole - some) >= threshold * some
                found = []
                for c, d in np.unique(np.stack([own[one[alike]], own[two[alike]]], axis=1), axis=0):
                    if joined[c] != joined[d]:
                        found.append((components[c], components[d]))
                        joined[joined == max(joined[c], joined[d])] = min(joined[c], joined[d])
                if found:
                    yield pd.DataFrame(found, columns=["a", "b"])


def near_copies(prints: DataFrame, threshold: float = LIKENESS) -> DataFrame:
    """``(node, component)`` of the near copies in ``prints(id, fingerprint)``.

    Bands of sampled digits propose pairs; a pair counts if the whole fingerprints
    are alike enough.  All that share a band are compared with its leader, the
    smallest id.  Those unlike it are divided by more and more further digits, at last
    by the opening of the fingerprint too, and each part gets a new leader.  So a round
    compares a text once for each of its bands, however crowded they are, and the
    rounds end when the opening tells all different fingerprints apart.

    That joins most near copies, but a text may be like another one and not like a
    leader.  So texts of different components are compared too if they share a part
    of a late range, as all pairs do that are alike enough; no pair is left out.
    The texts of a part are compared where they meet, so what moves grows with the
    texts and not with their pairs.
    A ``threshold`` below 0.75 takes much longer, and one below 0.125 is refused.

    Ids in no pair are left out, and so are rows without an id or text.  An id that
    occurs twice stands for both of its texts.  No rows give no pairs.
    """
    if threshold < 0.125:
        raise ValueError("the threshold must be 0.125 or more")
    own = prints.where("id is not null and length(fingerprint) > 1")
    firsts = saved(own.groupBy("fingerprint").agg(F.min("id").alias("id")), "prints")
    links = own.join(firsts.withColumnRenamed("id", "first"), "fingerprint").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    bands = F.pandas_udf(_bands, "array<struct<band: long, further: long>>")("fingerprint")
    members, digits, opening = saved(firsts.select("id", F.inline(bands)), "bands"), 0, 0
    while True:
        if opening:
            openings = firsts.select("id", F.xxhash64(F.left("fingerprint", F.lit(opening))).alias("opening"))
            parted = members.join(openings, "id").withColumn("part", F.xxhash64("further", "opening")).drop("opening")
        else:
            parted = members.withColumn("part", F.shiftrightunsigned("further", 6 * (FURTHER - digits)) if digits else F.lit(0).cast("long"))
        leaders = parted.groupBy("band", "part").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
        leaders = saved(leaders.drop("n"), "leaders")
        if leaders.isEmpty():
            break
        met = saved(parted.join(leaders, ["band", "part"]).where("id != leader").drop("part"), "met")
        matched = _matched(met.select("id", "leader"), firsts, threshold)
        links = links.union(matched)
        members = saved(met.join(matched, ["id", "leader"], "left_anti").drop("leader"), "bands")
        if digits == FURTHER:
            opening = max(8, 4 * opening)
        digits = min(FURTHER, 3 * digits + 3)
    components = saved(connected_components(links), "components")
    parts = F.pandas_udf(lambda prints: _parts(prints, threshold < LIKENESS), "parts array<long>, length long, last long, before long")("fingerprint")
    known = firsts.join(components.withColumnRenamed("node", "id"), "id", "left")
    sketched = known.select("id", F.coalesce("component", "id").alias("component"), parts.alias("own"))
    sharing = sketched.select("id", "component", "own.length", "own.last", "own.before", F.explode("own.parts").alias("part"))
    sharing = sharing.repartition("part").sortWithinPartitions("part", "component")
    met = sharing.mapInPandas(lambda batches: _met(batches, threshold), sharing.schema)
    whole = met.join(firsts, "id").repartition("part").sortWithinPartitions("part", "component")
    links = whole.mapInPandas(lambda batches: _links(batches, threshold), "a long, b long")
    return connected_components(components.toDF("a", "b").union(links))


def _matched(pairs: DataFrame, firsts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs(id, leader)`` whose fingerprints are alike enough."""
    pairs = pairs.distinct().join(firsts, "id").withColumnRenamed("fingerprint", "print")
    pairs = pairs.join(firsts.withColumnRenamed("id", "leader"), "leader")
    return saved(pairs.where(alike("print", "fingerprint") >= threshold).select("id", "leader").distinct(), "alike")
