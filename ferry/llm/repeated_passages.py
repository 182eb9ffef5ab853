"""Passages that repeat within or across documents, found by sparse suffix arrays.

Of all suffixes, the runs of words from a position to the end of its text, only
those at minimiser positions are kept: positions whose words have the smallest hash
among ``SPAN`` in a row.  The choice depends on content alone, so equal passages
keep the same suffixes, and a passage of ``words`` words keeps one early enough to
compare the rest of it.

Sorted by their first words, equal suffixes are neighbours.  Around a suffix with
an equal neighbour, windows of ``words`` words are compared in the same way as far
to the left and right as they can hold it, which extends a match to its exact ends.

Documents that are read together are compared first, and what repeats among them asks
elsewhere only once.  So a passage that every document has costs one entry for each
batch of documents, and every step sorts lists of hashes in groups of like size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.shared_words import deal, joined, maximal
from ferry.llm.shingles import mix, window_hashes, word_hashes

WORDS = 50
SPAN = 24
# Words whose hash decides which positions are kept.
GRAM = 4
# Bits of the filter that marks repeated suffixes for the second reading.
FILTER_BITS = 1 << 25
# Hashes that one group sorts on average.
GROUP_HASHES = 1 << 20


def kept_suffixes(words: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Positions whose next words have the smallest hash of some ``span`` positions in a row."""
    grams = window_hashes(words, GRAM)
    if len(grams) < span:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(grams) - span + 1)
    return np.unique(least)


_SUFFIXES = "part long, hashes array<long>"
_RUNS = "part long, ids array<long>, starts array<int>, ends array<int>"
_WINDOWS = "part long, hashes array<long>, ids array<long>, starts array<int>, known_ids array<long>, known_starts array<int>, known_ends array<int>"


def _table(dealt: dict[int, dict], schema: str) -> pd.DataFrame:
    """One row for each part and what it gets."""
    names = [column.split()[0] for column in schema.split(", ")]
    return pd.DataFrame([[part, *map(own.get, names[1:])] for part, own in dealt.items()], columns=names)


def _parts(by: np.ndarray, groups: int) -> np.ndarray:
    return (mix(by.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def _compared(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, groups: int) -> pd.DataFrame:
    """One window of each kind by its hash, and runs of those that repeat here already by document."""
    _, sent = np.unique(hashes, return_index=True)
    dealt = deal(_parts(hashes[sent], groups), hashes=hashes[sent].astype(np.int64), ids=ids[sent], starts=starts[sent])
    again = _repeated(hashes)
    ids, starts = ids[again], starts[again]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(ids)])
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    known = deal(_parts(ids[first], groups), known_ids=ids[first], known_starts=starts[first], known_ends=starts[last] + np.int32(1))
    for part, own in known.items():
        dealt[part] = dealt.get(part, {}) | own
    return _table(dealt, _WINDOWS)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS) -> DataFrame:
    """``(doc_id, start_word, end_word)`` of every maximal run of words whose windows of ``words`` words all occur elsewhere.

    Elsewhere is another document or another place in the same one.  Words are
    compared without regard to A-Z case.  Null, empty and short texts have no such
    run, and rows without an id take no part.  Rows that share an id are told apart
    in the search and share their result.
    """
    if words < SPAN + 2 * GRAM:
        raise ValueError(f"passages need at least {SPAN + 2 * GRAM} words")
    # What is left of a passage after the latest place for its first kept suffix.
    compared = words - SPAN + 1
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(F.col("doc_id").isNotNull())
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(least, size // 64 // GROUP_HASHES)

    def suffixes(batches):
        for batch in batches:
            found = []
            for own in word_hashes(batch["text"]):
                starts = window_hashes(own, compared)
                at = kept_suffixes(own)
                found.append(starts[at[at < len(starts)]])
            if hashes := [part for part in found if len(part)]:
                hashes = np.sort(np.concatenate(hashes))
                # Two equal ones tell that a suffix repeats.
                hashes = hashes[np.append([True, True], hashes[2:] != hashes[:-2])[: len(hashes)]]
                yield _table(deal(_parts(hashes, groups), hashes=hashes.astype(np.int64)), _SUFFIXES)

    def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate(rows["hashes"].to_list())
        bits = np.unique(hashes[_repeated(hashes)].astype(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)
        word, at = np.unique(bits >> 5, return_index=True)
        return pd.DataFrame({"word": word, "bits": np.bitwise_or.reduceat(np.int64(1) << (bits & 31), at) if len(bits) else bits})

    marked = texts.mapInPandas(suffixes, _SUFFIXES).groupBy("part").applyInPandas(neighbours, "word long, bits long")
    marked = marked.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    marked = marked.toPandas()  # the filter's own size at most
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64)

    def windows(batches):
        for batch in batches:
            ids, starts, hashes = [], [], []
            for doc_id, own in zip(batch["doc_id"], word_hashes(batch["text"])):
                if len(own) < words:
                    continue
                suffix = window_hashes(own, compared)
                at = kept_suffixes(own)
                at = at[at < len(suffix)]
                bit = suffix[at] % np.uint64(FILTER_BITS)
                at = at[(bitmap[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1]
                # Windows that hold a marked suffix's compared words.
                change = np.zeros(len(own) + 2, np.int32)
                np.add.at(change, np.maximum(at - SPAN + 1, 0), 1)
                np.add.at(change, at + 1, -1)
                near = np.flatnonzero(np.cumsum(change)[: len(own) - words + 1])
                if len(near):
                    ids.append(np.full(len(near), doc_id, np.int64))
                    starts.append(near.astype(np.int32))
                    hashes.append(window_hashes(own, words)[near])
            if ids:
                yield _compared(np.concatenate(hashes), np.concatenate(ids), np.concatenate(starts), groups)

    def matches(rows: pd.DataFrame) -> pd.DataFrame:
        found = _repeated(joined(rows["hashes"], np.int64))
        own = joined(rows["starts"], np.int32)[found]
        ids = np.append(joined(rows["ids"], np.int64)[found], joined(rows["known_ids"], np.int64))
        starts = np.append(own, joined(rows["known_starts"], np.int32))
        ends = np.append(own + np.int32(1), joined(rows["known_ends"], np.int32))
        return _table(deal(_parts(ids, groups), ids=ids, starts=starts, ends=ends), _RUNS)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        # Runs of windows that follow each other, up to the last word of the last one.
        runs = maximal(rows)
        return runs.assign(end_word=runs["end_word"] + words - 1)

    matched = texts.mapInPandas(windows, _WINDOWS).groupBy("part").applyInPandas(matches, _RUNS)
    return matched.groupBy("part").applyInPandas(merged, "doc_id long, start_word long, end_word long")
