"""Words that a document shares with an earlier one, found by seed and extend.

Seeds are winnowed: of the short grams in every run of ``length`` words, the one with
the smallest hash is its anchor.  The choice depends on content alone, so equal runs
have equal anchors.  Documents are joined on their anchors, and from each anchor the
match is extended to both sides, one word at a time, as far as ``length`` words can
still hold the anchor.  Extended matches that touch make one maximal repeat.

Documents that are read together are compared first, and only the earliest of them
with a run has to ask for it elsewhere.  So a passage that a large part of all documents
shares costs one entry for every thousand or so of them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.shingles import mix, window_hashes, word_hashes

LENGTH = 13
# Words of an anchor.  Longer ones are more, and fewer of them are common by chance.
GRAM = 8
# Runs of words that one group compares on average.
GROUP_RUNS = 1 << 20
# Runs of the documents that are compared while they are read.
TOGETHER = 1 << 20

# Capitals become bytes that never start a character, so words that differ in case have different hashes.
_CAPITALS = bytes(byte + 63 if 65 <= byte <= 90 else byte for byte in range(256))

_DEALT = "part long, ids array<long>, starts array<int>, sizes array<byte>, runs array<long>, known_ids array<long>, known_starts array<int>, known_ends array<int>"
_FOUND = "part long, ids array<long>, starts array<int>, ends array<int>"


def _anchored(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words, where the runs of each anchor start, and its hash."""
    runs, grams = window_hashes(words, length), window_hashes(words, min(GRAM, length))
    if not len(runs):
        return runs, np.empty(0, np.int64), runs
    around = np.lib.stride_tricks.sliding_window_view(grams, len(grams) - len(runs) + 1)
    anchor = around.argmin(axis=1) + np.arange(len(runs))
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    return runs, starts, grams[anchor[starts]]


def _earlier(runs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which runs an id smaller than their own has too."""
    order = np.lexsort((ids, runs))
    same, own = runs[order], ids[order]
    first = np.flatnonzero(np.append(True, same[1:] != same[:-1])[: len(runs)])
    found = np.empty(len(runs), bool)
    found[order] = own > np.repeat(own[first], np.diff(first, append=len(runs)))
    return found


def deal(parts: np.ndarray, **columns) -> dict[int, dict]:
    """What each part gets of ``columns``."""
    order = np.argsort(parts, kind="stable")
    keys, at = np.unique(parts[order], return_index=True)
    split = {name: np.split(values[order], at[1:]) for name, values in columns.items()}
    return {int(key): {name: values[i] for name, values in split.items()} for i, key in enumerate(keys)}


def _dealt(ids, starts, sizes, anchors, runs, length: int, groups: int) -> pd.DataFrame:
    """Anchors with the runs around them by the anchor's hash, or what is known already by document."""
    known = np.logical_and.reduceat(_earlier(runs, np.repeat(ids, sizes)), np.cumsum(sizes) - sizes)
    sent = ~known
    part = (mix(anchors[sent]) % np.uint64(groups)).astype(np.int64)
    dealt = deal(part, ids=ids[sent], starts=starts[sent].astype(np.int32), sizes=sizes[sent].astype(np.int8))
    for key, own in deal(np.repeat(part, sizes[sent]), runs=runs[np.repeat(sent, sizes)].astype(np.int64)).items():
        dealt[key] |= own
    home = (mix(ids[known].astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
    ends = (starts + sizes - 1 + length)[known]
    for key, own in deal(home, known_ids=ids[known], known_starts=starts[known].astype(np.int32), known_ends=ends.astype(np.int32)).items():
        dealt[key] = dealt.get(key, {}) | own
    names = [column.split()[0] for column in _DEALT.split(", ")]
    return pd.DataFrame([[key, *map(own.get, names[1:])] for key, own in dealt.items()], columns=names)


def _reader(length: int, groups: int):
    def read(batches):
        for batch in batches:
            held, size = [], 0
            for doc_id, words in zip(batch["doc_id"], word_hashes(_cased(text) for text in batch["text"])):
                runs, starts, anchors = _anchored(words, length)
                if len(runs):
                    held.append((np.full(len(starts), doc_id, np.int64), starts, np.diff(starts, append=len(runs)), anchors, runs))
                    size += len(runs)
                if size >= TOGETHER:
                    yield _dealt(*map(np.concatenate, zip(*held)), length, groups)
                    held, size = [], 0
            if held:
                yield _dealt(*map(np.concatenate, zip(*held)), length, groups)

    return read


def _cased(text) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(_CAPITALS) if isinstance(text, str) else b""


def joined(rows: pd.Series, dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(own for own in rows if own is not None)]).astype(dtype)


def _extender(length: int, groups: int):
    def extend(rows: pd.DataFrame) -> pd.DataFrame:
        """Stretches that an earlier document has too, dealt by document."""
        ids, starts, sizes = joined(rows["ids"], np.int64), joined(rows["starts"], np.int64), joined(rows["sizes"], np.int64)
        each = np.repeat(ids, sizes)
        found = _earlier(joined(rows["runs"], np.int64), each)
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(each))
        each, at = each[found], at[found]
        # Runs that follow each other make one stretch.
        first = np.flatnonzero(np.append(True, (each[1:] != each[:-1]) | (at[1:] != at[:-1] + 1))[: len(each)])
        last = np.append(first[1:], len(each))[: len(first)] - 1
        ids = np.append(each[first], joined(rows["known_ids"], np.int64))
        starts = np.append(at[first], joined(rows["known_starts"], np.int64)).astype(np.int32)
        ends = np.append(at[last] + length, joined(rows["known_ends"], np.int64)).astype(np.int32)
        home = (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
        return pd.DataFrame([{"part": key} | own for key, own in deal(home, ids=ids, starts=starts, ends=ends).items()], columns=["part", "ids", "starts", "ends"])

    return extend


def maximal(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of each document that touch or overlap, as one."""
    ids, starts, ends = (np.concatenate(rows[name].to_list()).astype(np.int64) for name in ("ids", "starts", "ends"))
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    # The furthest end so far in the same document: documents are set apart by more than any length.
    apart = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(ids))) * (ends.max() + 1)
    furthest = np.maximum.accumulate(ends + apart) - apart
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > furthest[:-1])))
    last = np.append(first[1:], len(ids)) - 1
    return pd.DataFrame({"doc_id": ids[first], "start_word": starts[first], "end_word": furthest[last]})


def shared_stretches(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, start_word, end_word)`` of all words in runs of ``length`` that a smaller id has too.

    Words are runs of characters other than ASCII white space and are compared
    unchanged.  Stretches of a document neither touch nor overlap; words count from
    0 and the end is exclusive.  Null, empty and short texts have none, and rows
    without an id take no part.  Rows that share an id count as one document and
    share what is found in either.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(least, size // 8 // GROUP_RUNS)
    found = texts.mapInPandas(_reader(length, groups), _DEALT).groupBy("part").applyInPandas(_extender(length, groups), _FOUND)
    return found.groupBy("part").applyInPandas(maximal, "doc_id long, start_word long, end_word long")


def remaining_words(text: Column | str, stretches: Column | str) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept``, the words outside all ``(start_word, end_word)`` joined by a space.

    Null texts have no words; null or empty ``stretches`` remove none.
    """

    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for own, spans in zip(texts, found):
            words = own.encode("utf-8", "surrogatepass").split() if isinstance(own, str) else []
            kept = np.ones(len(words), bool)
            for span in spans if spans is not None else ():
                kept[span["start_word"] : span["end_word"]] = False
            rows.append((len(words), len(words) - int(kept.sum()), b" ".join(itertools.compress(words, kept)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return F.pandas_udf(keep, "n_words long, n_removed long, kept string")(text, stretches)


def without_shared_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``documents`` with ``remaining``, see ``remaining_words``, after an earlier document's runs are removed."""
    found = shared_stretches(documents, id_column, text_column, length).groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("stretches"))
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    rows = documents.select(row.alias("row"), F.col(id_column).cast("long").alias("doc_id")).join(found, "doc_id", "left")
    return rows.select("row", remaining_words(F.col(f"row.`{text_column}`"), "stretches").alias("remaining"))
