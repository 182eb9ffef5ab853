"""Harmonic packing of tokenised documents into sequences of one capacity.

A piece of a document belongs to class k if k such pieces fit one sequence but
k + 1 don't, and every sequence of class k holds exactly k pieces.  Which
sequence a piece gets thus follows from its number within its class, which each
task counts on its own; only counts per task and class are added up.

Documents may be cut anywhere, so a document is cut into pieces that nearly
fill the share of their class: first whole sequences, then the largest
reciprocals of the capacity that fit the rest.  What each class has left over
for its last sequence, fewer than k pieces, is packed first-fit together.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import saved

CAPACITY = 2048
# A piece is cut no further if it wastes less than this part of its share.
WASTE = 1 / 32
# Texts are tokenised in slices of about this many characters.
SLICE = 1 << 20
# A task hands pieces on once it holds about this many tokens.
HELD = 1 << 20
# A worker process remembers the ids of this many different words.
REMEMBERED = 1 << 20
# How the vocabulary marks the last token of a word, and marks that are split from the word before them.
WORD_END = "</w>"
MARKS = ".,;:!?$#"

_BLANK = re.compile("[ \n]")


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        whole = share * rest >= (1 - WASTE) * capacity or rest < 2 / WASTE
        pieces.append(rest if whole else capacity // (share + 1))
        rest -= pieces[-1]
    return pieces


@cache
def _tokenizer(path: str, remembered: int) -> WordTokenizer:
    """One per worker process, whose tasks share what it remembers."""
    return WordTokenizer(path, remembered)


class WordTokenizer:
    """Ids of texts as little-endian 32-bit numbers, for vocabularies that split at white space.

    Ids of a word don't depend on its neighbours there, nor on marks after its
    letters, which are learned apart.  New words of letters alone are read as one
    text, whose ids are told apart by the vocabulary's word ends.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._remembered = remembered
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def ids(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            blank = _BLANK.search(text, start + SLICE) if start + SLICE < len(text) else None
            end = blank.start() if blank else len(text)
            parts.append(self._slice(text[start:end]))
            start = end
        return b"".join(parts)

    def _slice(self, text: str) -> bytes:
        if text.isascii() and "<|" not in text:  # special tokens are told apart by case
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        known = self._known
        if new := [word for word in set(words) if word not in known]:
            if len(known) > self._remembered:
                known.clear()
                new = list(set(words))
            stems = [stem if (stem := word.rstrip(MARKS)).isalpha() else word for word in new]
            marks = [word[len(stem) :] for word, stem in zip(new, stems)]
            self._learn({part for part in (*stems, *marks) if part not in known})
            for word, stem, mark in zip(new, stems, marks):
                if mark:
                    known[word] = known[stem] + known[mark]
        return b"".join(map(known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
        if len(ends) == len(plain):  # else some letter comes apart when it is normalised
            raw, ends = ids.tobytes(), ends.tolist()
            self._known.update(zip(plain, [raw[start:end] for start, end in zip([0, *ends], ends)]))
            words = words.difference(plain)
        others = list(words)
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()


def _cutter(tokenizer_path: str, end_id: int, capacity: int, with_ids: bool, remembered: int):
    def read(batches):
        tokenizer, task = _tokenizer(tokenizer_path, remembered), TaskContext.get().partitionId()
        counted = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "share", "task", "nth", "ids"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (tokenizer.ids(text) if isinstance(text, str) else b"") + end
                start = 0
                for length in cut(len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + length)]
                    share = capacity // length
                    values = np.frombuffer(piece, "<u4").astype(np.int32) if with_ids else None
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids) // 4, share, task, counted[share], values))
                    counted[share] += 1
                    start += length
                held += start
                if held > HELD:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return read


def _first_fit(capacity: int, first: int):
    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "share", "rank"], ascending=[False, True, True])
        free, chosen = [], []
        for length in pieces["length"]:
            place = next((i for i, room in enumerate(free) if room >= length), len(free))
            free[place:] = free[place:] or [capacity]
            free[place] -= length
            chosen.append(first + place)
        return pieces[["share", "rank"]].assign(sequence_id=chosen)

    return fill


def pack(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    capacity: int = CAPACITY,
    with_ids: bool = False,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """One row per piece: its document, place there, sequence and offset in the sequence.

    ``start`` and ``doc_tokens`` count a document's ids with the ``end_id`` after
    it; ``ids_crc32`` is the checksum of the piece's ids, and ``with_ids`` adds
    them.  Null texts count as empty and give the end id alone.  Rows are packed
    as they are, repeated ones and those without an id too.  A worker process
    remembers ``remembered`` words, about 200 bytes each; more save time.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, share int, task int, nth long, ids array<int>"
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = saved(texts.mapInPandas(_cutter(path, end_id, capacity, with_ids, remembered), schema), "pieces")

    counts = pieces.groupBy("share", "task").count()
    before = Window.partitionBy("share").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "starts")
    # At most one row for each way to divide the capacity.
    totals = {row.share: row.n for row in starts.groupBy("share").agg(F.sum("count").alias("n")).collect()}
    classes, bins = [], 0
    for share, n in sorted(totals.items()):
        classes.append((share, bins, n // share * share))
        bins += n // share
    spark = documents.sparkSession
    classes = F.broadcast(spark.createDataFrame(classes, "share int, first_bin long, filled long"))
    ranked = pieces.join(starts.drop("count"), ["share", "task"]).join(classes, "share")
    ranked = ranked.withColumn("rank", F.col("nth") + F.col("before")).drop("task", "nth", "before")
    full = ranked.where("rank < filled").withColumn("sequence_id", F.expr("first_bin + rank div share"))
    rest = ranked.where("rank >= filled")
    placed = rest.select("share", "rank", "length", F.lit(0).alias("group")).groupBy("group").applyInPandas(_first_fit(capacity, bins), "share int, rank long, sequence_id long")
    everything = full.unionByName(rest.join(placed, ["share", "rank"]))
    earlier = Window.partitionBy("sequence_id").orderBy("share", "rank").rowsBetween(Window.unboundedPreceding, -1)
    result = everything.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return result.select(*columns, *["ids"] * with_ids)
