"""Texts are made up for the test."""

import random

import pytest

from ferry.llm.shared_words import shared_stretches, without_shared_words


def by_hand(texts, length):
    """For each id, its words and which of them stay."""
    words = {key: (text or "").encode().split() for key, text in texts.items()}
    first = {}
    for key in sorted(words):
        for at in range(len(words[key]) - length + 1):
            first.setdefault(tuple(words[key][at : at + length]), key)
    out = {}
    for key, own in words.items():
        stays = [True] * len(own)
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < key:
                stays[at : at + length] = [False] * length
        out[key] = (len(own), stays.count(False), b" ".join(w for w, s in zip(own, stays) if s).decode())
    return out


@pytest.mark.parametrize("seed,length,vocabulary", [(1, 13, 5000), (2, 13, 2), (3, 5, 4), (4, 20, 3)])
def test_equals_brute_force(spark, seed, length, vocabulary):
    rng = random.Random(seed)
    words = [f"w{i}" if i % 3 else f"W{i}é" for i in range(vocabulary)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(8, 60))) for _ in range(6)]
    texts = {i: " ".join(rng.choice(passages) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))) for i in range(80)}
    texts |= {80: None, 81: "", 82: " \n\t ", 83: texts[5], 84: texts[5].upper(), 85: texts[5].replace(" ", "\n \x0b"), -3: texts[7], 86: "a b 　 " * 30, 87: "x a b 　 " * 30}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.row.doc_id: tuple(r.remaining) for r in without_shared_words(rows, length=length).collect()}
    assert got == by_hand(texts, length)


def test_odd_tables(spark):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(None, line, "a"), (1, line, "b"), (1, line, "c"), (2, line + " end", "d"), (3, "word " * 200_000 + line, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, remaining string")
    got = sorted((r.row.remaining, r.remaining.n_words, r.remaining.n_removed) for r in without_shared_words(documents).collect())
    assert got == [("a", 20, 0), ("b", 20, 0), ("c", 20, 0), ("d", 21, 20), ("e", 200_020, 20)]
    assert [tuple(r) for r in shared_stretches(documents).where("doc_id = 3").collect()] == [(3, 200_000, 200_020)]
    assert without_shared_words(documents.limit(0)).collect() == []
