"""Against every window of small texts made up for the test."""

import random
from collections import Counter

import pytest

from ferry.llm.repeated_passages import repeated_passages


def brute_force(rows, size):
    texts = [(i, (t or "").encode().lower().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + size]) for _, w in texts for s in range(len(w) - size + 1))
    found = set()
    for i, w in texts:
        hits = [s for s in range(len(w) - size + 1) if seen[tuple(w[s : s + size])] > 1]
        while hits:
            end = 1
            while end < len(hits) and hits[end] == hits[end - 1] + 1:
                end += 1
            found.add((i, hits[0], hits[end - 1] + size))
            hits = hits[end:]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    passages = [rng.choices(words, k=rng.choice([49, 50, 51, 75, 200])) for _ in range(12)]
    rows = []
    for i in range(250):
        text = rng.choices(words, k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            own = rng.choice(passages)
            cut = rng.randrange(len(own)) if rng.random() < 0.3 else 0
            text += own[cut:] + rng.choices(words, k=rng.randrange(30))
        rows.append((i, " ".join(text).upper() if rng.random() < 0.1 else "\n".join(text)))
    rows += [(900, "same " * 120), (901, None), (902, "")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id int, text string").repartition(4)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows, 50)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, text, 1, "x"), (None, text, None, None)], "doc_id int, text string, starts int, part string")
    assert repeated_passages(df).collect() == []
    assert [tuple(r) for r in repeated_passages(df.union(df)).collect()] == [(1, 0, 60)]
    assert repeated_passages(df.limit(0)).collect() == []


def test_a_passage_in_every_document_is_sent_once_a_batch(spark):
    """A long list of documents with one passage in common, each with words of its own around it."""
    import numpy as np

    from ferry.llm.repeated_passages import _compared

    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 62, (5000, 12)).astype(np.uint64)
    hashes[:, 3:9] = hashes[0, 3:9]
    ids, starts = np.repeat(np.arange(5000), 12), np.tile(np.arange(12, dtype=np.int32), 5000)
    dealt = _compared(hashes.ravel(), ids, starts, 16)
    sent = np.concatenate([own for own in dealt["hashes"] if own is not None])
    assert len(sent) == len(np.unique(sent)) == 5000 * 6 + 6
    known = [list(map(int, run)) for row in dealt.itertuples() if row.known_ids is not None for run in zip(row.known_ids, row.known_starts, row.known_ends)]
    assert sorted(known) == [[i, 3, 9] for i in range(5000)]

    passage = " ".join(f"term{i}" for i in range(70))
    rows = [(i, f"a{i} b{i} {passage} c{i}") for i in range(2000)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(map(tuple, got)) == [(i, 2, 72) for i in range(2000)]
