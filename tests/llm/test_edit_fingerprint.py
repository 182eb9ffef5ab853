"""Texts and edits are made up for the test."""

import random

import pandas as pd

from ferry.llm.edit_fingerprint import _links, _met, _parts, fingerprint, fingerprints, likeness, near_copies


def some_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwyz", k=rng.randrange(2, 9))) for _ in range(n))


def test_likeness_follows_edits():
    rng = random.Random(1)
    for words in (30, 300, 3000):
        found = [compare(rng, words) for _ in range(25)]
        edited, other, tail = (sum(column) / len(found) for column in zip(*found))
        assert edited > 0.7 and other < 0.25 and 0.6 < tail < 0.9
        assert all(a > b for a, b, _ in found)


def compare(rng, words):
    """Likeness of a text to itself after small edits, to another text and to itself with the other's start as its end."""
    text, other = some_text(rng, words), some_text(rng, words)
    edited = text
    for _ in range(max(1, len(text) // 400)):
        at = rng.randrange(len(edited))
        edited = edited[:at] + rng.choice(["", "x", "yz"]) + edited[at + 1 :]
    tail = text[: -(len(text) // 4)] + other[: len(text) // 4]
    a, b, c, d, again = fingerprints([text, edited, other, tail, text])
    assert a == again and likeness(a, a) == 1
    return likeness(a, b), likeness(a, c), likeness(a, d)


def test_short_texts_differ():
    words = ["This.", "A.", "No", "seventeen", "Thanks!", "once more then", ""]
    found = fingerprints(words)
    assert len(set(found)) == len(words)
    assert all(likeness(a, b) < 0.5 for i, a in enumerate(found) for b in found[:i])
    assert 0.5 < likeness(*fingerprints(["once more then", "once more they"])) < 1


def test_batches_don_t_matter():
    rng = random.Random(2)
    texts = [some_text(rng, n) for n in (1, 2, 40, 700, 5)] + ["", "a", "é" * 5000, "😀"]
    assert fingerprints(texts) == [fingerprints([text])[0] for text in texts]


def test_near_copies(spark):
    rng = random.Random(3)
    texts = [some_text(rng, 200) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t[:700] + "q" + t[702:]) for i, t in enumerate(texts)] + [(900, None), (901, ""), (None, texts[0])]
    prints = spark.createDataFrame(rows, "id long, text string").select("id", fingerprint("text").alias("fingerprint"))
    found = {r.node: r.component for r in near_copies(prints).collect()}
    assert sum(found.get(100 + i) == i for i in range(20)) >= 18
    assert all(i % 100 == c % 100 for i, c in found.items())


def test_near_copies_unlike_the_smallest_id(spark):
    rng = random.Random(4)
    digits = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    first, before, last = digits(), digits(), digits()
    # Either end of the pair 2 and 3 also belongs to an unlike text with a smaller id.
    rows = [(0, [digits(), digits(), digits(), last]), (1, [digits(), digits(), before, digits()]), (2, [digits(), first, before, last]), (3, [digits(), first, before, last])]
    prints = spark.createDataFrame([(i, "".join(parts) + ".") for i, parts in rows], "id long, fingerprint string")
    assert {(r.node, r.component) for r in near_copies(prints).collect()} == {(2, 2), (3, 2)}


def test_pairs_above_the_threshold_are_found(spark):
    """Families of texts that drift apart, and a common opening, against a comparison of all pairs."""
    rng = random.Random(6)
    texts = []
    for _ in range(30):
        text = "Terms of use apply to all of this. " * 3 + some_text(rng, rng.choice([20, 90, 400]))
        for _ in range(8):
            at, size = rng.randrange(len(text)), rng.randrange(len(text) // 8)
            text = text[:at] + some_text(rng, 20)[:size] + text[at + size :]
            texts.append(text)
    found = fingerprints(texts)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if likeness(found[i], found[j]) >= 0.75]
    component = {r.node: r.component for r in near_copies(spark.createDataFrame(list(enumerate(found)), "id long, fingerprint string")).collect()}
    assert len(pairs) > 100
    assert sum(i in component and component[i] == component.get(j) for i, j in pairs) > 0.9 * len(pairs)
    assert near_copies(spark.createDataFrame([], "id long, fingerprint string")).collect() == []


def test_no_pair_at_the_threshold_is_left_out(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=n))
    rows = []
    for i in range(40):
        one = digits(126)
        two = list(one)
        for at in rng.sample(range(32, 64), 18) + rng.sample(range(64, 96), 22):
            two[at] = "Z"
        rows += [(i, one + "."), (100 + i, "".join(two) + ".")]
    # Texts of a few characters, whose fingerprints differ in one digit of four.
    rows += [(200, "abcd."), (201, "aZcd."), (202, "aZcY.")]
    assert all(0.75 <= likeness(rows[n][1], rows[n + 1][1]) < 0.76 for n in range(0, 80, 2))
    found = {r.node: r.component for r in near_copies(spark.createDataFrame(rows, "id long, fingerprint string")).collect()}
    assert found == {i: i % 100 for i in range(140) if i % 100 < 40} | {200: 200, 201: 200, 202: 200}


def test_rows_of_a_crowded_part_grow_with_its_texts_only():
    """Texts with a common opening, half of them copies of one another with small changes."""
    rng = random.Random(10)
    digits = lambda n: "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=n))
    opening, body = digits(64), digits(64)
    prints = pd.Series([opening + body[:-4] + digits(4) + "." for _ in range(200)] + [opening + digits(64) + "." for _ in range(200)])
    rows = _parts(prints, False).assign(id=range(400), component=range(400), fingerprint=prints).explode("parts").rename(columns={"parts": "part"})
    rows = rows.astype({"part": "int64"}).sort_values(["part", "component"])
    met = pd.concat(_met(iter([rows]), 0.75))
    assert set(met["id"]) >= set(range(200)) and not met.duplicated(["part", "id"]).any()
    links = pd.concat(_links(iter([met]), 0.75))
    assert set(links["a"]) | set(links["b"]) == set(range(200))
    assert len(links) < 200 * met["part"].nunique()


def test_lower_thresholds_leave_no_pair_out(spark):
    rng = random.Random(9)
    found = fingerprints([some_text(rng, 3) for _ in range(60)])
    rows = list(enumerate(found))
    component = {r.node: r.component for r in near_copies(spark.createDataFrame(rows, "id long, fingerprint string"), 0.15).collect()}
    pairs = [(i, j) for i, j in ((i, j) for i in range(60) for j in range(i)) if likeness(found[i], found[j]) >= 0.15]
    assert pairs and all(i in component and component[i] == component[j] for i, j in pairs)


def test_next_texts(spark):
    from ferry.llm.following import with_next_text

    ids = sorted({rng_id * 7 % 100_003 - 50_000 for rng_id in range(0, 20_000, 9)} | {10**12})
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.next_text for r in with_next_text(rows).collect()}
    assert got == {i: f"text {after}" for i, after in zip(ids, ids[1:] + ids[:1])}


def test_next_texts_keep_every_character(spark):
    from ferry.llm.following import with_next_text

    texts = ["plain", None, "", "ä😀\n\x00 end", "word " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.next_text) for r in with_next_text(rows).collect()}
    assert got == dict(enumerate(zip(texts, texts[1:] + texts[:1])))


def test_links_follow_likeness_for_texts_of_any_length():
    """Two texts made up for the test share a part; they are linked just if they are alike enough."""
    rng, linked = random.Random(11), []
    for _ in range(300):
        text = "".join(rng.choices("abcdefgh", k=rng.randrange(20, 400)))
        pair = fingerprints([text, text[: rng.randrange(len(text) // 2, len(text))] + "".join(rng.choices("abc", k=rng.randrange(20)))])
        rows = _parts(pd.Series(pair), False).assign(fingerprint=pair, component=[1, 2], part=0)
        linked.append(sum(map(len, _links(iter([rows]), 0.75))))
        assert linked[-1] == (likeness(*pair) >= 0.75)
    assert 0 < sum(linked) < 300
