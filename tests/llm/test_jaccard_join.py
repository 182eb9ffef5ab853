"""The join against all pairs of small texts made up for the test."""

import random

import pytest

from ferry.llm.jaccard_join import _meetings, jaccard_components


def brute_force(rows, percent=75):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts(seed, n=260):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 5, 6, 30, 90, 200]))) for _ in range(n // 4)]
    while len(texts) < n:
        words = rng.choice(texts).split()
        kind = rng.random()
        if kind < 0.15:
            words = words + passage
        for _ in range(int(len(words) * rng.choice([0, 0.005, 0.02, 0.03, 0.05]))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words).upper() if kind > 0.9 else "\t".join(words))
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,long_list", [(1, 1 << 20), (2, 1 << 20), (3, -(1 << 40))])
def test_components_equal_all_pairs(spark, seed, long_list):
    rows = [*made_up_texts(seed), (-1, None), (-2, ""), (-3, " \n "), (-4, "a"), (-5, "A")]
    random.Random(seed).shuffle(rows)
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), long_list=long_list).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_odd_rows(spark):
    schema = "id int, body string, set_id string, shingle string, component string"
    rows = [(7, "one two three four five six", "x", None, None)] * 2 + [(None, "one two three four five six", None, "y", "z"), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = sorted(map(tuple, jaccard_components(df, "id", "body").collect()), key=str)
    assert got == [(7, 2, 7), (7, 2, 7), (None, 0, None), (None, 2, None)]
    assert jaccard_components(df.limit(0), "id", "body").collect() == []


def test_sets_that_meet_too_seldom_are_not_moved(spark):
    """Sets of 100 shingles are similar only if they meet in 12 lists or more."""
    schema = "shingle long, set_id long, size int, component long, members long, reach int, lists long"
    for lists, met in ((11, 0), (12, 12)):
        rows = [(shingle, set_id, 100, set_id, 1, 100, lists) for shingle in range(lists) for set_id in (1, 2)]
        assert _meetings(spark.createDataFrame(rows, schema), 75).count() == met


def test_meetings_equal_all_pairs_of_a_list(spark):
    """Blocks of several sets leave out no member that may be similar, and members are looked at last."""
    rng = random.Random(5)
    sets = [(n, rng.randrange(20, 60), n % 4, 10, rng.randrange(20, 60), rng.randrange(1, 16)) for n in range(40)]
    rows = [(shingle, *own) for shingle in range(3) for own in sets]
    met = _meetings(spark.createDataFrame(rows, "shingle long, set_id long, size int, component long, members long, reach int, lists long"), 75)
    found = sorted((r["set_id"], other["set_id"]) for r in met.collect() for other in r["held"])
    pairs = []
    for one, size, component, _, reach, lists in sets:
        for two, other_size, other_component, _, other_reach, other_lists in sets:
            least = -(-75 * (size + other_size) // 175) - -(-75 * max(size, other_size) // 100)
            near = min(size, other_size) * 100 >= max(size, other_size) * 75 and min(reach, other_reach) * 175 >= (size + other_size) * 75
            if component < other_component and near and min(lists, other_lists) > least:
                pairs += [(one, two)] * 3
    assert found == sorted(pairs) and pairs
    join = next(line for line in met._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert join.index("members") < join.index("lambda")
