"""All turns are made up for the test."""

import heapq
import itertools
import random

import pytest

from ferry.llm.conversations import REPORT, conversation_hashes, conversation_report, repair, repaired_turns


def by_hand(turns):
    """The cheapest repair, the first by letters, by a search over whole repairs."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        answer = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, answer))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if turn != "x":
                heapq.heappush(heap, (cost + 2 + turn.isupper(), letters + "R", at + 1, answer))
                if turn.lower() == answer or (turn.lower() == "s" and last == ""):
                    heapq.heappush(heap, (cost + turn.isupper(), letters + "K", at + 1, turn.lower()))


def test_every_short_conversation():
    for n in range(6):
        for turns in map("".join, itertools.product("suaUAox", repeat=n)):
            assert repair(turns) == by_hand(turns), turns


@pytest.mark.parametrize("n", [15, 16, 17, 33, 400])
def test_pieces_fit_together(n):
    rng = random.Random(n)
    for weights in ([1] * 8, [1, 8, 8, 1, 1, 1, 1, 1], [0, 1, 0, 0, 0, 0, 0, 20], [8, 1, 1, 0, 0, 0, 0, 0]):
        turns = "".join(rng.choices("suaSUAox", weights, k=n))
        assert repair(turns) == by_hand(turns), turns


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Is it late"), (2, 5, "user", "Is it late"), (2, 8, "user", "\t\n"), (2, None, "assistant", "Yes. "),
        (3, None, None, None), (4, 0, "tool", "42."), (None, 1, "user", "lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    report = conversation_report(turns)
    got = {r.conv_id: tuple(r[name] for name in (*REPORT, "audit")) for r in report.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "DKDDI"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 3, "D")} | {2: got[2]}
    assert got[2][:5] == (2, 1, 1, 1, 2) and got[2][5:] == by_hand("aUxx")
    repaired = repaired_turns(turns, report)
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.edit, r.role, r.text))
    assert texts[1] == [(0, "K", "system", "Be brief."), (1, "K", "user", "Hi!"), (2, "K", "assistant", "Hello.")] and set(texts) <= {1, 2}
    assert {r.conv_id for r in conversation_hashes(repaired).collect()} == set(texts)
    assert conversation_report(turns.limit(0)).collect() == []


def test_long_and_repeated_turns(spark):
    rows = [(7, i, "ua"[i % 2] + "x", f"{i} {'word ' * (200_000 if i == 3 else 1)}.") for i in range(25_000)] + [(8, 0, "user", "Again.")] * 30_000
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_report(turns).collect()}
    assert (got[7].cost, got[7].audit) == (0, "K" * 25_000)
    assert (got[8].duplicate, got[8].audit) == (29_999, by_hand("u" + "x" * 29_999)[1])
