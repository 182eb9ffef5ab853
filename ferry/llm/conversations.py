"""Repair of conversations whose turns were lost, repeated or mislabelled.

A repair is a cheapest path through a lattice: its columns are the turns read so far, its
rows say whose turn is next, and its arcs keep, relabel or delete a turn or insert an
empty one.  The auction algorithm finds it.  Every node has a price; the path grows over
an arc whose cost accounts for the difference in price, or else raises the price of its
last node and draws back.  In the end every arc of every cheapest path is tight, that is
costs exactly what prices fall along it, and the tight arcs are followed in the order of
their letters.

Long conversations are cut into pieces that are solved from the last to the first, each
with what the next one costs from every state.  The same few pieces occur again and
again, so each task remembers those it has solved.  Turns pass through a task in order
and are never gathered; of a conversation only one letter for each turn is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
PIECE = 16

# What came last: nothing, a system turn, a user's or an assistant's; and whose turn can follow.
START, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
END = (0, None, None, 0)  # a conversation may end before it starts or after an assistant's turn

_SPACES = " \t\n\x0b\x0c\r"
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _arcs(turn: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """``(letter, cost, turns taken, next state)`` from a node; ``turn`` is the next one's kind, if any."""
    if turn is not None:
        yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, ANSWER[state]
    if turn in (None, "x"):
        return
    cut = TRUNCATED_COST if turn.isupper() else 0
    kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    if kept == ANSWER[state] or (kept == SYSTEM and state == START):
        yield KEEP, cut, 1, kept
    yield RELABEL, RELABEL_COST + cut, 1, ANSWER[state]


@lru_cache(maxsize=1 << 16)
def solve(turns: str, after: tuple[int | None, ...], last: bool) -> tuple[tuple[int, str, int], ...]:
    """For each state before ``turns``: the least cost to the end, the first such repair by letters and the state after it.

    ``after`` is the cost that follows from each state, none where the conversation
    can't end.  A turn is ``s``, ``u``, ``a`` or ``o`` for any other role, a capital if
    it is truncated, or ``x`` if it has to go.
    """
    goal, n = (-1, -1), len(turns)

    def arcs(node):
        at, state = node
        if at == n:
            if after[state] is not None:
                yield "", after[state], goal
            if not last:
                return  # the next piece inserts here
        for letter, cost, taken, into in _arcs(turns[at] if at < n else None, state):
            yield letter, cost, (at + taken, into)

    price = dict.fromkeys([goal, *((at, state) for at in range(n + 1) for state in range(4))], 0)
    found = []
    for state in range(4):
        path = [(0, state)]
        while path[-1] != goal:
            node = path[-1]
            cost, best = min((cost + price[into], into) for _, cost, into in arcs(node))
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        found.append((price[0, state], *_first_by_letters((0, state), goal, arcs, price)))
    return tuple(found)


def _first_by_letters(start, goal, arcs, price) -> tuple[str, int]:
    """Letters and last state of the first path over tight arcs that reaches the goal."""
    path, letters, failed = [start], [], set()
    while path[-1] != goal:
        node = path[-1]
        tight = sorted((letter, into) for letter, cost, into in arcs(node) if price[node] == cost + price[into] and into not in failed)
        if tight:
            letters.append(tight[0][0])
            path.append(tight[0][1])
        else:  # a price that was never raised to the true cost
            failed.add(path.pop())
            letters.pop()
    return "".join(letters), path[-2][1]


def repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, see ``solve``; ties go to the first by letters."""
    pieces = [turns[at : at + PIECE] for at in range(0, len(turns), PIECE)] or [""]
    after, total, solved = END, 0, []
    for piece in reversed(pieces):
        solved.append(solve(piece, after, not solved))
        least = min(cost for cost, _, _ in solved[-1])
        after, total = tuple(cost - least for cost, _, _ in solved[-1]), total + least
    state, letters = START, []
    for options in reversed(solved):
        _, own, state = options[state]
        letters.append(own)
    return total + after[START], "".join(letters)


def _checked(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under plain names, with nulls of role and text as one space, in an order that ties don't upset."""
    spaced = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(to) for name, to in ((role, "role"), (text, "text"))]
    rows = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), *spaced)
    return rows.withColumns({"start": F.left("text", F.lit(32)), "hash": F.xxhash64("text")})


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("start"), F.asc("hash")]


def conversation_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, counts of its faults, and ``cost`` and ``audit`` of its cheapest repair.

    ``gaps`` counts missing turn numbers.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text occur earlier) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end).  ``illegal`` counts neighbours whose roles can't follow each
    other.  ``audit`` has the letter of every edit: K keep, R relabel, D delete, I
    insert.  What remains is a system turn or none, then pairs of a user's and an
    assistant's.

    Turns are taken by number, null first; ties by role and text.  Null roles and texts
    count as one space, and turns without a conversation take no part.
    """
    rows = _checked(turns, conversation, turn, role, text)
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    kind = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    narrow = rows.select("conv_id", "turn", "role", "start", "hash", kind.alias("kind"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "start", "hash").orderBy(F.asc_nulls_first("turn"))) > 1
    narrow = narrow.withColumn("kind", F.when((F.col("kind") != "blank") & again, "duplicate").otherwise(F.col("kind")))
    initial = F.left("role", F.lit(1))
    order = Window.partitionBy("conv_id").orderBy(_order())
    before = F.lag(initial).over(order)
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    flagged = narrow.select(
        "conv_id", "turn", "role", "start", "hash", "kind",
        F.when(F.col("kind").isin("blank", "duplicate"), "x").when(F.col("kind") == "truncated", F.upper(plain)).otherwise(plain).alias("letter"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
    )
    # Of equal turns in one place, the first is the one to keep.
    flagged = flagged.repartition("conv_id").sortWithinPartitions("conv_id", *_order(), F.col("kind") == "duplicate")
    flagged = flagged.select("conv_id", F.col("turn").cast("double").alias("turn"), "kind", "letter", "illegal")
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in REPORT)}, audit string"
    return flagged.mapInPandas(_reports, schema)


def _reports(batches):
    own, letters, counts, low, high, different = None, [], np.zeros(4, np.int64), np.nan, np.nan, 0

    def closed():
        cost, audit = repair("".join(letters))
        gaps = int(high - low) + 1 - different if different else 0
        blank, duplicate, truncated, illegal = map(int, counts)
        return own, gaps, blank, duplicate, truncated, illegal, cost, audit

    for batch in batches:
        ids, found = batch["conv_id"].to_numpy(), []
        kinds, illegal, turns = batch["kind"].to_numpy(), batch["illegal"].to_numpy(), batch["turn"].to_numpy()
        faults = np.stack([kinds == "blank", kinds == "duplicate", kinds == "truncated", illegal], axis=1).astype(np.int64)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        for first, until in zip(starts, np.append(starts[1:], len(ids))):
            if letters and ids[first] != own:
                found.append(closed())
                letters, counts, low, high, different = [], np.zeros(4, np.int64), np.nan, np.nan, 0
            own = ids[first]
            letters.append("".join(batch["letter"].iloc[first:until]))
            counts = counts + faults[first:until].sum(axis=0)
            known = turns[first:until]
            known = known[~np.isnan(known)]
            if len(known):  # in ascending order
                different += int((np.diff(known, prepend=high) != 0).sum())
                low, high = (known[0] if np.isnan(low) else low), known[-1]
        yield pd.DataFrame(found, columns=["conv_id", *REPORT, "audit"])
    if letters:
        yield pd.DataFrame([closed()], columns=["conv_id", *REPORT, "audit"])


def repaired_turns(turns: DataFrame, report: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, place, edit, role, text)``: what the repairs of ``report``, made from the same ``turns``, leave.

    A conversation's turns lie in one partition, one after the other.
    """
    rows = _checked(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    rows = rows.unionByName(report.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "audit", "role", "text").mapInPandas(_repaired, f"conv_id {kind}, place long, edit string, role string, text string")


def _repaired(batches):
    own, letters, state, place, found = None, iter(""), START, 0, []

    def add(edit: str, role: str, text: str) -> None:
        found.append((own, place, edit, role, text))

    for batch in batches:
        for conv_id, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            # A conversation starts with its audit; what is left of the one before are turns to add.
            for letter in letters:
                if letter != INSERT:
                    break
                state = ANSWER[state]
                add(INSERT, NAMES[state], "")
                place += 1
            if audit is not None:
                own, letters, state, place = conv_id, iter(audit), START, 0
            elif letter != DELETE:
                state = SYSTEM if letter == KEEP and role[:1] == "s" else ANSWER[state]
                add(letter, role if letter == KEEP else NAMES[state], text)
                place += 1
        yield pd.DataFrame(found, columns=["conv_id", "place", "edit", "role", "text"])
        found = []
    for _ in letters:
        state = ANSWER[state]
        add(INSERT, NAMES[state], "")
        place += 1
    yield pd.DataFrame(found, columns=["conv_id", "place", "edit", "role", "text"])


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation that ``repaired_turns`` returns."""

    def hashes(batches):
        own, digest = None, None
        for batch in batches:
            found = []
            for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if place:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    found.append((own, digest.hexdigest()))
                own, digest = conv_id, hashlib.sha256(line)
            yield pd.DataFrame(found, columns=["conv_id", "sha256"])
        if digest:
            yield pd.DataFrame([(own, digest.hexdigest())], columns=["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInPandas(hashes, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
