"""Repaired conversations against a plain search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from fleetvitals.llm.conversation_repair import repair_conversations

SPACE = " \t\n\v\f\r"


def _faults(rows):
    seen = set()
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        yield "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))


def _edits(row, fault):
    yield 2, "D", None
    if fault not in ("blank", "duplicate"):
        extra = 5 if fault == "truncated" else 0
        yield extra, "K", row
        yield from ((1 + extra, "R", (role, row[1])) for role in ("user", "assistant"))


def _search(rows):
    """The least cost and audit, from every state by itself."""
    faults = list(_faults(rows))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, state, inserted):
        ways = []
        if at == len(rows):
            if state in ("", "a"):
                ways.append((0, "", ()))
        else:
            for cost, letter, line in _edits(rows[at], faults[at]):
                if line is None or line[0][:1] and line[0][:1] in follows[state]:
                    rest = best(at + 1, line[0][0] if line else state, 0)
                    ways.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))
        if inserted < 2:
            role = "assistant" if state == "u" else "user"
            rest = best(at, role[0], inserted + 1)
            ways.append((5 + rest[0], "I" + rest[1], ((role, ""), *rest[2])))
        return min(ways, default=(10**9, "", ()))

    for at in range(len(rows), 0, -1):
        for state in follows:
            best(at, state, 0)
    return best(0, "", 0)


def _try_all(rows):
    """The least cost and audit among all ways to edit a short conversation."""
    inserts = [(5 * n, "I" * n, roles) for n in range(3) for roles in product([("user", ""), ("assistant", "")], repeat=n)]
    steps = [inserts]
    for row, fault in zip(rows, _faults(rows), strict=True):
        steps += [[(cost, letter, (line,) if line else ()) for cost, letter, line in _edits(row, fault)], inserts]
    ways = []
    for way in product(*steps):
        lines = [line for _, _, part in way for line in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            ways.append((sum(cost for cost, _, _ in way), "".join(letter for _, letter, _ in way), tuple(lines)))
    return min(ways)


def _conversation(chance, length):
    roles = chance.choices(["system", "user", "assistant", None, "tool", ""], [1, 6, 6, 1, 1, 0.2], k=length)
    return [(role, chance.choice(["Yes.", "No!", "Why? \n", "open", "", None, " \t", f"{n}.", f"{n}?"])) for n, role in enumerate(roles)]


def _expected(rows, repair):
    rows = [(" " if role is None else role, " " if text is None else text) for role, text in rows]
    cost, audit, lines = repair(rows)
    faults = list(_faults(rows))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest()
    return 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(params=[1, 7])
def parts(spark, request):
    """Lets the sorted turns lie in so many parts."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(request.param)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_repairs_equal_a_plain_search(spark, parts):
    chance = random.Random(11)
    conversations = {number: _conversation(chance, number % 3) for number in range(60)}
    conversations |= {number: _conversation(chance, chance.randint(1, 40)) for number in range(60, 90)}
    # This one runs through most parts of the sorted turns.
    conversations[70] = _conversation(chance, 900) + [("user", "x" * 500_000)]
    turns = [(number, turn, *row, "clash", 0) for number, rows in conversations.items() for turn, row in enumerate(rows)]
    turns.append((None, 1, "user", "of no conversation.", "", 0))
    chance.shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, key string, part int")
    ids = spark.createDataFrame([(number,) for number in [*conversations, 7777, None]], "conv_id long")
    rows = {row[0]: tuple(row[1:]) for row in repair_conversations(turns, ids).collect()}
    assert rows.keys() == {*conversations, 7777}
    for number, held in conversations.items():
        assert rows[number] == _expected(held, _try_all if len(held) < 3 else _search), number
    assert rows[7777] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_gaps_repeats_and_missing_numbers(spark, parts):
    turns = [("a", 2, "user", "Hi."), ("a", 2, "user", "Hi."), ("a", 9, "assistant", "Hello."), ("b", None, "user", "One."), ("b", None, "user", "One.")]
    turns = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    rows = {row["conv_id"]: row for row in repair_conversations(turns).collect()}
    assert (rows["a"]["gaps"], rows["a"]["duplicate"], rows["a"]["audit"], rows["a"]["cost"]) == (6, 1, "KDK", 2)
    assert (rows["b"]["gaps"], rows["b"]["duplicate"], rows["b"]["audit"], rows["b"]["cost"]) == (0, 1, "DD", 4)
    assert repair_conversations(turns.limit(0)).count() == 0
