"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from coop_analytics.llm import conversation_repair as repairing

ROWS = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Least cost and, among equals, first edits: every way in order of cost."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, role = heapq.heappop(ways)
        if i == len(turns) and role in ("", "a"):
            return cost, edits
        if (i, role) in done:
            continue
        done.add((i, role))
        given = "a" if role == "u" else "u"
        heapq.heappush(ways, (cost + 3, edits + "I", i, given))
        if i == len(turns):
            continue
        heapq.heappush(ways, (cost + 4, edits + "D", i + 1, role))
        if turns[i] != "-":
            more = 3 * turns[i].isupper()
            heapq.heappush(ways, (cost + more + 3, edits + "R", i + 1, given))
            if (role, turns[i].lower()) in FOLLOWS:
                heapq.heappush(ways, (cost + more, edits + "K", i + 1, turns[i].lower()))


def turns_of(code: str) -> list[tuple[int, str, str]]:
    return [(k, ROLES["u" if c == "-" else c.lower()], " " if c == "-" else f"w{k}" + "." * (not c.isupper())) for k, c in enumerate(code)]


def random_turns(seed: int, most: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice("suaxSUAX-uauauaua") for _ in range(r.randint(0, most)))


def test_edits_of_short_conversations():
    for seed in range(400):
        turns = random_turns(seed, 7)
        assert repairing.cheapest_edits(turns, repairing.EMPTY, repairing.WHOLE) == cheapest(turns), turns


@pytest.mark.parametrize("block", [1, 3])
def test_edits_joined_from_blocks(block, monkeypatch):
    monkeypatch.setattr(repairing, "BLOCK", block)
    for seed in range(150):
        code, at = random_turns(seed, 16), repairing.Conversation(seed)
        for turn in turns_of(code):
            at.add(*turn)
        assert at.report()[6:8] == cheapest(code), code


def test_faults_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 3, "assistant", "Hi!"), (1, 3, "assistant", "Hi!"), (1, 4, "user", "Bye."),
            (2, None, "user", "Who?"), (2, 7, None, "Me. "), (3, 5, None, None), (4, 1, None, "\t"), (4, 2, "user", None), (None, 1, "user", "So."),
            (None, 2, "assistant", "Yes.")]
    found = {r.conv_id: r for r in repairing.repair(spark.createDataFrame([(*r, "extra") for r in rows], ROWS + ", audit string")).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert tuple(found[1]) == (1, 1, 0, 1, 1, 1, 10, "KKKDKI",
                               digest("system:Be kind.", "user:Hello", "assistant:Hi!", "user:Bye.", "assistant:"))
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 1, 3, "KR", digest("user:Who?", "assistant:Me. "))
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "", digest())
    assert tuple(found[4]) == (4, 0, 2, 0, 0, 1, 8, "DD", digest())
    assert tuple(found[None]) == (None, 0, 0, 0, 0, 0, 0, "KK", digest("user:So.", "assistant:Yes."))
    assert len(found) == 5


def test_a_long_conversation_and_an_empty_table(spark):
    code = "ua" * 700 + "uu" + "ua" * 300
    found = repairing.repair(spark.createDataFrame([(9, *t) for t in turns_of(code)], ROWS)).collect()
    assert [(r.cost, len(r.audit), r.illegal) for r in found] == [(cheapest(code)[0], len(cheapest(code)[1]), 2)]
    assert repairing.repair(spark.createDataFrame([], ROWS)).count() == 0
