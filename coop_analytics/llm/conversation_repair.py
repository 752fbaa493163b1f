"""Finding faults in conversations and the cheapest edits that give them a sound structure.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn; it may also be empty. Edits keep a turn, give it another role,
delete it or insert an empty one. Iterative deepening A* finds the cheapest
sequence of edits: a depth-first search, in alphabetical order of the edits'
initials, under a cost bound that rises to the least cost that went beyond it. A
table of failed states stops the search from trying them again with no more to
spend. Its first full path is the answer.

A search covers ``BLOCK`` turns. Longer conversations are joined from the answers
for their blocks, one for each pair of states at the block's ends, so that the work
grows with the length of a conversation and not faster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 8
RETURNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# What has been read of a sound conversation, and what each role's initial turns it into.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state that a turn with a newly given role leads to.
TURNED = (USER, USER, ASSISTANT, USER)
WHOLE = frozenset((EMPTY, ASSISTANT))
NAMES = {USER: "user", ASSISTANT: "assistant"}

BLANKS = " \t\n\x0b\x0c\r"


@lru_cache(100_000)
def cheapest_edits(turns: str, state: int, goals: frozenset[int]) -> tuple[int, str] | None:
    """(cost, edits) that lead from ``state`` over all ``turns`` into one of ``goals``, or None.

    ``turns`` has one letter a turn: its role's initial (``x`` for other roles), in
    upper case if it is truncated, or ``-`` for one that has to go. Among equal costs the
    alphabetically first edits win.
    """
    if not any(g == state or g in (USER, ASSISTANT) or g == SYSTEM and state == EMPTY and "s" in turns.lower() for g in goals):
        return None
    least = [0]
    for t in reversed(turns):
        least.append(least[-1] + (DELETE_COST if t == "-" else TRUNCATED_COST if t.isupper() else 0))
    #: A failed state's least cost to a goal, as far as it is known.
    failed: dict[tuple[int, int], int] = {}

    def needs(i: int, q: int) -> int:
        return failed.get((i, q), least[len(turns) - i])

    def steps(i: int, q: int) -> Iterator[tuple[str, int, int, int]]:
        if i < len(turns):
            yield DELETE, DELETE_COST, i + 1, q
        yield INSERT, INSERT_COST, i, TURNED[q]
        if i < len(turns) and turns[i] != "-":
            more = TRUNCATED_COST if turns[i].isupper() else 0
            if turns[i].lower() in NEXT[q]:
                yield KEEP, more, i + 1, NEXT[q][turns[i].lower()]
            yield REROLE, REROLE_COST + more, i + 1, TURNED[q]

    def search(i: int, q: int, left: int) -> str | None:
        if i == len(turns) and q in goals:
            return ""
        for edit, cost, j, to in steps(i, q):
            if cost + needs(j, to) <= left and (rest := search(j, to, left - cost)) is not None:
                return edit + rest
        failed[i, q] = min(cost + needs(j, to) for _, cost, j, to in steps(i, q))
        return None

    bound = needs(0, state)
    while (edits := search(0, state, bound)) is None:
        bound = needs(0, state)
    return bound, edits


class Conversation:
    """One conversation, read turn by turn. It holds one block of turns, the edits so far and a digest of each turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.numbers = 0
        self.first = self.last = None
        self.before: str | None = None
        self.block: list[tuple[str, str, str]] = []
        self.ways = {EMPTY: (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        role, text = role or "", text or ""
        initial = role[:1]
        if self.before is not None:
            self.illegal += self.before + initial not in ("su", "ua", "au")
        self.before = initial
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        kind = initial if initial in ("s", "u", "a") else "x"
        end = text.rstrip(BLANKS)[-1:]
        if not end:
            self.blank, kind = self.blank + 1, "-"
        elif digest in self.seen:
            self.duplicate, kind = self.duplicate + 1, "-"
        elif end not in ".!?":
            self.truncated, kind = self.truncated + 1, kind.upper()
        self.seen.add(digest)
        if len(self.block) == BLOCK:
            self.settle([frozenset((q,)) for q in range(4)])
        self.block.append((kind, role, text))

    def settle(self, goals: list[frozenset[int]]) -> None:
        """Extend the cheapest way into each state, or into any of each set of states, by the block."""
        turns, ways = "".join(k for k, _, _ in self.block), {}
        for goal in goals:
            best = None
            for state, (cost, edits, digest) in self.ways.items():
                if found := cheapest_edits(turns, state, goal):
                    way = cost + found[0], edits + found[1], state, found[1], digest
                    best = way if best is None or way[:2] < best[:2] else best
            if best:
                digest = best[4].copy()
                for turn in self.repaired(best[2], best[3]):
                    digest.update(turn)
                ways[min(goal)] = best[0], best[1], digest
        self.ways, self.block = ways, []

    def repaired(self, state: int, edits: str) -> Iterator[bytes]:
        """The turns that ``edits`` leave of the block, each as ``role:text`` behind a line feed unless it is the first."""
        turns = iter(self.block)
        for edit in edits:
            kind, role, text = ("", "", "") if edit == INSERT else next(turns)
            if edit == DELETE:
                continue
            start = "" if state == EMPTY else "\n"
            state = NEXT[state][kind.lower()] if edit == KEEP else TURNED[state]
            yield f"{start}{role if edit == KEEP else NAMES[state]}:{text}".encode()

    def report(self) -> tuple:
        self.settle([WHOLE])
        cost, edits, digest = self.ways[EMPTY]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits,
                digest.hexdigest())


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RETURNS.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in RETURNS.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    at, done = None, []
    for batch in batches:
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if at is None or at.conv_id != conv_id:
                if at is not None:
                    done.append(at.report())
                at = Conversation(conv_id)
            if role is not None or text is not None:
                at.add(turn, role, text)
        if done:
            yield table(done)
            done = []
    if at is not None:
        yield table([at.report()])


def repair(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conversations`` (conv_id, turn, role, text).

    Turns are taken by number, NULL first, then by role and text. ``gaps`` counts
    the missing numbers between the first and the last. Each turn counts for its first fault:
    ``blank``, ``duplicate`` (an earlier turn has its role and text) or
    ``truncated`` (it does not end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose
    roles may not follow each other. ``audit`` has the initials of the edits and
    ``repaired_sha256`` the digest of the repaired turns, as lines of ``role:text``.

    A row whose role and text are both NULL is no turn, but its conversation is
    reported: with zeros, no edits and the digest of nothing, if it has no
    others. A single NULL counts as empty. Repeated rows are duplicates, a NULL conv_id is a
    conversation, an empty table has none, and other columns are not read.

    A conversation's turns pass one task in order, since one digest covers them all; the task holds
    one block of them and 16 bytes for each earlier one.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                F.col("text").cast("string"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, RETURNS)
