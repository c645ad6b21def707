"""Conversation repair against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from resalytics.llm.dialogue_repair import Endings, cheapest_edits, diagnose, repair
from resalytics.llm.queries import EMPTY_SHA256, conversation_repairs

TURNS = "conv_id long, turn long, role string, text string, gaps string"
MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(signature: str) -> tuple[int, str]:
    """Least cost and, of equal ones, the least edit letters: every sequence of edits in order of cost."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(ways)
        if at == len(signature) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        given = [role for role in "ua" if (last, role) in MAY_FOLLOW]
        for role in given:
            heapq.heappush(ways, (cost + 3, edits + "I", at, role))
        if at < len(signature):
            heapq.heappush(ways, (cost + 4, edits + "D", at + 1, last))
            turn, price = signature[at].lower(), cost + 3 * signature[at].isupper()
            if turn != "x":
                if (last, turn) in MAY_FOLLOW:
                    heapq.heappush(ways, (price, edits + "K", at + 1, turn))
                for role in given:
                    heapq.heappush(ways, (price + 3, edits + "R", at + 1, role))


def test_cheapest_edits_of_every_signature():
    rng = random.Random(3)
    signatures = sorted({"".join(rng.choices("suaouauaSUAOx", k=rng.randint(0, 12))) for _ in range(3000)})
    endings = Endings()
    for backwards in sorted(signature[::-1] for signature in signatures):
        assert endings.cheapest(backwards) == search(backwards[::-1])


def test_repaired_turns_and_faults(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello there.", "x"), (1, 2, "assistant", "Good day!", "x"),
        (2, 4, "user", "Is it late?", "x"), (2, 4, "user", "Is it late?", "x"), (2, 9, "assistant", "It is", "x"),
        (3, None, None, None, None), (3, None, "assistant", "Who is there?", None),
        (None, 1, "user", "No number of its own.", None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    edited = cheapest_edits(diagnose(turns))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for r in edited.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 7, "DIK"), None: (0, 0, 0, 0, 0, 3, "KI")
    }
    after = [tuple(r) for r in repair(turns, edited).where("conv_id = 3").collect()]
    assert after == [(3, 0, None, "user", ""), (3, 1, None, "assistant", "Who is there?")]

    listed = spark.createDataFrame([(2,), (7,)], "conv_id long")
    digests = {r.conv_id: (r.audit, r.repaired_sha256) for r in conversation_repairs(turns, listed).collect()}
    assert digests == {2: ("KDK", hashlib.sha256(b"user:Is it late?\nassistant:It is").hexdigest()), 7: ("", EMPTY_SHA256)}
    assert conversation_repairs(turns.limit(0)).count() == 0


def test_one_conversation_of_many_turns(spark):
    rows = spark.range(60_000).selectExpr(
        "5L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Part ', id, '.') text"
    )
    assert [(r.cost, len(r.audit)) for r in conversation_repairs(rows).collect()] == [(0, 60_000)]
