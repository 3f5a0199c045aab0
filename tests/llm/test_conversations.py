"""Repairs against a search through all edits in order of cost; all conversations are made up."""

import heapq
import random
import re

from tidewater.llm import conversations
from tidewater.llm.conversations import BLANK, CUT, DUPLICATE, FINE, Turn

SOUND, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, rows string"


def search(initials, found):
    """The first way to finish in order of (cost, letters)."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, i, roles = heapq.heappop(queue)
        if i == len(initials) and SOUND.match(roles):
            return cost, letters
        steps = [(3, "I", i, roles + role) for role in "ua"]
        if i < len(initials):
            steps.append((4, "D", i + 1, roles))
            if found[i] in (FINE, CUT):
                more = 3 * (found[i] == CUT)
                steps += [(more, "K", i + 1, roles + initials[i]), *((3 + more, "R", i + 1, roles + role) for role in "ua")]
        for price, letter, at, then in steps:
            if BEGUN.match(then):
                heapq.heappush(queue, (cost + price, letters + letter, at, then))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(2500):
        initials = [rng.choice("ssuuaax") for _ in range(rng.randrange(6))]
        found = [rng.choice([FINE, FINE, FINE, CUT, BLANK, DUPLICATE]) for _ in initials]
        cost, audit = conversations.cheapest_edits(initials, found)
        assert (cost, audit) == search(initials, found)
        roles = [t.role[0] for t in conversations.edited([Turn(i, "") for i in initials], audit)]
        assert SOUND.match("".join(roles))


def repaired(spark, rows):
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return {r.conv_id: r for r in conversations.repaired(df).collect()}


def test_faults_and_result(spark):
    got = repaired(spark, [(1, 0, "user", "Hi."), (1, 1, "assistant", "Well, it"), (1, 4, "user", "Hi."), (1, 3, "user", "\t"),
                           (1, 5, "user", "And now?")])[1]
    assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal) == (1, 1, 1, 1, 2)
    assert (got.cost, got.audit) == (3 + 4 + 4 + 3, "KKDDKI")
    assert [tuple(t) for t in got.turns] == [("user", "Hi."), ("assistant", "Well, it"), ("user", "And now?"), ("assistant", "")]


def test_odd_conversations(spark):
    got = repaired(spark, [(1, None, "user", None), (2, None, None, "A."), (2, 7, "assistant", "B!"), (None, 1, "user", "C."), (None, 1, "user", "C."),
                           (3, 2, "system", "Be kind."), (4, 0, "user", "word " * 50_000 + ".")])
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].turns) == (0, 1, "D", [])
    assert (got[2].audit, got[2].cost, got[2].turns[0].role) == ("RK", 3, "user")
    assert (got[None].duplicate, got[None].audit) == (1, "KDI")
    assert got[3].audit == "D" and got[4].audit == "KI"
    assert repaired(spark, []) == {}
