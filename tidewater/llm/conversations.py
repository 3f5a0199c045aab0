"""Repair conversations so that their turns follow the order that chat models are trained on.

A sound conversation is empty, or has user and assistant take turns, user first
and assistant last, after at most one system message. The cheapest edits that
make it so are found backwards from its end: for each row and each place in
that order, the cheapest way to finish.

A way to finish is one integer. Its high digits are the cost; below them stand
the letters of the edits, one digit each from the left, with zeros behind the
last. So the smaller integer is the cheaper way, and of equally cheap ones the
one whose letters come first in ASCII order, and plain ``min`` decides all.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import analyser, fresh_name

#: Edits in ASCII order, so that a letter's digit is its place here plus one.
LETTERS = "DIKR"
_DIGIT = 3  # bits
KEEP, DELETE, INSERT, REROLE, TRUNCATED = 0, 4, 3, 3, 3
_ROLES = {"u": "user", "a": "assistant"}
#: Places in the order of roles, each with the role initials that can follow and the places they lead to.
_START, _SYSTEM, _ANSWERED, _ASKED = range(4)
_NEXT = ({"s": _SYSTEM, "u": _ASKED}, {"u": _ASKED}, {"u": _ASKED}, {"a": _ANSWERED})
_SOUND_PAIRS = {"su", "ua", "au"}
_LAST_SIGN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

BLANK, DUPLICATE, CUT, FINE = "blank", "duplicate", "truncated", ""


class Turn(NamedTuple):
    role: str
    text: str


def faults(turns: Sequence[Turn]) -> list[str]:
    """The first fault of each turn: blank, seen before, or not ending in a full stop, exclamation or question mark."""
    seen, found = set(), []
    for turn in turns:
        last = _LAST_SIGN.search(turn.text)
        found.append(BLANK if last is None else DUPLICATE if turn in seen else CUT if last[1] not in ".!?" else FINE)
        seen.add(turn)
    return found


def cheapest_edits(initials: Sequence[str], found: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: delete, insert, keep, give another role.

    Blank and repeated turns must go. A turn cut short may stay, at a price.
    """
    n = len(initials)
    width = _DIGIT * (n + (4 * n + 3) // 3 + 2)  # deleting all is never dearer, which bounds the insertions
    digits = (1 << width) - 1

    def before(cost: int, letter: str, rest: int) -> int:
        """The way ``rest`` with an edit put in front."""
        return ((rest >> width) + cost << width) | (LETTERS.index(letter) + 1 << width - _DIGIT) | (rest & digits) >> _DIGIT

    def with_insertions(ways: list[int | None]) -> list[int]:
        for _ in range(2):  # no more than a question and an answer are missing in one place
            for place in (_ASKED, _ANSWERED, _SYSTEM, _START):
                role = "a" if place == _ASKED else "u"
                if (rest := ways[_NEXT[place][role]]) is not None:
                    way = before(INSERT, "I", rest)
                    ways[place] = way if ways[place] is None else min(ways[place], way)
        return ways

    ways = with_insertions([0, None, 0, None])
    for initial, fault in zip(reversed(initials), reversed(found)):
        options = [[before(DELETE, "D", rest)] for rest in ways]
        if fault in (CUT, FINE):
            more = TRUNCATED if fault == CUT else 0
            for place, following in enumerate(_NEXT):
                for role, then in following.items():
                    if role == initial:
                        options[place].append(before(KEEP + more, "K", ways[then]))
                    elif role in _ROLES:
                        options[place].append(before(REROLE + more, "R", ways[then]))
        ways = with_insertions([min(own) for own in options])
    best = ways[_START]
    letters = (best >> at & 7 for at in range(width - _DIGIT, -1, -_DIGIT))
    return best >> width, "".join(LETTERS[digit - 1] for digit in letters if digit)


def edited(turns: Sequence[Turn], audit: str) -> list[Turn]:
    """The turns after the edits; new and changed roles follow from the order of roles."""
    rows, place, out = iter(turns), _START, []
    for letter in audit:
        turn = Turn("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        initial = turn.role[:1] if letter == "K" else "a" if place == _ASKED else "u"
        out.append(turn if letter == "K" else Turn(_ROLES[initial], turn.text))
        place = _NEXT[place][initial]
    return out


def repair(rows: list[dict]) -> tuple:
    """Faults, cost, edits and repaired turns of a conversation, whose rows come in order."""
    turns = [Turn(row["role"] or "", row["text"] or "") for row in rows]
    numbers = {row["turn"] for row in rows} - {None}
    found, initials = faults(turns), [turn.role[:1] for turn in turns]
    cost, audit = cheapest_edits(initials, found)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in _SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    return (gaps, found.count(BLANK), found.count(DUPLICATE), found.count(CUT), illegal, cost, audit,
            [turn._asdict() for turn in edited(turns, audit)])


_REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role: string, text: string>>")


def repaired(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, what was wrong, the edits and the repaired ``turns``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other, ``audit`` lists the edits (D delete, I insert, K keep,
    R give another role). Rows go by turn, those without one first; rows of one
    turn by role and text. A null role or text counts as empty, and rows without
    a conversation id are one conversation. Other columns are not read. An empty
    table gives no rows. A conversation is repaired as one, so it has to fit into a task.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    name = "conv_id" if conv_id == "conv_id" else fresh_name(conversations, "conv_id")
    grouped = conversations.groupBy(F.col(conv_id).alias(name)).agg(rows.alias("rows"))
    fix = analyser(conversations.sparkSession, repair, _REPAIR, as_bytes=False)
    return grouped.select(F.col(name).alias("conv_id"), fix("rows").alias("fix")).select("conv_id", "fix.*")
