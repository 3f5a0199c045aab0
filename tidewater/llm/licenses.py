"""Find licences in texts by matching licence templates.

A template is a licence's text with two kinds of markup: ``[[ ... ]]`` encloses
wording that may be left out, and ``{n}`` stands for up to ``n`` words of any
kind, such as a name. Templates compile into automata over words; a text holds
the licence where its words lead an automaton from start to end, so all
mandatory wording must be there exactly, in order.
"""

from __future__ import annotations

import re
from functools import partial
from importlib.resources import files

from pyspark.sql import SparkSession

from tidewater.llm.text import analyser, plain_words

#: Names of licence families, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words before a statement that make it say the opposite ("isn't" is two words).
NEGATIONS = {b"not", b"never", b"no", b"t", b"cannot"}
#: Typographic quotes in UTF-8; they are part of no word of a licence.
_QUOTES = re.compile(rb"\xe2\x80[\x98-\x9f]|\xc2[\xab\xbb]")
SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "templates array<string>, score double")


class Automaton:
    """States are places in the template; a word leads to the next, and optional regions can be jumped."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # None: any word
        self.jumps: dict[int, set[int]] = {}
        opened: list[int] = []
        runs, run, depth = [], [], 0
        for mark in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
            if mark in ("[[", "]]") or mark[0] == "{":
                runs.append(run)
                run = []
            if mark == "[[":
                opened.append(len(self.words))
            elif mark == "]]":
                self.jumps.setdefault(opened.pop(), set()).add(len(self.words))
            elif mark[0] == "{":
                for _ in range(int(mark[1:-1])):
                    self.jumps.setdefault(len(self.words), set()).add(len(self.words) + 1)
                    self.words.append(None)
            else:
                own = plain_words(mark.encode())
                self.words += own
                run = run + own if not opened else run
            depth = len(opened)
        assert not depth, "a region is not closed"
        #: The longest run of mandatory words: a text without it can't match.
        self.anchor = b" " + b" ".join(max([*runs, run], key=len)) + b" "
        self.reach = [self._jump({s}) for s in range(len(self.words) + 1)]
        self.firsts = {self.words[s] for s in self.reach[0]}

    def _jump(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for to in self.jumps.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return frozenset(states)

    def matches(self, words: list[bytes]) -> bool:
        """Whether the template's wording stands anywhere in ``words``, not right after a negation."""
        end, here, before = len(self.words), set(), None
        for word in words:
            if word in self.firsts and before not in NEGATIONS:
                here |= self.reach[0]
            before = word
            here = set().union(*(self.reach[s + 1] for s in here if self.words[s] in (None, word)))
            if end in here:
                return True
        return False


def templates() -> dict[str, list[Automaton]]:
    """The library's templates by licence id: each is headed by a line ``== id``."""
    text = files(__package__).joinpath("licenses.txt").read_text(encoding="utf-8")
    out: dict[str, list[Automaton]] = {}
    for part in re.split(r"^== ", text, flags=re.MULTILINE)[1:]:
        name, _, body = part.partition("\n")
        out.setdefault(name.strip(), []).append(Automaton(body))
    return out


def scan(raw: bytes | None, known: dict[str, list[Automaton]]) -> tuple:
    """The licences of one text, as in ``SCHEMA``."""
    words = plain_words(raw)
    text = b" " + b" ".join(words) + b" "
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = text.find(wanted)
        while at >= 0:
            places.append(at)
            labels.add(label)
            at = text.find(wanted, at + 1)
    ends = [text.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    n_words = len(words)
    if raw and _QUOTES.search(raw):
        words = plain_words(_QUOTES.sub(b" ", raw))
        text = b" " + b" ".join(words) + b" "
    found = [name for name, own in known.items() if any(a.anchor in text and a.matches(words) for a in own)]
    return n_words, len(places), *ends, sorted(labels), sorted(found), 1.0 if found else 0.5 if places else 0.0


def license_scan(spark: SparkSession):
    """A column function: the struct ``SCHEMA`` for a text.

    ``n_base`` counts the places of the names in ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest word positions where one begins
    (null without any). ``score`` is 1 where a template matches, 0.5 where a
    name stands alone. Null and empty texts hold nothing.
    """
    return analyser(spark, partial(scan, known=templates()), SCHEMA)
