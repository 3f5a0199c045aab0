"""Passages that repeat themselves back to back, found while a text is read.

A run is a stretch of consecutive words with period ``q`` (words ``q`` apart are
the same) that no neighbouring word prolongs. The words are appended one after
another. Each time a block of a power of two of words is complete, a catcher
is set up for it: it waits for its block to come again at a distance from once
to twice its size. A word that ends such a return is the end of a square (a
passage said twice in a row) where the words before it agree as well. Squares
of one period that overlap merge into one run, which ends at the first word
that breaks the period.

A run of at least three periods holds a whole block of a matching size early
enough, whatever its place, so none is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession

from tidewater.llm.text import analyser, spaced_words

#: Periods that a run has at least, and words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Size of the smallest blocks. Shorter periods are tried at every word that comes again so soon.
_SMALLEST = 4


class Run(NamedTuple):
    start: int
    length: int
    period: int


class RunCatcher:
    """Runs of the words appended so far; ``least_periods`` is 3 or more."""

    def __init__(self, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS):
        if least_periods < 3:
            raise ValueError("runs of fewer than three periods can escape the catchers")
        self.least_periods, self.least_words = least_periods, least_words
        self.words: list = []
        self._waiting: dict = {}  # last word of a block -> [(its place, block size)]
        self._open: list[tuple[int, int]] = []  # (period, start) of stretches that still go on
        self._found: dict[tuple[int, int], int] = {}  # (start, length) -> smallest period

    def extend(self, words: Sequence) -> None:
        text, waiting, at = self.words, self._waiting, len(self.words)
        for word in words:
            text.append(word)
            if self._open:
                self._advance(at, word)
            if word in text[max(0, at + 1 - _SMALLEST):at]:
                for period in range(1, min(_SMALLEST, at + 1)):
                    if word == text[at - period]:
                        self._test(at, period)
            if caught := waiting.get(word):
                before, late = text[at - 1], False
                for last, size in caught:
                    if at - last >= 2 * size:
                        late = True
                    elif text[last - 1] == before and at - last >= size:
                        self._test(at, at - last)
                if late:
                    waiting[word] = [c for c in caught if at - c[0] < 2 * c[1]]
            at += 1
            size = _SMALLEST
            while at % size == 0 and size <= at:  # blocks that this word completes
                waiting.setdefault(word, []).append((at - 1, size))
                size *= 2

    def runs(self) -> list[Run]:
        """All runs up to the last word, by start, then period."""
        found = dict(self._found)
        for period, start in self._open:
            self._keep(found, start, len(self.words) - start, period)
        return sorted((Run(*span, period) for span, period in found.items()), key=lambda run: (run.start, run.period))

    def _advance(self, at: int, word) -> None:
        broken = [stretch for stretch in self._open if self.words[at - stretch[0]] != word]
        for period, start in broken:
            self._keep(self._found, start, at - start, period)
            self._open.remove((period, start))

    def _keep(self, found: dict, start: int, length: int, period: int) -> None:
        if length >= max(self.least_words, self.least_periods * period):
            found[start, length] = min(period, found.get((start, length), period))

    def _test(self, at: int, period: int) -> None:
        """Open a stretch if the last ``2 * period`` words are a square that no open stretch explains."""
        first = at + 1 - 2 * period
        if first < 0 or any(period % p == 0 and start <= first for p, start in self._open):
            return
        if self._agreeing(at - period, at, period) < period:
            return
        start = first - self._agreeing(first - 1, first - 1 + period, first)
        self._open.append((period, start))

    def _agreeing(self, a: int, b: int, most: int) -> int:
        """How many words up to ``a`` are those up to ``b``, counted backwards, ``most`` at most."""
        text, same, step = self.words, 0, 4
        while same < most:
            step = min(step, most - same)
            if text[a - same - step + 1:a - same + 1] != text[b - same - step + 1:b - same + 1]:
                while text[a - same] == text[b - same]:
                    same += 1
                return same
            same, step = same + step, 2 * step
        return same


def find_runs(words: Sequence, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> list[Run]:
    catcher = RunCatcher(least_periods, least_words)
    catcher.extend(words)
    return catcher.runs()


def collapsed(words: list, runs: Sequence[Run]) -> list:
    """The words without what runs repeat: the first period of each run stays, unless another run repeats it."""
    kept, done = [], 0
    for start, end in sorted((run.start + run.period, run.start + run.length) for run in runs):
        if end > done:
            kept += words[done:max(start, done)]
            done = end
    return kept + words[done:]


def text_runs(raw: bytes | None) -> tuple[list[dict], str]:
    words = spaced_words(raw)
    runs = find_runs(words)
    return [run._asdict() for run in runs], b" ".join(collapsed(words, runs)).decode(errors="replace")


def repeated_passages(spark: SparkSession):
    """A column function: ``runs`` of a text (start, length and period in words) and the ``collapsed`` text without the repeats.

    Words are parted by ASCII white space. Null and empty texts have no runs
    and an empty ``collapsed`` text.
    """
    return analyser(spark, text_runs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
