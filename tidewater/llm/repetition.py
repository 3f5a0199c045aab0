"""Quality rules on repetition: how much of a text is said more than once.

N-grams of several lengths are compared by rolling hashes of their words, and
the characters inside n-grams and lines that repeat an earlier one are set
against all characters of words. A text fails where one share is too high.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from tidewater.llm.text import analyser

#: Highest share of characters inside repeated n-grams, by their words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Highest share of characters in lines that repeat an earlier one.
LINE_LIMIT = 0.20
#: Base rules: fewest words; words of a window; highest percentage of words in repeated windows.
FEWEST_WORDS, WINDOW, REPEAT_PERCENT = 20, 8, 30

_SYMBOLS = b"#*$%&|<>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ngram_share double, line_share double, base_failed boolean, kept boolean")


def measure(raw: bytes | None) -> tuple:
    """The figures and verdict of one text, as in ``SCHEMA``; ``ngram_share`` is that of the shortest n-grams."""
    raw = raw or b""
    words = raw.split()
    chars = _word_chars(raw)
    total = int(chars.sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen, again = set(), []
    for line in lines:
        if line in seen:
            again.append(line)
        seen.add(line)
    repeated, shares = 0, {}
    for length, first, later in _repeats(words):
        shares[length] = int(chars[_covered(later, length, len(words))].sum()) / total
        if length == WINDOW:
            repeated = int(_covered(first | later, length, len(words)).sum())
    line_chars = sum(int(_word_chars(line).sum()) for line in again) / total if again else 0.0
    base_failed = len(words) < FEWEST_WORDS or 100 * repeated > REPEAT_PERCENT * len(words)
    good = (all(shares.get(n, 0) <= most for n, most in NGRAM_LIMITS.items())
            and line_chars <= LINE_LIMIT)
    return (len(words), total, len(raw) - len(raw.translate(None, _SYMBOLS)), len(again), repeated,
            shares.get(min(NGRAM_LIMITS), 0.0), line_chars, base_failed, good and not base_failed)


def _word_chars(raw: bytes) -> np.ndarray:
    """Code points of each word."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], _IN_WORD[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    upto = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    return upto[edges[1::2]] - upto[edges[::2]]


def _repeats(words: list[bytes]):
    """For each length: which n-grams come again later, and which repeat an earlier one.

    Longer n-grams repeat only where shorter ones do, so the search ends with
    the first length without a repeat.
    """
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = codes
    for length in range(2, max(NGRAM_LIMITS) + 1):
        if len(codes) < length:
            return
        rolled = rolled[:-1] * _FACTOR + codes[length - 1:]
        if length < min(NGRAM_LIMITS):
            continue
        ordered = np.sort(rolled)
        if not (ordered[1:] == ordered[:-1]).any():
            return
        order = np.argsort(rolled, kind="stable")
        same = rolled[order[1:]] == rolled[order[:-1]]
        later, first = np.zeros(len(rolled), bool), np.zeros(len(rolled), bool)
        later[order[1:][same]] = True
        first[order[:-1][same]] = True
        yield length, first, later


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words stand in an n-gram that starts where marked."""
    change = np.zeros(n + 1, np.int64)
    change[: len(starts)] += starts
    change[length:length + len(starts)] -= starts
    return np.cumsum(change[:n]) > 0


def repetition_rules(spark: SparkSession):
    """A column function: the struct ``SCHEMA`` for a text. Null and empty texts have no words and fail."""
    return analyser(spark, measure, SCHEMA)
