"""Runs found word by word against a search over all periods; all words are made up."""

import random

import pytest

from tidewater.llm import runs
from tidewater.llm.runs import Run


def all_periods(words, periods, least):
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, periods * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((Run(s, n, q) for (s, n), q in found.items()), key=lambda r: (r.start, r.period))


@pytest.mark.parametrize("periods, least", [(4, 6), (3, 1)])
def test_every_run_is_found(periods, least):
    rng = random.Random(periods)
    for _ in range(6000):
        kinds = rng.choice([1, 2, 2, 3, 4])
        words = [rng.randrange(kinds) for _ in range(rng.randrange(60))]
        passage = [rng.randrange(kinds) for _ in range(rng.randrange(1, 14))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (passage * 8)[:rng.randrange(8 * len(passage))]
        want = all_periods(words, periods, least)
        assert runs.find_runs(words, periods, least) == want
        gone = {i for r in want for i in range(r.start + r.period, r.start + r.length)}
        assert runs.collapsed(words, want) == [w for i, w in enumerate(words) if i not in gone]


def test_runs_are_known_after_each_word():
    catcher, words = runs.RunCatcher(), list("xabcabcabcabcabcy")
    for n, word in enumerate(words, start=1):
        catcher.extend([word])
        assert catcher.runs() == all_periods(words[:n], 4, 6)
    with pytest.raises(ValueError, match="three periods"):
        runs.RunCatcher(least_periods=2)


def test_texts(spark, documents, odd_texts):
    docs = documents(list(enumerate([*odd_texts, "go on " * 5 + "now"])))
    found = {r.doc_id: r.found for r in docs.select("doc_id", runs.repeated_passages(spark)("text").alias("found")).collect()}
    assert [tuple(r) for r in found[0].runs] == [] and found[0].collapsed == found[1].collapsed == found[2].collapsed == ""
    assert [tuple(r) for r in found[9].runs] == [(0, 60_000, 3)] and found[9].collapsed == "lorem ipsum dolor"
    assert [tuple(r) for r in found[len(odd_texts)].runs] == [(0, 10, 2)] and found[len(odd_texts)].collapsed == "go on now"
    assert found[6].collapsed == odd_texts[6]
