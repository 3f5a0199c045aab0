"""Source mixes: targets by repeated sharing, and words taken near them."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import mixing
from tidewater.llm.running import running_total


def shares(sizes, most=3):
    """Share all words by weight; fix those above their limit and share the rest again, until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + ([None] if None in sizes else [])
    weight, fixed, total = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left, weights = total - sum(fixed.values()), sum(weight[s] for s in free)
        above = {s: most * sizes[s] for s in free if left * weight[s] / weights > most * sizes[s]}
        if not above:
            return fixed | {s: left * weight[s] / weights for s in free}
        fixed |= above


def rows(seed, sources):
    rng = random.Random(seed)
    return [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 60))), "en", rng.choice(sources)) for i in range(600)]


@pytest.mark.parametrize("sources", [["a"], ["a", "b", "c", None], ["hot"] * 30 + ["B", "b", "é", "z"], ["hot"] * 200 + list("defghij")])
def test_taken_words_meet_the_targets(documents, sources):
    docs = documents(rows(1, sources) + [(900, None, "en", "a"), (901, " ", "en", "empty")])
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes)
    own = Counter()
    for r in sizes.collect():
        own[r.source] += r["size"]
    want = shares(own)
    assert {r.source: pytest.approx(r.target) for r in targets.collect()} == want
    taken = defaultdict(int)
    mixed = mixing.copies_taken(sizes, mixing.fair_mix(sizes, targets, slice_rows=50), place=F.col("place")).collect()
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - want[s]) <= 61 for s in want)  # one document
    assert sum(taken.values()) <= sum(own.values())
    repeated = Counter({r.doc_id: r.copies for r in mixed if r["size"] and r.copies})
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == repeated


def test_no_words_and_empty_tables(documents):
    assert mixing.mixed_documents(documents([(1, ""), (2, None)])).count() == 0
    assert mixing.mixed_documents(documents([])).count() == 0


def test_running_total_includes_ties(spark):
    data = [(g, v, 1 + v % 3) for g in ("a", None) for v in [5, 1, 3, 3, 8, 9, 2, 7]]
    df = running_total(spark.createDataFrame(data, "g string, v int, n long"), ["g"], F.floor(F.col("v") / 4), ["v"], "n", "total")
    assert df.count() == len(data)
    for r in df.collect():
        assert r.total == sum(n for g, v, n in data if g == r.g and v <= r.v)


def test_extra_columns_of_any_name_stay(spark, documents):
    from tidewater.llm import simhash

    docs = documents([(1, "a few words here", "en", "s"), (1, "a few words here", "en", "s"), (2, "other words", "en", None), (3, None, None, "s")])
    for name in ("_source", "_ends", "_copies", "_hash", "_key", "_id", "_no_id", "_rows", "source_", "place"):
        docs = docs.withColumn(name, docs.doc_id)
    for stage in (mixing.mixed_documents, simhash.without_near_duplicates):
        kept = stage(docs)
        assert kept.columns == docs.columns and all(r._source == r._hash == r.doc_id for r in kept.collect())
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(docs).collect()) == [1, 2, 3]
