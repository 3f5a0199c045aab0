"""Benchmark passages against a search of every window in every document."""

import random
import re

from tidewater.llm.decontaminate import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k:k + window]
            for i in range(len(doc) - len(part) + 1):
                if doc[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


def corpus():
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "Über", "x1", "end."]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([1, 2, 3, 5, 6, 9, 14]))) for i in range(12)] + [(3, "a b the"), (50, ""), (51, None), (None, "x1 x1 x1 a")]
    texts = [say(rng.randint(0, 40)) for _ in range(40)] + [t + "! " + say(3) for _, t in items if t]
    return texts, items


def check(spark, documents, texts, items, **options):
    docs = documents(list(enumerate(texts)))
    got = {r.doc_id: (r.p.n_words, r.p.n_hit, list(r.p.items)) for r in find_passages(
        docs, spark.createDataFrame(items, "item_id int, text string"), window=5, out="p", **options).collect()}
    assert got == {i: brute(t, items, 5) for i, t in enumerate(texts)}


def test_matches_brute_force(spark, documents, odd_texts):
    texts, items = corpus()
    check(spark, documents, texts + odd_texts, items)


def test_benchmark_in_several_blocks(spark, documents):
    texts, items = corpus()
    check(spark, documents, texts, items, block_words=40)


def test_item_longer_than_a_block_loses_no_window(spark, documents):
    long = " ".join(f"w{i}" for i in range(50))
    check(spark, documents, [long, "w9 w10 w11 w12 w13", "w13 w14 w15 w16 w17 w18"], [(1, long)], block_words=12)


def test_empty_tables_and_clashing_columns(spark, documents):
    items = spark.createDataFrame([], "item_id int, text string")
    assert find_passages(documents([(1, "a b")]), items).first().passages.n_hit == 0
    assert find_passages(documents([]), items).count() == 0
    clash = documents([(1, "a b")]).selectExpr("*", "1 AS passages", "2 AS _parts")
    assert find_passages(clash, items).first()._parts == 2
