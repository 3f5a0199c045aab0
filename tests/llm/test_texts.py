"""Per-document operators against plain definitions. All texts are made up for the tests."""

import os
import re
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from tidewater.llm import language, licenses, quality, repetition, tokens
from tidewater.llm.samples import sample, sample_each
from tidewater.llm.text import analyser

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["İstanbul ΑΣ Σας ẞ ﬁ é", "<|endoftext|>a <|ENDOFTEXT|> a<|startoftext|>b", "a\x1cb c\x85d\xa0e f", "don't I'll 12a3 _x_ ...!?", "日本語 mixed日本 ​ zero\x00nul",
       "A" * 300, "ẍ" * 50 + " ́ q", "it's'the'veto 'tis", "ŉ K Å \U0001F600\U0001F468‍\U0001F469 ½ ² ٣ Ⅷ", "Straße, œuvre; naïve—coöperate…"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_tokenizers(spark, documents, model, odd_texts, folder):
    real = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    texts = odd_texts + ODD + real
    own = Tokenizer.from_file(model)
    got = documents(list(enumerate(texts))).select("doc_id", tokens.token_counter(spark, model)("text").alias("t")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.t.n_bytes, r.t.n_tokens) == (len(text.encode()), len(own.encode(text, add_special_tokens=False).ids)), text[:50]


def repeats(text):
    words = SPACE.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if SPACE.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_repetition_figures(odd_texts):
    line = "one two three four five six seven eight nine"
    mixed = " ".join(f"w{i}" for i in range(200))
    for text in [*odd_texts, *ODD, f"{line}\n{line}\nother\n{line} ", f"{mixed} {line} {mixed[:300]} {line}", mixed]:
        got = repetition.measure(text.encode() if text is not None else None)
        assert got[:5] == repeats(text)
        assert got[7] == (got[0] < 20 or 100 * got[4] > 30 * got[0])
    assert repetition.measure(mixed.encode())[8] and not repetition.measure(f"{mixed}\n{mixed}".encode())[8]


def test_license_names_and_templates(odd_texts):
    known = licenses.templates()
    scan = lambda text: licenses.scan(text.encode(), known)
    assert scan("Apache License, MIT-License; x GNU General Public License") == (
        9, 3, 0, 5, ["apache", "gpl", "mit"], [], 0.5)
    assert scan("cc by cc by")[1:4] == (2, 0, 2)
    assert scan("Licensed under the Apache License, Version 2.0.")[5] == ["apache-2.0"]
    assert scan("licensed under the Apache License, Version 1.1")[5] == []
    assert scan("This work is licensed under the GNU General Public License, version 3.")[5] == ["gpl-3.0"]
    for text in odd_texts:
        assert licenses.scan(text and text.encode(), known)[1:] == (0, None, None, [], [], 0.0)


def test_passages_said_twice_are_too_much_at_a_quarter_of_the_text():
    words = [f"word{i}" for i in range(100, 300)]
    said_twice = lambda n: repetition.measure(" ".join([*words[:n], *words[n:-n], *words[:n]]).encode())
    quarter, little = said_twice(25), said_twice(12)
    assert not quarter[7] and 0.12 < quarter[5] < 0.13 and not quarter[8]
    assert little[8]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
%s
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_a_license_with_other_or_missing_wording_is_another():
    known = licenses.templates()
    found = lambda text: licenses.scan(text.encode(), known)[5]
    assert found(MIT % "") == found((MIT % "").replace('"AS IS"', "“AS IS”").replace('"Software"', "«Software»")) == ["mit"]
    assert found(MIT % "The Software shall be used for Good, not Evil.") == []
    assert found((MIT % "").split("THE SOFTWARE IS")[0]) == []


@pytest.mark.parametrize("name", ["mit", "isc", "bsd-2-clause", "bsd-3-clause"])
def test_license_templates_reach_to_the_end_of_the_disclaimer(name):
    """A text made from the template itself matches; without its last word, or with one changed, it does not."""
    template = max(licenses.templates()[name], key=lambda a: len(a.words))
    words = [b"holder" if w is None else w for w in template.words]
    assert b"liable" in words and template.matches(words)
    liable = words.index(b"liable")
    assert not template.matches(words[:-1])
    assert not template.matches([*words[:liable], b"free", *words[liable + 1:]])


def test_automata_need_all_mandatory_words():
    automaton = licenses.Automaton("by {2} all [[ or [[ nearly ]] most ]] rights")
    said = {"by all rights": True, "by a b all or most rights": True, "x by a all or nearly most rights y": True,
            "by a b c all rights": False, "by all nearly most rights": False, "by all": False, "by by all rights": True}
    assert {text: automaton.matches(text.encode().split()) for text in said} == said


def test_language_on_held_out_rows(spark, folder):
    docs = spark.read.parquet(f"{os.path.dirname(folder)}/sf0.01/documents.parquet")
    model = language.fit(docs.where("doc_id % 4 != 0"))
    judged = language.identified(docs.where("doc_id % 4 = 0"), model).collect()
    assert sum(r.language.lang == r.lang for r in judged) / len(judged) > 0.95
    assert all(0 <= r.language.score <= 1 for r in judged)


def test_language_of_odd_texts(spark, documents, odd_texts):
    docs = documents([(i, t, "en" if i % 2 else "de") for i, t in enumerate(odd_texts)])
    got = {r.doc_id: r.language.lang for r in language.identified(docs, language.fit(docs)).collect()}
    assert all((lang == "und") == (not any(map(str.isalpha, odd_texts[i] or ""))) for i, lang in got.items())
    untaught = language.fit(documents([(1, "text", None)]))
    assert language.identified(documents([(1, "text")]), untaught).first().language.lang == "und"


def test_quality_on_held_out_rows(spark, folder):
    wide = os.path.join(os.path.dirname(folder), "sf0.01")
    docs, labels = spark.read.parquet(f"{wide}/documents.parquet"), spark.read.parquet(f"{wide}/labels.parquet")
    model = quality.fit(docs, labels.where("doc_id % 3 != 0"))
    held = quality.scored(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) / len(held) > 0.95


def test_quality_knows_words_where_all_else_is_equal(spark, documents):
    """Made-up texts: good and bad ones differ only in which words of five letters stand in them."""
    good, bad = (["amber", "cedar", "lemon", "river", "stone"], ["bonus", "click", "deals", "promo", "viral"])
    text = lambda i, words: " ".join(words[(i * k + k) % 5] for k in range(1, 9))
    docs = documents([(i, text(i // 2, (good, bad)[i % 2])) for i in range(200)])
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    scores = quality.scored(docs, quality.fit(docs, labels)).where("doc_id >= 120").collect()
    assert len(scores) == 80 and all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores)


def test_quality_learns_from_every_labelled_document(spark, documents):
    """Made-up texts with a word of their own each: every such word gets a weight, though a group holds a tenth of the documents."""
    docs = documents([(i, f"some words and number{i}") for i in range(300)])
    for good in (lambda i: i % 2 == 0, lambda i: i % 100 > 0):
        labels = spark.createDataFrame([(i, int(good(i))) for i in range(300)], "doc_id long, quality int")
        model = quality.fit(docs, labels, most=30)
        buckets = [crc32(f"number{i}".encode()) % quality.WORD_BUCKETS for i in range(300)]
        alone = [i for i, b in enumerate(buckets) if buckets.count(b) == 1]
        assert len(alone) > 200 and all(model.weights[buckets[i] - quality.WORD_BUCKETS] * (1 if good(i) else -1) > 0 for i in alone)


def test_value_at_a_place_of_the_order(spark):
    values = spark.range(5000).selectExpr("double(pow(id % 1000, 3)) AS value")
    ordered = sorted(float((i % 1000) ** 3) for i in range(5000))
    assert [quality.value_at(values, n, few=10) for n in (0, 4, 5, 2503, 4999)] == [ordered[n] for n in (0, 4, 5, 2503, 4999)]


def test_quality_without_labels_keeps_everything(spark, documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.score >= 0.5 for r in quality.scored(docs, quality.fit(docs, none)).collect())


def test_analysers_take_empty_tables(spark, documents):
    count = analyser(spark, lambda raw: (len(raw or b""),), "n long")
    assert documents([]).select(count("text")).count() == 0


def test_samples_repeat_and_keep_their_bound(spark):
    rows = spark.range(20_000)
    first, second = ({r.id for r in sample(rows.repartition(n), "id", 1000).collect()} for n in (3, 7))
    assert first == second and 800 < len(first) <= 1000
    assert sample(rows, "id", 20_000).count() == 20_000


def test_samples_by_label_have_rows_of_each(spark):
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id < 5 THEN 'few' WHEN id < 1000 THEN 'some' ELSE 'many' END AS label")
    first, second = ({(r.id, r.label) for r in sample_each(rows.repartition(n), "id", "label", 1000, 50).collect()} for n in (3, 7))
    found = Counter(label for _, label in first)
    assert first == second and 800 < len(first) <= 1000
    assert found["few"] == 5 and found["some"] > 50
    assert sample_each(rows, "id", "label", 20_000, 50).count() == 20_000


def test_a_rare_language_is_learned_from_a_large_table(documents):
    """One text in 300 is Greek, and the sample has room for one in 15."""
    rows = [(i, f"the words of page {i} and of the others", "en") for i in range(3000)]
    greek = [(i, f"οι λέξεις της σελίδας {i} και των άλλων", "el") for i in range(3000, 3010)]
    model = language.fit(documents(rows + greek), most=200)
    assert model.languages == ("el", "en")
    assert language.predict("και οι λέξεις των άλλων".encode(), model)[0] == "el"


@pytest.mark.parametrize("text, found", [
    ("This project is not under the MIT License", []), ("It is not licensed under the Apache License, Version 2.0.", []),
    ("It isn't released under the MIT License", []), ("This is under the MIT License.", ["mit"]), ("# SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", ["lgpl"]),
])
def test_licence_statements_and_their_denials(text, found):
    assert licenses.scan(text.encode(), licenses.templates())[5] == found
