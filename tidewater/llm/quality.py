"""Rank documents by quality from preference pairs (Bradley-Terry).

Every pair of a good and a bad document says which of the two to prefer. A
document's strength is linear in features of its text (kinds of characters,
repetition, and which words occur, hashed to buckets), and the chance that
one is preferred is the logistic function of the difference in strength, so
the weights follow from a logistic loss on feature differences. All labelled
documents teach: they are dealt to groups, each group learns weights from its
own pairs in a task of its own, and the model is the average over the groups.
The threshold is the quantile of all their strengths that leaves the share of
bad documents below it.
"""

from __future__ import annotations

from functools import partial
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import analyser, plain_words, spaced_words
from tidewater.sources.store import written

#: Labelled documents that learn together in one task, about.
GROUP_ROWS = 8000
#: Documents of each label in a group, about; those of a rarer label join several groups.
LABEL_ROWS = 64
#: Buckets that the distinct words of a text are hashed to.
WORD_BUCKETS = 1024
_SIGNS = [b"#*$%&<>", b"!", b"|", b".", b",", b"0123456789", b"\n", b"?;:", b"()[]{}=_/\\@+-", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_CLASSES = np.zeros((256, len(_SIGNS)), np.float64)
for _i, _signs in enumerate(_SIGNS):
    _CLASSES[list(_signs), _i] = 1


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float


def features(raw: bytes | None) -> np.ndarray:
    """Shares of kinds of characters and how words repeat, then the distinct words by bucket (as a unit vector), in the whole text."""
    raw = raw or b""
    words, size = spaced_words(raw), max(1, len(raw))
    n = max(1, len(words))
    signs = sum((np.bincount(np.frombuffer(raw[i:i + (1 << 20)], np.uint8), minlength=256) for i in range(0, len(raw), 1 << 20)), np.zeros(256, np.int64))
    shape = [*np.sqrt(signs @ _CLASSES / size), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(size / n, 50) / 10, np.log1p(n) / 10, not words]
    found = np.bincount(np.fromiter(map(crc32, set(plain_words(raw))), np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS)
    return np.concatenate([shape, found / max(1.0, np.sqrt(found @ found))]).astype(np.float32)


def train(x: np.ndarray, good: np.ndarray, mean: np.ndarray, spread: np.ndarray, *,
          pairs: int = 40_000, epochs: int = 12, rate: float = 0.5, decay: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Fit weights to ``pairs`` preferences, or more, so that each document is in one; both labels must occur."""
    random, pairs = np.random.default_rng(seed), max(pairs, len(x))
    deal = lambda rows: np.concatenate([random.permutation(rows) for _ in range(-(-pairs // len(rows)))])[:pairs]
    scaled, better, worse = _scaled(x, mean, spread), deal(np.flatnonzero(good)), deal(np.flatnonzero(~good))
    weights = np.zeros(x.shape[1])
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(pairs), pairs // 64):
            apart = scaled[better[rows]] - scaled[worse[rows]]
            doubt = 1 / (1 + np.exp(apart @ weights))
            weights += rate / (1 + epoch) * ((doubt @ apart) / len(rows) - decay * weights)
    return weights


def _scaled(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / spread, -8, 8)


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most: int = GROUP_ROWS) -> QualityModel:
    """Train on all labelled documents, in groups of about ``most``; without both labels all documents pass or all fail.

    Null labels teach nothing; of several for one id, the lowest counts.
    """
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg((F.min(label) >= 0.5).alias("good"))
    measure = analyser(docs.sparkSession, _packed, "shape array<float>, buckets binary, shares binary")
    measured = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(doc_id, text).alias("place"), measure(text).alias("x"))  # texts stay out of the join
    rows = written(measured.join(marks, "_id").select("place", "good", "x.*"), "quality-features")

    width = len(features(None))
    each = lambda of: F.array(*(of(F.col("shape")[i]) for i in range(width - WORD_BUCKETS)))
    all_rows = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), each(F.avg).alias("mean"), each(F.stddev_pop).alias("spread")).first()
    if not all_rows.good or not all_rows.bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if all_rows.bad else -1.0)
    # A rare word should not count for more than a common one. Rounded, as sums differ in their last digits from run to run.
    mean = np.concatenate([np.round(all_rows["mean"], 9), np.zeros(WORD_BUCKETS)])
    spread = np.concatenate([np.round(all_rows.spread, 9) + 1e-3, np.ones(WORD_BUCKETS)])

    weights = _average_weights(rows, all_rows.good, all_rows.bad, mean, spread, most)
    strength = analyser(docs.sparkSession, partial(_strength, model=QualityModel(mean, spread, weights, 0.0)), "value double", as_bytes=False)
    strengths = written(rows.select(strength("shape", "buckets", "shares")["value"].alias("value")), "quality-strengths")
    return QualityModel(mean, spread, weights, (value_at(strengths, all_rows.bad - 1) + value_at(strengths, all_rows.bad)) / 2)


def _average_weights(rows: DataFrame, good: int, bad: int, mean: np.ndarray, spread: np.ndarray, most: int) -> np.ndarray:
    """Weights learned by each group of documents, averaged; every group has documents of both labels."""
    groups = -(-(good + bad) // most)
    copies = F.when(F.col("good"), min(groups, -(-LABEL_ROWS * groups // good))).otherwise(min(groups, -(-LABEL_ROWS * groups // bad)))
    dealt = rows.withColumn("copies", copies).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).withColumn(
        "group", (F.pmod("place", F.lit(groups)) + F.floor(F.col("copy") * groups / F.col("copies"))) % groups)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "good"])
        marks = group["good"].to_numpy(bool)
        x = np.stack([_unpacked(*row) for row in zip(group["shape"], group["buckets"], group["shares"])])
        learned = train(x, marks, mean, spread) if marks.any() and not marks.all() else np.zeros(0)
        return pd.DataFrame({"feature": np.arange(len(learned)), "weight": learned})

    learned = dealt.select("group", "place", "good", "shape", "buckets", "shares").groupBy("group").applyInPandas(learn, "feature int, weight double")
    exact = F.avg(F.col("weight").cast("decimal(28, 15)"))  # the same whatever the order of the groups
    return np.array([float(r.weight) for r in learned.groupBy("feature").agg(exact.alias("weight")).orderBy("feature").collect()])


def value_at(values: DataFrame, place: int, few: int = 10_000) -> float:
    """What stands at a place (from 0) of the column ``value`` in ascending order, found by counting in ever narrower ranges."""
    value = F.col("value")
    of = (F.min(value).alias("low"), F.max(value).alias("high"), F.count("*").alias("n"))
    span = values.agg(*of).first()
    while span.n > few and span.low < span.high:
        part = F.floor((value - span.low) / (span.high - span.low) * 1000)
        for span in values.where(value.between(span.low, span.high)).groupBy(part.alias("part")).agg(*of).orderBy("part").collect():
            if place < span.n:
                break
            place -= span.n
    if span.low == span.high:
        return span.low
    return sorted(r.value for r in values.where(value.between(span.low, span.high)).collect())[place]


def _packed(raw: bytes | None) -> tuple[list[float], bytes, bytes]:
    """The features, of the word buckets only those in use."""
    x = features(raw)
    shape, words = x[:-WORD_BUCKETS], x[-WORD_BUCKETS:]
    used = np.flatnonzero(words)
    return shape.tolist(), used.astype("<u2").tobytes(), words[used].astype("<f4").tobytes()


def _unpacked(shape: list[float], buckets: bytes, shares: bytes) -> np.ndarray:
    words = np.zeros(WORD_BUCKETS, np.float32)
    words[np.frombuffer(buckets, "<u2")] = np.frombuffer(shares, "<f4")
    return np.concatenate([np.asarray(shape, np.float32), words])


def _strength(shape: list[float], buckets: bytes, shares: bytes, model: QualityModel) -> tuple[float]:
    return (float(_scaled(_unpacked(shape, buckets, shares), model.mean, model.spread) @ model.weights),)


def score(raw: bytes | None, model: QualityModel) -> tuple[float]:
    """From 0 to 1; at least 0.5 where the text's strength reaches the threshold."""
    strength = _scaled(features(raw), model.mean, model.spread) @ model.weights
    return (float(1 / (1 + np.exp(np.clip(model.threshold - strength, -500, 500)))),)


def scored(docs: DataFrame, model: QualityModel, *, text: str = "text", out: str = "score") -> DataFrame:
    """Add the quality score of each text; null and empty texts get the score of a text without words."""
    call = analyser(docs.sparkSession, partial(score, model=model), "score double")
    return docs.withColumn(out, call(text)["score"])
