"""Identify languages from averaged subword embeddings.

A text's letters are cut into byte n-grams inside words, word edges included.
Each n-gram is hashed to a row of an embedding table, the rows are averaged,
and a linear softmax over the average gives each language's probability. Table
and softmax are trained together by stochastic gradient descent in numpy.

On rows kept aside while training, a temperature makes the probabilities as
sure as they are right, and the rejection threshold is set: below it, an
answer is marked as not to be relied on.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.samples import sample_each
from tidewater.llm.text import analyser

#: Labelled rows to train on at most; they are held by the driver as n-gram counts.
TRAINING_ROWS = 4000
#: Rows among them that each language has at least, on average; a language with fewer has all of its rows there.
LANGUAGE_ROWS = 50
BUCKETS = 4096
UNKNOWN = "und"

_PIECE = 1 << 20
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
_FACTOR = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    logits: np.ndarray  # by n-gram bucket: its embedding times the softmax weights
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(raw: bytes | None) -> np.ndarray:
    """How often each bucket's n-grams (2 to 4 bytes) occur in a text of any length."""
    counts = np.zeros(BUCKETS, np.int64)
    text = b" " + (raw or b"").translate(_LETTERS) + b" "
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start:start + _PIECE + 3], np.uint8)
        inner, rolled = np.ones(len(codes), bool), codes.astype(np.uint32)
        for n in (2, 3, 4):
            rolled = (rolled[:-1] << np.uint32(8)) | codes[n - 1:]
            inner = inner[: len(rolled)]
            if n > 2:  # a space may only be at the ends
                inner = inner & (codes[n - 2:-1] != 0x20)[: len(inner)]
            hashed = (rolled * _FACTOR) >> np.uint32(20)
            counts += np.bincount(hashed[: _PIECE][inner[: _PIECE]], minlength=BUCKETS)
    return counts


def _averages(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(1, counts.sum(axis=-1, keepdims=True))


def train(counts: np.ndarray, labels: list[str], *, dims: int = 16, epochs: int = 30, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit a model to n-gram counts; a fifth of the rows is kept aside for calibration."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    random = np.random.default_rng(seed)
    x, y = _averages(counts).astype(np.float32), np.array([languages.index(v) for v in labels])
    order = random.permutation(len(y))
    aside, order = (order[: len(y) // 5], order[len(y) // 5:]) if len(y) >= 50 else (order, order)
    table = random.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (dims, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(order), -(-len(order) // 32)):
            hidden = x[rows] @ table
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= 0.1 * step * hidden.T @ error
            bias -= 0.01 * step * error.sum(axis=0)
            table -= 5 * step * x[rows].T @ back
    logits = table @ weights
    raw = x[aside] @ logits + bias
    loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(aside)), y[aside]] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    sure = _softmax(raw / temperature).max(axis=1)
    threshold = float(np.quantile(sure[raw.argmax(axis=1) == y[aside]], 0.005)) if (raw.argmax(axis=1) == y[aside]).any() else 0.0
    return LanguageModel(languages, logits.astype(np.float32), bias, temperature, threshold)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labelled: DataFrame, *, text: str = "text", label: str = "lang", key: str = "doc_id", most: int = TRAINING_ROWS) -> LanguageModel:
    """Train on about ``most`` rows of ``labelled`` at most, some of every language; rows without a text or label teach nothing.

    Without any labelled row, every language is ``und``.
    """
    taught = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(key, text, label)
    rows = sample_each(taught, key, label, most, LANGUAGE_ROWS)
    count = analyser(labelled.sparkSession, _sparse, "buckets binary, counts binary")
    taken = rows.select(F.xxhash64(key).alias("place"), label, count(text).alias("found")).collect()
    taken.sort(key=lambda r: (r["place"], r[label]))
    counts = np.zeros((len(taken), BUCKETS), np.float32)
    for row, found in zip(counts, taken):
        row[np.frombuffer(found["found"]["buckets"], "<u2")] = np.frombuffer(found["found"]["counts"], "<f4")
    return train(counts, [r[label] for r in taken])


def _sparse(raw: bytes | None) -> tuple[bytes, bytes]:
    """Buckets in use and their counts, packed: as lists of numbers they would fill the driver."""
    counts = subwords(raw)
    buckets = np.flatnonzero(counts)
    return buckets.astype("<u2").tobytes(), counts[buckets].astype("<f4").tobytes()


def predict(raw: bytes | None, model: LanguageModel) -> tuple[str, float, bool]:
    p = _softmax((_averages(subwords(raw)) @ model.logits + model.bias) / model.temperature)
    best = int(p.argmax())
    return model.languages[best], float(p[best]), bool(p[best] >= model.threshold)


def identified(docs: DataFrame, model: LanguageModel, *, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct column ``out``: ``lang``, ``score`` (its probability) and ``sure``.

    ``sure`` is false where the calibrated rejection advises against the
    answer. Texts without a letter, and null, are ``und`` with score 0.
    """
    spark: SparkSession = docs.sparkSession
    call = analyser(spark, partial(predict, model=model), "lang string, score double, sure boolean")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    judged = docs.withColumn(out, call(text))
    return judged.withColumn(out, F.when(F.col(text).rlike(r"\p{L}"), F.col(out)).otherwise(unknown))
