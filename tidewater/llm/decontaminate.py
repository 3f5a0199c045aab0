"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window
counts as found only where all of its words stand in the same order. A
document that holds a whole window holds each of its shingles, so one
shingle of every window, its rarest in the corpus, is a sufficient join
prefix. A prefix hit fixes where the window would start; windows that would
begin before the text or end after it are dropped, and the others are
compared word by word.

Benchmarks go to the tasks in blocks of bounded size, however large they are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import analyser, fresh_name, plain_words
from tidewater.session import ensure_importable
from tidewater.sources.store import written

#: Words of benchmark text that one broadcast block holds at most.
BLOCK_WORDS = 400_000
_FOUND = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def shingles(words: list[bytes], width: int) -> Iterable[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(width)))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, shingle: int = 3, out: str = "passages",
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column ``out``: ``n_words``, ``n_hit`` and ``items`` of each document.

    ``n_hit`` counts the words inside any found window, overlaps once;
    ``items`` lists the distinct ids of the items found, sorted as strings.
    An item shorter than ``window`` words is one window; one without words
    is never found. Words of items without an id count as hits, but such
    items cannot be listed. Null and empty texts have no words. Repeated
    rows are judged alike; all other columns stay, except one already named
    ``out``, which is replaced.
    """
    found, parts = docs.drop(out), fresh_name(docs, "_parts")
    for n, block in enumerate(_blocks(benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")), window, block_words)):
        windows = _windows(block, window)
        index = _prefix_index(windows, _frequencies(docs.select(text), windows, shingle), shingle)
        here = analyser(docs.sparkSession, _matcher(index, windows, shingle), _FOUND)(text)
        if n == 0:
            found = found.withColumn(parts, here)
            continue
        before, now = written(found, "passages"), fresh_name(found, "_now")
        found = before.withColumn(now, here).withColumn(parts, F.struct(
            F.col(f"{now}.n_words"), F.concat(f"{parts}.spans", f"{now}.spans").alias("spans"),
            F.array_union(f"{parts}.items", f"{now}.items").alias("items"))).drop(now)
    return found.withColumn(out, F.struct(
        F.col(f"{parts}.n_words"), _covered(F.col(f"{parts}.spans")).alias("n_hit"),
        F.sort_array(f"{parts}.items").alias("items"))).drop(parts)


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda a, s: F.struct(F.greatest(a.end, s.stop).alias("end"),
                              (a.total + F.greatest(s.stop - F.greatest(a.end, s.start), F.lit(0))).alias("total")),
        lambda a: a.total)


def _blocks(items: DataFrame, window: int, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in lists of at most ``most`` words; longer items are cut so that no window is lost."""
    block: list = []
    room, sent, step = most, False, max(1, most - window + 1)
    for name, raw in items.toLocalIterator():
        words = plain_words(bytes(raw) if raw is not None else None)
        for start in range(0, max(1, len(words) - window + 1), step):
            piece = words[start:start + most]
            if len(piece) > room:
                yield block
                block, room, sent = [], most, True
            block.append((name, piece))
            room -= len(piece)
    if block or not sent:
        yield block


def _windows(block: list[tuple[str | None, list[bytes]]], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Distinct windows of a block, each with the ids of its items."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for name, words in block:
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found[tuple(words[start:start + window])].update([name] if name is not None else [])
    return dict(found)


def _tokens(window: tuple[bytes, ...], shingle: int) -> list[tuple[bytes, ...]]:
    return list(shingles(list(window), min(shingle, len(window))))


def _frequencies(texts: DataFrame, windows: dict, shingle: int) -> dict[tuple[bytes, ...], int]:
    """In how many documents each shingle of the windows stands, over the whole corpus."""
    vocabulary = sorted({t for w in windows for t in _tokens(w, shingle)})
    if not vocabulary:
        return {}
    ensure_importable(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = set(vocabulary), Counter()
        widths = {len(t) for t in known}
        for batch in batches:
            for raw in batch.column(0):
                words = plain_words(raw.as_py())
                for width in widths:
                    seen.update(known.intersection(shingles(words, width)))
        number = {t: i for i, t in enumerate(vocabulary)}
        yield pa.RecordBatch.from_arrays([pa.array([number[t] for t in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())], ["token", "n"])

    counts = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "token long, n long")
    return {vocabulary[t]: n for t, n in counts.groupBy("token").agg(F.sum("n")).collect()}


def _prefix_index(windows: dict, frequency: dict, shingle: int) -> dict[tuple[bytes, ...], set[tuple[int, int]]]:
    """The rarest shingle of each window, with its place there and the window's length."""
    index = defaultdict(set)
    for window in windows:
        tokens = _tokens(window, shingle)
        rarest = min(range(len(tokens)), key=lambda i: (frequency.get(tokens[i], 0), tokens[i], i))
        if frequency.get(tokens[rarest], 0):  # else no document has it
            index[tokens[rarest]].add((rarest, len(window)))
    return dict(index)


def _matcher(index: dict, windows: dict, shingle: int):
    widths = sorted({len(t) for t in index})
    prefixes = {width: {t for t in index if len(t) == width} for width in widths}
    items = {w: windows[w] for w in windows} if index else {}

    def match(raw: bytes | None) -> tuple[int, list[dict], list[str]]:
        words = plain_words(raw)
        spans, names = set(), set()
        for width in widths:
            if prefixes[width].isdisjoint(shingles(words, width)):
                continue
            for at, token in enumerate(shingles(words, width)):
                for place, length in index.get(token, ()):
                    start = at - place
                    if start < 0 or start + length > len(words):
                        continue
                    own = items.get(tuple(words[start:start + length]))
                    if own is not None:
                        spans.add((start, start + length))
                        names |= own
        return len(words), [{"start": a, "stop": b} for a, b in _merged(spans)], list(names)

    return match


def _merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a document's words stand in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
