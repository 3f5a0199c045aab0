"""Near-duplicate groups by SimHash, joined through binary tries.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Two fingerprints are linked when they differ in at most a few bits.

The join walks a binary trie of the distinct fingerprints together with
itself: a pair of nodes is opened into the pairs of its children, the bits in
which the two paths differ are added up, and a pair beyond the bit budget is
dropped with everything below it. To spread the walk, the bits are cut into
one section more than the budget: linked fingerprints agree in at least one
section, so they meet below the same node once that section comes first.
Nodes that hold too many fingerprints are opened further in Spark, so no task
gets an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.text import analyser, fresh_name, spaced_words
from tidewater.session import ensure_importable
from tidewater.sources.store import written

#: XXH64 seed of the shingle hashes.
SEED = 42
#: Fingerprints that one trie node hands to a task at most, before it is opened further.
NODE_SIZE = 4096
#: Node pairs with so few fingerprint pairs are compared directly.
_LEAF = 2048
#: Bits by which Spark opens an overfull node at a time.
_STEP = 6
_BITS = 64


def fingerprint(raw: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words' shingles; 0 without words.

    A bit is set where over half of the shingles' hashes set it. A text of
    fewer words than a shingle is one shingle.
    """
    words = spaced_words(raw.lower() if raw else None)
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), "<u8")
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text as a signed 64-bit number; a column called ``out`` is replaced."""
    count = analyser(docs.sparkSession, partial(_signed, shingle=shingle), "value long")
    return docs.withColumn(out, count(text)["value"])


def _signed(raw: bytes | None, shingle: int) -> tuple[int]:
    value = fingerprint(raw, shingle)
    return (value - (1 << 64) if value >> 63 else value,)


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id``.

    Documents with the same ``root`` are near copies of each other, directly or
    through others. ``component_id`` is the smallest id among them; texts
    without words share the fingerprint 0 and are linked like any other. Rows
    without an id never name a component: theirs is null where no linked
    document has an id. Repeated rows stay repeated. Only the id and text
    columns are read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    prints = written(fingerprints(texts, "text", shingle).drop("text"), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(similar_pairs(distinct, max_bits=max_bits, node_size=node_size))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """One document of each group of near copies: that with the smallest id; columns stay as they are.

    Documents without an id stay only where their group has none with one. Of
    rows equal in id and text, one stays.
    """
    groups = near_duplicates(docs, doc_id=doc_id, text=text, shingle=shingle, max_bits=max_bits)
    rows = groups.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    best = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "rows"))
    kept = written(rows.groupBy("root").agg(best.alias("best")).select("best.*").toDF("_no_id", "_id", "_hash", "_rows"), "kept")

    def chosen(which: DataFrame) -> DataFrame:
        return docs.join(which, docs[doc_id].eqNullSafe(which["_id"]) & (F.xxhash64(docs[text]) == which["_hash"]), "left_semi")

    several = kept.where("_rows > 1")
    if several.isEmpty():
        return chosen(kept)
    key = fresh_name(docs, "_key")
    once = chosen(several).withColumn(key, F.xxhash64(text)).dropDuplicates([doc_id, key]).drop(key)
    return chosen(kept.where("_rows = 1")).unionByName(once)


def similar_pairs(prints: DataFrame, *, fingerprint: str = "fingerprint", max_bits: int = 2,
                  node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct fingerprints. Within each trie node the links
    found are cut to a spanning forest, so their number grows with the
    fingerprints and not with the pairs, while every chain of links stays.
    """
    section = _BITS // (max_bits + 1)
    fp = F.col(fingerprint)
    turned = [F.shiftleft(fp, s * section).bitwiseOR(F.shiftrightunsigned(fp, _BITS - s * section)) if s else fp
              for s in range(max_bits + 1)]
    nodes = prints.select(fp.alias("fp"), F.posexplode(F.array(*turned)).alias("turn", "bits")).withColumn(
        "node", F.xxhash64("turn", F.shiftrightunsigned("bits", _BITS - section)))
    nodes = nodes.select("node", "fp", "bits", F.lit(0).alias("spent"))
    ready, depth = [], section
    while depth < _BITS:
        full = written(nodes.groupBy("node").count().where(F.col("count") > node_size).select("node"), "full-nodes")
        if full.isEmpty():
            break
        ready.append(nodes.join(full, "node", "left_anti"))
        nodes = written(_opened(nodes.join(full, "node", "left_semi"), depth, min(_STEP, _BITS - depth), max_bits), "opened-nodes")
        depth += _STEP
    for part in ready:
        nodes = nodes.unionByName(part)
    ensure_importable(prints.sparkSession)
    dealt = nodes.select("node", "fp").repartition("node").sortWithinPartitions("node", "fp")
    return dealt.mapInArrow(partial(_join_nodes, budget=max_bits), "a long, b long")


def _opened(nodes: DataFrame, depth: int, width: int, max_bits: int) -> DataFrame:
    """Each fingerprint under every pair of child nodes that takes part in its node's self-join within the budget."""
    masks = [m for m in range(1 << width) if m.bit_count() <= max_bits]
    steps = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m.bit_count()).alias("cost")) for m in masks))
    own = F.shiftrightunsigned("bits", _BITS - depth - width).bitwiseAND(F.lit((1 << width) - 1))
    pairs = nodes.withColumn("own", own).withColumn("step", F.explode(steps)).where(F.col("spent") + F.col("step.cost") <= max_bits)
    return pairs.select(
        F.xxhash64("node", F.least("own", F.col("own").bitwiseXOR(F.col("step.mask"))), "step.mask").alias("node"),
        "fp", "bits", (F.col("spent") + F.col("step.cost")).alias("spent"))


def _join_nodes(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Join each node with itself; nodes arrive one after another, and may span batches."""
    kept_nodes, kept = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        nodes = np.concatenate([kept_nodes, batch.column(0).to_numpy()])
        prints = np.concatenate([kept, batch.column(1).to_numpy()])
        if not len(nodes):
            continue
        last = int(np.searchsorted(nodes, nodes[-1]))  # the last node may go on in the next batch
        yield from _links(nodes[:last], prints[:last], budget)
        kept_nodes, kept = nodes[last:], prints[last:]
    yield from _links(kept_nodes, kept, budget)


def _links(nodes: np.ndarray, prints: np.ndarray, budget: int) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(nodes)]
    out: list[np.ndarray] = []
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        values = np.unique(prints[start:end].view(np.uint64))
        roots = spanning_roots(len(values), trie_self_join(values, budget))
        moved = roots != np.arange(len(values))
        if moved.any():
            out.append(np.stack([values[moved], values[roots[moved]]]).view(np.int64))
    if out:
        a, b = np.concatenate(out, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def trie_self_join(values: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of sorted distinct 64-bit values that differ in at most ``budget`` bits.

    A trie node is a range of the sorted values that share their first bits.
    """
    stack = [(0, len(values), 0, len(values), 0, 0)]
    while stack:
        a, a_end, b, b_end, depth, spent = stack.pop()
        if a == a_end or b == b_end or (a == b and a_end - a == 1):
            continue
        if (a_end - a) * (b_end - b) <= _LEAF or depth == _BITS:
            near = np.bitwise_count(values[a:a_end, None] ^ values[None, b:b_end]) <= budget
            i, j = np.nonzero(near)
            i, j = i + a, j + b
            yield i[i < j], j[i < j]
            continue
        bit = np.uint64(1 << (_BITS - 1 - depth))
        a_mid = a + int(np.searchsorted(values[a:a_end] & bit, bit))
        b_mid = b + int(np.searchsorted(values[b:b_end] & bit, bit))
        stack.append((a, a_mid, b, b_mid, depth + 1, spent))
        stack.append((a_mid, a_end, b_mid, b_end, depth + 1, spent))
        if spent < budget:
            stack.append((a, a_mid, b_mid, b_end, depth + 1, spent + 1))
            if a != b:
                stack.append((a_mid, a_end, b, b_mid, depth + 1, spent + 1))


def spanning_roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links reach from it."""
    root = np.arange(n)
    for i, j in links:
        while len(i):
            ri, rj = root[i], root[j]
            apart = ri != rj
            if not apart.any():
                break
            low, high = np.minimum(ri[apart], rj[apart]), np.maximum(ri[apart], rj[apart])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root
