"""Near-duplicate embeddings by spherical k-means cells.

A bounded sample of the vectors is clustered by direction, in two levels.
Every vector then joins its few nearest cells, so two close vectors almost
surely share one, and cells compare their vectors by blocked matrix products.
A cell with too many vectors is cut into blocks, each pair of which is a task
of its own, so no task gets an unbounded group. Links are counted where they
are found and never written out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.simhash import spanning_roots
from tidewater.llm.text import fresh_name
from tidewater.session import ensure_importable
from tidewater.sources.store import written

#: Vectors that the cells are learned from at most; all others are only dealt to them.
SAMPLE_ROWS = 100_000
#: Vectors that a cell is to have at home, and the most cells there are.
CELL_ROWS = 512
MOST_CELLS = 16_384
#: Nearest cells that a vector joins.
CELLS_JOINED = 3
#: Vectors of a cell that are compared by one task, with as many others at most.
BLOCK_ROWS = 8192
#: Rows and columns of one matrix product.
_TILE = 1024
_ROUNDS = 8


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                    cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when the cosine of their angle, in double precision,
    is at least ``threshold``; none is linked below it. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id that
    links reach, and the vector with that id is ``kept`` for its group.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing. Of vectors of different lengths, the shorter is compared
    as if zeros followed. Rows that repeat a vector are linked like any others,
    those that repeat an id too. A vector without an id counts for others,
    but names no group; if no other of its group has an id, its
    ``component_id`` and ``kept`` are null. Only the two named columns are read.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    named = rows.select("vec_id", F.when(usable("vector"), F.xxhash64("vector")).alias("key"))
    points = rows.where(usable("vector")).groupBy(F.xxhash64("vector").alias("key")).agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    placed = _placed(points, _fit(rows.where(usable("vector")), cell_rows))
    found = written(_compared(placed, threshold, block_rows), "vector-links")
    roots = connected_components(found.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    groups = placed.select("key", "copies", "first_id").join(counts, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
    groups = written(groups.select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "first_id",
                                   F.coalesce("root", "key").alias("root")), "vector-groups")
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = groups.where("n_links > 0").join(smallest, "root").select("key", "n_links", "component_id")
    of_key = named.join(linked, "key", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return of_key.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         (F.col("vec_id") == component).alias("kept"))


def without_near_duplicates(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """The vectors that are kept, one of each group; columns stay as they are. Vectors without an id stay."""
    found = near_duplicates(vectors, vec_id=vec_id, vector=vector, threshold=threshold)
    gone = fresh_name(vectors, "_gone")
    return vectors.join(found.where("NOT kept").select(F.col("vec_id").alias(gone)).distinct(), F.col(vec_id) == F.col(gone), "left_anti")


# -- cells ---------------------------------------------------------------------

def units(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of length one, in double precision, with zeros up to the common width."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width or int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)  # keeps the squares of extreme components in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_means(x: np.ndarray, k: int) -> np.ndarray:
    """``k`` directions (fewer where rows are few) with the rows dealt closely around them."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(_ROUNDS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(x, len(x) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(x[order], starts, axis=0)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = sums[lengths[:, 0] > 0] / lengths[lengths[:, 0] > 0]
    return centres


def _fit(rows: DataFrame, cell_rows: int) -> tuple[int, np.ndarray, list[np.ndarray]]:
    """(common width, first-level directions, second-level directions of each), from a bounded sample."""
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size.n:
        return 1, np.zeros((1, 1)), [np.zeros((1, 1))]
    place = F.xxhash64(F.lit("cells"), "vector").cast("double") / float(1 << 64) + 0.5
    sample = rows.where(place < 0.9 * SAMPLE_ROWS / size.n).select("vector").limit(SAMPLE_ROWS) if size.n > SAMPLE_ROWS else rows.select("vector")
    x = units(sample.toArrow().column(0).combine_chunks(), size.width)
    x = x[np.lexsort(x.T[:2])]  # the same cells in every run
    cells = min(MOST_CELLS, -(-size.n // cell_rows))
    tops = spherical_means(x, round(cells ** 0.5))
    home = (x @ tops.T).argmax(axis=1)
    leaves = [spherical_means(own, max(1, round(cells * len(own) / len(x)))) if len(own := x[home == i]) else tops[i:i + 1]
              for i in range(len(tops))]
    return size.width, tops, leaves


def nearest_cells(x: np.ndarray, tops: np.ndarray, leaves: list[np.ndarray], n: int = CELLS_JOINED) -> np.ndarray:
    """The ``n`` nearest second-level cells below the ``n`` nearest first-level ones, in ascending order; -1 where there are fewer."""
    first = np.cumsum([0, *map(len, leaves)])
    wanted = np.argsort(-(x @ tops.T), axis=1)[:, :n]
    score, cell = np.full((len(x), n), -np.inf), np.full((len(x), n), -1)
    for top in np.unique(wanted):
        own = np.flatnonzero((wanted == top).any(axis=1))
        scores = np.concatenate([score[own], x[own] @ leaves[top].T], axis=1)
        cells = np.concatenate([cell[own], np.broadcast_to(np.arange(first[top], first[top + 1]), (len(own), len(leaves[top])))], axis=1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        score[own], cell[own] = np.take_along_axis(scores, best, 1), np.take_along_axis(cells, best, 1)
    return np.sort(cell, axis=1)


def _placed(points: DataFrame, model: tuple[int, np.ndarray, list[np.ndarray]]) -> DataFrame:
    """Distinct vectors with their cells, written out."""
    spark = points.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(model)  # at most MOST_CELLS directions

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, tops, leaves = shared.value
        for batch in batches:
            if batch.num_rows:
                cells = nearest_cells(units(batch.column("vector"), width), tops, leaves)
                lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, CELLS_JOINED, dtype=np.int32), pa.array(cells.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    return written(points.mapInArrow(place, ", ".join(f"{name} {kind}" for name, kind in {**kinds, "cells": "array<int>"}.items())), "vector-cells")


# -- comparison -----------------------------------------------------------------

def _compared(placed: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """``key``, ``root``, ``n``: links of a vector found in one task, and a vector that they reach."""
    each = placed.select("key", "vector", "copies", "cells", F.explode(F.array_distinct("cells")).alias("cell")).where("cell >= 0")
    sizes = placed.select(F.explode(F.array_distinct("cells")).alias("cell")).groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = each.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int"))  # a row per cell
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = dealt.withColumn("other", other).select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "vector", "copies", "cells")

    def compare(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _links(group, table, threshold)

    return tasks.groupBy("cell", "low", "high").applyInArrow(compare, "key long, root long, n long")


def _links(group: tuple[pa.Scalar, ...], table: pa.Table, threshold: float) -> pa.Table:
    """Compare one block of a cell with itself or with another block."""
    cell, low, high = (v.as_py() for v in group)
    table = table.combine_chunks()
    column = lambda name: table.column(name).combine_chunks()
    keys, copies, block = (column(name).to_numpy() for name in ("key", "copies", "block"))
    x, cells = units(column("vector")), column("cells").flatten().to_numpy().reshape(len(keys), -1)
    sides = np.flatnonzero(block == low), np.flatnonzero(block == high)
    counts = np.zeros(len(keys), np.int64)

    def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a in range(0, len(sides[0]), _TILE):
            for b in range(a if low == high else 0, len(sides[1]), _TILE):
                left, right = sides[0][a:a + _TILE], sides[1][b:b + _TILE]
                i, j = np.nonzero(x[left] @ x[right].T >= threshold)
                i, j = left[i], right[j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                # a pair that shares several cells counts in the lowest of them
                earlier = np.zeros(len(i), bool)
                for c in range(cells.shape[1]):
                    mine = cells[i, c]
                    earlier |= (mine < cell) & (mine >= 0) & (cells[j] == mine[:, None]).any(axis=1)
                i, j = i[~earlier], j[~earlier]
                counts[:] += np.bincount(i, copies[j], len(keys)).astype(np.int64) + np.bincount(j, copies[i], len(keys)).astype(np.int64)
                yield i, j

    roots = spanning_roots(len(keys), near())
    linked = counts > 0
    return pa.table({"key": keys[linked], "root": keys[roots[linked]], "n": counts[linked]})
