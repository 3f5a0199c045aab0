"""Links and groups of embeddings against a comparison of all pairs; all vectors are made up."""

import numpy as np
import pytest

from tidewater.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, key string"


def groups(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df, **options).collect()}


def all_pairs(x, threshold):
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, True)
    reached = near.copy()
    while ((more := (reached.astype(int) @ near.astype(int)) > 0) != reached).any():
        reached = more
    return near.sum(axis=1) - 1, reached.argmax(axis=1)


@pytest.mark.parametrize("options", [{}, {"cell_rows": 20, "block_rows": 16}])
def test_links_equal_all_pairs(spark, options):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(250, 24))
    tight = base[:40].repeat(3, axis=0) + rng.normal(size=(120, 24)) * 0.1
    crowd = base[41] + rng.normal(size=(130, 24)) * 0.18  # chains: not all of them are near each other
    x = np.concatenate([base, tight, crowd, base[:5] * 2, base[:5]]).astype("f4")
    links, roots = all_pairs(x, 0.95)
    got = groups(spark, [(i, v.tolist()) for i, v in enumerate(x)], **options)
    want = {i: (n, root, i == root) for i, (n, root) in enumerate(zip(links.tolist(), roots.tolist()))}
    found = sum(n for n, _, _ in got.values()) / links.sum()
    assert found > 0.99 and all(got[i][0] <= want[i][0] for i in want)  # none below the threshold
    assert sum(got[i] == want[i] for i in want) > 0.98 * len(want)


def test_recall_right_above_the_threshold(spark):
    rng = np.random.default_rng(6)
    a = rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.955 * a + (1 - 0.955 ** 2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)
    got = groups(spark, [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))], cell_rows=100)
    assert sum(got[i][0] == 1 for i in range(2000)) > 0.9 * 2000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, nan]), (5, [1.0, inf]), (6, [1.0, None]),
            (7, [1.0, 0.0]), (8, [3.0]), (9, [1.0, 0.0]), (None, [2.0, 0.0]), (10, [-1.0, 0.0])]
    got = groups(spark, rows)
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 10))
    assert got[7] == (3, 7, True) and got[8] == (3, 7, False) and got[9] == (3, 7, False) and got[None] == (3, 7, None)
    assert groups(spark, []) == {}
    twice = spark.createDataFrame([(1, [1.0, 0.5], "a"), (1, [1.0, 0.5], "a"), (2, [1.0, 0.5], "a")], SCHEMA)
    assert sorted((r.vec_id, r.n_links, r.kept) for r in vectors.near_duplicates(twice).collect()) == [(1, 2, True), (1, 2, True), (2, 2, False)]
    assert [r.vec_id for r in vectors.without_near_duplicates(twice).collect()] == [1, 1]
