"""Vector searches against brute force, with vectors that are missing, broken, zero, equal or of another length."""

import numpy as np
import pytest

from aviary.llm import vectors


@pytest.fixture(scope="module")
def table(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(300, 16))
    near = base[:40] + r.normal(size=(40, 16)) * 0.12
    rows = [*base.tolist(), *near.tolist(), *([base[0].tolist()] * 5), [0.0] * 16, None, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0, 2.0]]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all()


def test_links_match_all_pairs(table):
    rows, df = table
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) and np.any(v) else None for v in rows]
    link = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9
    near = [[j for j in range(len(rows)) if j != i and link(unit[i], unit[j])] for i in range(len(rows))]
    root = list(range(len(rows)))
    for _ in range(30):
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(rows))]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(df).collect()}
    assert got == {i: (len(near[i]), root[i], root[i] == i) for i in range(len(rows))}
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_top_products_match_all_pairs(table):
    rows, df = table
    whole = [np.floor(np.array(v) * 1024) if usable(v) else None for v in rows]
    want = set()
    for q in range(0, len(rows), 50):
        if whole[q] is not None:
            scores = [(-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q and v is not None and len(v) == len(whole[q])]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10])}
    assert {tuple(r) for r in vectors.top_products(df, lambda id: id % 50 == 0).collect()} == want


def test_directions_of_very_long_and_short_vectors(spark):
    rows = [(i, [x * size for x in v]) for i, (v, size) in enumerate([([1.0, 2.0], 1e200), ([1.0, 2.0], 1.0), ([1.0, 2.1], 1e-200), ([2.0, -1.0], 1e300), ([2.0, -1.1], 1e-310)])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3)}


def test_products_beyond_64_bits(spark):
    sizes = [1.0, 5e6, 4e9, -4e9, 1.5e308, 5e6 + 1]
    df = spark.createDataFrame([(i, [v, 1.0]) for i, v in enumerate(sizes)], "vec_id long, embedding array<double>")
    whole = [(int(min(v, 1e300) * 1024), 1024) for v in sizes]
    want = set()
    for q in range(len(sizes)):
        scores = [(max(-(2**63), min(2**63 - 1, whole[q][0] * a + whole[q][1] * b)), i) for i, (a, b) in enumerate(whole) if i != q]
        want |= {(q, k + 1, i, s) for k, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:3])}
    assert {tuple(r) for r in vectors.top_products(df, lambda id: id >= 0, k=3).collect()} == want
