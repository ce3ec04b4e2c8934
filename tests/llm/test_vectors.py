"""Vector search and clustering against brute force, on small made-up vectors."""

import random
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from adlens.llm import centroids, inner_products
from adlens.llm.inner_products import Space, best_first, build_pages, top_matches
from tests.compare import assert_same_rows

# A column that both jobs use inside under another meaning must not disturb them.
SCHEMA = "vec_id long, embedding array<float>, asks boolean, vector string, cluster string, row int"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, a, "x", "y", 1) for i, v, a in rows], SCHEMA)


def _usable(v, width=None):
    return v is not None and all(x is not None and isfinite(x) for x in v) and (width is None or len(v) == width)


def _odd_rows(width):
    """Ties, repeated rows and ids, NULLs, NaN, infinities and other lengths among ordinary vectors."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.25, 0.7]) for _ in range(width)], i % 4 == 0) for i in range(90)]
    same = [0.5] * width
    rows += [(100, same, True), (101, same, False), (101, same, False), (102, same, None), (None, same, True)]
    rows += [(200, None, True), (201, [None] * width, True), (202, [nan] * width, True), (203, [inf] * width, False)]
    return rows + [(204, [0.1], True), (205, [], True), (206, [0.0] * width, True)]


def _best(rows, k):
    whole = [(i, [floor(256 * x) for x in np.float32(v).astype(float)], a) for i, v, a in rows if _usable(v)]
    out = []
    for n, (i, q, asks) in enumerate(whole):
        if asks:
            found = [(-sum(a * b for a, b in zip(q, v)), -1 if j is None else j, j) for m, (j, v, _) in enumerate(whole) if m != n]
            found = sorted(found, key=lambda x: x[:2])[:k]
            out += [(i, rank + 1, j, -score) for rank, (score, _, j) in enumerate(found)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("regions", [1, 5])
def test_top_matches_are_those_of_brute_force(spark, monkeypatch, regions):
    monkeypatch.setattr(inner_products, "PAGE", 8)
    monkeypatch.setattr(inner_products, "BLOCK", 106 * 6 // regions)
    monkeypatch.setattr(inner_products, "QUERIES", 80)
    rows = _odd_rows(6)
    found = [tuple(r) for r in top_matches(_frame(spark, rows), 4).collect()]
    assert sorted(found, key=repr) == _best(rows, 4)


def test_top_matches_of_few_or_no_vectors(spark):
    assert top_matches(_frame(spark, [])).collect() == []
    assert top_matches(_frame(spark, [(1, None, True)])).collect() == []
    assert top_matches(_frame(spark, [(1, [1.0], True)])).collect() == []
    assert [tuple(r) for r in top_matches(_frame(spark, [(1, [1.0], True), (2, [2.0], False)])).collect()] == [(1, 1, 2, 256 * 512)]


def test_stored_distances_save_most_comparisons(monkeypatch):
    """Vectors in distant groups: a query is compared with its own group's pages only."""
    monkeypatch.setattr(inner_products, "PAGE", 32)
    rng = np.random.default_rng(1)
    middles = rng.integers(-2000, 2000, (40, 8))
    vectors = (np.repeat(middles, 64, axis=0) + rng.integers(-9, 9, (40 * 64, 8))).astype(float)
    ids = np.arange(len(vectors))
    space = Space(8, np.abs(vectors).max(), (vectors ** 2).sum(axis=1).max())
    anchor = space.lifted(vectors[:1])[0]
    pages = build_pages(vectors, ids, ids, anchor, space)
    compared = []
    exact = Space.products
    monkeypatch.setattr(Space, "products", lambda self, a, b: compared.append(len(a) * len(b)) or exact(self, a, b))
    asks = (vectors ** 2).sum(axis=1).argsort()[-20:]
    scores, found = best_first(vectors[asks], asks, np.full(20, inner_products.NONE), pages, anchor, space, 3)
    every = vectors[asks] @ vectors.T
    every[np.arange(20), asks] = -inf
    assert (scores == np.sort(every, axis=1)[:, :-4:-1]).all()
    assert (every[np.arange(20)[:, None], found] == scores).all()
    assert sum(compared) < every.size / 3


def _clusters(rows, count, rounds, width):
    """Lloyd's rounds on whole numbers, all distances computed anew."""
    kept = [(i, [floor(64 * x) for x in np.float32(v).astype(float)]) for i, v, _ in rows if _usable(v, width)]
    ranked = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in ranked[:count]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places)) for _, v in kept]
        if turn < rounds:
            for k in range(len(places)):
                own = [v for (_, v), (_, c) in zip(kept, near) if c == k]
                places[k] = [sum(x) // len(own) for x in zip(*own)] if own else places[k]
    total = sum(d for d, _ in near)
    return sorted(((i, k, d, sum(e for e, c in near if c == k), total, sha256(",".join(map(str, places[k])).encode()).hexdigest())
                   for (i, _), (d, k) in zip(kept, near)), key=repr)


@pytest.mark.parametrize("count, rounds", [(5, 3), (16, 2), (200, 1)])
def test_clusters_are_those_of_brute_force(spark, count, rounds):
    rows = _odd_rows(6)
    found = centroids.clustered(_frame(spark, rows), count, rounds, 6)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _clusters(rows, count, rounds, 6)


def test_clusters_without_vectors(spark):
    assert centroids.clustered(_frame(spark, [])).collect() == []
    assert centroids.clustered(_frame(spark, [(1, None, True), (2, [1.0], True)])).collect() == []
    assert centroids.clustered(_frame(spark, [(1, [3e38, 0.0], True), (2, [1.0, 1.0], True)]), width=2).count() == 1


def test_products_change_by_moved_components_only():
    rng = np.random.default_rng(2)
    vectors, old = rng.integers(-60, 60, (50, 8)), rng.integers(-60, 60, (4, 8))
    new = old.copy()
    new[1, 3] += 5
    new[2] -= 1
    way = centroids.moves(old, new)
    assert [len(m.parts) for m in way] == [0, 1, 8, 0]
    products, nearest, distance = centroids.moved_products(vectors, vectors @ old.T, way)
    every = ((vectors[:, None] - new) ** 2).sum(axis=2)
    assert (products == vectors @ new.T).all()
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same_rows(inner_products.embedding_matches(spark, base), base, inner_products.EMBEDDING_MATCHES_SQL)
    assert assert_same_rows(centroids.embedding_clusters(spark, base), base, centroids.EMBEDDING_CLUSTERS_SQL)
