"""Near-duplicate operators against brute force, on small made-up texts."""

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm import near_groups
from adlens.llm.jaccard_join import _sketches, similar_documents
from adlens.llm.near_groups import find_links


def _components(sets, percent=75, side=None):
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if side is not None and side[i] == side[j]:
                continue
            a, b = set(sets[i].tolist()), set(sets[j].tolist())
            if a and b and len(a & b) * 100 >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


def _partition(labels):
    groups = {}
    for i, r in enumerate(labels):
        groups.setdefault(r, set()).add(i)
    return {frozenset(g) for g in groups.values()}


def test_find_links_connects_what_brute_force_does():
    rng = random.Random(5)
    for trial in range(60):
        sets = []
        for _ in range(rng.randint(1, 14)):
            base = set(rng.choice(sets).tolist()) if sets and rng.random() < 0.7 else set(rng.sample(range(60), rng.randint(0, 25)))
            for _ in range(rng.randint(0, 4)):
                base ^= {rng.randrange(60)}
            sets.append(np.array(sorted(base), np.uint64))
        side = np.array([rng.randrange(2) for _ in sets]) if trial % 3 == 0 else None
        root = list(range(len(sets)))
        for i, j in find_links(sets, 75, side):
            old, new = root[i], root[j]
            root = [new if r == old else r for r in root]
        assert _partition(root) == _partition(_components(sets, side=side))


def _expected(rows):
    words = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() for i, t in rows}
    shingles = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    codes = {}
    ids = sorted(shingles)
    sets = [np.array([codes.setdefault(s, len(codes)) for s in shingles[i]], np.int64) for i in ids]
    groups = _partition(_components(sets))
    return {(ids[k], len(sets[k]), min(ids[j] for j in g)) for g in groups for k in g}


def test_similar_documents(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one TWO"), (6, "one two three")]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for i in range(10, 80):
        near = rng.random() < 0.5 and i > 10
        text = rows[-1][1].split() if near else rng.choices(vocabulary, k=rng.choice([8, 60, 200]))
        for _ in range(rng.choice([0, 1, 2, 4]) if near else 0):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i, " ".join(text)))
    rows += [(100 + i, passage + " " + " ".join(rng.choices(vocabulary, k=150))) for i in range(20)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, component_id int")
    assert set(map(tuple, similar_documents(docs).drop("version").collect())) == _expected(rows)


def test_similar_documents_odd_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "A b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, similar_documents(docs).drop("version").collect()), key=str)
    assert found == sorted([(None, 2, None), (3, 2, 3), (3, 2, 3), (9, 2, 3)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [4, 1 << 20])
def test_candidate_clusters_are_those_of_shared_keys(spark, monkeypatch, chunk):
    """Also with a key that most items have, repeated rows and items of one key."""
    monkeypatch.setattr(near_groups, "CHUNK_KEYS", chunk)
    rng = random.Random(8)
    rows = [(i - 30, rng.randrange(-90, 90)) for i in range(90) for _ in range(rng.randint(1, 2))]
    rows += [(i, 7) for i in range(200, 260)] + rows[:9] + [(300, 1000), (-(1 << 63), 8), (301, 8)]
    found = near_groups.candidate_clusters(spark.createDataFrame(rows, "id long, key long").repartition(5)).collect()
    root = {i: i for i, _ in rows}
    for key in {k for _, k in rows}:
        groups = {root[i] for i, k in rows if k == key}
        root = {i: min(groups) if r in groups else r for i, r in root.items()}
    size = Counter(root.values())
    assert sorted(map(tuple, found)) == sorted((i, r) for i, r in root.items() if size[r] > 1)
    combined = [r for b in near_groups.fewer_keys(iter([pa.record_batch([[*range(50)] * 2, [1] * 50 + [2] * 50], ["id", "key"])])) for r in b.to_pylist()]
    assert max(Counter(r["key"] for r in combined).values()) <= (2 if chunk > 4 else 25)


def test_large_groups_are_compared_quickly():
    """Many versions of a text, each a little apart from one before it."""
    rng = np.random.default_rng(3)
    sets = [np.arange(400, dtype=np.uint64)]
    for _ in range(1199):
        base = sets[rng.integers(len(sets))]
        sets.append(np.union1d(rng.choice(base, len(base) - 40, replace=False), rng.choice(3000, 40).astype(np.uint64)))
    table = np.zeros((len(sets), 3000), np.float32)
    for row, s in zip(table, sets):
        row[s.astype(int)] = 1
    shared, sizes = table @ table.T, table.sum(axis=1)
    near = shared * 100 >= (sizes[:, None] + sizes - shared) * 75
    root = np.arange(len(sets))
    for i, j in np.argwhere(near):
        root[root == root[j]] = root[i]
    start = time.process_time()
    links = find_links(sets)
    assert time.process_time() - start < 2
    assert all(near[i, j] for i, j in links) and len(links) == len(sets) - len(set(root.tolist()))


def test_sketches_need_little_memory():
    """A batch of long texts is hashed piece by piece."""
    text = pa.array([b"some words of a long text " * 100] * 5000)
    ids = pa.array(range(5000))
    batch = pa.record_batch([ids, ids, text], ["doc_id", "version", "text"])
    tracemalloc.start()
    assert sum(map(len, _sketches([batch]))) == 5000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
