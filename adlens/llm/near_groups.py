"""Exact similarity links among sets, found without comparing all pairs.

Three steps shared by the near-duplicate operators:

1. ``candidate_clusters`` joins items that share a key into clusters.
2. ``search_clusters`` sends each item of a cluster to one task (or, for a
   large cluster, to one task per pair of its blocks), which counts the common
   elements of all its sets.
3. The links found form a forest, which ``connected_components`` turns into
   one label per item.

No step gathers an unbounded group: clusters are cut into blocks of bounded
total set size, and counting keys or minima happens in aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texthash import blocks, mix
from adlens.operators.identity import connected_components
from adlens.session import bounded_broadcast, join_back

# Set elements in one block of a cluster: about 1 MB of hashes.
BLOCK_ELEMENTS = 1 << 17
# Keys that a task combines at once: 16 MB.
CHUNK_KEYS = 1 << 20
# Elements that more than one in so many sets have are counted by a matrix product.
DENSE_SHARE = 16
# Sets whose common elements are counted at once.
STRIP = 64
# Largest lookup of cluster members that is broadcast.
BROADCAST_BYTES = 32 << 20


def _shared(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """``(i, counts)`` by strips of sets: how many elements set ``i + row`` shares with each set.

    Elements of many sets are counted by a matrix product, the others by
    walking through the sets that have them.  Either way memory stays in
    proportion to the elements.
    """
    count = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    begin = _starts(values[order])
    owner = owner[order]
    length = np.diff(np.append(begin, len(order)))
    often = length > max(count // DENSE_SHARE, 1)
    column = np.repeat(np.where(often, np.cumsum(often) - 1, -1), length)
    dense = column >= 0
    # Single precision counts exactly up to 2^24.
    table = np.zeros((count, int(often.sum())), np.float32 if max(map(len, sets)) < 1 << 24 else np.float64)
    table[owner[dense], column[dense]] = 1

    # The other elements, by the sets that have them.
    rare = np.repeat(~often & (length > 1), length)
    first, size = np.repeat(begin, length)[rare], np.repeat(length, length)[rare]
    by_set = np.argsort(owner[rare], kind="stable")
    first, size, row = first[by_set], size[by_set], owner[rare][by_set]
    for i in range(0, count, STRIP):
        counts = table[i: i + STRIP] @ table.T
        a, b = np.searchsorted(row, [i, i + STRIP])
        if a < b:
            step = np.arange(size[a:b].sum()) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])
            met = owner[np.repeat(first[a:b], size[a:b]) + step]
            pairs = np.repeat(row[a:b] - i, size[a:b]) * count + met
            counts += np.bincount(pairs, minlength=counts.size).reshape(counts.shape)
        yield i, counts


def find_links(sets: list[np.ndarray], percent: int = 75, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A forest of links ``(i, j)`` that connects all sets linked by a Jaccard
    similarity of at least ``percent`` / 100.

    With ``side``, only sets of different sides are compared.
    """
    count = len(sets)
    if count < 2 or side is not None and len(set(side.tolist())) < 2:
        return []
    if count == 2:
        both = np.sort(np.concatenate(sets), kind="stable")
        shared = np.count_nonzero(both[1:] == both[:-1])
        return [(0, 1)] * bool(shared and shared * 100 >= (len(both) - shared) * percent)
    sizes = np.array([len(s) for s in sets], np.int64)
    root = np.arange(count)
    links = []
    for start, shared in _shared(sets):
        own = sizes[start: start + len(shared), None]
        near = (shared > 0) & (shared * (100 + percent) >= (own + sizes) * percent)
        if side is not None:
            near &= side[start: start + len(shared), None] != side
        for i, row in enumerate(near, start):
            found = np.flatnonzero(row)
            for j in found[root[found] != root[i]].tolist():
                if root[j] != root[i]:
                    links.append((i, j))
                    root[root == root[j]] = root[i]
    return links


def rooted(links: list[tuple[int, int]], ids: list) -> list[tuple]:
    """``(smallest id, id)`` for the other members of each linked group: ready
    stars, which leave ``connected_components`` little to do."""
    group: dict[int, list[int]] = {}
    for i, j in links:
        a, b = group.setdefault(i, [i]), group.setdefault(j, [j])
        if a is b:
            continue
        if len(a) < len(b):
            a, b = b, a
        a += b
        group.update(dict.fromkeys(b, a))
    groups = {id(members): members for members in group.values()}.values()
    least = [min(members, key=ids.__getitem__) for members in groups]
    return [(ids[first], ids[k]) for first, members in zip(least, groups) for k in members if k != first]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _first_of_key(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(id, first id of its key)`` for the other rows of each run of equal keys."""
    begin = _starts(keys)
    root = np.repeat(ids[begin], np.diff(np.append(begin, len(keys))))
    other = ids != root
    item, root = ids[other], root[other]
    order = np.lexsort((root, item))
    item, root = item[order], root[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (root[1:] != root[:-1])
    return item[new], root[new]


def fewer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, key)`` that link the same items with fewer rows.

    Of the items that share a key here one keeps it.  Each other one gets a key
    in common with that one, named by the pair, so items that share many keys
    get one.  No key is left with more rows than there are chunks, however
    many items have it.
    """
    def combined(ids: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        ids, keys = np.concatenate(ids), np.concatenate(keys)
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        begin = _starts(keys)
        item, root = _first_of_key(ids, keys)
        pair = (mix(item.view(np.uint64)) * np.uint64(3) ^ mix(root.view(np.uint64))).view(np.int64)
        return pa.record_batch([pa.array(np.concatenate([ids[begin], item, root])),
                                pa.array(np.concatenate([keys[begin], pair, pair]))], ["id", "key"])

    held, rows = ([], []), 0
    for batch in batches:
        for column, part in zip(batch.columns, held):
            part.append(column.to_numpy())
        rows += len(batch)
        if rows >= CHUNK_KEYS:
            yield combined(*held)
            held, rows = ([], []), 0
    if rows:
        yield combined(*held)


def candidate_clusters(keys: DataFrame) -> DataFrame:
    """``(id, cluster)`` for every item that shares a key with another one,
    from rows ``(id, key)`` of numbers: items with a common key are in one cluster.

    The keys are shuffled once, after tasks have combined their own.
    """
    def link(batches):
        last = None
        for batch in batches:
            ids, own = (c.to_numpy() for c in batch.columns)
            if last is not None:  # a key may go on in the next batch
                ids, own = np.append(last[0], ids), np.append(last[1], own)
            if len(own):
                begin = _starts(own)[-1]
                last = ids[begin: begin + 1], own[begin: begin + 1]
                item, root = _first_of_key(ids, own)
                yield pa.record_batch([pa.array(item), pa.array(root)], ["id", "root"])

    near = keys.select("id", "key").mapInArrow(fewer_keys, "id long, key long").repartition("key").sortWithinPartitions("key", "id")
    return connected_components(near.mapInArrow(link, "id long, root long"), src="id", dst="root") \
        .withColumnRenamed("component", "cluster")


def in_blocks(members: DataFrame) -> DataFrame:
    """Send members ``(id, cluster, n, ...)`` to the tasks that compare them.

    Adds ``a`` and ``b``, the pair of blocks a task compares, and ``side``,
    the member's own block.  A cluster of up to ``BLOCK_ELEMENTS`` elements is
    one block.
    """
    total = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    own = join_back(members, total, "cluster").withColumn("side", F.pmod(F.hash("id"), "blocks"))
    return own.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"a": F.least("side", "with"), "b": F.greatest("side", "with")}).drop("with", "blocks")


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The consecutive rows that have the same keys, as lists by column."""
    kept: dict[str, list] = {}
    last = None
    for batch in batches:
        columns = {n: batch.column(i).to_pylist() for i, n in enumerate(batch.schema.names)}
        ids = list(zip(*(columns[k] for k in keys)))
        a = 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or ids[i] != ids[a]:
                part = {n: v[a:i] for n, v in columns.items()}
                if ids[a] == last:
                    for n, v in part.items():
                        kept[n] += v
                else:
                    if kept:
                        yield kept
                    kept, last = part, ids[a]
                a = i
    if kept:
        yield kept


def search_clusters(items: DataFrame, members: DataFrame, keys: list[str],
                    make_sets: Callable[[list], list[np.ndarray]], percent: int = 75) -> DataFrame:
    """``(src, dst)`` pairs that connect all members linked on their full sets.

    ``items`` has ``text`` and the key columns that name a member's text.
    """
    sent, _ = bounded_broadcast(in_blocks(members), BROADCAST_BYTES)
    return search_texts(items.join(sent, keys), make_sets, percent)


def search_texts(texts: DataFrame, make_sets: Callable[[list], list[np.ndarray]], percent: int = 75) -> DataFrame:
    """The same from members that have been sent to blocks (see ``in_blocks``) with their ``text``."""
    texts = texts.select("cluster", "a", "b", "side", "id", F.col("text").cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    arrow = texts.select(F.col("id").alias("src"), F.col("id").alias("dst"))

    def search(batches):
        for group in grouped(batches, ["cluster", "a", "b"]):
            across = group["a"][0] != group["b"][0]
            texts = group["text"]
            sets = [s for a, b in blocks(texts) for s in make_sets(texts[a:b])]
            found = find_links(sets, percent, np.array(group["side"]) if across else None)
            if found:
                kinds = pa.int64() if kind == "bigint" else pa.binary()
                yield pa.record_batch([pa.array(x, kinds) for x in zip(*rooted(found, group["id"]))], ["src", "dst"])

    near = texts.repartition("cluster", "a", "b").sortWithinPartitions("cluster", "a", "b")
    return near.mapInArrow(search, arrow.schema)


def known_id(name: str = "doc_id") -> Column:
    """The id for joins: a NULL one takes part under the smallest number."""
    return F.coalesce(F.col(name).cast("long"), F.lit(-(1 << 63)))


def version(text: str = "text") -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(F.col(text))
