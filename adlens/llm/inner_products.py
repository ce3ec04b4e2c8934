"""The vectors with the highest inner products, found exactly by an M-tree.

Components are whole numbers: ``floor(SCALE * x)``.  With M the largest length
of any vector, each vector v gets one more component, ``sqrt(M^2 - |v|^2)``,
and a query q gets 0.  Then ``|q - v|^2 = |q|^2 + M^2 - 2 q.v``: the highest
inner products are the nearest neighbours in a metric space, which is what an
M-tree needs.

*The tree.*  The root has up to ``MOST_REGIONS`` routing vectors; every vector
belongs to the nearest.  A region is cut into blocks that fit a task, a block
into pages of near vectors.  A page keeps its own routing vector, its covering
radius, its distance to the region's routing vector, and its entries in order
of their distance to the page's one.

*The search.*  Each query is answered in its own block first, while that is
built.  Its k-th score there bounds how far a better match can be, and it goes
only to regions that reach into that distance.  In a block it visits pages in
order of their lower bounds, until the next one is too far.  By the triangle
inequality the stored distances rule out pages and entries before any distance
to them is computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.near_groups import grouped
from adlens.llm.vectors import is_finite_vector, whole_components, whole_matrix
from adlens.session import checkpoint_root
from adlens.sources.tables import read_table

SCALE = 256
ANSWERS = 5
MOST_REGIONS = 256
PAGE = 512
# Most components in a block of vectors (128 MB as doubles) and in the queries that search it together.
BLOCK = 1 << 24
QUERIES = 1 << 22
NONE = -(1 << 63)


@dataclass(frozen=True)
class Space:
    """What all tasks need to know of the vectors: their width, the largest
    component and M squared."""

    width: int
    largest: float
    square: float

    @property
    def kind(self) -> str:
        return "<i2" if self.largest < 1 << 15 else "<f8"

    @property
    def slack(self) -> float:
        """More than the rounding error of any distance."""
        return 4e-6 * sqrt(self.square) if self.width * self.largest ** 2 < 1 << 62 else np.inf

    def lifted(self, v: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes all equally long."""
        return np.column_stack([v, np.sqrt(np.maximum(self.square - (v * v).sum(axis=1), 0))])

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Between rows of ``a`` and of ``b``, of which ``b`` is lifted."""
        a = np.column_stack([a, np.zeros(len(a))]) if a.shape[1] < b.shape[1] else a
        return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + self.square - 2 * (a @ b.T), 0))

    def products(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the nearest long."""
        most = self.width * self.largest ** 2
        if most < 1 << 53:
            kind = np.float32 if most < 1 << 24 else np.float64
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
        whole = [np.array([[int(x) for x in row] for row in m], object).reshape(len(m), -1) for m in (a, b)]
        return np.clip(whole[0] @ whole[1].T, NONE + 1, -NONE - 1).astype(np.int64)


@dataclass
class Page:
    """A leaf of the tree; entries are in order of ``away``."""

    center: np.ndarray  # the routing vector, lifted
    parent: float  # its distance to the region's routing vector
    away: np.ndarray  # each entry's distance to it, at most the covering radius
    vectors: np.ndarray
    ids: np.ndarray
    rows: np.ndarray  # row numbers, which tell repeated ids apart


def build_pages(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, anchor: np.ndarray, space: Space) -> list[Page]:
    """Halve the vectors between two distant ones until each part fits a page."""
    points = space.lifted(vectors)
    pages, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        some = points[part]
        if len(part) > PAGE:
            one = space.distances(some[:1], some)[0].argmax()
            to_one = space.distances(some[one: one + 1], some)[0]
            to_other = space.distances(some[to_one.argmax()][None, :], some)[0]
            order = np.argsort(to_one - to_other, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2:]]]
            continue
        center = some[((some - some.mean(axis=0)) ** 2).sum(axis=1).argmin()]
        away = space.distances(center[None, :], some)[0]
        order = np.argsort(away, kind="stable")
        at = part[order]
        pages.append(Page(center, float(space.distances(center[None, :], anchor[None, :])[0, 0]), away[order],
                          vectors[at], ids[at], rows[at]))
    return pages


def best_first(queries: np.ndarray, rows: np.ndarray, floors: np.ndarray, pages: list[Page], anchor: np.ndarray,
               space: Space, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ``(scores, ids)`` of each query among the pages.

    Only scores of at least the query's floor count; ``NONE`` fills free places.
    Of equal scores the smaller id comes first.  A query does not find its own row.
    """
    count = len(queries)
    scores, ids = np.full((count, k), NONE), np.full((count, k), -NONE - 1)
    length = (queries * queries).sum(axis=1)

    def reach(who):
        least = np.maximum(scores[who, -1], floors[who])
        far = np.sqrt(np.maximum(length[who] + space.square - 2.0 * least, 0)) + space.slack
        return np.where(least == NONE, np.inf, far)

    radius = np.array([p.away[-1] for p in pages])
    # Bounds from stored distances first; only pages within them are measured.
    low = np.abs(space.distances(queries, anchor[None, :]) - np.array([p.parent for p in pages])) - radius
    near = np.flatnonzero((low <= reach(slice(None))[:, None]).any(axis=0))
    to_center = np.full(low.shape, np.inf)
    to_center[:, near] = space.distances(queries, np.array([pages[p].center for p in near]).reshape(len(near), -1))
    low = np.maximum(low, to_center - radius)
    order = np.argsort(low, axis=1, kind="stable")

    def visit(page: Page, who: np.ndarray, away: np.ndarray):
        far = reach(who)
        a, b = np.searchsorted(page.away, [(away - far).min(), (away + far).max()], "left")
        b = min(b + 1, len(page.away))
        found = space.products(queries[who], page.vectors[a:b])
        least = np.maximum(scores[who, -1], floors[who])
        last = np.where(scores[who, -1] >= floors[who], ids[who, -1], -NONE - 1)
        good = (found > least[:, None]) | ((found == least[:, None]) & (page.ids[a:b] <= last[:, None]))
        good &= page.rows[a:b] != rows[who][:, None]
        query, entry = np.nonzero(good)
        if not len(query):
            return
        changed, place = np.unique(query, return_inverse=True)
        owner = np.concatenate([np.repeat(np.arange(len(changed)), k), place])
        score = np.concatenate([scores[who[changed]].ravel(), found[query, entry]])
        name = np.concatenate([ids[who[changed]].ravel(), page.ids[a:b][entry]])
        best = np.lexsort((name, -1 - score, owner))  # -1 - score: descending, without overflow
        first = np.searchsorted(owner[best], np.arange(len(changed)))
        top = best[first[:, None] + np.arange(k)]
        scores[who[changed]], ids[who[changed]] = score[top], name[top]

    at, step = 0, 1
    while at < len(pages):
        chosen = order[:, at: at + step]
        query, place = np.nonzero(np.take_along_axis(low, chosen, 1) <= reach(slice(None))[:, None])
        if not len(query):
            break
        page = chosen[query, place]
        for p in np.unique(page):
            who = query[page == p]
            for i in range(0, len(who), 4096):
                some = who[i: i + 4096]
                some = some[low[some, p] <= reach(some)]
                if len(some):
                    visit(pages[p], some, to_center[some, p])
        at, step = at + step, step * 2
    return scores, ids


_NODE = ("block int, cell int, page boolean, n int, rows binary, ids binary, vectors binary, away binary, "
         "center binary, parent double")


def _node(block: int, cell: int, page: bool, rows, ids, vectors, away, center=np.empty(0), parent=0.0) -> dict:
    return {"block": block, "cell": cell, "page": page, "n": len(rows), "rows": rows.tobytes(), "ids": ids.tobytes(),
            "vectors": vectors.tobytes(), "away": away.tobytes(), "center": center.tobytes(), "parent": parent}


_NODE_ARROW = pa.schema([("block", pa.int32()), ("cell", pa.int32()), ("page", pa.bool_()), ("n", pa.int32()),
                         *[(c, pa.binary()) for c in ("rows", "ids", "vectors", "away", "center")], ("parent", pa.float64())])


def top_matches(vectors: DataFrame, k: int = ANSWERS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row with ``asks``, the
    ``k`` other rows with the highest inner products (fewer if there are no more).

    ``vectors`` has ``vec_id``, ``embedding`` and ``asks``; other columns are
    ignored.  Rows whose embedding is NULL or has a NULL, NaN or infinite
    component take no part.  Vectors of different lengths are compared as if
    the shorter one ended in zeros.  Equal scores are ranked by vec_id, NULL
    first.  Rows that repeat a vec_id are rows of their own, as queries and as
    matches.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = vectors.where(is_finite_vector("embedding")).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NONE)).alias("id"), "embedding",
        F.coalesce("asks", F.lit(False)).alias("asks"))
    size = usable.select(F.size("embedding").alias("w"), whole_components("embedding", SCALE).alias("v")).agg(
        F.count(F.lit(1)), F.max("w"), F.max(F.greatest(F.array_max("v"), -F.array_min("v"))),
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    count, space = size[0], Space(size[1] or 0, size[2] or 0.0, size[3] or 0.0)
    # Larger inputs get more and larger blocks, so what is sent between them stays in proportion.
    blocks = max(1, ceil(sqrt(count) / 32), ceil(count * space.width / BLOCK))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(min(blocks, MOST_REGIONS)).select("embedding").toArrow()
    routes = space.lifted(np.unique(whole_matrix(sample.column(0).combine_chunks(), SCALE, space.width), axis=0)) \
        if count else np.zeros((1, 1))

    def place(batches):
        for batch in batches:
            v = whole_matrix(batch.column(3), SCALE, space.width)
            away = space.distances(space.lifted(v), routes)
            region = away.argmin(axis=1)
            yield pa.record_batch([
                *batch.columns[:3], pa.array(region.astype(np.int32)), pa.array(away[np.arange(len(v)), region]),
                pa.array([x.tobytes() for x in v.astype(space.kind)], pa.binary())],
                ["row", "id", "asks", "region", "away", "vector"])

    placed = usable.select(F.monotonically_increasing_id().alias("row"), "id", "asks", "embedding").mapInArrow(
        place, "row long, id long, asks boolean, region int, away double, vector binary").checkpoint()
    stats = placed.groupBy("region").agg(F.count(F.lit(1)), F.max("away"), F.count_if("asks")).collect()  # one row a region
    parts, radius = np.zeros(len(routes), int), np.full(len(routes), -np.inf)
    for region, n, away, _ in stats:
        parts[region], radius[region] = ceil(n * blocks / count), away
    first = np.concatenate([[0], np.cumsum(parts)])
    groups = max(1, ceil(sum(s[3] for s in stats) * space.width / QUERIES))
    total = max(int(first[-1]), 1)

    def matrix(data: bytes) -> np.ndarray:
        return np.frombuffer(data, space.kind).reshape(-1, space.width).astype(np.float64)

    def anchor(block: int) -> tuple[int, np.ndarray]:
        region = int(np.searchsorted(first, block, "right")) - 1
        return region, routes[region]

    def build(batches):
        for group in grouped(batches, ["block"]):
            block, v = group["block"][0], matrix(b"".join(group["vector"]))
            region, root = anchor(block)
            rows, asks = np.array(group["row"]), np.array(group["asks"], bool)
            pages = build_pages(v, np.array(group["id"]), rows, root, space)
            floors = best_first(v[asks], rows[asks], np.full(asks.sum(), NONE), pages, root, space, k)[0][:, -1]
            nodes = [_node(block, 0, True, p.rows, p.ids, p.vectors.astype(space.kind), p.away, p.center, p.parent) for p in pages]
            # Queries go on to each region that their k-th score so far reaches.
            asked, names, own = v[asks], np.array(group["id"])[asks], rows[asks]
            for i in range(0, len(asked), PAGE):
                s = slice(i, i + PAGE)
                least = np.sqrt(np.maximum((asked[s] ** 2).sum(axis=1) + space.square - 2.0 * floors[s], 0)) + space.slack
                near = space.distances(asked[s], routes) - radius <= np.where(floors[s] == NONE, np.inf, least)[:, None]
                for r in np.flatnonzero(near.any(axis=0) & (parts > 0)):
                    w = near[:, r]
                    cell = (block * 31 + i // PAGE) % groups
                    nodes += [_node(b, cell, False, own[s][w], names[s][w], asked[s][w].astype(space.kind), floors[s][w])
                              for b in range(first[r], first[r + 1])]
            for i in range(0, len(nodes), 64):
                yield pa.RecordBatch.from_pylist(nodes[i: i + 64], _NODE_ARROW)

    def search(batches):
        for group in grouped(batches, ["block", "cell"]):
            numbers = [{c: np.frombuffer(group[c][i], np.int64) for c in ("rows", "ids")} for i in range(len(group["n"]))]
            asking = [i for i, page in enumerate(group["page"]) if not page]
            if not asking:
                continue
            pages = [Page(np.frombuffer(group["center"][i]), group["parent"][i], np.frombuffer(group["away"][i]),
                          matrix(group["vectors"][i]), numbers[i]["ids"], numbers[i]["rows"])
                     for i, page in enumerate(group["page"]) if page]
            rows, names = (np.concatenate([numbers[i][c] for i in asking]) for c in ("rows", "ids"))
            floors = np.concatenate([np.frombuffer(group["away"][i], np.int64) for i in asking])
            scores, ids = best_first(np.concatenate([matrix(group["vectors"][i]) for i in asking]), rows, floors, pages,
                                     anchor(group["block"][0])[1], space, k)
            query, place = np.nonzero(scores > NONE)
            yield pa.record_batch([pa.array(x) for x in (rows[query], names[query], ids[query, place], scores[query, place])],
                                  ["row", "query_id", "vec_id", "score"])

    begin, spread = (F.array(*[F.lit(int(x)) for x in a]) for a in (first[:-1], np.maximum(parts, 1)))
    block = F.get(begin, F.col("region")) + F.pmod(F.xxhash64("row"), F.get(spread, F.col("region")))
    tree = placed.withColumn("block", block.cast("int")).repartition(total, "block").sortWithinPartitions("block") \
        .select("block", "row", "id", "asks", "vector").mapInArrow(build, _NODE).checkpoint()
    every = F.sequence(F.lit(0), F.lit(groups - 1))
    cells = tree.withColumn("cell", F.explode(F.when(F.col("page"), every).otherwise(F.array("cell"))))
    found = cells.repartition(total * groups, "block", "cell").sortWithinPartitions("block", "cell") \
        .mapInArrow(search, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row", "query_id").orderBy(F.desc("score"), "vec_id")
    named = [F.when(F.col(c) != NONE, F.col(c)).alias(c) for c in ("query_id", "vec_id")]
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(named[0], "rank", named[1], "score")


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for each vec_id divisible by 50."""
    return top_matches(read_table(spark, base_dir, "embeddings").withColumn("asks", F.col("vec_id") % 50 == 0))


# The same by comparing all vectors, as SQL over a view named embeddings.
EMBEDDING_MATCHES_SQL = """
WITH v AS (
  SELECT row_number() OVER () AS n, vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS c
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT q.n, q.vec_id AS query_id, v.vec_id, CAST(list_sum(list_transform(list_zip(q.c, v.c), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v ON q.n <> v.n WHERE q.vec_id % 50 = 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY n ORDER BY score DESC, vec_id) AS INTEGER) AS rank FROM scores)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
