"""Cluster vectors around centroids, with exact whole-number arithmetic.

Components are ``floor(SCALE * x)``.  A vector's squared distance to a centroid
is |v|^2 - 2 v.c + |c|^2.  The products v.c of every vector with every centroid
are stored beside the vector and carried from round to round: when a centroid
moves, a product changes by the components that moved only, so late rounds,
in which few components still move, cost little.  No round starts over.

Each round writes the updated products with ``checkpoint()``, so a lost
executor costs its tasks of one round.  Tasks add up their own vectors by
cluster and send one row for each centroid and component; the driver sees
these sums and the centroids, never vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.vectors import is_finite_vector, whole_components, whole_matrix
from adlens.session import checkpoint_root
from adlens.sources.tables import read_table

SCALE = 64
WIDTH = 64
CENTROIDS = 16
ROUNDS = 3
# Squared lengths up to this keep every distance within a long.
LONGEST = 1 << 60
STATE = "vec_id long, vector binary, products binary, cluster int, distance long"


@dataclass(frozen=True)
class Move:
    """A centroid's way to a new place: the components that change, by how
    much, and its new squared length."""

    parts: np.ndarray
    by: np.ndarray
    length: int


def moves(old: np.ndarray, new: np.ndarray) -> list[Move]:
    """How each centroid gets from its row of ``old`` to that of ``new``."""
    steps = new - old
    return [Move(np.flatnonzero(step), step[np.flatnonzero(step)], int(row @ row)) for step, row in zip(steps, new)]


def moved_products(vectors: np.ndarray, products: np.ndarray, way: list[Move]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(products, nearest, distance)`` after the centroids have moved; of
    equally near centroids the first."""
    products = products.copy()
    for k, move in enumerate(way):
        if len(move.parts):
            products[:, k] += vectors[:, move.parts] @ move.by
    far = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + np.array([m.length for m in way])
    nearest = far.argmin(axis=1)
    return products, nearest, far[np.arange(len(far)), nearest]


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).astype(np.int64)


def _packed(matrix: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())


def _kind(largest: float) -> str:
    """The smallest type for whole numbers up to ``largest``."""
    return next(f"<i{size}" for size in (1, 2, 4, 8) if largest < 1 << (8 * size - 1))


def clustered(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``
    for the vectors of ``width`` components in ``vectors`` (``vec_id``,
    ``embedding``; other columns are ignored).

    The first centroids are the vectors whose ids, as text after ``1:``, have
    the smallest SHA-256 digests; fewer vectors than that give fewer centroids.
    In each round every vector joins the nearest centroid, then each centroid
    moves to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared, the inertias are its sums over the cluster and over
    all, and the digest is that of the final centroid's components.

    Vectors that are NULL, of another length, or have a NULL, NaN or infinite
    component take no part, nor do those so long (2^30 after scaling) that
    distances would not fit a long.  Rows that repeat an id or a vector count
    each time.  A NULL id comes last among the digests.  Without vectors the
    result is empty.
    """
    checkpoint_root(vectors.sparkSession)
    length = F.aggregate(whole_components("embedding", SCALE), F.lit(0.0), lambda s, x: s + x * x)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") \
        .where(is_finite_vector("embedding") & (F.size("embedding") == width)).where(length < LONGEST)
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(digest.asc_nulls_last(), "embedding").limit(centroids).select("embedding").toArrow()
    place = whole_matrix(first.column(0).combine_chunks(), SCALE, width).astype(np.int64)
    count = len(place)
    longest = usable.agg(F.max(length)).first()[0] or 0.0
    # No component of a vector or centroid passes the longest vector's length by more than 1.
    small = _kind(longest ** 0.5 + 2)
    large = _kind((longest ** 0.5 + width) ** 2)

    def start(batches):
        for batch in batches:
            whole = whole_matrix(batch.column(1), SCALE, width)
            none = np.zeros((len(whole), count))
            yield pa.record_batch([batch.column(0), _packed(whole, small), _packed(none, large), pa.array([0] * len(whole), pa.int32()),
                                   pa.array([0] * len(whole), pa.int64())], ["vec_id", "vector", "products", "cluster", "distance"])

    def step(way: list[Move]):
        def move(batches):
            for batch in batches:
                products, nearest, distance = moved_products(
                    _matrix(batch.column(1), small, width), _matrix(batch.column(2), large, count), way)
                yield pa.record_batch([*batch.columns[:2], _packed(products, large), pa.array(nearest.astype(np.int32)),
                                       pa.array(distance)], batch.schema.names)
        return move

    def sums(batches):
        """Each component's sum by cluster, and as component ``width`` the number of vectors."""
        total = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            vectors, cluster = _matrix(batch.column(0), small, width), batch.column(1).to_numpy()
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                total[k] += np.append(own.sum(axis=0), len(own))
        cluster, part = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(total[cluster, part])],
                              ["cluster", "part", "total"])

    def assigned(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
        return state.mapInArrow(step(moves(old, new)), STATE).checkpoint()

    state = assigned(usable.mapInArrow(start, STATE), np.zeros_like(place), place)
    for _ in range(rounds):
        total = np.zeros((count, width + 1), object)
        parts = state.select("vector", "cluster").mapInArrow(sums, "cluster int, part int, total long")
        for k, part, value in parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(28,0)"))).collect():
            total[k, part] = int(value)
        moved = place.copy()
        for k in np.flatnonzero(total[:, width]):
            moved[k] = total[k, :width] // total[k, width]
        state, place = assigned(state, place, moved), moved

    # One row for each centroid.
    inertia = dict(state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)"))).collect())
    most = (1 << 63) - 1
    ends = [(k, min(int(inertia.get(k, 0)), most), min(int(sum(inertia.values())), most),
             sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for k, row in enumerate(place)]
    about = vectors.sparkSession.createDataFrame(ends, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clusters of the whole ``embeddings`` table."""
    return clustered(read_table(spark, base_dir, "embeddings"))


# The same with all distances computed anew in each round, as SQL over a view named embeddings.
_ASSIGN = """
near{i} AS (
  SELECT v.n, v.vec_id, v.c, m.k, list_sum(list_transform(list_zip(v.c, m.c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS distance
  FROM v CROSS JOIN m{i} m QUALIFY row_number() OVER (PARTITION BY v.n ORDER BY distance, m.k) = 1)"""
_MOVE = """
sums{i} AS (
  SELECT k, j, CAST(floor(CAST(sum(x) AS DOUBLE) / count(*)) AS BIGINT) AS x
  FROM (SELECT k, unnest(c) AS x, unnest(range(64)) AS j FROM near{i}) GROUP BY k, j),
m{next} AS (
  SELECT m.k, coalesce(s.c, m.c) AS c FROM m{i} m LEFT JOIN (SELECT k, list(x ORDER BY j) AS c FROM sums{i} GROUP BY k) s USING (k))"""
EMBEDDING_CLUSTERS_SQL = """
WITH v AS (
  SELECT row_number() OVER () AS n, vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS c
  FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
m0 AS (SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS k, c FROM v QUALIFY k < 16),""" + ",".join(
    _ASSIGN.format(i=i) + "," + _MOVE.format(i=i, next=i + 1) for i in range(ROUNDS)) + "," + _ASSIGN.format(i=ROUNDS) + f"""
SELECT vec_id, CAST(k AS INTEGER) AS cluster, CAST(distance AS BIGINT) AS distance,
  CAST(sum(distance) OVER (PARTITION BY k) AS BIGINT) AS cluster_inertia, CAST(sum(distance) OVER () AS BIGINT) AS inertia,
  sha256(array_to_string(m.c, ',')) AS centroid_sha256
FROM near{ROUNDS} JOIN m{ROUNDS} m USING (k)
"""
