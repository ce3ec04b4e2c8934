"""Severity of toxic language, by cumulative-link ordinal regression.

Grades are ordered: 0 clean, 1 toxic, 2 severely toxic.  One weight for each
text feature serves all thresholds, P(grade >= k) = logistic(w.x - t_k), and
the expected severity is the sum of these chances.

Features are runs of five bytes that occur in a text, lower-cased, with white
space as a space: they find word stems as well as words.  The model is fitted
on at most ``SAMPLE_ROWS`` labelled documents of each class; every document is
scored on its whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import texthash
from adlens.sources.tables import read_table

SAMPLE_ROWS = 2000
FEATURE_BITS = 20
RUN = 5
MOST_FEATURES = 4096
BATCH_ROWS = 1000
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(9, 14)]] = 32


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The feature at each byte of the texts, and where each text begins."""
    data, starts = texthash.joined([b"\n" + (t or b"") for t in texts])
    return (texthash.runs(_FOLD[data], RUN) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), starts


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 400, l1: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature and the thresholds, from rows of distinct features.

    Proximal gradient steps on the ordinal likelihood; the L1 penalty leaves
    most weights at exactly 0.
    """
    levels = int(grades.max(initial=1))
    size = 1 << FEATURE_BITS
    toxic = np.zeros(size)
    clean = np.zeros(size)
    for row, grade in zip(rows, grades):
        (toxic if grade else clean)[row] += 1
    # Only features that are several times as common in toxic texts can raise the severity.
    lift = (toxic / max((grades > 0).sum(), 1)) / ((clean + 1) / (max((grades == 0).sum(), 1) + 1))
    score = np.where((toxic >= 3) & (lift >= 4), toxic * np.log(np.maximum(lift, 1)), 0)
    used = np.argsort(-score, kind="stable")[:MOST_FEATURES]
    used = used[score[used] > 0]
    column = np.full(size, -1)
    column[used] = np.arange(len(used))
    kept = [column[r][column[r] >= 0] for r in rows]
    place, doc = np.concatenate([*kept, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), [len(k) for k in kept])

    weight, cut = np.zeros(len(used)), np.linspace(1, 2, levels)
    speed_w, speed_c = np.full(len(used), 1e-8), np.full(levels, 1e-8)
    for _ in range(steps):
        x = np.bincount(doc, weight[place], len(rows))
        chance = _logistic(x[:, None] - cut[None, :])
        # P(grade = g) is a difference of neighbouring chances.
        ends = np.hstack([np.ones((len(rows), 1)), chance, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        own = np.maximum(ends[at, grades] - ends[at, grades + 1], 1e-9)
        slope = ends * (1 - ends)
        per_row = -(slope[at, grades] - slope[at, grades + 1]) / own / len(rows)
        grad_w = np.bincount(place, per_row[doc], len(used))
        grad_c = np.zeros(levels + 2)
        np.add.at(grad_c, grades, slope[at, grades] / own / len(rows))
        np.add.at(grad_c, grades + 1, -slope[at, grades + 1] / own / len(rows))
        speed_w += grad_w ** 2
        speed_c += grad_c[1:-1] ** 2
        rate = 0.5 / np.sqrt(speed_w)
        weight -= rate * grad_w
        weight = np.sign(weight) * np.maximum(np.abs(weight) - rate * l1, 0)
        cut = np.sort(cut - 0.5 / np.sqrt(speed_c) * grad_c[1:-1])
    full = np.zeros(size, np.float32)
    full[used] = weight
    return full, cut


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades for labels that only say toxic or not.

    A toxic text is severe (2) if it has more of the features that toxic texts
    alone have than the median toxic text, else 1.
    """
    clean = np.zeros(1 << FEATURE_BITS, bool)
    count = np.zeros(1 << FEATURE_BITS, np.int64)
    for row, bad in zip(rows, toxic):
        if bad:
            count[row] += 1
        else:
            clean[row] = True
    telling = (count >= 5) & ~clean
    found = np.array([telling[r].sum() for r in rows], np.int64)
    middle = np.median(found[toxic > 0]) if (toxic > 0).any() else 0
    return np.where(toxic > 0, np.where(found > middle, 2, 1), 0)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct features and the toxic label of up to ``SAMPLE_ROWS`` documents of each class."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    some = [known.where(test).orderBy(order, "doc_id").limit(SAMPLE_ROWS) for test in ("toxic > 0", "toxic <= 0")]
    picked = docs.join(F.broadcast(some[0].unionByName(some[1])), "doc_id").select("toxic", F.col("text").cast("binary"))

    def distinct(batches):
        for batch in batches:
            rows = [np.unique(features([t])[0]) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "row"])

    table = picked.mapInArrow(distinct, "toxic int, row array<int>").toArrow()
    rows = [np.asarray(r.values) for r in table.column("row")]
    return rows, np.array(table.column("toxic").to_pylist(), np.int64)


def severity(docs: DataFrame, weights: np.ndarray, cuts: np.ndarray) -> DataFrame:
    """``docs`` with ``severity`` (0 to the highest grade) and ``toxic`` (more
    likely than not of grade 1 or above).

    Other columns stay; columns of those names are replaced.  A NULL text is
    empty and clean.  Only the text goes through Python.
    """
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used.astype(np.int32), weights[used], cuts))

    def score(column: pa.Array) -> pa.Array:
        places, values, cut = model.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[places] = values
        sums = []
        for start in range(0, len(column), BATCH_ROWS):
            texts = column.slice(start, BATCH_ROWS).to_pylist()
            for a, b in texthash.blocks(texts):
                found, starts = features(texts[a:b])
                at = np.flatnonzero(table[found])
                once = np.unique((np.searchsorted(starts, at, "right") - 1 << FEATURE_BITS) + found[at])
                sums.append(np.bincount(once >> FEATURE_BITS, table[once & (1 << FEATURE_BITS) - 1], b - a)[: b - a])
        chance = _logistic(np.concatenate([*sums, np.empty(0)])[:, None] - cut[None, :])
        return pa.StructArray.from_arrays([pa.array(chance.sum(axis=1)), pa.array(chance[:, 0] >= 0.5)], ["severity", "toxic"])

    # Not deterministic for the optimizer: a filter on the result must not score the texts once more.
    scored = F.arrow_udf(score, "severity double, toxic boolean").asNondeterministic()(F.col("text").cast("binary"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("severity", "toxic")]
    return docs.select(F.struct(*kept).alias("row"), scored.alias("found")).select("row.*", "found.*")


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from labelled documents."""
    rows, toxic = labelled_sample(docs, labels)
    return fit(rows, severity_grades(rows, toxic))


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, severity, toxic)`` for the whole ``documents`` table, from a
    model fitted on ``labels``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return severity(docs, *train(docs, read_table(spark, base_dir, "labels"))).select("doc_id", "severity", "toxic")
