"""Documents whose word shingles overlap, joined into groups.

A document is the set of its distinct five-word shingles.  Two documents link
when their sets have a Jaccard similarity of 0.75 or more; links make groups.

*Exact copies* have equal sets; one stands for all of them.

*Candidates.*  Let 64 shingles with the smallest hashes stand for a set.  Of
the first 64 shingles of the union of two linked sets, in hash order, three
quarters are common on average, and fewer than 17 with a chance below one in
10^14 (never, if the union has up to 64).  So each set can set aside the 16
of its shingles that most documents have: one common shingle is left, and
passages that many documents share don't bring those together.

*Search.*  Documents that share a remaining shingle are searched together by
``near_groups.find_links``, which compares whole sets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import near_groups, texthash
from adlens.operators.identity import connected_components
from adlens.session import checkpoint_root, join_back
from adlens.sources.tables import read_table

SKETCH = 64
SPARE = 16


def _sketches(batches):
    for batch in batches:
        for a, texts in texthash.text_blocks(batch.column(2)):
            sets = texthash.word_shingles(texts)
            marks = [texthash.digest(s) for s in sets]
            yield pa.record_batch([
                batch.column(0).slice(a, len(texts)), batch.column(1).slice(a, len(texts)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()),
                pa.array([s[:SKETCH].view("int64") for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "version", "n_shingles", "d1", "d2", "sketch"])


def sketch_keys(sets: DataFrame) -> DataFrame:
    """``(id, key)``: sketch shingles that other sets have too, without the
    most frequent ones, from rows ``(id, n, sketch)``."""
    shingles = sets.select("id", "n", F.explode("sketch").alias("key"))
    often = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    ranked = join_back(shingles, often, "key").groupBy("id", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("f", "key")), asc=False).alias("keys"))
    # A small set shares at least three quarters of its shingles: keep one of those.
    spare = F.least(F.lit(SPARE), F.ceil(F.col("n") * 3 / 4) - 1).cast("int")
    return ranked.select("id", F.explode(F.slice("keys", spare + 1, SKETCH)).alias("k")).select("id", "k.key")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, version)`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    ``component_id`` is the smallest doc_id that links lead to.  A document
    without words (NULL, empty or white space) has no shingles and stays
    alone, as does a row with a NULL doc_id, whose component_id is NULL.
    Repeated rows are returned as often as they come; rows that repeat a
    doc_id with another text are linked by their own texts; ``version`` tells
    them apart.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", near_groups.version().alias("version"), F.col("text").cast("binary").alias("text"))
    sets = docs.mapInArrow(_sketches, "doc_id long, version long, n_shingles long, d1 long, d2 long, "
                                      "sketch array<long>").checkpoint()
    distinct = sets.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2").agg(
        F.min(F.struct("doc_id", "version", "n_shingles", "sketch")).alias("r"))
    distinct = distinct.select("d1", "d2", F.col("r.doc_id").alias("id"), F.col("r.version").alias("version"),
                               F.col("r.n_shingles").alias("n"), F.col("r.sketch").alias("sketch")).checkpoint()
    clusters = near_groups.candidate_clusters(sketch_keys(distinct))
    members = distinct.select("id", "version", "n", F.col("id").alias("doc_id")).join(clusters, "id").checkpoint()
    links = near_groups.search_clusters(docs, members, ["doc_id", "version"], texthash.word_shingles)
    groups = connected_components(links)
    labels = distinct.select("d1", "d2", "id").join(groups, "id", "left").select(
        "d1", "d2", F.coalesce("component", "id").alias("component_id"))
    return join_back(sets.drop("sketch"), labels, "d1", "d2", how="left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), "version")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(read_table(spark, base_dir, "documents"))
