"""Find passages of a benchmark in documents.

A window is ten consecutive words of an item (a shorter item is one window).
A document word inside any occurrence of a window is a hit.

The search is a prefix-filtered set join on word shingles:

1. One scan keeps where documents have any shingle of the benchmark, and so
   counts how often each occurs in the corpus.
2. Of each window only the rarest shingle is joined: a document without it
   doesn't have the window.  Common phrases are hardly ever joined.
3. A joined shingle fixes how item and document would align.  Alignments that
   leave no room for a window in the document go.
4. On the others, a run of matching shingles as long as a window is an
   occurrence, once its words are compared with the document's.

Shingles have three words, or as many as the shortest item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.near_groups import BROADCAST_BYTES, known_id, version
from adlens.session import bounded_broadcast, checkpoint_root
from adlens.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_ANY = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # before lower-casing


def words(text: Column | str = "text") -> Column:
    """Words with A-Z lower-cased: runs of digits, letters and all characters beyond ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def shingles(words: str, size: int) -> Column:
    """Hash of each run of ``size`` words of the array column; NULL with fewer words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, runs)


def _rarest(items: DataFrame, often: DataFrame, size: int) -> DataFrame:
    """``(item, n_item, i, shingle)``: the rarest shingle of each window."""
    # A shingle that no document has counts 0: its windows occur nowhere.
    counted = items.join(often, "shingle", "left").groupBy("item", "n_item").agg(F.sort_array(F.collect_list(
        F.struct("i", F.coalesce("f", F.lit(0)).alias("f"), "shingle"))).alias("s"))
    inside = F.least(F.lit(WINDOW), F.col("n_item")) - size + 1
    best = F.transform(F.sequence(F.lit(1), F.size("s") - inside + 1), lambda a: F.array_min(F.transform(
        F.slice("s", a, inside), lambda x: F.struct(x["f"].alias("f"), x["shingle"].alias("shingle"), x["i"].alias("i")))))
    return counted.select("item", "n_item", F.explode(F.array_distinct(best)).alias("b")).select(
        "item", "n_item", "b.i", "b.shingle").where("b.f > 0")


def occurrences(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc, version, item, first, last)``: runs of document words, counted
    from 0, that are covered by windows of an item."""
    texts = benchmark.select(F.col("item_id").alias("item"), words().alias("w")).where("size(w) > 0").distinct()
    shortest = texts.agg(F.min(F.size("w"))).first()[0]
    size = min(SHINGLE, shortest or SHINGLE)
    # An item is named by its id and words: ids may repeat.
    items = texts.select(F.struct("item", F.xxhash64("w").alias("v")).alias("item"), F.size("w").alias("n_item"),
                         F.posexplode(shingles("w", size)).alias("i", "shingle")).checkpoint()
    wanted, _ = bounded_broadcast(items.select("shingle").distinct(), BROADCAST_BYTES)
    found = docs.select("doc", "version", words().alias("w")).select(
        "doc", "version", F.size("w").alias("n_words"), F.posexplode(shingles("w", size)).alias("pos", "shingle")) \
        .join(wanted, "shingle").checkpoint()

    often = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("f"))
    rare, _ = bounded_broadcast(_rarest(items, often, size).checkpoint(), BROADCAST_BYTES)
    length = F.least(F.lit(WINDOW), F.col("n_item"))
    first = F.greatest(F.lit(0), F.col("i") + size - length)  # first and last window around the shingle
    last = F.least(F.col("i"), F.col("n_item") - length)
    aligned = found.join(rare, "shingle").withColumn("shift", F.col("pos") - F.col("i")) \
        .where((F.col("shift") + last >= 0) & (F.col("shift") + first + length <= F.col("n_words"))) \
        .select("doc", "version", "item", "shift").distinct()

    every, _ = bounded_broadcast(items, BROADCAST_BYTES)
    expected = aligned.join(every, "item").withColumn("pos", F.col("shift") + F.col("i"))
    same = expected.join(found.select("doc", "version", "pos", "shingle").distinct(), ["doc", "version", "pos", "shingle"])
    line = ["doc", "version", "item", "shift"]
    run = F.col("i") - F.row_number().over(Window.partitionBy(*line).orderBy("i"))
    runs = same.withColumn("run", run).groupBy(*line, "n_item", "run").agg(F.min("pos").alias("first"), (F.max("pos") + size - 1).alias("last"))
    runs = runs.where(F.col("last") - F.col("first") + 1 >= length)
    # Hashes led here; the words themselves decide.
    runs, _ = bounded_broadcast(runs.join(texts.select(F.struct("item", F.xxhash64("w").alias("v")).alias("item"), "w"), "item").select(
        "doc", "version", "item.item", "first", "last",
        F.slice("w", F.col("first") - F.col("shift") + 1, F.col("last") - F.col("first") + 1).alias("passage")).checkpoint(), BROADCAST_BYTES)
    read = docs.join(runs, ["doc", "version"]).withColumn("w", words())
    return read.where(F.slice("w", F.col("first") + 1, F.size("passage")) == F.col("passage")).select("doc", "version", "item", "first", "last")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, version)``
    for every row of ``docs`` (``doc_id``, ``text``; others are ignored).
    ``version`` tells apart rows that repeat a doc_id with another text.

    ``benchmark`` has ``item_id`` and ``text``; rows may repeat.  ``n_items``
    and the hash of their sorted ids are about items of which a window
    occurs.  NULL and empty texts have no words.  An item with a NULL id makes
    hits but isn't counted.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", known_id().alias("doc"), version().alias("version"), "text")
    hits = occurrences(keyed, benchmark).checkpoint()
    n_hit = hits.select("doc", "version", F.explode(F.sequence("first", "last")).alias("pos")).distinct() \
        .groupBy("doc", "version").agg(F.count(F.lit(1)).alias("n_hit"))
    items = hits.groupBy("doc", "version").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    found, _ = bounded_broadcast(n_hit.join(items, ["doc", "version"]).checkpoint(), BROADCAST_BYTES)
    count = F.size(F.array_remove(F.split("text", BETWEEN_ANY), ""))
    return keyed.select("doc_id", "doc", "version", F.when(F.col("text").isNull(), 0).otherwise(count).cast("long").alias("n_words")).join(found, ["doc", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), "version")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table against the whole ``benchmark`` table."""
    return contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
