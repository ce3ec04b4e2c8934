"""Mix the sources of a corpus to target weights.

1. *Pack.*  The words of a source, document after document, are one stream,
   cut into blocks of ``BLOCK_WORDS`` words.  Offsets come from a two-level
   running total, so a source that holds most rows is spread over tasks.
2. *Weigh.*  Sources in code-point order (NULL last) have the weights 5, 2, 1,
   5, 2, 1 and so on.  Together they give 1.5 times the words of the corpus,
   each at most twice its own; what a source can't give, the others share by
   weight.
3. *Draw.*  Each source has as many output slots as its target takes.  A
   pseudorandom permutation deals all slots over the output, which draws the
   source counts of each output shard: multinomial counts, given totals that
   meet the targets exactly.
4. *Map.*  Slot j of a source takes block p(j) of the pass it is in, where p
   is a pseudorandom permutation of the source's block numbers; so a pass
   takes each block once.  Slots and blocks are then joined by number.

All of it is arithmetic on numbers, so the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.near_groups import BROADCAST_BYTES, version
from adlens.llm.ranges import running_total
from adlens.session import bounded_broadcast, checkpoint_root
from adlens.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
PART_ROWS = 8192
ROUNDS = 24


def permuted(place: Column, size: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0 .. size - 1 ("swap or not" rounds:
    each pairs the numbers up and swaps a pair or leaves it)."""
    def turn(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(seed), r), size) - x, size)
        return F.when(F.xxhash64(F.lit(seed), r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), place.cast("long"), turn)


def words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def packed(docs: DataFrame) -> DataFrame:
    """Each row's ``size`` in words and its ``start`` in its source's stream."""
    rows = docs.select("doc_id", version().alias("version"), "source",
                       F.when(F.col("text").isNull(), 0).otherwise(F.size(words())).cast("long").alias("size")).checkpoint()
    parts = rows.count() // PART_ROWS + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "version"), F.lit(parts)))
    return running_total(rows, ["source"], "part", ["doc_id", "version"], "size", "start").drop("part").checkpoint()


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(source, source_size, target)`` from packed rows; one row a source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sized = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sized = sized.withColumns({"weight": weight, "most": F.col("source_size") * MOST_PASSES})
    # The sources that fill up first are those with the lowest limit for their weight.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    rate = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sized = sized.withColumn("rate", rate).withColumn("full", F.col("rate") * F.col("weight") >= F.col("most"))
    # The rate at the first source that does not fill up; it falls after that.
    shared = F.max(F.when(~F.col("full"), F.col("rate"))).over(everything)
    return sized.withColumn("shared", shared).select("source", "source_size", F.when(
        F.col("full"), F.col("most").cast("double")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def slots(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The output: ``(shard, slot, source, block, n_words)``."""
    size, block = F.col("source_size"), F.lit(BLOCK_WORDS)
    plan = sources.where("source_size > 0").withColumn("words", F.round("target").cast("long")).withColumns({
        "blocks": F.ceil(size / block), "whole": F.floor(size / block),
        "passes": F.floor(F.col("words") / size), "rest": F.col("words") % size})
    plan = plan.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    plan = plan.withColumns({"before": F.sum("slots").over(order) - F.col("slots"),
                             "all": F.sum("slots").over(Window.partitionBy(F.lit(0)))}).where("slots > 0")
    # Numbers in two steps, so that no row holds all the slots of a large source.
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD_SLOTS))))
    # A fixed number of partitions: few rows come in, many go out.
    runs = runs.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "run")
    first = F.col("run") * SHARD_SLOTS
    every = runs.withColumn("j", F.explode(F.sequence(first, F.least(first + SHARD_SLOTS, F.col("slots")) - 1)))
    every = every.withColumns({"pass": F.floor(F.col("j") / F.col("blocks")), "k": F.col("j") % F.col("blocks"),
                               "at": permuted(F.col("before") + F.col("j"), F.col("all"), seed)})
    # The last block of a source is shorter: it comes last in each pass.
    taken = F.when(F.col("k") < F.col("whole"), permuted(F.col("k"), F.col("whole"), seed + 1)).otherwise(F.col("k"))
    room = F.when(F.col("pass") < F.col("passes"), block).otherwise(F.col("rest") - F.col("k") * block)
    return every.select(F.floor(F.col("at") / SHARD_SLOTS).alias("shard"), F.col("at").alias("slot"), "source",
                        taken.alias("block"), F.least(room, block, size - taken * block).alias("n_words"))


def taken_pieces(rows: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """The parts of documents that fill the slots: ``(shard, slot, source,
    start, skip, n)``, words ``skip`` to ``skip + n`` of the document at ``start``."""
    pieces = rows.where("size > 0").select("source", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    wanted = slots(sources, seed).withColumnsRenamed({"source": "_source", "block": "_block"})
    # Spark takes the slots for few, as they come from few rows, and would broadcast them.
    both = pieces.join(wanted.hint("merge"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    a = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    b = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("n_words"))
    return both.select("shard", "slot", "source", "start", (a - F.col("start")).alias("skip"), (b - a).alias("n")).where("n > 0")


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: ``(shard, slot, source, text)``, one row for each slot,
    its words separated by spaces.  Sort by ``slot`` within a shard to read
    the sources interleaved."""
    checkpoint_root(docs.sparkSession)
    rows = packed(docs)
    pieces = taken_pieces(rows, source_targets(rows), seed).withColumnRenamed("source", "_source")
    named = rows.select("doc_id", "version", "source", "start").join(
        pieces, F.col("source").eqNullSafe(F.col("_source")) & (rows["start"] == pieces["start"])).drop(pieces["start"], pieces["_source"])
    texts = docs.select("doc_id", version().alias("version"), "source", words().alias("words")).dropDuplicates(["doc_id", "version", "source"]) \
        .withColumnsRenamed({"doc_id": "_doc_id", "version": "_version", "source": "_source"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("version") == F.col("_version"))
    part = F.array_join(F.slice("words", (F.col("skip") + 1).cast("int"), F.col("n").cast("int")), " ")
    return named.join(texts, same).groupBy("shard", "slot", "source").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "skip", part.alias("part")))),
                                 lambda p: p["part"]), " ").alias("text"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix in whole documents, with the columns of ``docs``: a document is
    returned as often as the mix takes its first word.

    Documents without words have no part in it.  Of rows that repeat doc_id,
    source and text, each is returned as often as the most taken one.
    """
    checkpoint_root(docs.sparkSession)
    rows = packed(docs)
    pieces = taken_pieces(rows, source_targets(rows), seed).where("skip = 0").groupBy("source", "start") \
        .agg(F.count(F.lit(1)).cast("int").alias("times")).withColumnsRenamed({"source": "_source", "start": "_start"})
    times = rows.where("size > 0").join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start"))) \
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("source").alias("_from")).agg(F.max("times").alias("_times"))
    times, _ = bounded_broadcast(times.checkpoint(), BROADCAST_BYTES)
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_from")) & (version() == F.col("_version"))
    return docs.join(times, same).withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def words_taken(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of
    ``docs`` (``doc_id``, ``text``, ``source``; others are ignored): its
    words, its source's words and target, and how many of its words the mix
    takes, repeats counted.  NULL and empty texts have size 0."""
    checkpoint_root(docs.sparkSession)
    rows = packed(docs)
    sources = source_targets(rows).checkpoint()
    taken = taken_pieces(rows, sources, seed).groupBy("source", "start").agg(F.sum("n").alias("taken")) \
        .withColumnsRenamed({"source": "_source", "start": "_start"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    totals, _ = bounded_broadcast(sources.withColumnRenamed("source", "_from"), BROADCAST_BYTES)
    return rows.join(taken, same, "left").join(totals, F.col("source").eqNullSafe(F.col("_from"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of each row of the whole ``documents`` table."""
    return words_taken(read_table(spark, base_dir, "documents"))
