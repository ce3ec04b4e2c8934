"""How far the sources of each language differ in the words they use.

A term is a run of letters (anything but ASCII signs and digits), A-Z
lower-cased.  Each language keeps the terms that occur in at least
``LEAST_DOCUMENTS`` of its documents.  A source gives a term the smoothed share
p = 1 + floor(UNIT * (count + 2) / (N + 2 V)), with N its occurrences of kept
terms and V the number of kept terms; two shares differ by
floor((p - q)^2 / (p + q)).  All of it is whole-number arithmetic.

*Pairs of sources* need every source, every other source and every term: a
cube.  It is cut along all three sides.  A task owns a cell, which is one block
of sources, another one and one block of terms; it gets the two slices of
counts that meet there and adds up the differences of its terms.  The sums of a
pair's cells are then added.  A term that neither source has differs by the
same amount each time, so those terms are counted instead of sent.

*Telling terms* of a source are those it uses more than its language does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.near_groups import BROADCAST_BYTES, grouped
from adlens.session import bounded_broadcast, checkpoint_root, join_back
from adlens.sources.tables import read_table

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Sides of a cell: its counts as a table take about 1 MB.
SOURCES_IN_BLOCK = 32
TERMS_IN_BLOCK = 2048
# Counts that a task holds before it sends them on.
HELD = 1 << 19
PIECE = 1 << 22
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in parts that stay small however long it is."""
    letters = text.translate(_LETTERS)
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + PIECE) if len(letters) - at > PIECE else -1
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``, summed within each task; a row with
    a NULL term names every source, also one without terms."""
    def count(batches):
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def send():
            for (lang, source), (number, documents) in held.items():
                size = len(number) + 1
                yield pa.record_batch([
                    pa.array([lang] * size), pa.array([source] * size), pa.array([None, *number], pa.binary()),
                    pa.array([0, *number.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, number)], pa.int64()),
                ], ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                number, documents = held.setdefault((lang, source), (Counter(), Counter()))
                own = set()
                for part in terms(text):
                    number.update(part)
                    own.update(part)
                documents.update(own)
            if sum(len(number) for number, _ in held.values()) > HELD:
                yield from send()
        yield from send()

    return docs.mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def _share(n: Column, of: Column, kept: Column) -> Column:
    """p for ``n`` occurrences; 1 where the language keeps no terms."""
    scaled = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    exact = F.call_function("div", scaled, F.nullif((of + 2 * kept).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")))
    return F.coalesce(exact + 1, F.lit(1)).cast("long")


def _cell(group: dict[str, list], first: bool) -> pa.RecordBatch:
    """Partial sums of a cell for each of its pairs, given in both directions."""
    names, side = [], []
    base, kept = [], []
    place: dict[tuple, int] = {}
    for s, b, t, p, v in zip(*(group[c] for c in ("source", "side", "term", "p", "kept"))):
        if t is None:
            place[s] = len(names)
            names.append(s)
            side.append(b)
            base.append(p)
            kept.append(v)
    column: dict[bytes, int] = {}
    at = [(place[s], column.setdefault(t, len(column)), p) for s, t, p in zip(group["source"], group["term"], group["p"]) if t is not None]
    none = np.array(base, np.int64)
    shares = np.repeat(none[:, None], len(column), axis=1)
    if at:
        row, term, p = np.array(at, np.int64).T
        shares[row, term] = p
    a, b, value = [], [], []
    across, sides = group["a"][0] != group["b"][0], np.array(side)
    for i in range(len(names) - 1):
        other = np.arange(i + 1, len(names))
        other = other[sides[other] != side[i]] if across else other
        apart = (shares[other] - shares[i]) ** 2 // (shares[other] + shares[i])
        missing = (none[other] - none[i]) ** 2 // (none[other] + none[i])
        sums = apart.sum(axis=1) + missing * ((kept[i] if first else 0) - len(column))
        a += [names[i]] * len(other) + [names[j] for j in other]
        b += [names[j] for j in other] + [names[i]] * len(other)
        value += [*sums.tolist()] * 2
    return pa.record_batch([pa.array([group["lang"][0]] * len(a), pa.string()), pa.array(a, pa.string()), pa.array(b, pa.string()),
                            pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def source_pairs(shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: each two sources of a language, from
    rows ``(lang, source, term, p, kept, sources)``, of which those with a NULL
    term give a source's share of a term it does not have."""
    blocks = F.ceil(F.col("sources") / SOURCES_IN_BLOCK).cast("int")
    parts = F.greatest(F.ceil(F.col("kept") / TERMS_IN_BLOCK), F.lit(1)).cast("int")
    part = F.when(F.col("term").isNull(), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.hash("term"), parts)))
    sent = shares.withColumns({"side": F.pmod(F.hash("source"), blocks), "with": F.explode(F.sequence(F.lit(0), blocks - 1))}) \
        .withColumns({"a": F.least("side", "with"), "b": F.greatest("side", "with"), "part": F.explode(part)}) \
        .select("lang", "a", "b", "part", "side", "source", "term", "p", "kept")

    def add(batches):
        for group in grouped(batches, ["lang", "a", "b", "part"]):
            yield _cell(group, group["part"][0] == 0)

    cell = ["lang", "a", "b", "part"]
    sums = sent.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(add, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every
    language in ``docs`` (``text``, ``lang``, ``source``; others are ignored).

    Part ``pair`` has each other source of the language, part ``term`` up to
    ``TOP_TERMS`` terms that the source uses more than the language does.  A
    NULL text, lang or source reads as ''.  A source without terms is compared
    as well.  Equal values are ranked by item, in code-point order.
    """
    checkpoint_root(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                         F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    sums = term_counts(filled).repartition("lang", "term").groupBy("lang", "term", "source") \
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = sums.withColumns({
        "total": F.sum("n").over(term), "docs": F.sum("docs").over(term),
        "first": F.row_number().over(term.orderBy("source")) == 1,
    }).where(F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)).drop("docs").checkpoint()

    named = F.col("term").isNull()
    langs = counts.groupBy("lang").agg(F.count_if(~named & F.col("first")).alias("kept"), F.sum("n").alias("lang_n"),
                                       F.count_if(named).alias("sources"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n")).join(langs, "lang").checkpoint()
    sources, small = bounded_broadcast(sources, BROADCAST_BYTES)
    keys = ["lang", "source"]
    shares = (counts.join(sources, keys) if small else join_back(counts, sources, *keys)).withColumns({
        "p": _share(F.col("n"), F.col("source_n"), F.col("kept")),
        "q": _share(F.col("total"), F.col("lang_n"), F.col("kept"))})

    pairs = source_pairs(shares).select(*keys, F.lit("pair").alias("part"), "item", "value")
    above = F.col("p") - F.col("q")
    telling = shares.where("term is not null and p > q").select(
        *keys, F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        F.call_function("div", above * above, F.col("p") + F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sources of the whole ``documents`` table."""
    return divergence(read_table(spark, base_dir, "documents"))


# The same without cells, as SQL over a view named documents.
DOCUMENT_SOURCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS i, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT i, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT i) >= 10),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM d),
counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL) c USING (lang, source, term)),
shares AS (
  SELECT c.*, 1 + (1000000000 * (c.n + 2)::HUGEINT) // (sum(c.n) OVER (PARTITION BY c.lang, c.source) + 2 * s.v) AS p,
    1 + (1000000000 * (c.lang_n + 2)::HUGEINT) // (s.n + 2 * s.v) AS q
  FROM counts c JOIN sizes s USING (lang)),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, CAST(coalesce(s.value, 0) AS BIGINT) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, CAST((p - q) * (p - q) // (p + q) AS BIGINT) FROM shares WHERE n > 0 AND p > q)
SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
