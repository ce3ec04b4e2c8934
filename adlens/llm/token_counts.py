"""Token counts of whole texts.

Two tiers answer for the pieces of a text.  A table of frequent pieces and
their token counts, of bounded size, is broadcast to all tasks; other pieces
are encoded where they are met and remembered by the worker.  No piece of the
corpus is shuffled.

The table only saves work, so it comes from a sample: of up to
``SAMPLE_ROWS`` texts, the ``TABLE_ENTRIES`` most frequent pieces.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.tokens import LONGEST_CACHED, Pieces, read_tokenizer, tokenizer_file, worker_pieces
from adlens.sources.tables import read_table

SAMPLE_ROWS = 2000
TABLE_ENTRIES = 50_000
LIMIT = 2048


def frequent_pieces(docs: DataFrame, spec: str) -> dict[str, int]:
    """Token counts of the sample's most frequent pieces."""
    def count(batches):
        for batch in batches:
            seen = Counter(w for t in batch.column(0).to_pylist() if t for w in t.split(" ") if len(w) <= LONGEST_CACHED)
            yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    sample = docs.select("text").limit(SAMPLE_ROWS).mapInArrow(count, "piece string, n long")
    top = sample.groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1") \
        .orderBy(F.desc("n"), "piece").limit(TABLE_ENTRIES).select("piece").toArrow()
    pieces = Pieces(spec, len).pieces
    return {p: pieces[p] for p in top.column(0).to_pylist()}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    ``tokenizer`` is the path of a tokenizer's JSON file.  Tokens are those of
    the whole text without begin, end or padding tokens; special strings in a
    text count as the library reads them.  NULL and empty texts have none.
    """
    spec = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_pieces(docs, spec)))

    def count(batches):
        spec, frequent = shared.value
        pieces = worker_pieces(spec, len)
        pieces.pieces.keep(frequent)
        for batch in batches:
            totals = [sum(pieces.values(t)) if t else 0 for t in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(totals, pa.int64()),
                                   pa.array([n > limit for n in totals], pa.bool_())],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
