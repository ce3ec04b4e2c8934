"""Token ids of a corpus in compact files that many tasks can read at once.

The files are Parquet.  A row is a segment: the ids of consecutive documents
in doc_id order, coded by ``rans`` in blocks that share the segment's
frequency table.  ``part`` and ``segment`` give the order of the rows;
``doc_ids`` and ``sizes`` tell which ids are whose.  Any segment, and any block
in it, can be decoded alone.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import rans
from adlens.llm.ranges import running_total
from adlens.llm.tokens import BlockPieces, read_tokenizer, tokenizer_file, worker_pieces
from adlens.session import work_path
from adlens.sources.tables import read_table

SEGMENT_TOKENS = 1 << 22
# Texts that are tokenized together.
BLOCK_BYTES = 1 << 24
END_ID = 2
_BLOCK = pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc", pa.int64())])
_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                      ("table", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_SEGMENT_SQL = ("part int, segment int, n_tokens long, doc_ids array<long>, sizes array<long>, table binary, "
                "blocks array<struct<n: int, states: binary, words: binary, crc: long>>")


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    coded = array("I", ids)
    if sys.byteorder == "big":
        coded.byteswap()
    return coded.tobytes()


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``BLOCK_BYTES`` of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``; others are ignored)
    and write the ids to the new folder ``path``.

    ``end_id`` follows each document; a NULL or empty text is that id alone.
    Rows that repeat a doc_id, or have none, are documents of their own: NULL
    comes first, repeats are ordered by a hash of the text.  A segment holds
    whole documents, about four million ids.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def segments(batches):
        pieces = worker_pieces(spec.value, id_bytes, BlockPieces)
        end = id_bytes([end_id])
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts = [], []

        def segment():
            ids = np.frombuffer(b"".join(parts), "<u4")
            table, coded = rans.encode(ids)
            row = {"part": part, "segment": number, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "sizes": [len(p) // 4 for p in parts], "table": table, "blocks": coded}
            return pa.RecordBatch.from_pylist([row], _SEGMENT)

        for block in (block for batch in batches for block in _blocks(batch)):
            for doc_id, ids in zip(block.column(0).to_pylist(), pieces.text_values(block.column(1).fill_null(""))):
                coded = ids + end
                doc_ids.append(doc_id)
                parts.append(coded)
                size += len(coded) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield segment()
        pa.default_memory_pool().release_unused()  # the worker lives on

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(segments, _SEGMENT_SQL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each document of the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit numbers.  A damaged block raises an error.
    """
    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(row["table"], row["blocks"]).astype("<u4")
                ends = np.cumsum(row["sizes"])
                for a in range(0, len(ends), 4096):
                    some = slice(a, a + 4096)
                    yield pa.record_batch([
                        pa.array(row["doc_ids"][some], pa.int64()),
                        pa.array(row["start"] + ends[some] - np.array(row["sizes"][some])),
                        pa.array(row["sizes"][some], pa.int64()),
                        pa.array([ids[e - n: e].tobytes() for e, n in zip(ends[some], row["sizes"][some])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
        pa.default_memory_pool().release_unused()

    files = spark.read.schema(_SEGMENT_SQL).parquet(path)
    starts = running_total(files.select("part", "segment", "n_tokens"), [], "part", ["segment"], "n_tokens", "start")
    return files.join(starts.drop("n_tokens"), ["part", "segment"]) \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Write ``docs`` to token files at ``path``, read them back and return
    ``(doc_id, start, n_tokens, ids_crc32)`` of each document."""
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table, through token files in the shared folder."""
    return token_file_index(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            work_path(spark, "tokens"))
