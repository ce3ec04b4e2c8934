"""Document fingerprints by winnowing.

Every run of ``RUN`` characters is hashed; of each ``WINDOW`` consecutive
hashes the smallest is chosen, the rightmost of equal ones, and the chosen
hashes with their positions are the fingerprint.  So two texts that have
``RUN + WINDOW - 1`` characters in a row in common share a hash, and no match
shorter than ``RUN`` characters counts.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlens.llm.near_groups import known_id, version
from adlens.llm.texthash import runs
from adlens.sources.tables import read_table

# Matches of 23 characters are sure to be seen, so short texts can be compared too.
RUN = 8
WINDOW = 16
_RANGES_PER_PARTITION = 4


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes (32 bits) and the positions of their runs.

    A text shorter than a run is hashed whole; an empty one has no hashes.
    """
    data = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(data):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    hashes = runs(data, min(RUN, len(data))) & np.uint64(0xFFFFFFFF << 32)
    # A larger position makes a smaller number: the rightmost minimum wins.
    least = hashes | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1, dtype=np.int64).astype(np.uint64)
    if len(least) <= WINDOW:
        least = least.min(keepdims=True)
    else:
        step = 1
        while step < WINDOW:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
    chosen = least[np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), 0xFFFFFFFF - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the larger fingerprint's distinct hashes that the other has
    too: 1 for equal ones (two empty ones included), 0 for unrelated ones."""
    a, b = np.unique(a), np.unique(b)
    most = max(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / most if most else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, hashes, positions)`` for every row of ``docs``; a NULL text is empty."""
    def choose(batches):
        for batch in batches:
            made = [winnow(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([h.astype(np.int64) for h, _ in made], pa.list_(pa.int64())),
                                   pa.array([p for _, p in made], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(choose, f"doc_id {kind}, hashes array<long>, positions array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, text, range, extra)``, sorted so that each is followed by
    the next document: by doc_id, then by a hash of the text, NULL ids first.

    Ids are cut into ranges.  The first document of a range is also sent to
    the end of the range before it (the first of all to the last), marked
    ``extra``.  Only one id for each range passes through the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", known_id().alias("doc"), version().alias("version"))
    firsts = keyed.select("doc", "version").repartitionByRange(parts * _RANGES_PER_PARTITION, "doc") \
        .groupBy(F.spark_partition_id()).agg(F.min(F.struct("doc", "version")).alias("first")).select("first.*").collect()
    begins = sorted((r["doc"], r["version"]) for r in firsts)
    ids, versions = np.array([b[0] for b in begins], np.int64), np.array([b[1] for b in begins], np.int64)

    @pandas_udf("array<int>")
    def ranges(doc, version):
        import pandas as pd
        own = np.searchsorted(ids, doc.to_numpy(), "right") - 1
        begin = (ids[own] == doc.to_numpy()) & (versions[own] == version.to_numpy())
        before = (own - 1) % len(ids)
        return pd.Series([[a, b] if f else [a] for a, b, f in zip(own, before, begin)])

    sent = keyed.select("*", F.posexplode(ranges("doc", "version")).alias("extra", "range"))
    return sent.repartition(parts, "range").sortWithinPartitions("range", "extra", "doc", "version")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``; others are
    ignored) and an edited text: its last half replaced by the first as many
    characters of the next document in doc_id order (the first after the last).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``
    (hashes in hex), ``near_edited`` and ``near_next`` (``likeness`` to the
    edited text's and the next document's fingerprint) and ``positions``.
    A NULL text is empty.  Rows that repeat a doc_id follow each other.
    """
    def line(hashes):
        return hashes.astype(">u4").tobytes().hex()

    def pairs(batches):
        held = None
        for batch in batches:
            out = []
            for doc_id, text, extra, at in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text or ""
                mark = winnow(text)
                if held and held[3] == at:
                    out.append(compared(held, text, mark[0]))
                    held = None
                if not extra:
                    held = (doc_id, text, mark, at)
            if out:
                yield pa.RecordBatch.from_pylist(out, _COMPARED)

    def compared(own, following, next_hashes):
        doc_id, text, (hashes, positions), _ = own
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed, _ = winnow(edited)
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(),
                "fingerprint": line(hashes), "edited_fingerprint": line(changed), "near_edited": likeness(hashes, changed),
                "near_next": likeness(hashes, next_hashes), "positions": positions.tolist()}

    rows = with_next(docs).select(F.col("doc_id").cast("long"), "text", "extra", "range")
    return rows.mapInArrow(pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double, positions array<long>")


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                       ("near_next", pa.float64()), ("positions", pa.list_(pa.int64()))])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return compare_with_next(read_table(spark, base_dir, "documents"))
