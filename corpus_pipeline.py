"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``:

* ``toxicity`` drops documents that are more likely toxic than not,
* ``near_duplicates`` keeps the first document of each group of near copies,
* ``decontamination`` drops documents that have a passage of the benchmark,
* ``mixing`` repeats or leaves out documents so that sources meet their targets,
* ``token_files`` writes the token ids and returns where each document's are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontamination, jaccard_join, mixing, near_groups, token_files, toxicity
from adlens.llm.tokens import tokenizer_file
from adlens.session import bounded_broadcast, work_path
from adlens.sources.tables import read_table


def _rows_of(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are in ``named``
    (``left_semi``), or those that are not (``left_anti``)."""
    named, _ = bounded_broadcast(named, near_groups.BROADCAST_BYTES)
    return docs.join(named, (near_groups.known_id() == named["_id"]) & (near_groups.version() == named["_version"]), how)


def _names(found: DataFrame) -> DataFrame:
    return found.select(near_groups.known_id().alias("_id"), F.col("version").alias("_version"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.severity(docs, *model).where("not toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that repeat both doc_id and text are one document: one of them stays."""
    groups = jaccard_join.similar_documents(docs).checkpoint()
    later = _names(groups.where("doc_id > component_id")).distinct()
    repeated = _names(groups.where("doc_id is null or doc_id = component_id")).groupBy("_id", "_version") \
        .agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    once = _rows_of(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _rows_of(docs, later.unionByName(repeated), "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _rows_of(docs, _names(found.where("contaminated")).distinct().checkpoint(), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files.token_file_index(docs, tokenizer_file("byte_bpe_50k.json"), work_path(spark, "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
