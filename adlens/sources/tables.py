"""Table access by name inside a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed ad event log (``bid_events``)."""
    return read_table(spark, base_dir, "bid_events")


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet", numbered: bool = True) -> DataFrame:
    """Raw collector lines: ``(file_name, line_no, line)``.

    ``fmt='parquet'`` reads a table with these columns; ``fmt='text'`` reads
    plain log files, without ``line_no`` unless ``numbered``.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_text_lines(spark, path) if numbered else _text(spark, path).select("file_name", "line")


# File blocks whose line counts are broadcast: one row of about 200 bytes each.
MOST_BLOCKS = 1_000_000


def _text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files; only a line feed ends a line, a carriage return before it stays."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of plain text files, lines counted from 1.

    Tasks read blocks of files.  Lines are numbered within their block, and the
    lines of the blocks before it in the file are added.  Counting these reads
    the files once more; the lines themselves are never shuffled, as the counts
    are broadcast.  Jobs that need no numbers read without them.
    """
    lines = _text(spark, path).withColumn("at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    # Every file has one last block, every other block fills a partition.
    if len(lines.inputFiles()) + lines.rdd.getNumPartitions() <= MOST_BLOCKS:
        blocks = F.broadcast(blocks)
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def read_lookup(spark: SparkSession, path: str, column: str, fmt: str = "parquet") -> DataFrame:
    """A lookup table: Parquet, or with ``fmt='text'`` the lines of text files
    as ``line_no`` and ``column``."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_text_lines(spark, path).select("line_no", F.col("line").alias(column))
