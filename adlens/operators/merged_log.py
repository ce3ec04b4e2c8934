"""One event log from collector files and message topic.

The same record may arrive in several files, on the topic, or both ways, and
days late.  Records are equal when their first 85 fields are; each is kept once,
with the number of copies that came either way.

``take_in`` adds records to a table with a folder for each request day.  A row
keeps the digest of its record, so what the table holds already is told from
what is new by one join on digests, for the days concerned only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.times import text_time, text_time_sql
from adlens.operators.ingest import line_kept, split_fields, typed_columns
from adlens.schema import LOG_FIELDS, N_FIELDS
from adlens.session import checkpoint_root

_REQUEST_DATE = [name for name, _ in LOG_FIELDS].index("requestdate")
ORIGIN = "file_name string, line_no bigint, topic string, partition int, offset bigint, value string"


def merged_records(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """``(day, record, file_copies, topic_copies)``: each record of the raw
    ``lines`` (``line``) and ``messages`` (``value``) once.

    Lines and values that ingest would drop are no records.  ``day`` is NULL
    without a valid request time.  Copies are counted in their tasks first, so a
    record that came a million times is sent once by each.
    """
    def records(rows: DataFrame, column: str, *copies: int) -> DataFrame:
        first = F.substring_index(column, ",", N_FIELDS)
        return rows.where(line_kept(F.col(column))).select(first.alias("record"), *[F.lit(n).alias(c) for n, c in zip(copies, ("f", "t"))])

    every = records(lines, "line", 1, 0).unionByName(records(messages, "value", 0, 1))
    summed = every.groupBy("record").agg(F.sum("f").alias("file_copies"), F.sum("t").alias("topic_copies"))
    day = text_time(F.get(split_fields(F.col("record")), _REQUEST_DATE)).cast("date")
    return summed.select(day.alias("day"), "record", "file_copies", "topic_copies")


def dropped(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Lines and messages that hold no record, with their origin (see ``ORIGIN``)."""
    none = F.lit(None)
    short = lines.where(~line_kept(F.col("line"))).select("file_name", "line_no", none.cast("string").alias("topic"), none.cast("int").alias("partition"),
                                                          none.cast("bigint").alias("offset"), F.col("line").alias("value"))
    return short.unionByName(messages.where(~line_kept(F.col("value"))).select(
        none.cast("string").alias("file_name"), none.cast("bigint").alias("line_no"), "topic", "partition", "offset", "value"))


def _digest(*columns: str) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _add_new(rows: DataFrame, table: str, key: str, schema: str) -> None:
    """Append the rows whose ``key`` the table at ``table`` does not have, by day."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("day").parquet(table)
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    held = spark.read.schema(schema).parquet(table).where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull())
    rows.join(held.select(key), key, "left_anti").repartition("day", F.pmod(F.hash(key), F.lit(16))) \
        .write.mode("append").partitionBy("day").parquet(table)


def take_in(lines: DataFrame, messages: DataFrame, table: str) -> DataFrame:
    """Add the records of ``lines`` and ``messages`` to the log at ``table``;
    returns their ``merged_records``.

    ``table/events`` has the 85 typed columns, the record's digest and the day,
    ``table/dropped`` what held no record, with its origin.  Taking in files or
    messages again adds nothing; late records join the folder of their day and
    leave others as they are.
    """
    checkpoint_root(lines.sparkSession)
    merged = merged_records(lines, messages).checkpoint()
    typed = merged.select("day", _digest("record").alias("record_id"), split_fields(F.col("record")).alias("f")) \
        .select("day", "record_id", *typed_columns(F.col("f")))
    fields = ", ".join(f"{name} {kind}" for name, kind in LOG_FIELDS)
    _add_new(typed, f"{table}/events", "record_id", f"record_id binary, {fields}, day date")
    origin = dropped(lines, messages)
    named = origin.select(F.lit(None).cast("date").alias("day"), _digest(*origin.columns).alias("origin_id"), "*").dropDuplicates(["origin_id"])
    _add_new(named, f"{table}/dropped", "origin_id", f"origin_id binary, {ORIGIN}, day date")
    return merged


def merged_events(spark: SparkSession, table: str) -> DataFrame:
    """The typed events that the log at ``table`` holds, with their ``day``."""
    return spark.read.parquet(f"{table}/events").select(*[name for name, _ in LOG_FIELDS], "day")


# The same records as SQL over views named raw_log_lines and log_messages.
MERGED_LOG_SQL = f"""
SELECT CAST({text_time_sql(f'string_split(record, chr(44))[{_REQUEST_DATE + 1}]')} AS DATE) AS day, record,
  CAST(sum(f) AS BIGINT) AS file_copies, CAST(sum(1 - f) AS BIGINT) AS topic_copies
FROM (SELECT array_to_string(string_split(line, ',')[:{N_FIELDS}], ',') AS record, f
      FROM (SELECT line, 1 AS f FROM raw_log_lines UNION ALL SELECT value, 0 FROM log_messages)
      WHERE length(line) >= {N_FIELDS} AND len(string_split(line, ',')) >= {N_FIELDS})
GROUP BY record
"""
