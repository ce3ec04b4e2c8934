"""Writers for reports, tag lists, snapshots and day-partitioned tables.

All writers are parallel: each task writes its own files.  Callers that need
fewer files repartition first; nothing here funnels output through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_events_parquet(events: DataFrame, path: str, files: int | None = None) -> None:
    """Snappy Parquet; fails when ``path`` exists.  ``files`` sets the file
    count with a shuffle-free ``coalesce`` when lowering it."""
    out = events.coalesce(files) if files else events
    out.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def write_partitioned_json(report: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """JSON files in one folder per key combination (e.g. province/city).

    An empty key value reads back as NULL, as with any partitioned table.
    """
    report.write.mode(mode).partitionBy(*keys).json(path)


def append_jdbc(report: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table (created on first write).

    Appending is not idempotent: re-running a report appends it again.
    """
    report.write.mode("append").jdbc(url, table, properties=properties or {})


# Escapes that keep one report row on one line with unambiguous fields.
_ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
NULL_TEXT = "\\N"


def _escaped(c: Column) -> Column:
    for raw, esc in _ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One text line per row: fields joined by ``sep``; tab, newline, carriage
    return and backslash escaped; NULL written as ``\\N``; nested values as JSON."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        text = F.to_json(c) if kind in ("array", "struct", "map") else c.cast("string")
        parts.append(F.when(c.isNull(), F.lit(NULL_TEXT)).otherwise(_escaped(text)))
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_delimited_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write ``delimited_lines(df, sep)`` as text files."""
    delimited_lines(df, sep).write.mode(mode).text(path)


def read_delimited_text(spark: SparkSession, path: str, columns: list[str], sep: str = "\t") -> DataFrame:
    """Read ``write_delimited_text`` output back as string columns."""
    fields = F.split(F.col("value"), sep, -1)

    def unescape(c: Column) -> Column:
        marked = F.replace(c, F.lit("\\\\"), F.lit("\u0000"))
        for raw, esc in _ESCAPES[1:]:
            marked = F.replace(marked, F.lit(esc), F.lit(raw))
        return F.replace(marked, F.lit("\u0000"), F.lit("\\"))

    cols = []
    for i, name in enumerate(columns):
        v = F.get(fields, i)
        cols.append(F.when(v == NULL_TEXT, F.lit(None).cast("string")).otherwise(unescape(v)).alias(name))
    return spark.read.text(path).select(*cols)


def write_snapshot(df: DataFrame, path: str) -> None:
    """A new immutable Parquet snapshot; never overwrites an existing one."""
    df.write.mode("errorifexists").parquet(path)


def write_day_partition(df: DataFrame, path: str, day: str, column: str = "day") -> DataFrame:
    """Replace one day of a day-partitioned Parquet table.

    The table is created on first use; only the folder of ``day`` is
    rewritten, also by no rows at all, other days stay as they are, and
    writing the same rows twice leaves the same table.  Returns the rows
    written, with the ``day`` column.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={day}")
    return df.withColumn(column, F.lit(day))


def read_day_partition(spark: SparkSession, path: str, schema: str, day: str, column: str = "day") -> DataFrame:
    """One day of a day-partitioned table, the day kept as text."""
    return spark.read.schema(schema).parquet(path).where(F.col(column) == day)
