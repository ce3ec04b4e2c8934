"""Ingest: raw comma-separated log lines to the typed 85-column event table.

A line is split at every comma (quotes are ordinary characters and trailing
empty fields are kept).  Lines with fewer than 85 fields, and lines shorter
than 85 characters (a line of 84 bare commas), are dropped; fields past the
85th are ignored.  Numbers that do not parse become 0 (see
``adlens.functions.parse``), so the typed table has no NULLs.

Everything here is one narrow stage: split, filter, project.  It runs with
whatever parallelism the input has; output file count is the writer's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.parse import (
    SQL_DOUBLE_BODY, double_sql, int_sql, numbers_line_regex, parse_double, parse_int, trim_sql,
)
from adlens.schema import LOG_FIELDS, N_FIELDS

_FIELDS = "_fields"


def split_fields(line: Column) -> Column:
    """Split a raw line at every comma, keeping trailing empty fields."""
    return F.split(line, ",", -1)


def line_kept(line: Column, fields: Column | None = None) -> Column:
    """Ingest keeps a line with at least 85 fields (84 commas) and 85 characters."""
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return (commas >= N_FIELDS - 1) & (F.length(line) >= N_FIELDS)


# One pattern checks every numeric field of a line at once.
NUMBERS_OK = numbers_line_regex([kind for _, kind in LOG_FIELDS])


def numbers_ok(line: Column) -> Column:
    """True when each int and double field among the first 85 parses or is empty."""
    return line.rlike(NUMBERS_OK)


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed columns; numbers go through the lenient parsers."""
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.get(fields, i)
        if kind == "int":
            raw = parse_int(raw)
        elif kind == "double":
            raw = parse_double(raw)
        cols.append(raw.alias(name))
    return cols


def ingest_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed events from a DataFrame of raw lines.

    ``keep`` names extra input columns (for example a message's topic and
    offset) carried in front of the 85 event columns.
    """
    keep = keep or []
    split = lines.select(*[F.col(k) for k in keep], F.col(line_col).alias("_line"),
                         split_fields(F.col(line_col)).alias(_FIELDS))
    kept = split.where(line_kept(F.col("_line")))
    return kept.select(*[F.col(k) for k in keep], *typed_columns(F.col(_FIELDS)))


def line_reason(line: Column) -> Column:
    """'too_short' (dropped), 'bad_number' (kept, some number zeroed) or NULL."""
    return (
        F.when(~line_kept(line), F.lit("too_short"))
        .when(~numbers_ok(line), F.lit("bad_number"))
    )


def line_reasons(lines: DataFrame) -> DataFrame:
    """Every raw line with its ``reason`` (NULL for clean lines)."""
    return lines.select("file_name", "line_no", "line", line_reason(F.col("line")).alias("reason"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines ingest drops or stores with a zeroed number, and why."""
    return line_reasons(lines).where(F.col("reason").isNotNull())


def collector_file_audit(lines: DataFrame) -> DataFrame:
    """Per collector file: lines, kept, dropped and kept-with-bad-number counts.

    One aggregation keyed by file; partial aggregation keeps a hot file cheap.
    """
    r = line_reasons(lines)
    return (
        r.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason") == "too_short").alias("dropped"),
            F.count_if(F.col("reason") == "bad_number").alias("bad_number"),
        )
        .select("file_name", "lines", (F.col("lines") - F.col("dropped")).alias("kept"),
                "dropped", "bad_number")
    )


# --- the same rules as SQL over a view named raw_log_lines -----------------

_sql_int = int_sql
_sql_double = double_sql
_sql_trim = trim_sql
_SQL_DOUBLE_BODY = SQL_DOUBLE_BODY


def _sql_ok(x: str, kind: str) -> str:
    if kind == "int":
        return f"({x} = '' OR (regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL))"
    t = _sql_trim(x)
    return f"({x} = '' OR regexp_full_match({t}, '{_SQL_DOUBLE_BODY}'))"


def _sql_typed_select() -> str:
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        x = f"f[{i + 1}]"
        expr = _sql_int(x) if kind == "int" else _sql_double(x) if kind == "double" else x
        cols.append(f"{expr} AS \"{name}\"")
    return ",\n  ".join(cols)


_SQL_SPLIT = "SELECT file_name, line_no, line, string_split(line, ',') AS f FROM raw_log_lines"
_SQL_KEPT = "len(f) >= 85 AND length(line) >= 85"


def ingest_sql(table: str, line_col: str, keep: list[str] | None = None) -> str:
    """Typed events from SQL ``table``'s ``line_col`` (extra ``keep`` columns first)."""
    extra = "".join(f"{k}, " for k in keep or [])
    split = f"SELECT *, {line_col} AS line, string_split({line_col}, ',') AS f FROM {table}"
    return f"SELECT {extra}\n  {_sql_typed_select()}\nFROM ({split}) WHERE {_SQL_KEPT}"


INGEST_RAW_LOG_SQL = ingest_sql("raw_log_lines", "line")

_SQL_BAD = " OR ".join(
    f"NOT {_sql_ok(f'f[{i + 1}]', kind)}" for i, (_, kind) in enumerate(LOG_FIELDS) if kind != "string"
)

_SQL_REASONS = f"""
SELECT file_name, line_no, line,
  CASE WHEN NOT ({_SQL_KEPT}) THEN 'too_short' WHEN {_SQL_BAD} THEN 'bad_number' END AS reason
FROM ({_SQL_SPLIT})
"""

INGEST_QUARANTINE_SQL = f"SELECT * FROM ({_SQL_REASONS}) WHERE reason IS NOT NULL"

COLLECTOR_FILE_AUDIT_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) - count(*) FILTER (WHERE reason = 'too_short') AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE reason = 'too_short') AS BIGINT) AS dropped,
  CAST(count(*) FILTER (WHERE reason = 'bad_number') AS BIGINT) AS bad_number
FROM ({_SQL_REASONS}) GROUP BY file_name
"""
