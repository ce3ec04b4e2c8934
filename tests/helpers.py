"""Small event tables built inside tests."""

from __future__ import annotations

from adlens.schema import EVENT_SCHEMA, LOG_FIELDS

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def make_events(spark, rows: list[dict]):
    """Events with every column; unspecified fields are '', 0 or 0.0."""
    data = []
    for i, r in enumerate(rows):
        full = {name: _DEFAULTS[kind] for name, kind in LOG_FIELDS}
        full["sessionid"] = f"s{i}"
        full.update(r)
        data.append(tuple(full[name] for name, _ in LOG_FIELDS))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def catalog(spark, lines: list[str]):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def words(spark, values: list[str]):
    return spark.createDataFrame([(w,) for w in values], "word string")


def empty_cache(spark):
    return spark.createDataFrame([], "cell string, areas array<string>, updated_at timestamp")
