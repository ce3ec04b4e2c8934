"""Device identifiers.

An event carries up to 15 device-ID columns: five raw IDs, their MD5 forms and
their SHA-1 forms.  A user key is a type prefix, a colon, one space and the
value verbatim.  Two prefix sets exist: one for the single primary key of an
event and one for the full ID list that feeds identity resolution.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

# The 15 device-ID columns.
ID_COLUMNS = [
    "imei", "mac", "idfa", "openudid", "androidid",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5",
    "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1",
]

# Primary user key: columns in priority order with their prefixes.
PRIMARY_ID_PREFIXES = [
    ("imei", "IM"), ("mac", "MA"), ("openudid", "OP"), ("androidid", "AN"), ("idfa", "ID"),
    ("imeimd5", "IMMD5"), ("macmd5", "MAMD5"), ("openudidmd5", "OPMD5"),
    ("androididmd5", "ANMD5"), ("idfamd5", "IDMD5"),
    ("imeisha1", "IMS"), ("macsha1", "MAS"), ("openudidsha1", "OPS"),
    ("androididsha1", "ANS"), ("idfasha1", "IDS"),
]

# Full ID list: columns in priority order with their prefixes.
ALL_ID_PREFIXES = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"),
    ("androididmd5", "ADM"), ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"),
    ("androididsha1", "ADS"), ("idfasha1", "IDS"),
]


def _keyed(column: str, prefix: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(prefix + ": "), F.col(column)))


def has_device_id() -> Column:
    """True when some ID column is not '' (white space counts, NULL does not)."""
    return F.coalesce(
        F.greatest(*[(F.col(c) != "") for c in ID_COLUMNS]), F.lit(False)
    )


def primary_user_id() -> Column:
    """First usable ID with its primary prefix, or NULL."""
    return F.coalesce(*[_keyed(c, p) for c, p in PRIMARY_ID_PREFIXES])


def all_user_ids() -> Column:
    """Every usable ID with its list prefix, in priority order (may be empty)."""
    return F.array_compact(F.array(*[_keyed(c, p) for c, p in ALL_ID_PREFIXES]))


def list_digest(ids: Column) -> Column:
    """A short key (32 bytes) that stands for an ID list; NULL for an empty list."""
    return F.when(F.size(ids) > 0, F.unhex(F.sha2(F.to_json(ids), 256)))


def _keyed_sql(column: str, prefix: str) -> str:
    from adlens.functions.text import not_blank_sql
    return f"CASE WHEN {not_blank_sql(column)} THEN '{prefix}: ' || {column} END"


def has_device_id_sql() -> str:
    """``has_device_id`` as SQL text."""
    return "(" + " OR ".join(f"coalesce({c} <> '', false)" for c in ID_COLUMNS) + ")"


def primary_user_id_sql() -> str:
    """``primary_user_id`` as SQL text."""
    return "coalesce(" + ", ".join(_keyed_sql(c, p) for c, p in PRIMARY_ID_PREFIXES) + ")"


def all_user_ids_sql() -> str:
    """``all_user_ids`` as SQL text (a list without NULLs)."""
    items = ", ".join(_keyed_sql(c, p) for c, p in ALL_ID_PREFIXES)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"
