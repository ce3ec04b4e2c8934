"""String predicates and measures with the log's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the tagging rules define it: ASCII controls TAB..CR and
# U+001C..U+001F, the space, and the Unicode space, line and paragraph
# separators except the no-break ones (U+00A0, U+2007, U+202F).
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
)
NOT_BLANK_PATTERN = f"[^{WHITESPACE_CLASS}]"


def not_blank_sql(expr: str) -> str:
    """The ``not_blank`` test as SQL text (RE2 and Java share the class syntax)."""
    return f"coalesce(regexp_matches({expr}, '{NOT_BLANK_PATTERN}'), false)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(text) -> Column:
    """True when ``text`` has a non-white-space character (NULL is blank)."""
    return F.coalesce(_col(text).rlike(NOT_BLANK_PATTERN), F.lit(False))


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts twice."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def java_split_drop_trailing(text, sep_regex: str) -> Column:
    """Split at every separator and drop trailing empty pieces.

    ``'a;b'`` gives ``[a, b]``, ``'a;'`` gives ``[a]``, ``';'`` gives ``[]``,
    ``''`` gives ``['']`` and ``'a;;b'`` gives ``[a, '', b]``.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, f"(?:{sep_regex})+\\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex, -1))
    )
