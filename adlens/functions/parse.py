"""Lenient number parsing with the log's rules.

The collectors write numbers as text.  A field that is not a valid number is
stored as 0 rather than rejecting the line:

* integers: optional sign and ASCII digits only, within the 32-bit range
  (``'+7'`` and ``'007'`` are 7; ``' 12'``, ``'1.5'``, ``'2147483648'``,
  full-width digits and ``''`` are 0);
* doubles: surrounding control characters and spaces are ignored, then a
  decimal or hexadecimal floating literal with an optional exponent and an
  optional ``f``/``d`` suffix, or ``Infinity`` / ``NaN`` (``' 12'`` is 12.0,
  ``'1e3'`` is 1000.0, ``'1.5d'`` is 1.5; ``'inf'``, ``'nan'``, ``'abc'`` and
  ``''`` are 0.0).

Each rule is a regular-expression guard followed by ``try_cast``: the guard
rejects what Spark's cast would otherwise accept too generously.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"

_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
DOUBLE_PATTERN = rf"\A[+-]?(?:NaN|Infinity|(?:{_DEC}|{_HEX})[fFdD]?)\z"

# Characters up to U+0020 are stripped from both ends before a double is read.
_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text_ok(text) -> Column:
    """True when ``text`` is a valid 32-bit integer literal."""
    t = _col(text)
    return t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull()


def trimmed_double_text(text) -> Column:
    """Text without the control characters and spaces around it."""
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def parse_int(text) -> Column:
    """Integer value of ``text``; 0 when it is not a valid literal or NULL."""
    t = _col(text)
    return F.coalesce(F.when(t.rlike(INT_PATTERN), t.try_cast("int")), F.lit(0))


def _plain_double_text(t: Column) -> Column:
    """True for text a plain cast reads exactly as the rule does: it starts
    with a digit, sign or point, ends with a digit, point or type suffix (so
    there is no padding to trim) and has no letter of 'inf' / 'nan' (the
    spellings Spark's cast accepts beyond the rule)."""
    first = F.ascii(t)
    last = F.ascii(F.substr(t, F.lit(-1), F.lit(1)))
    starts = first.isin(43, 45, 46) | first.between(48, 57)
    ends = last.between(48, 57) | last.isin(46, 68, 70, 100, 102)
    letters = t.contains("n") | t.contains("N") | t.contains("i") | t.contains("I")
    return starts & ends & ~letters


def parse_double(text) -> Column:
    """Double value of ``text``; 0.0 when it is not a valid literal or NULL.

    Plain numbers take a direct cast; anything else (padding, Infinity, NaN,
    junk) goes through the trim and the full pattern.
    """
    raw = _col(text)
    t = trimmed_double_text(raw)
    guarded = F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))
    return F.coalesce(F.when(_plain_double_text(raw), raw.try_cast("double")).otherwise(guarded), F.lit(0.0))


# --- the same rules as SQL text (RE2 regular expressions) -------------------

SQL_DOUBLE_BODY = r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"


def int_sql(x: str) -> str:
    """``parse_int`` as SQL text."""
    return f"coalesce(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END, 0)"


def trim_sql(x: str) -> str:
    """``trimmed_double_text`` as SQL text."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def double_sql(x: str) -> str:
    """``parse_double`` as SQL text."""
    t = trim_sql(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{SQL_DOUBLE_BODY}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END, 0.0)"
    )


# --- whole-line validation ----------------------------------------------------

INT_MAX = 2**31 - 1


def _not_above(limit: str) -> str:
    """Regex for digit strings (no leading zeros) whose value is <= ``limit``
    and that have exactly ``len(limit)`` digits."""
    alts = []
    for i, d in enumerate(limit):
        digit = int(d)
        rest = len(limit) - i - 1
        if digit > 0:
            low = "0" if i > 0 else "1"
            if digit - 1 >= int(low):
                alts.append(f"{limit[:i]}[{low}-{digit - 1}][0-9]{{{rest}}}")
    alts.append(limit)
    return "|".join(alts)


def int_field_regex() -> str:
    """An optional 32-bit integer literal: sign, ASCII digits, leading zeros
    allowed, value within [-2^31, 2^31 - 1] (derived from the limits)."""
    top = str(INT_MAX)
    small = f"[0-9]{{1,{len(top) - 1}}}"
    pos = f"(?:{small}|{_not_above(top)})"
    neg_edge = str(INT_MAX + 1)
    return f"(?:\\+?0*{pos}|-0*(?:{pos}|{neg_edge}))?"


def double_field_regex() -> str:
    """An optional floating literal with edge controls and spaces around it."""
    body = DOUBLE_PATTERN[len("\\A"):-len("\\z")]
    return f"(?:[\\x00-\\x20]*{body}[\\x00-\\x20]*)?"


def numbers_line_regex(kinds: list[str]) -> str:
    """Regex matching a comma-separated line whose first ``len(kinds)``
    fields are valid for their kinds (numbers parse or are empty); later
    fields are free.  One pass over the line replaces a check per field."""
    per = {"string": "[^,]*", "int": int_field_regex(), "double": double_field_regex()}
    body = ",".join(per[k] for k in kinds)
    return f"\\A{body}(?:,[\\s\\S]*)?\\z"
