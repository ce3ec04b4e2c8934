"""Times written in the log as text.

Only a valid 'yyyy-MM-dd HH:mm:ss' counts; any other text has no time.  Times
are taken as they stand, without time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substr(text, F.lit(start), F.lit(length)).try_cast("int")


def text_time(text: str | Column) -> Column:
    """The time as a timestamp without time zone, or NULL."""
    t = F.col(text) if isinstance(text, str) else text
    hour, minute, second = (_part(t, at, 2) for at in (12, 15, 18))
    whole = F.try_make_timestamp_ntz(_part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), hour, minute, second)
    return F.when(t.rlike(TIME_TEXT) & (hour <= 23) & (minute <= 59) & (second <= 59), whole)


def text_hour(text: str | Column) -> Column:
    """The time cut to its hour, or NULL."""
    t = F.col(text) if isinstance(text, str) else text
    hour = F.try_make_timestamp_ntz(_part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), _part(t, 12, 2), F.lit(0), F.lit(0))
    return F.when(text_time(t).isNotNull(), hour)


def clock_seconds(time: Column) -> Column:
    """Whole seconds since 1970 on the log's own clock."""
    return F.unix_date(time.cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def text_time_sql(text: str) -> str:
    """``text_time`` as SQL text."""
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END")
