"""Forget people: take all their events out of the logs.

A person is known by every device ID that events connect, so all events of
someone who asked go, whichever IDs these show.  IDs shared by many devices
connect nobody (see ``adlens.operators.people``).

People are worked out per distinct ID list.  The logs themselves are only
filtered by the digest of each row's list: they are read, never rewritten in
place, and rows that stay are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import ID_COLUMNS, all_user_ids, list_digest
from adlens.operators.ingest import line_kept, split_fields
from adlens.operators.people import people_ids
from adlens.schema import LOG_FIELDS
from adlens.session import bounded_broadcast, join_back

_PLACE = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}


def _line_ids(lines: DataFrame) -> DataFrame:
    """``(line, sessionid, device IDs)`` of raw lines; those that ingest drops are no events and have no IDs."""
    split = lines.select(F.struct("*").alias("row"), F.when(line_kept(F.col("line")), split_fields(F.col("line"))).alias("f"))
    return split.select("row", *[F.get("f", _PLACE[name]).alias(name) for name in ["sessionid", *ID_COLUMNS]])


def without_people(events: DataFrame, lines: DataFrame, forget: DataFrame,
                   min_linked: int = 50) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(events, lines, erased)``: the typed log and the raw lines without
    the people who have an ID of ``forget``, and ``(source, sessionid)`` of
    each event that went.

    ``forget`` has ``id``, prefixed by its type as in ``all_user_ids``; NULL,
    repeated and unknown IDs are ignored, as are those of ``min_linked`` or more
    devices, which belong to nobody.  An event without other IDs stays.
    """
    typed = events.select(F.struct("*").alias("row"), "sessionid", *ID_COLUMNS)
    raw = _line_ids(lines)
    people = people_ids(typed.select(*ID_COLUMNS).unionByName(raw.select(*ID_COLUMNS)), min_linked)
    asked = people.select("component", F.explode("l").alias("id")).join(forget.select("id").distinct(), "id") \
        .select("component").distinct()
    gone, small = bounded_broadcast(join_back(people, asked, "component").select("ids").checkpoint())

    def rows(log: DataFrame, how: str) -> DataFrame:
        named = log.select("row", "sessionid", list_digest(all_user_ids()).alias("ids"))
        return named.join(gone, "ids", how) if small else join_back(named, gone, "ids", how=how)

    erased = [rows(log, "left_semi").select(F.lit(source).alias("source"), "sessionid")
              for source, log in (("bid_events", typed), ("raw_log_lines", raw))]
    return (rows(typed, "left_anti").select("row.*"), rows(raw, "left_anti").select("row.*"), erased[0].unionByName(erased[1]))
