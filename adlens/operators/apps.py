"""App dictionary, stop words and app-name resolution.

The app catalog is a tab-separated file: field 1 is the app name and field 4
the app ID (counting from 0); lines with fewer than five fields carry nothing.
When an ID is listed twice, the later line wins.  The stop-word file holds one
exact word per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, not_blank_sql
from adlens.session import bounded_broadcast


def app_dictionary(catalog_lines: DataFrame) -> DataFrame:
    """One ``(appid, appname)`` per app ID; the largest ``line_no`` wins.

    ``max_by`` is a hash aggregate with a partial step, so repeated or hot
    IDs are combined before the shuffle.
    """
    fields = F.split(F.col("line"), "\t", -1)
    listed = catalog_lines.select("line_no", fields.alias("f")).where(F.size("f") >= 5)
    return listed.groupBy(F.get("f", 4).alias("appid")).agg(
        F.max_by(F.get("f", 1), F.col("line_no")).alias("appname")
    )


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct words, compared exactly (no trimming or case folding)."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def resolve_app(events: DataFrame, dictionary: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """Add ``app``: a non-blank ``appname``; else, for a non-blank ``appid``,
    its dictionary name (even when empty) or the ID itself; else NULL.

    The dictionary is broadcast only after its size is measured; a larger
    one is joined with a shuffle join, where adaptive execution splits the
    partition of a hot app ID.
    """
    kwargs = {} if broadcast_limit is None else {"max_bytes": broadcast_limit}
    side, small = bounded_broadcast(
        dictionary.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name")),
        **kwargs,
    )
    same = events["appid"] == side["_dict_appid"]
    if not small:
        # The hash makes Spark shuffle the dictionary again, so it can split a hot app ID.
        same &= F.xxhash64(events["appid"]) == F.xxhash64(side["_dict_appid"])
    joined = events.join(side, same, "left")
    app = (
        F.when(not_blank("appname"), F.col("appname"))
        .when(not_blank("appid"), F.coalesce(F.col("_dict_name"), F.col("appid")))
    )
    return joined.withColumn("app", app).drop("_dict_appid", "_dict_name")


def app_name_resolution(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """sessionid, appid, appname and the resolved app of every event."""
    return resolve_app(events.select("sessionid", "appid", "appname"), dictionary)


# --- the same lookups as SQL (views stop_words, bid_events, app_catalog_lines)

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"


APP_DICTIONARY_SQL = """
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog_lines)
WHERE len(f) >= 5
GROUP BY f[5]
"""

RESOLVED_APP_SQL = f"""
SELECT e.*,
  CASE WHEN {not_blank_sql('e.appname')} THEN e.appname
       WHEN {not_blank_sql('e.appid')} THEN coalesce(d.appname, e.appid)
  END AS app
FROM bid_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
"""

APP_NAME_RESOLUTION_SQL = f"SELECT sessionid, appid, appname, app FROM ({RESOLVED_APP_SQL})"
