"""User profiles kept current day by day.

A new day is taken in by itself: the events of earlier days are not read
again.  What is known of them lies in Parquet folders below one table path,
each with a ``day=...`` folder for every day taken in:

* ``tags`` and ``links``: the day's own tag weights and device-ID links;
* ``ids``: device IDs first seen that day, with the label they got;
* ``merges``: labels that a smaller one has replaced by then, with that one;
* ``profiles``: the whole profile table as it stands after the day;
* ``changes``: the rows by which it differs from the day before.

People who meet for the first time are merged on the day's links and the
labels of their IDs alone: a graph that is as large as the day, not as the
history.  Only profiles of labels in that graph are added up anew.

Nothing is overwritten but the folders of a day that was not finished, so a
job that failed is simply run again, and a day taken in before is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.functions.times import text_time
from adlens.operators.identity import connected_components, linking_edges
from adlens.operators.tags import profile_tag_rows
from adlens.session import bounded_broadcast, checkpoint_root

# Folder name of the events without a valid request time; they come before all days.
UNDATED = "undated"
PROFILES = "component string, tag string, weight bigint"
IDS = "id string, label string"
MERGES = "label string, component string"


def _day():
    """The request day as the name of its folder."""
    return F.coalesce(F.date_format(text_time("requestdate").cast("date"), "yyyy-MM-dd"), F.lit(UNDATED)).alias("day")


def _order(day: str) -> tuple[bool, str]:
    return day != UNDATED, day


def _folders(spark: SparkSession, table: str, part: str, schema: str, days: list[str]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{part}/day={day}" for day in days])


def _store(rows: DataFrame, table: str, part: str, day: str) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/{part}/day={day}")


def taken_days(spark: SparkSession, table: str) -> list[str]:
    """Days that the table holds already, in order."""
    spark.createDataFrame([], "day string").write.mode("ignore").parquet(f"{table}/taken")
    return sorted((r["day"] for r in spark.read.schema("day string").parquet(f"{table}/taken").collect()), key=_order)


def _stage(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame, cache: DataFrame, table: str) -> None:
    """Write the tags and links of all days in ``events``, with one pass each."""
    def write(rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/{part}")

    ids = all_user_ids()
    rows = profile_tag_rows(events.where(F.size(ids) > 0), F.struct(_day(), F.get(ids, 0).alias("id")), dictionary, stop_words, cache)
    write(rows.select("key.day", "key.id", "tag", "weight"), "tags")
    write(linking_edges(events, keep=[_day()]).distinct(), "links")


def _take_in(spark: SparkSession, table: str, day: str, before: list[str]) -> None:
    """Bring labels and profiles from the last day of ``before`` to ``day``."""
    last = before[-1:]
    links = _folders(spark, table, "links", "src string, dst string", [day])
    tags = _folders(spark, table, "tags", "id string, tag string, weight bigint", [day])
    merges = _folders(spark, table, "merges", MERGES, last)
    profiles = _folders(spark, table, "profiles", PROFILES, last)

    # The day's IDs with the labels they had before.  What earlier days left is
    # larger every day: it stays where it is, and the day's rows go to it.
    seen = links.select(F.col("dst").alias("id")).distinct().checkpoint()
    known = _folders(spark, table, "ids", IDS, before).join(bounded_broadcast(seen)[0], "id").join(bounded_broadcast(merges)[0], "label", "left") \
        .select("id", F.coalesce("component", "label").alias("old")).checkpoint()
    labels = connected_components(links.unionByName(known.select(F.col("id").alias("src"), F.col("old").alias("dst"))), reuse=True)
    touched = known.select(F.col("old").alias("id")).distinct().join(labels, "id") \
        .select(F.col("id").alias("old"), F.col("component").alias("new")).checkpoint()
    touched, _ = bounded_broadcast(touched)
    moved = touched.where("old <> new")

    _store(seen.join(known, "id", "left_anti").join(labels, "id").select("id", F.col("component").alias("label")), table, "ids", day)
    replaced = merges.join(moved, F.col("component") == F.col("old"), "left").select("label", F.coalesce("new", "component").alias("component"))
    _store(replaced.unionByName(moved.select(F.col("old").alias("label"), F.col("new").alias("component"))), table, "merges", day)

    # A row's weight before and after; a row whose label moves is gone from one and comes to another.
    none = F.lit(None).cast("bigint")

    def row(label: str, was, now):
        return F.struct(F.col(label).alias("component"), "tag", was.alias("was"), now.alias("now"))

    weight = F.col("weight")
    held = profiles.join(touched, F.col("component") == F.col("old")).select(F.inline(
        F.when(F.col("old") == F.col("new"), F.array(row("new", weight, weight)))
        .otherwise(F.array(row("old", weight, none), row("new", none, weight)))))
    added = tags.join(labels, "id").select("component", "tag", none.alias("was"), weight.alias("now"))
    summed = held.unionByName(added).groupBy("component", "tag").agg(F.sum("was").alias("was"), F.sum("now").alias("now")).checkpoint()
    now = summed.select("component", "tag", F.col("now").alias("weight"))
    untouched = profiles.join(touched, F.col("component") == F.col("old"), "left_anti")
    _store(untouched.unionByName(now.where("weight is not null")), table, "profiles", day)
    _store(summed.where(~F.col("was").eqNullSafe(F.col("now"))).select("component", "tag", F.col("now").alias("weight")), table, "changes", day)


def take_in_events(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame, cache: DataFrame, table: str) -> DataFrame:
    """Take the days of ``events`` into the profile table at ``table``.

    Returns ``(day, component, tag, weight)``: for these days, the profile rows
    that each adds or changes, with the new weight, and those it removes, with
    NULL.  A day is the date of a valid ``requestdate``; all other events are
    one day without date, before all others.  ``events`` holds all events of
    its days.  Days taken in before are left as they are; a new one has to come
    after them, as its changes follow theirs.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    table = table.rstrip("/")
    taken = taken_days(spark, table)
    days = [r["day"] for r in events.select(_day()).distinct().collect()]
    fresh = sorted(set(days) - set(taken), key=_order)
    if fresh and taken and _order(fresh[0]) < _order(taken[-1]):
        raise ValueError(f"day {fresh[0]} comes before {taken[-1]}, which the table holds already")
    if fresh:
        _stage(events.where(_day().isin(fresh)), dictionary, stop_words, cache, table)
    for day in fresh:
        _take_in(spark, table, day, taken)
        spark.createDataFrame([(day,)], "day string").write.mode("append").parquet(f"{table}/taken")
        taken.append(day)
    if not days:
        return spark.createDataFrame([], f"day date, {PROFILES}")
    changes = spark.read.schema(f"{PROFILES}, day string").parquet(f"{table}/changes").where(F.col("day").isin(days))
    return changes.select(F.when(F.col("day") != UNDATED, F.col("day")).cast("date").alias("day"), "component", "tag", "weight")


def profile_table(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """``(component, tag, weight)`` as it stands after ``day``, or after the last one taken in."""
    days = taken_days(spark, table.rstrip("/"))
    return _folders(spark, table.rstrip("/"), "profiles", PROFILES, [day or days[-1]] if days else [])
