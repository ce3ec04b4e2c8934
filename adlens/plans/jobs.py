"""End-to-end jobs that read inputs, compute, and write to sinks.

Each job takes explicit paths (and, for database output, a JDBC URL and
connection properties supplied by the caller) and returns the DataFrame it
wrote, so callers can inspect or reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens import sinks
from adlens.operators import apps, erasure, identity, ingest, logsql, places, reports, tags
from adlens.operators.funnel import funnel_sql
from adlens.sources import geo
from adlens.sources.tables import read_lookup, read_raw_lines
from adlens.streaming import messages


def ingest_job(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "text",
               files: int | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Raw collector files to the typed Parquet event table (snappy).

    ``quarantine_path`` additionally keeps every rejected or zeroed line with
    its file, line number and reason as a side table.  That side table is a
    second pass over the raw input (one pattern check per line, no typing);
    the two outputs have different shapes, so one write cannot serve both.
    """
    events = ingest.ingest_lines(read_raw_lines(spark, raw_path, fmt, numbered=False))
    sinks.write_events_parquet(events, out_path, files)
    if quarantine_path:
        ingest.quarantine(read_raw_lines(spark, raw_path, fmt)).write.mode("errorifexists").parquet(quarantine_path)
    return events


def region_volume_job(spark: SparkSession, events_path: str, json_path: str,
                      jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                      table: str = "procity") -> DataFrame:
    """Events per province and city: JSON folders per region and an
    append to a database table.  The small report is cached once and fed to
    both sinks."""
    report = reports.region_volume(spark.read.parquet(events_path)).persist()
    try:
        sinks.write_partitioned_json(report, json_path, reports.REGION_KEYS)
        if jdbc_url:
            sinks.append_jdbc(report, jdbc_url, table, jdbc_properties)
    finally:
        report.unpersist()
    return report


def region_funnel_sql_job(spark: SparkSession, events_path: str, jdbc_url: str | None = None,
                          jdbc_properties: dict | None = None, table: str = "territory") -> DataFrame:
    """The threshold-rule regional report written as SQL over the log view,
    appended to a database table when a URL is given."""
    statement = funnel_sql("provincename, cityname", "provincename, cityname", "threshold")
    report = logsql.sql_over_log(spark.read.parquet(events_path), statement)
    if jdbc_url:
        sinks.append_jdbc(report, jdbc_url, table, jdbc_properties)
    return report


REPORTS = {
    "region": lambda e: reports.region_funnel(e, "strict"),
    "carrier": reports.carrier_funnel,
    "network": reports.network_funnel,
    "device": reports.device_funnel,
    "os": reports.os_funnel,
    "media": reports.media_funnel,
    "channel": reports.channel_funnel,
}


def report_text_job(spark: SparkSession, events_path: str, report: str, out_path: str) -> DataFrame:
    """One strict funnel report as delimited text, one line per row."""
    df = REPORTS[report](spark.read.parquet(events_path))
    sinks.write_delimited_text(df, out_path)
    return df


def event_tags_job(spark: SparkSession, events_path: str, catalog_path: str, stop_words_path: str,
                   out_path: str, lookup_fmt: str = "parquet") -> DataFrame:
    """Tag lists of identifiable events, one text line per event.

    ``lookup_fmt='text'`` reads the app dictionary and stop words from plain
    text files, as do the other jobs that take it."""
    df = tags.event_tags(spark.read.parquet(events_path),
                         apps.app_dictionary(read_lookup(spark, catalog_path, "line", lookup_fmt)),
                         read_lookup(spark, stop_words_path, "word", lookup_fmt))
    sinks.write_delimited_text(df, out_path)
    return df


def daily_profiles_job(spark: SparkSession, events_path: str, catalog_path: str, stop_words_path: str,
                       cache_path: str, table_path: str, day: str,
                       lookup_fmt: str = "parquet") -> DataFrame:
    """Unified profiles written as ``day`` of the day-partitioned profile table."""
    profiles = identity.unified_profiles(
        spark.read.parquet(events_path), apps.app_dictionary(read_lookup(spark, catalog_path, "line", lookup_fmt)),
        read_lookup(spark, stop_words_path, "word", lookup_fmt), spark.read.parquet(cache_path))
    return sinks.write_day_partition(profiles, table_path, day)


def text_log_profiles_job(spark: SparkSession, log_path: str, catalog_path: str, stop_words_path: str,
                          responses_path: str, cache_path: str, out_path: str, day: str) -> DataFrame:
    """From plain text files to one day of the profile table.

    Under ``out_path``: ``events`` (the typed log), ``quarantine`` (dropped
    and zeroed lines with file and line number), ``area_cache`` (a new
    snapshot, filled from the geocoder answers) and ``profiles``.  The typed
    log is written once and read by the later steps, so text is parsed once.
    Returns the stored ``(component, tag, weight)``.
    """
    ingest_job(spark, log_path, f"{out_path}/events", quarantine_path=f"{out_path}/quarantine")
    events = spark.read.parquet(f"{out_path}/events")
    sinks.write_snapshot(places.area_cache_refresh(events, spark.read.parquet(cache_path),
                                                   geo.read_text_responses(spark, responses_path)),
                         f"{out_path}/area_cache")
    daily_profiles_job(spark, f"{out_path}/events", catalog_path, stop_words_path, f"{out_path}/area_cache",
                       f"{out_path}/profiles", day, lookup_fmt="text")
    stored = "component string, tag string, weight bigint, day string"
    return sinks.read_day_partition(spark, f"{out_path}/profiles", stored, day).drop("day")


def erase_people_job(spark: SparkSession, events_path: str, lines_path: str, forget: DataFrame, out_path: str,
                     min_linked: int = 50) -> DataFrame:
    """Write both logs without the events of everyone who has an ID of
    ``forget`` (``id``, as in ``all_user_ids``).

    ``out_path`` gets ``bid_events`` and ``raw_log_lines``, all other rows as
    they were, and ``erased``: ``(source, sessionid)`` of each event that went,
    which is returned.
    """
    events, lines = spark.read.parquet(events_path), read_raw_lines(spark, lines_path)
    logs = erasure.without_people(events, lines, forget, min_linked)
    for name, rows in zip(("bid_events", "raw_log_lines", "erased"), logs):
        rows.write.mode("errorifexists").parquet(f"{out_path}/{name}")
    return spark.read.schema("source string, sessionid string").parquet(f"{out_path}/erased")


def area_cache_refresh_job(spark: SparkSession, events_path: str, cache_path: str, responses_path: str,
                           snapshot_path: str) -> DataFrame:
    """Write the refreshed area cache as a new snapshot; the old one stays."""
    fresh = places.area_cache_refresh(spark.read.parquet(events_path), spark.read.parquet(cache_path),
                                      spark.read.parquet(responses_path))
    sinks.write_snapshot(fresh, snapshot_path)
    return fresh


def stream_echo_job(spark: SparkSession, brokers: str, topics: str, sink_path: str, checkpoint: str,
                    partitions: int, trigger: str = f"{messages.BATCH_SECONDS} seconds"):
    """Consume the topic continuously from the earliest offset, capped per
    batch, delivering every message to a Parquet folder exactly once.
    Returns the running StreamingQuery."""
    stream = messages.kafka_stream(spark, brokers, topics, partitions=partitions)
    return messages.deliver_messages(stream, sink_path, checkpoint, trigger)
