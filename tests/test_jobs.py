import os

from adlens.plans import jobs
from adlens.sinks import read_delimited_text
from adlens.sources.tables import read_text_lines


def test_ingest_and_reports(spark, scratch, sf001):
    raw = os.path.join(scratch, "raw")
    # the collector lines as plain text files
    spark.read.parquet(f"{sf001}/raw_log_lines.parquet").select("line").write.text(raw)
    events_path = os.path.join(scratch, "events")
    events = jobs.ingest_job(spark, raw, events_path, fmt="text", files=2,
                             quarantine_path=os.path.join(scratch, "quarantine"))
    stored = spark.read.parquet(events_path)
    assert stored.count() == events.count() > 0
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() > 0

    volume = jobs.region_volume_job(spark, events_path, os.path.join(scratch, "json"))
    assert spark.read.json(os.path.join(scratch, "json")).count() == volume.count()

    out = os.path.join(scratch, "carrier")
    report = jobs.report_text_job(spark, events_path, "carrier", out)
    back = read_delimited_text(spark, out, report.columns)
    assert back.count() == report.count()

    sql = jobs.region_funnel_sql_job(spark, events_path)
    assert sql.count() == volume.count()


def test_tag_profile_and_cache_jobs(spark, scratch, sf001):
    events = f"{sf001}/bid_events.parquet"
    catalog = f"{sf001}/app_catalog_lines.parquet"
    stops = f"{sf001}/stop_words.parquet"
    cache = f"{sf001}/area_cache.parquet"
    responses = f"{sf001}/geo_responses.parquet"

    out = os.path.join(scratch, "tags")
    tagged = jobs.event_tags_job(spark, events, catalog, stops, out)
    assert spark.read.text(out).count() == tagged.count() > 0

    table = os.path.join(scratch, "profiles")
    written = jobs.daily_profiles_job(spark, events, catalog, stops, cache, table, "2026-11-02")
    assert spark.read.parquet(table).count() == written.count() > 0

    snap = os.path.join(scratch, "cache-v2")
    fresh = jobs.area_cache_refresh_job(spark, events, cache, responses, snap)
    assert spark.read.parquet(snap).count() == fresh.count() >= spark.read.parquet(cache).count()


def test_text_lines_end_at_line_feeds_only(spark, scratch):
    path = os.path.join(scratch, "a.log")
    with open(path, "wb") as f:
        f.write(b"one\r\n\ntwo\rthree\n")
    rows = read_text_lines(spark, path).select("line_no", "line").collect()
    assert sorted(map(tuple, rows)) == [(1, "one\r"), (2, ""), (3, "two\rthree")]
