"""Named queries: each reads the tables it needs from ``base_dir`` and
returns one DataFrame.  Nothing is collected; callers decide the action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.times import text_hour
from adlens.operators import apps, bids, clicks, identity, ingest, logsql, nearest, people, places, profile_feed, reports, tags
from adlens.operators import merged_log as merge
from adlens.streaming import messages
from adlens.sources.tables import read_events, read_table, table_path


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, base_dir)


def _dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return apps.app_dictionary(read_table(spark, base_dir, "app_catalog_lines"))


# --- ingest -----------------------------------------------------------------

def ingest_raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw collector lines to the typed 85-column event table."""
    return ingest.ingest_lines(read_table(spark, base_dir, "raw_log_lines"))


def ingest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that ingest drops or stores with zeroed numbers, with the reason."""
    return ingest.quarantine(read_table(spark, base_dir, "raw_log_lines"))


def collector_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collector file: lines, kept, dropped and kept-with-bad-number."""
    return ingest.collector_file_audit(read_table(spark, base_dir, "raw_log_lines"))


def raw_region_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest raw lines, then the strict per-city funnel, in one job."""
    return reports.region_funnel(ingest_raw_log(spark, base_dir), "strict")


def merged_log(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Collector files and message topic as one log by request day, each record once with its copies.

    ``log_path`` defaults to a new log in the checkpoint folder.
    """
    from adlens.session import work_path

    return merge.take_in(read_table(spark, base_dir, "raw_log_lines"), read_table(spark, base_dir, "log_messages"),
                         log_path or work_path(spark, "merged-log"))


# --- reports ----------------------------------------------------------------

def region_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (province, city), NULL and '' each a group."""
    return reports.region_volume(_events(spark, base_dir))


def region_volume_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 first regions of the volume report in (province, city) order, NULL first."""
    return reports.region_volume_preview(_events(spark, base_dir), 20)


def region_funnel_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city funnel with the strict rules."""
    return reports.region_funnel(_events(spark, base_dir), "strict")


def region_funnel_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city funnel with the threshold (processnode >=) rules of the SQL report."""
    return reports.region_funnel(_events(spark, base_dir), "threshold")


def carrier_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per carrier; an unknown name falls back to the carrier code."""
    return reports.carrier_funnel(_events(spark, base_dir))


def network_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per network type; an unknown name falls back to the network code."""
    return reports.network_funnel(_events(spark, base_dir))


def device_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per device class (phone, tablet, other)."""
    return reports.device_funnel(_events(spark, base_dir))


def os_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per operating system read from the device-type code, as the historical report does."""
    return reports.os_funnel(_events(spark, base_dir), "devicetype")


def os_funnel_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per operating system read from the client code."""
    return reports.os_funnel(_events(spark, base_dir), "client")


def media_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per app name exactly as logged."""
    return reports.media_funnel(_events(spark, base_dir))


def channel_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per store URL."""
    return reports.channel_funnel(_events(spark, base_dir))


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per hour of well-formed request time (NULL hour for the rest)."""
    return reports.hourly_funnel(_events(spark, base_dir))


def app_reach_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices that each app reached per request day."""
    return reports.app_reach_by_day(_events(spark, base_dir))


def late_message_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per request hour and hours of delay, to see how late the topic delivers."""
    return reports.late_message_hours(read_table(spark, base_dir, "log_messages"))


def resolved_app_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict funnel per app, blank names filled from the dictionary, then the app ID."""
    return reports.resolved_app_funnel(_events(spark, base_dir), _dictionary(spark, base_dir))


# --- lookups ----------------------------------------------------------------

def app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One app name per app ID from the catalog lines; the latest line wins."""
    return _dictionary(spark, base_dir)


def stop_word_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stop words, compared exactly."""
    return apps.stop_word_set(read_table(spark, base_dir, "stop_words"))


def app_name_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its resolved app name."""
    return apps.app_name_resolution(_events(spark, base_dir), _dictionary(spark, base_dir))


def _stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stop_words")


def _cache(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_cache")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_responses")


# --- tags -------------------------------------------------------------------

def event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered tag list of every event that carries a device ID."""
    return tags.event_tags(_events(spark, base_dir), _dictionary(spark, base_dir),
                           _stop_words(spark, base_dir))


def ad_slot_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-slot tag counts over all events."""
    return tags.ad_slot_tag_counts(_events(spark, base_dir))


def channel_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel tag counts over all events."""
    return tags.channel_tag_counts(_events(spark, base_dir))


def app_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """App tag counts over all events, names resolved through the dictionary."""
    return tags.app_tag_counts(_events(spark, base_dir), _dictionary(spark, base_dir))


def device_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed device tag weights (operating system, network, carrier)."""
    return tags.device_tag_counts(_events(spark, base_dir))


def keyword_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tag counts after length and stop-word filtering."""
    return tags.keyword_tag_counts(_events(spark, base_dir), _stop_words(spark, base_dir))


def top_keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 heaviest keyword tags, ranked."""
    return tags.top_keyword_tags(_events(spark, base_dir), _stop_words(spark, base_dir), 100)


def region_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city tag counts."""
    return tags.region_tag_counts(_events(spark, base_dir))


def area_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area tag counts of located events via the area cache."""
    return places.area_tag_counts(_events(spark, base_dir), _cache(spark, base_dir))


def custom_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example tagger set: ad slot, device and region tags of every event."""
    return tags.custom_tagging(_events(spark, base_dir), ["ad_slot", "device", "region"])


# --- device identifiers -----------------------------------------------------

def primary_user_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its highest-priority device ID."""
    from adlens.functions.ids import primary_user_id as key
    return _events(spark, base_dir).select("sessionid", key().alias("user_id"))


def all_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with all its device IDs in priority order."""
    return identity.with_user_ids(_events(spark, base_dir), ["sessionid"])


def identity_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edges from each event's first ID to each of its IDs."""
    return identity.identity_graph_edges(_events(spark, base_dir))


def device_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device ID with its connected component (smallest member ID)."""
    return identity.device_components(_events(spark, base_dir))


def component_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per component: sorted member IDs and the number of events."""
    return identity.component_members(_events(spark, base_dir))


def component_member_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per component: one row for each member ID, with the number of events."""
    return identity.component_member_rows(_events(spark, base_dir))


def overloaded_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDs linked to at least 50 other IDs, such as shared placeholder values."""
    return identity.overloaded_ids(_events(spark, base_dir), 50)


def id_list_tag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per exact device-ID list, business-area tags included."""
    return identity.id_list_tag_totals(_events(spark, base_dir), _dictionary(spark, base_dir),
                                       _stop_words(spark, base_dir), _cache(spark, base_dir))


def unified_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per identity component (one profile per connected set of IDs)."""
    return identity.unified_profiles(_events(spark, base_dir), _dictionary(spark, base_dir),
                                     _stop_words(spark, base_dir), _cache(spark, base_dir))


# --- people -----------------------------------------------------------------

def order_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad order: how many people saw its ads how many times."""
    return people.order_reach_frequency(_events(spark, base_dir))


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the last impression the same person saw from the same advertiser."""
    return people.click_attribution(_events(spark, base_dir))


def lookalike_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who never clicked, scored by how much their tags resemble those of people who did."""
    return people.lookalike_people(_events(spark, base_dir), _dictionary(spark, base_dir),
                                   _stop_words(spark, base_dir), _cache(spark, base_dir))


def click_prediction(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every impression with its chance to be clicked the same day, learned from all days but the last.

    ``model_path`` keeps the model for new impressions; it defaults to a new folder in the checkpoint folder.
    """
    from adlens.session import work_path

    return clicks.click_prediction(_events(spark, base_dir), model_path or work_path(spark, "click-model"))


# --- places -----------------------------------------------------------------

def event_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located events with parsed coordinates and their geohash cell."""
    return places.event_cells(_events(spark, base_dir))


def cell_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located events per map cell."""
    return places.cell_traffic(_events(spark, base_dir))


def area_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located events with the cached business areas of their cell."""
    return places.area_enrichment(_events(spark, base_dir), _cache(spark, base_dir))


def cells_to_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of located events the area cache cannot answer, with traffic."""
    return places.cells_to_resolve(_events(spark, base_dir), _cache(spark, base_dir))


def area_cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area cache with unanswerable cells filled from geocoder answers."""
    return places.area_cache_refresh(_events(spark, base_dir), _cache(spark, base_dir),
                                     _responses(spark, base_dir))


def nearest_business_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located events with the nearest business area named in any geocoder answer, and the metres to it."""
    return nearest.nearest_business_area(_events(spark, base_dir), _responses(spark, base_dir))


def poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of interest per business area within each answer."""
    return places.poi_area_counts(_responses(spark, base_dir))


def poi_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-interest category tokens over all usable answers."""
    return places.poi_type_counts(_responses(spark, base_dir))


# --- approximate reports, SQL, profile table --------------------------------


def win_chance_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad slot type and price: how likely a bid of that price wins."""
    return bids.win_chance_by_price(_events(spark, base_dir))


def sql_over_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The example statement (per request mode counts) over the log view."""
    return logsql.sql_over_log(_events(spark, base_dir), logsql.REQUEST_MODE_SUMMARY_SQL)


PROFILE_SCHEMA = "component string, tag string, weight bigint, day string"


def latest_request_day(events: DataFrame):
    """The last calendar day with a well-formed request time, as text."""
    from pyspark.sql import functions as F
    return events.agg(F.date_format(F.max(text_hour("requestdate")), "yyyy-MM-dd")).first()[0]


def daily_profile_write(spark: SparkSession, base_dir: str, day: str | None = None,
                        table_path: str | None = None) -> DataFrame:
    """Write unified profiles as one day of the day-partitioned profile table.

    ``day`` defaults to the last request day in the log; ``table_path``
    defaults to ``profile_table`` in the folder that ``spark.checkpoint.dir`` names.
    Returns the rows now stored for that day.
    """
    from adlens.session import shared_folder
    from adlens.sinks import read_day_partition, write_day_partition

    events = _events(spark, base_dir)
    day = day or latest_request_day(events) or "1970-01-01"
    table_path = table_path or f"{shared_folder(spark)}/profile_table"
    profiles = identity.unified_profiles(events, _dictionary(spark, base_dir),
                                         _stop_words(spark, base_dir), _cache(spark, base_dir))
    write_day_partition(profiles, table_path, day)
    return read_day_partition(spark, table_path, PROFILE_SCHEMA, day)


def profile_change_feed(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Take the log into a profile table day by day; the profile rows that each day adds, changes or removes.

    ``table_path`` defaults to a new table in the checkpoint folder.
    """
    from adlens.session import work_path

    return profile_feed.take_in_events(_events(spark, base_dir), _dictionary(spark, base_dir), _stop_words(spark, base_dir),
                                       _cache(spark, base_dir), table_path or work_path(spark, "profiles"))


# --- streams ------------------------------------------------------------------

def _delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the message table as a stream into a fresh exactly-once sink."""
    from adlens.session import work_path

    run = work_path(spark, "messages")
    stream = messages.replay_table(spark, table_path(base_dir, "log_messages"))
    messages.deliver_messages(stream, f"{run}/delivered", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(messages.MESSAGE_SCHEMA).parquet(f"{run}/delivered")


def stream_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of the topic, delivered exactly once through a checkpointed stream."""
    return messages.echo(_delivered(spark, base_dir))


def stream_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next offset and messages read per topic partition after consuming the topic."""
    from adlens.session import work_path

    run = work_path(spark, "stream-positions")
    stream = messages.replay_table(spark, table_path(base_dir, "log_messages"))
    messages.stream_positions(stream, f"{run}/report", f"{run}/checkpoint").awaitTermination()
    return messages.latest_report(spark, f"{run}/report", "topic string, partition int, next_offset bigint, messages bigint")


def stream_dedup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first copy of each message, producer retries removed."""
    return messages.first_copies(_delivered(spark, base_dir))


_FUNNEL_COLUMNS = ("raw_requests bigint, valid_requests bigint, ad_requests bigint, impressions bigint, "
                   "clicks bigint, bids bigint, wins bigint, spend double, cost double")


def _stream_report(spark: SparkSession, base_dir: str, keys: list, key_schema: str) -> DataFrame:
    from adlens.session import work_path

    run = work_path(spark, "stream-funnel")
    stream = messages.replay_table(spark, table_path(base_dir, "log_messages"))
    messages.stream_funnel(stream, keys, f"{run}/report", f"{run}/checkpoint").awaitTermination()
    return messages.latest_report(spark, f"{run}/report", f"{key_schema}, {_FUNNEL_COLUMNS}")


def stream_region_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-city funnel kept current from the message stream."""
    return _stream_report(spark, base_dir, reports.REGION_KEYS,
                          "provincename string, cityname string")


def stream_hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly funnel kept current from the message stream, late messages included."""
    return _stream_report(spark, base_dir, [text_hour("requestdate").alias("hour")], "hour timestamp_ntz")


def stream_event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag lists of identifiable messages, computed batch by batch from the stream."""
    from adlens.session import work_path

    run = work_path(spark, "stream-tags")
    stream = messages.replay_table(spark, table_path(base_dir, "log_messages"))
    messages.stream_event_tags(stream, _dictionary(spark, base_dir), _stop_words(spark, base_dir),
                               f"{run}/tags", f"{run}/checkpoint").awaitTermination()
    return messages.all_batches(
        spark, f"{run}/tags",
        "topic string, partition int, offset bigint, tags array<struct<tag:string,weight:int>>")
