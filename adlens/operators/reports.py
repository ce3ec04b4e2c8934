"""Funnel reports by dimension, regional volume and its preview.

Each report is ``funnel`` over a key: a raw column (province and city, app
name, store URL) or a label derived from codes (carrier, network, device
class, operating system, request hour).  Labels are computed inside the
aggregation's input projection, so the scan reads only the key inputs and the
nine measure inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import labels
from adlens.functions.ids import primary_user_id, primary_user_id_sql
from adlens.functions.times import clock_seconds, text_hour, text_time, text_time_sql
from adlens.operators.apps import RESOLVED_APP_SQL, resolve_app
from adlens.operators.funnel import finish_partials, funnel, funnel_partials, funnel_sql
from adlens.schema import LOG_FIELDS

REGION_KEYS = ["provincename", "cityname"]


def region_funnel(events: DataFrame, rules: str = "strict") -> DataFrame:
    """Funnel per (province, city) under ``rules``."""
    return funnel(events, REGION_KEYS, rules)


def carrier_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per carrier label."""
    return funnel(events, [labels.carrier().alias("carrier")])


def network_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per network label."""
    return funnel(events, [labels.network().alias("network")])


def device_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per device class."""
    return funnel(events, [labels.device_class().alias("device_class")])


def os_funnel(events: DataFrame, source: str = "devicetype") -> DataFrame:
    """OS report.  The historical report labels the device-type code as an
    operating system; ``source='client'`` reads the client code instead."""
    label = labels.os_from_devicetype() if source == "devicetype" else labels.os_from_client()
    return funnel(events, [label.alias("os")])


def media_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per app name as logged."""
    return funnel(events, ["appname"])


def channel_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per store URL."""
    return funnel(events, ["storeurl"])


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Strict funnel per request hour."""
    return funnel(events, [text_hour("requestdate").alias("hour")])


def region_volume(events: DataFrame) -> DataFrame:
    """Events per (province, city)."""
    return events.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("n"))


def region_volume_preview(events: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` regions in (province, city) order, NULL first.

    Planned as a per-partition top-n followed by a merge, not a full sort.
    """
    return region_volume(events).orderBy(
        F.col("provincename").asc_nulls_first(), F.col("cityname").asc_nulls_first()
    ).limit(n)


def resolved_app_funnel(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Funnel per resolved app name.

    The events are first reduced to one partial row per (appname, appid);
    only those partials meet the dictionary, so the lookup join is sized by
    distinct apps, not by events, and a hot app costs nothing extra.
    """
    partial = funnel_partials(events, ["appname", "appid"])
    resolved = resolve_app(partial, dictionary)
    return finish_partials(resolved, ["app"])


def app_reach_by_day(events: DataFrame) -> DataFrame:
    """Distinct devices per (app ID, request day), by their primary ID.

    Devices are reduced per (app, day, device) first, so a hot app is spread
    over tasks and repeats are combined before the shuffle.  Text that is no
    valid time has the NULL day.
    """
    day = text_time("requestdate").cast("date")
    return events.groupBy("appid", day.alias("day")).agg(F.count_distinct(primary_user_id()).alias("devices"))


def late_message_hours(messages: DataFrame) -> DataFrame:
    """Messages per request hour and whole hours from request to arrival.

    The request time is read from the raw record; messages without one are
    counted under a NULL hour and delay.
    """
    text = F.get(F.split("value", ",", -1), [name for name, _ in LOG_FIELDS].index("requestdate"))
    asked = text_time(text)
    delay = F.floor((clock_seconds(F.col("produced_at")) - clock_seconds(asked)) / 3600)
    return messages.groupBy(text_hour(text).alias("hour"), delay.alias("delay_hours")) \
        .agg(F.count(F.lit(1)).alias("messages"))


# --- the same reports as SQL over a view named bid_events -------------------

REGION_VOLUME_SQL = """
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS n
FROM bid_events GROUP BY provincename, cityname
"""

REGION_VOLUME_PREVIEW_SQL = """
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS n
FROM bid_events GROUP BY provincename, cityname
ORDER BY provincename ASC NULLS FIRST, cityname ASC NULLS FIRST
LIMIT 20
"""

def _raw_region_funnel_sql() -> str:
    from adlens.operators.ingest import INGEST_RAW_LOG_SQL
    return funnel_sql("provincename, cityname", "provincename, cityname", "strict",
                      table=f"({INGEST_RAW_LOG_SQL})")


RAW_REGION_FUNNEL_SQL = _raw_region_funnel_sql()
REGION_FUNNEL_STRICT_SQL = funnel_sql("provincename, cityname", "provincename, cityname", "strict")
REGION_FUNNEL_THRESHOLD_SQL = funnel_sql("provincename, cityname", "provincename, cityname", "threshold")

CARRIER_FUNNEL_SQL = funnel_sql(
    "CASE WHEN ispname = '未知' THEN CASE ispid WHEN 1 THEN '移动' WHEN 2 THEN '联通' "
    "WHEN 3 THEN '电信' WHEN 4 THEN '其他' ELSE '未知' END ELSE ispname END AS carrier",
    "1",
)
NETWORK_FUNNEL_SQL = funnel_sql(
    "CASE WHEN networkmannername = '未知' THEN CASE networkmannerid WHEN 1 THEN '2G' "
    "WHEN 2 THEN '3G' WHEN 3 THEN 'wifi' WHEN 5 THEN '4G' ELSE '其他' END "
    "ELSE networkmannername END AS network",
    "1",
)
DEVICE_FUNNEL_SQL = funnel_sql(
    "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_class", "1"
)
OS_FUNNEL_SQL = funnel_sql(
    "CASE devicetype WHEN 1 THEN 'Android' WHEN 2 THEN 'ios' ELSE '其他' END AS os", "1"
)
OS_FUNNEL_BY_CLIENT_SQL = funnel_sql(
    "CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'ios' ELSE '其他' END AS os", "1"
)
MEDIA_FUNNEL_SQL = funnel_sql("appname", "appname")
CHANNEL_FUNNEL_SQL = funnel_sql("storeurl", "storeurl")
REQUEST_HOUR_SQL = f"CAST(date_trunc('hour', {text_time_sql('requestdate')}) AS TIMESTAMP)"
HOURLY_FUNNEL_SQL = funnel_sql(f"{REQUEST_HOUR_SQL} AS hour", "1")

RESOLVED_APP_FUNNEL_SQL = funnel_sql("app", "app", table=f"({RESOLVED_APP_SQL})")

APP_REACH_BY_DAY_SQL = f"""
SELECT appid, CAST({text_time_sql('requestdate')} AS DATE) AS day, count(DISTINCT {primary_user_id_sql()}) AS devices
FROM bid_events GROUP BY 1, 2
"""

LATE_MESSAGE_HOURS_SQL = f"""
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS hour,
  CAST(floor((epoch_us(produced_at) - epoch_us(t)) / 3600000000) AS BIGINT) AS delay_hours, count(*) AS messages
FROM (SELECT produced_at, {text_time_sql("string_split(value, ',')[12]")} AS t FROM log_messages)
GROUP BY 1, 2
"""
