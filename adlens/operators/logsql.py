"""SQL over the typed event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

LOG_VIEW = "bid_events"

# Example statement: event, app and city counts per request mode.
REQUEST_MODE_SUMMARY_SQL = """
SELECT requestmode,
       count(*) AS events,
       count(DISTINCT appid) AS apps,
       count(DISTINCT cityname) AS cities
FROM bid_events
GROUP BY requestmode
"""


def sql_over_log(events: DataFrame, statement: str, view: str = LOG_VIEW) -> DataFrame:
    """Register ``events`` as a temporary view and run ``statement`` on it."""
    events.createOrReplaceTempView(view)
    return events.sparkSession.sql(statement)
