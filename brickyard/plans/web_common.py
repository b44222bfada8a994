"""Shared inputs of the page-request jobs: parsed events and the device lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.classify import referrer_channel
from brickyard.functions.times import parse_web_event_time, utc_date, WEB_EVENT_TIME_FORMATS
from brickyard.operators.dedup import desc_nulls_last, pick_by
from brickyard.sources.tables import read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def with_event_time(events: DataFrame, formats=WEB_EVENT_TIME_FORMATS) -> DataFrame:
    """Adds event_ts (UTC instant, NULL when unparseable) and event_date."""
    ts = parse_web_event_time(F.col("event_time"), formats)
    return events.withColumn("event_ts", ts).withColumn("event_date", utc_date(F.col("event_ts")))


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose event_time parses, with event_ts and event_date."""
    return with_event_time(raw_events(spark, data_dir)).where(F.col("event_ts").isNotNull())


def latest_devices(devices: DataFrame) -> DataFrame:
    """One row per device_id: the copy with the greatest browser_version (NULL lowest)."""
    return pick_by(devices, ["device_id"], desc_nulls_last("browser_version"))


def device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_devices(read_table(spark, data_dir, "devices"))


def with_channel(events: DataFrame) -> DataFrame:
    return events.withColumn("channel", referrer_channel(F.col("referrer")))


# Reference SQL (DuckDB) building blocks for the page-request queries.
EVENT_TS_SQL = ("COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%g'), "
                "try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))")
CHANNEL_SQL = r"""CASE WHEN referrer LIKE '%linkedin%' OR referrer LIKE '%lnk.in%' THEN 'LinkedIn'
     WHEN referrer IS NULL THEN 'Direct'
     WHEN referrer LIKE '%instagram%' THEN 'Instagram'
     WHEN referrer LIKE '%google%' THEN 'Google'
     WHEN regexp_matches(referrer, '(^|[/.])t\.co($|[/:?#])') THEN 'Twitter'
     WHEN referrer LIKE '%substack%' THEN 'Substack'
     WHEN referrer LIKE '%brightlane.io%' OR referrer LIKE '%tealpost.dev%' THEN 'On Site'
     ELSE 'Others' END"""
PARSED_SQL = f"parsed AS (SELECT * FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM web_events) WHERE ts IS NOT NULL)"
DEVICES_SQL = ("d AS (SELECT * FROM devices QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "
               "browser_version DESC NULLS LAST, browser_type DESC NULLS LAST, os_type DESC NULLS LAST, "
               "device_type DESC NULLS LAST) = 1)")
