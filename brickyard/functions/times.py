"""Event-time parsing and calendar arithmetic that does not depend on the session zone.

Raw times arrive as text.  They are parsed with an explicit ``+0000`` offset
so the instant is UTC whatever ``spark.sql.session.timeZone`` says, and
calendar fields (day, hour, week) are computed from epoch seconds for the
same reason.  All functions return Columns and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the page-request log's event_time text: milliseconds, or whole
# seconds followed by the literal word UTC.
WEB_EVENT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss 'UTC'")

# Layout of event_time inside the traffic topic's JSON messages.
STREAM_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_utc(text: Column, *formats: str) -> Column:
    """First format that parses ``text`` as a UTC wall-clock time, else NULL."""
    stamped = F.concat(text, F.lit(" +0000"))
    attempts = [F.try_to_timestamp(stamped, F.lit(f"{fmt} Z")) for fmt in formats]
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def parse_web_event_time(text: Column, formats=WEB_EVENT_TIME_FORMATS) -> Column:
    return parse_utc(text, *formats)


def parse_stream_event_time(text: Column) -> Column:
    return parse_utc(text, STREAM_EVENT_TIME_FORMAT)


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def week_start_monday(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def days_in_month(first_day: Column) -> Column:
    return F.dayofmonth(F.last_day(first_day))
