"""Nightly loads that publish a day into two stored tables together, or into neither.

A night's rows are cleaned into a staging folder that no reader knows, and
audited there.  If they pass, the events get the day's partition and the users a
new version, advanced from the last one by that day alone.  Only then does one
entry in the load log make both visible: readers take the days and the version
that the log names.  A load that stops before the entry has changed nothing for
them, and running it again puts things right.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brickyard.plans.growth import SPAN_END, SPAN_START
from brickyard.plans.loads import LOADED_COLUMNS, WEB_EVENTS_LOAD_SQL, clean_web_events
from brickyard.plans.web_common import raw_events
from brickyard.session import scratch_path, unique_table_name
from brickyard.sources.files import path_exists, write_partitioned

LOG_SCHEMA = ("event_date date, rows bigint, previous_rows bigint, published boolean, stored_rows bigint, "
              "stored_users bigint, users_version string, entry bigint")
USERS_SCHEMA = "user_id bigint, first_active date, last_active date"
LOADED_SCHEMA = ("user_id bigint, device_id bigint, referrer string, host string, url string, event_ts timestamp, "
                 "event_date date")


def days_between(start: str, end: str) -> list[dt.date]:
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def load_log(spark: SparkSession, base: str) -> DataFrame:
    """The latest entry of each night; a night that was held may have been tried again."""
    if not path_exists(spark, f"{base}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    entries = spark.read.schema(LOG_SCHEMA).parquet(f"{base}/log")
    columns = [c for c in entries.columns if c != "event_date"]
    return entries.groupBy("event_date").agg(F.max_by(F.struct(*columns), "entry").alias("e")).select("event_date", "e.*")


def stored_events(spark: SparkSession, base: str) -> DataFrame:
    """Events of the published days."""
    days = [r.event_date for r in load_log(spark, base).where("published").select("event_date").collect()]
    if not days:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.parquet(f"{base}/events").where(F.col("event_date").isin(days)).select(*LOADED_COLUMNS)


def stored_users(spark: SparkSession, base: str) -> DataFrame:
    """Each user's first and last active day over the published days."""
    latest = load_log(spark, base).where("published").agg(F.max_by("users_version", "entry")).first()[0]
    return _users(spark, base, latest)


def _users(spark: SparkSession, base: str, version: str | None) -> DataFrame:
    return spark.read.parquet(f"{base}/users/{version}") if version else spark.createDataFrame([], USERS_SCHEMA)


def with_active_day(users: DataFrame, active: DataFrame, day: dt.date) -> DataFrame:
    """``users`` after one more day; days may come in any order, and twice."""
    today = active.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(day).alias("first_active"), F.lit(day).alias("last_active")).distinct()
    return users.unionByName(today).groupBy("user_id").agg(
        F.min("first_active").alias("first_active"), F.max("last_active").alias("last_active"))


def audit_volume(rows: int, previous: int | None, tolerance: float = 0.5) -> bool:
    """A day needs rows, and about as many as the same weekday a week before, if that had any."""
    return rows > 0 and (not previous or abs(rows / previous - 1) <= tolerance)


def _publish(spark: SparkSession, base: str, staged: DataFrame, day: dt.date, version: str | None) -> tuple[str, int]:
    """Write the day's events and the next version of the users, side by side; nobody reads either yet."""
    following, seen = unique_table_name(day.isoformat()), Observation()
    users = with_active_day(_users(spark, base, version), staged, day).observe(seen, F.count(F.lit(1)).alias("users"))
    with ThreadPoolExecutor(2) as pool:
        writes = [pool.submit(write_partitioned, staged, f"{base}/events", ["event_date"]),
                  pool.submit(users.write.parquet, f"{base}/users/{following}")]
    for write in writes:
        write.result()
    return following, seen.get["users"]


def load_nights(spark: SparkSession, raw: DataFrame, days: Sequence[dt.date], base: str) -> DataFrame:
    """Load ``days``, in order, from the requests in ``raw`` into the tables below ``base``; returns the load log.

    Rows of other days are left alone.  A published day is never loaded again;
    a held one is tried anew.  Bad rows of the batch go to ``quarantine`` once,
    with those whose time can't be read, which belong to no day.
    """
    clean, bad = clean_web_events(raw)
    wanted = F.col("event_date").isin(list(days))
    staging = scratch_path(spark, "staged-events")
    write_partitioned(clean.where(wanted), staging, ["event_date"])
    batch = bad.where(wanted | F.col("event_date").isNull()).withColumn("batch", F.lit(days[0]))
    write_partitioned(batch, f"{base}/quarantine", ["batch"])
    staged = spark.read.schema(LOADED_SCHEMA).parquet(staging)
    counts = {r.event_date: r["count"] for r in staged.groupBy("event_date").count().collect()}  # a row for each night

    nights = {r.event_date: r.asDict() for r in load_log(spark, base).collect()}
    last = max((n for n in nights.values() if n["published"]), key=lambda n: n["entry"], default=None)
    state = (last["stored_rows"], last["stored_users"], last["users_version"]) if last else (0, 0, None)
    entry = max((n["entry"] for n in nights.values()), default=0)
    for day in days:
        if nights.get(day, {}).get("published"):
            continue
        rows, previous = counts.get(day, 0), nights.get(day - dt.timedelta(days=7), {}).get("rows")
        published = audit_volume(rows, previous)
        if published:
            version, users = _publish(spark, base, staged.where(F.col("event_date") == day), day, state[2])
            state = (state[0] + rows, users, version)
        entry += 1
        nights[day] = dict(zip((c.split()[0] for c in LOG_SCHEMA.split(", ")), (day, rows, previous, published, *state, entry)))
        values = [F.lit(v).cast(c.split()[1]).alias(c.split()[0]) for c, v in zip(LOG_SCHEMA.split(", "), nights[day].values())]
        spark.range(1).coalesce(1).select(*values).write.mode("append").parquet(f"{base}/log")
    return load_log(spark, base)


def nightly_event_load(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END,
                       base: str | None = None) -> DataFrame:
    """Each night of the span: its rows, those of a week before, whether it was published, and the size of both tables then."""
    base = base or scratch_path(spark, "nightly_event_load")
    return load_nights(spark, raw_events(spark, data_dir), days_between(start, end), base).select(
        "event_date", "rows", "previous_rows", "published", "stored_rows", "stored_users")


# Reference SQL (DuckDB): whether a day is published depends on its rows alone, so running totals give the tables' sizes.
NIGHTLY_EVENT_LOAD_SQL = f"""WITH c AS ({WEB_EVENTS_LOAD_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS event_date),
n AS (SELECT d.event_date, count(c.event_date) AS rows FROM d LEFT JOIN c ON c.event_date = d.event_date GROUP BY 1),
p AS (SELECT n.event_date, n.rows, b.rows AS previous_rows,
             n.rows > 0 AND (b.rows IS NULL OR b.rows = 0 OR abs(n.rows / b.rows - 1) <= 0.5) AS published
      FROM n LEFT JOIN n b ON b.event_date = n.event_date - 7),
u AS (SELECT first_day, count(*) AS users FROM (SELECT user_id, min(c.event_date) AS first_day FROM c JOIN p ON p.event_date = c.event_date
      WHERE published AND user_id IS NOT NULL GROUP BY 1) GROUP BY 1)
SELECT p.event_date, p.rows, previous_rows, published,
       sum(CASE WHEN published THEN p.rows ELSE 0 END) OVER w AS stored_rows, sum(COALESCE(u.users, 0)) OVER w AS stored_users
FROM p LEFT JOIN u ON u.first_day = p.event_date WINDOW w AS (ORDER BY p.event_date)"""
