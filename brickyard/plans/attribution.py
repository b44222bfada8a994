"""Which event a moment belongs to: the channel before a signup, and the user after a logged-out visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.classify import url_path
from brickyard.functions.times import utc_date
from brickyard.operators.joins import busy_keys, salted_join
from brickyard.plans.loads import WEB_EVENTS_LOAD_SQL, clean_web_events
from brickyard.plans.web_common import CHANNEL_SQL, PARSED_SQL, parsed_events, raw_events, with_channel

OWN_TRAFFIC = ("Direct", "On Site")  # channels that bring nobody new


def attributed_signups(events: DataFrame, signup_page: str = "/signup", busy: list[int] | None = None) -> DataFrame:
    """(user_id, signup_ts, channel) for each user's first request of ``signup_page``.

    The channel is that of the latest request up to then that came from outside,
    of several at once the alphabetically first; 'Direct' where none did.
    ``events`` have user_id, event_ts, url and channel.
    """
    known = events.where(F.col("user_id").isNotNull())
    signups = known.where(url_path(F.col("url")) == signup_page).groupBy("user_id").agg(F.min("event_ts").alias("signup_ts"))
    outside = known.where(~F.col("channel").isin(*OWN_TRAFFIC)).select("user_id", "event_ts", "channel")
    before = salted_join(outside, signups, ["user_id"], busy=busy).where(F.col("event_ts") <= F.col("signup_ts"))
    # Two aggregates that combine in each task, so that no window holds a busy user's history.
    at = before.groupBy("user_id", "event_ts").agg(F.min("channel").alias("channel"))
    last = at.groupBy("user_id").agg(F.max_by("channel", "event_ts").alias("channel"))
    return signups.join(last, "user_id", "left").withColumn("channel", F.coalesce("channel", F.lit("Direct")))


def signup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per day and the traffic channel that brought the users."""
    signups = attributed_signups(with_channel(parsed_events(spark, data_dir)), busy=busy_keys(raw_events(spark, data_dir), ["user_id"]))
    return signups.groupBy(utc_date(F.col("signup_ts")).alias("signup_date"), "channel").agg(F.count(F.lit(1)).alias("signups"))


def next_known_user(events: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Events without a user, with the next user on the same device and the time of that event.

    ``events`` have device_id, user_id and event_ts.  The next user is in the
    event's own time bucket or the first of a later one.  So rows are only put
    in order within a device's bucket, and a busy device's whole history is
    ordered as one row for each bucket.
    """
    bucket = F.floor(F.unix_seconds("event_ts") / bucket_seconds)
    known = F.when(F.col("user_id").isNotNull(), F.struct("event_ts", "user_id"))
    e = events.withColumn("_bucket", bucket).withColumn("_known", known)
    firsts = e.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull()).groupBy("device_id", "_bucket").agg(F.min("_known").alias("_first"))
    # A bucket's successor is the next of its device's buckets that has a user, for buckets without one too.
    lone = e.where(F.col("device_id").isNotNull() & F.col("user_id").isNull()).select("device_id", "_bucket").distinct()
    later = Window.partitionBy("device_id").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    successors = lone.join(firsts, ["device_id", "_bucket"], "full").withColumn(
        "_later", F.first("_first", ignorenulls=True).over(later)).select("device_id", "_bucket", "_later")
    rest = Window.partitionBy("device_id", "_bucket").orderBy("event_ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    inside = e.where(F.col("device_id").isNotNull()).withColumn("_here", F.min("_known").over(rest)).where(F.col("user_id").isNull())
    found = inside.join(successors, ["device_id", "_bucket"], "left").withColumn("_next", F.coalesce("_here", "_later"))
    unknown = e.where(F.col("device_id").isNull() & F.col("user_id").isNull()).withColumn("_next", F.lit(None).cast(found.schema["_next"].dataType))
    columns = [*[c for c in events.columns if c != "user_id"], F.col("_next.user_id").alias("next_user_id"), F.col("_next.event_ts").alias("next_seen_ts")]
    return found.select(*columns).unionByName(unknown.select(*columns))


def logged_out_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests made while logged out, with the user who next appears on the device."""
    events, _ = clean_web_events(raw_events(spark, data_dir))
    return next_known_user(events.drop("event_date")).select("device_id", "referrer", "host", "url", "event_ts", "next_user_id", "next_seen_ts")


SIGNUP_ATTRIBUTION_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT user_id, ts, url, {CHANNEL_SQL} AS channel FROM parsed WHERE user_id IS NOT NULL),
s AS (SELECT user_id, min(ts) AS signup_ts FROM e WHERE split_part(url, '?', 1) = '/signup' GROUP BY 1),
q AS (SELECT s.user_id, s.signup_ts, e.channel, row_number() OVER (PARTITION BY s.user_id ORDER BY e.ts DESC NULLS LAST, e.channel) AS n
      FROM s LEFT JOIN e ON e.user_id = s.user_id AND e.ts <= s.signup_ts AND e.channel NOT IN ('Direct', 'On Site'))
SELECT signup_ts::DATE AS signup_date, COALESCE(channel, 'Direct') AS channel, count(*) AS signups FROM q WHERE n = 1 GROUP BY 1, 2"""

LOGGED_OUT_VISITS_SQL = f"""WITH l AS ({WEB_EVENTS_LOAD_SQL}),
k AS (SELECT device_id, event_ts, min(user_id) AS user_id FROM l WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT l.device_id, l.referrer, l.host, l.url, l.event_ts, k.user_id AS next_user_id, k.event_ts AS next_seen_ts
FROM l ASOF LEFT JOIN k ON k.device_id = l.device_id AND k.event_ts >= l.event_ts WHERE l.user_id IS NULL"""
