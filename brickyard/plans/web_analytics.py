"""Traffic dashboards and web analytics over the page-request log.

Every job reads ``web_events`` (and ``devices`` where a device attribute is
needed) from ``data_dir`` and returns a DataFrame; nothing is collected to
the driver except scalar totals used as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.classify import browser_class, clean_host, url_path
from brickyard.functions.times import month_start, week_start_monday
from brickyard.operators.aggregates import exact_percentiles, labelled_grouping_sets, outlier_keys, top_n_with_other
from brickyard.operators.joins import salted_join
from brickyard.operators.records import conform
from brickyard.plans.web_common import CHANNEL_SQL, DEVICES_SQL, EVENT_TS_SQL, PARSED_SQL
from brickyard.plans.web_common import (device_lookup, parsed_events, raw_events, with_channel,
                                        with_event_time)


EVENT_WITH_DEVICE_SCHEMA = ("user_id bigint, device_id bigint, browser_type string, os_type string, device_type string, "
                            "referrer string, host string, url string, event_time string")


def referrer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its traffic channel and its device's browser class."""
    events = raw_events(spark, data_dir)
    devices = device_lookup(spark, data_dir).select("device_id", "browser_type")
    # Salted: one device may send a tenth of all requests.
    return (salted_join(with_channel(events), devices, ["device_id"], how="left")
            .select("user_id", "device_id", "referrer", "host", "url", "event_time", "channel",
                    browser_class(F.col("browser_type")).alias("browser_class")))


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hits per channel plus an 'All' row per month, in one grouping-sets pass."""
    events = with_channel(parsed_events(spark, data_dir)).withColumn("month_start", month_start(F.col("event_date")))
    out = (events.groupingSets([["month_start", "channel"], ["month_start"]], "month_start", "channel")
           .agg(F.count(F.lit(1)).alias("hits"), F.grouping("channel").alias("_rolled")))
    return out.select("month_start",
                      F.when(F.col("_rolled") == 1, F.lit("All")).otherwise(F.col("channel")).alias("channel"),
                      "hits")


def traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel share of hits per month, and overall without Direct and On Site."""
    events = with_channel(parsed_events(spark, data_dir)).withColumn("month_start", month_start(F.col("event_date")))
    monthly = events.groupBy("month_start", "channel").agg(F.count(F.lit(1)).alias("hits"))
    # The monthly aggregate has one row per month and channel, so windows over it stay tiny.
    per_month = monthly.select(
        F.lit("month").alias("scope"), "month_start", "channel", "hits",
        (F.lit(100.0) * F.col("hits") / F.sum("hits").over(Window.partitionBy("month_start"))).alias("pct"))
    kept = monthly.where(~F.col("channel").isin("Direct", "On Site")).groupBy("channel").agg(F.sum("hits").alias("hits"))
    overall = kept.select(F.lit("overall").alias("scope"), F.lit(None).cast("date").alias("month_start"),
                          "channel", "hits",
                          (F.lit(100.0) * F.col("hits") / F.sum("hits").over(Window.partitionBy())).alias("pct"))
    return per_month.unionByName(overall)


def _hits_with_devices(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Hits ``n`` per device, channel and ``keys``, with the device's browser and OS.

    Counted before the join, so a very busy device arrives as a few rows.
    """
    devices = device_lookup(spark, data_dir).select("device_id", "browser_type", "os_type")
    hits = with_channel(parsed_events(spark, data_dir)).groupBy("device_id", "channel", *keys).agg(F.count(F.lit(1)).alias("n"))
    return hits.join(devices, "device_id", "left")


def traffic_breakdown(spark: SparkSession, data_dir: str, min_hits: int = 100, max_hits: int | None = None) -> DataFrame:
    """Hits by channel, browser and OS; browser and OS rows need ``min_hits``, and ``max_hits`` at most."""
    base = _hits_with_devices(spark, data_dir)
    in_range = F.col("hits") >= min_hits
    if max_hits is not None:
        in_range &= F.col("hits") <= max_hits
    long = base.select("n", F.inline(F.array(
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")),
        F.struct(F.lit("browser").alias("dimension"), F.col("browser_type").alias("value")),
        F.struct(F.lit("os").alias("dimension"), F.col("os_type").alias("value")))))
    counts = (long.groupBy("dimension", "value").agg(F.sum("n").alias("hits"))
              .where((F.col("dimension") == "channel") | in_range))
    w = Window.partitionBy("dimension").orderBy(F.desc("hits"), F.asc_nulls_last("value"))
    return counts.withColumn("rank_in_dimension", F.row_number().over(w))


def crossfilter_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and users under every subset of channel, OS and browser.

    Events are first reduced to one row per (channel, os, browser, user), which
    every subset then groups on its own: a task holds the users of one subset
    at a time, not those of all eight.
    """
    dims = ["channel", "os_type", "browser_type"]
    base = _hits_with_devices(spark, data_dir, "user_id")
    pre = base.groupBy(*dims, "user_id").agg(F.sum("n").alias("n"))
    sets = [[d for i, d in enumerate(dims) if mask >> (len(dims) - 1 - i) & 1] for mask in range(8)]
    grains = [labelled_grouping_sets(pre, dims, [s], [F.sum("n").alias("hits"), F.count_distinct("user_id").alias("users")],
                                     rolled_label="(all)", null_label="Unknown") for s in sets]
    return reduce(DataFrame.unionByName, grains)


def top_referrers_with_other(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` referrers by hits, the rest folded into 'Other'."""
    counts = (raw_events(spark, data_dir).where(F.col("referrer").isNotNull())
              .groupBy(F.trim("referrer").alias("referrer")).agg(F.count(F.lit(1)).alias("hits")))
    return top_n_with_other(counts, "referrer", "hits", k)


def channel_mix_shift(spark: SparkSession, data_dir: str, before: str = "2023-01-01",
                      after: str = "2023-02-01") -> DataFrame:
    """Per channel: hits in two months, the change, its share of the total change."""
    b, a = F.to_date(F.lit(before)), F.to_date(F.lit(after))
    events = with_channel(parsed_events(spark, data_dir)).withColumn("m", month_start(F.col("event_date")))
    per = (events.where(F.col("m").isin(b, a)).groupBy("channel")
           .agg(F.count_if(F.col("m") == b).alias("hits_before"), F.count_if(F.col("m") == a).alias("hits_after")))
    w = Window.partitionBy()
    tb, ta = F.sum("hits_before").over(w), F.sum("hits_after").over(w)
    return per.select(
        "channel", "hits_before", "hits_after",
        (F.col("hits_after") - F.col("hits_before")).alias("delta"),
        F.when(ta != tb, (F.col("hits_after") - F.col("hits_before")) / (ta - tb)).alias("share_of_change"),
        F.try_divide(F.col("hits_before"), tb).cast("double").alias("share_before"),
        F.try_divide(F.col("hits_after"), ta).cast("double").alias("share_after"))


def conversion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup and purchase rates per host and month, with their counts."""
    events = parsed_events(spark, data_dir)
    path = url_path(F.col("url"))
    per = (events.groupBy(clean_host(F.col("host")).alias("host"), month_start(F.col("event_date")).alias("month_start"))
           .agg(F.count(F.lit(1)).alias("hits"), F.count_if(path == "/signup").alias("signups"),
                F.count_if(path == "/purchase/confirm").alias("purchases")))
    return per.select("host", "month_start", "hits", "signups", "purchases",
                      (F.col("signups") / F.col("hits")).alias("signup_rate"),
                      F.when(F.col("signups") > 0, F.col("purchases") / F.col("signups")).alias("purchase_rate"))


def weekly_host_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week hits per host; the previous week is matched by date, so gaps are never skipped."""
    events = parsed_events(spark, data_dir)
    weekly = (events.groupBy(clean_host(F.col("host")).alias("host"), week_start_monday(F.col("event_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("hits")))
    prev = weekly.select("host", F.date_add("week_start", 7).alias("week_start"), F.col("hits").alias("prev_hits"))
    j = weekly.join(prev, ["host", "week_start"], "left").withColumn("prev_hits", F.coalesce("prev_hits", F.lit(0)).cast("long"))
    return j.select("host", "week_start", "hits", "prev_hits", (F.col("hits") - F.col("prev_hits")).alias("change"),
                    F.when(F.col("prev_hits") != 0, (F.col("hits") - F.col("prev_hits")) / F.col("prev_hits")).alias("pct_change"))


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per host and day."""
    events = parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
    return (events.groupBy(clean_host(F.col("host")).alias("host"), F.col("event_date").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def additivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and dimension: is the user count additive across the dimension's values?

    A dimension is additive when no user has two distinct values in the month.
    """
    events = (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
              .select("user_id", "device_id", "host", month_start(F.col("event_date")).alias("month_start")).distinct())
    devices = device_lookup(spark, data_dir).select("device_id", "device_type", "browser_type", F.lit(True).alias("_known"))
    base = events.join(devices, "device_id", "left")
    long = base.select("user_id", "month_start", F.inline(F.array(
        F.struct(F.lit("device_type").alias("dimension"), F.col("device_type").alias("value"), F.col("_known").alias("ok")),
        F.struct(F.lit("browser_type").alias("dimension"), F.col("browser_type").alias("value"), F.col("_known").alias("ok")),
        F.struct(F.lit("host").alias("dimension"), F.col("host").alias("value"), F.lit(True).alias("ok")))))
    per_user = (long.where(F.col("ok")).groupBy("month_start", "dimension", "user_id")
                .agg(F.count_distinct("value").alias("values")))
    return (per_user.groupBy("month_start", "dimension")
            .agg(F.count(F.lit(1)).alias("entities"), F.max("values").alias("max_values"))
            .withColumn("additive", F.col("max_values") <= 1))


def user_device_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct hosts per user and device, then devices per user and users per device.

    The (user, device) partial is emitted once per grain and both grains are
    grouped in the same shuffle, so the events are scanned and reduced once.
    """
    events = raw_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    base = (events.groupBy("user_id", "device_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.array_sort(F.collect_set("host")).alias("hosts")))
    tagged = base.select("hits", F.inline(F.array(
        F.struct(F.lit("user").alias("grain"), F.col("user_id").alias("id"), F.col("device_id").alias("member")),
        F.struct(F.lit("device").alias("grain"), F.col("device_id").alias("id"), F.col("user_id").alias("member")))))
    g = tagged.groupBy("grain", "id").agg(F.sum("hits").alias("total_hits"), F.array_sort(F.collect_set("member")).alias("_m"))
    return g.select("grain", "id", "total_hits", F.transform("_m", lambda x: x.cast("string")).alias("members"),
                    F.size("_m").alias("num_members"))


def events_with_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events joined to their device; a NULL host or url fails the job."""
    events = raw_events(spark, data_dir)
    devices = device_lookup(spark, data_dir).select("device_id", "browser_type", "os_type", "device_type")
    return conform(salted_join(events, devices, ["device_id"]), EVENT_WITH_DEVICE_SCHEMA,
                   required=["host", "url"], defaults={"user_id": -1, "referrer": "unknown"})


def events_devices_skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and users per device, safe under a device holding a tenth of all rows.

    Events are reduced to (device, user) counts before the join, so the hot
    device arrives as one row per user instead of millions of events; the
    result equals the plain event-level join.
    """
    pre = (raw_events(spark, data_dir).where(F.col("device_id").isNotNull())
           .groupBy("device_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    devices = device_lookup(spark, data_dir).select("device_id", "browser_type", "os_type")
    return (pre.join(devices, "device_id", "inner")
            .groupBy("device_id", "browser_type", "os_type")
            .agg(F.sum("n").alias("hits"), F.count_distinct("user_id").alias("users")))


def user_hits_skewed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user hits, mean url length, active days and hosts, under one very hot user.

    First stage groups by (user, day, host), which combines map-side and
    collapses the hot user to a few thousand rows; the second stage counts
    distinct days and hosts over that small input.
    """
    events = with_event_time(raw_events(spark, data_dir))
    pre = (events.groupBy("user_id", "event_date", "host")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.char_length("url")).alias("url_chars")))
    return (pre.groupBy("user_id")
            .agg(F.sum("n").alias("hits"), (F.sum("url_chars") / F.sum("n")).alias("avg_url_length"),
                 F.count_distinct("event_date").alias("active_days"), F.count_distinct("host").alias("hosts")))


def key_skew_profile(spark: SparkSession, data_dir: str, key: str = "user_id") -> DataFrame:
    """Keys whose row count is a box-plot outlier; NULL is a key of its own."""
    return outlier_keys(raw_events(spark, data_dir).select(key), [key])


def user_day_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p10/p50/p99 of requests per user-day, per host and overall."""
    events = with_event_time(raw_events(spark, data_dir)).where(F.col("user_id").isNotNull())
    events = events.select("user_id", "device_id", "referrer", "host", "url", "event_time", "event_date").dropDuplicates()
    per_host = events.groupBy("user_id", "host", "event_date").agg(F.count(F.lit(1)).alias("n"))
    overall = per_host.groupBy("user_id", "event_date").agg(F.sum("n").alias("n")).withColumn("host", F.lit("Overall"))
    both = per_host.select("host", "n").unionByName(overall.select("host", "n"))
    q = F.percentile(F.col("n").cast("double"), [0.1, 0.5, 0.99])
    return (both.groupBy("host").agg(F.count(F.lit(1)).alias("user_days"), q.alias("q"))
            .select("host", "user_days", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99")))


def sample_users(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """Every event of a stable ~``percent``% of users, chosen by a hash of user_id."""
    events = raw_events(spark, data_dir).where(F.col("user_id").isNotNull())
    return events.where(F.pmod(F.xxhash64("user_id"), F.lit(100)) < percent)


def sample_events(spark: SparkSession, data_dir: str, per_10000: int = 100) -> DataFrame:
    """A stable ~1% of events, chosen by a hash of each row's own values."""
    events = raw_events(spark, data_dir)
    return events.where(F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(10000)) < per_10000)


def winsorized_user_requests(spark: SparkSession, data_dir: str, p: float = 0.99) -> DataFrame:
    """Per-user requests capped at their exact ``p`` percentile."""
    per_user = (raw_events(spark, data_dir).where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("requests")))
    cap = exact_percentiles(per_user, "requests", [p])[0]
    return per_user.select("user_id", "requests", cap.cast("double").alias("cap"),
                           F.least(F.col("requests").cast("double"), cap).alias("capped"),
                           (F.col("requests") > cap).alias("was_capped"))


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

REFERRER_CHANNELS_SQL = f"""WITH {DEVICES_SQL}
SELECT e.user_id, e.device_id, e.referrer, e.host, e.url, e.event_time, {CHANNEL_SQL} AS channel,
       CASE WHEN lower(d.browser_type) LIKE '%bot%' THEN 'Bot' ELSE d.browser_type END AS browser_class
FROM web_events e LEFT JOIN d ON e.device_id = d.device_id"""

TRAFFIC_TREND_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT {CHANNEL_SQL} AS channel, date_trunc('month', ts)::DATE AS month_start FROM parsed)
SELECT month_start, channel, count(*) AS hits FROM e GROUP BY 1, 2
UNION ALL SELECT month_start, 'All', count(*) FROM e GROUP BY 1"""

TRAFFIC_SHARE_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT {CHANNEL_SQL} AS channel, date_trunc('month', ts)::DATE AS month_start FROM parsed),
m AS (SELECT month_start, channel, count(*) AS hits FROM e GROUP BY 1, 2),
o AS (SELECT channel, sum(hits) AS hits FROM m WHERE channel NOT IN ('Direct', 'On Site') GROUP BY 1)
SELECT 'month' AS scope, month_start, channel, hits, 100.0 * hits / sum(hits) OVER (PARTITION BY month_start) AS pct FROM m
UNION ALL SELECT 'overall', NULL, channel, hits, 100.0 * hits / sum(hits) OVER () FROM o"""

TRAFFIC_BREAKDOWN_SQL = f"""WITH {PARSED_SQL}, {DEVICES_SQL},
b AS (SELECT {CHANNEL_SQL} AS channel, d.browser_type, d.os_type FROM parsed e LEFT JOIN d ON e.device_id = d.device_id),
l AS (SELECT 'channel' AS dimension, channel AS value FROM b UNION ALL SELECT 'browser', browser_type FROM b
      UNION ALL SELECT 'os', os_type FROM b),
c AS (SELECT dimension, value, count(*) AS hits FROM l GROUP BY 1, 2)
SELECT dimension, value, hits,
       row_number() OVER (PARTITION BY dimension ORDER BY hits DESC, value ASC NULLS LAST) AS rank_in_dimension
FROM c WHERE dimension = 'channel' OR hits >= 100"""

CROSSFILTER_DATASET_SQL = f"""WITH {PARSED_SQL}, {DEVICES_SQL},
b AS (SELECT {CHANNEL_SQL} AS channel, COALESCE(d.os_type, 'Unknown') AS os_type,
             COALESCE(d.browser_type, 'Unknown') AS browser_type, e.user_id
      FROM parsed e LEFT JOIN d ON e.device_id = d.device_id)
SELECT COALESCE(NULLIF(concat_ws('__', CASE WHEN GROUPING(channel) = 0 THEN 'channel' END,
                                 CASE WHEN GROUPING(os_type) = 0 THEN 'os_type' END,
                                 CASE WHEN GROUPING(browser_type) = 0 THEN 'browser_type' END), ''), 'overall')
         AS aggregation_level,
       CASE WHEN GROUPING(channel) = 1 THEN '(all)' ELSE channel END AS channel,
       CASE WHEN GROUPING(os_type) = 1 THEN '(all)' ELSE os_type END AS os_type,
       CASE WHEN GROUPING(browser_type) = 1 THEN '(all)' ELSE browser_type END AS browser_type,
       count(*) AS hits, count(DISTINCT user_id) AS users
FROM b GROUP BY CUBE (channel, os_type, browser_type)"""

TOP_REFERRERS_WITH_OTHER_SQL = """WITH c AS (SELECT trim(referrer) AS referrer, count(*) AS hits FROM web_events
                                          WHERE referrer IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY hits DESC, referrer ASC) AS rn FROM c)
SELECT referrer, hits, rn AS rank FROM r WHERE rn <= 5
UNION ALL SELECT 'Other', sum(hits), 6 FROM r WHERE rn > 5 HAVING count(*) > 0"""

CHANNEL_MIX_SHIFT_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT {CHANNEL_SQL} AS channel, date_trunc('month', ts)::DATE AS m FROM parsed),
c AS (SELECT channel, count(*) FILTER (WHERE m = DATE '2023-01-01') AS hits_before,
             count(*) FILTER (WHERE m = DATE '2023-02-01') AS hits_after
      FROM e WHERE m IN (DATE '2023-01-01', DATE '2023-02-01') GROUP BY 1),
t AS (SELECT sum(hits_before) AS tb, sum(hits_after) AS ta FROM c)
SELECT channel, hits_before, hits_after, hits_after - hits_before AS delta,
       CASE WHEN ta <> tb THEN (hits_after - hits_before) / (ta - tb) END AS share_of_change,
       hits_before / tb AS share_before, hits_after / ta AS share_after
FROM c, t"""

CONVERSION_KPIS_SQL = f"""WITH {PARSED_SQL},
k AS (SELECT lower(trim(host)) AS host, date_trunc('month', ts)::DATE AS month_start, count(*) AS hits,
             count(*) FILTER (WHERE split_part(url, '?', 1) = '/signup') AS signups,
             count(*) FILTER (WHERE split_part(url, '?', 1) = '/purchase/confirm') AS purchases
      FROM parsed GROUP BY 1, 2)
SELECT host, month_start, hits, signups, purchases, signups / hits AS signup_rate,
       CASE WHEN signups > 0 THEN purchases / signups END AS purchase_rate FROM k"""

WEEKLY_HOST_CHANGE_SQL = f"""WITH {PARSED_SQL},
w AS (SELECT lower(trim(host)) AS host, date_trunc('week', ts)::DATE AS week_start, count(*) AS hits FROM parsed GROUP BY 1, 2)
SELECT a.host, a.week_start, a.hits, COALESCE(b.hits, 0) AS prev_hits, a.hits - COALESCE(b.hits, 0) AS change,
       CASE WHEN COALESCE(b.hits, 0) <> 0 THEN (a.hits - b.hits) / b.hits END AS pct_change
FROM w a LEFT JOIN w b ON a.host = b.host AND b.week_start = a.week_start - 7"""

ADDITIVITY_REPORT_SQL = f"""WITH {PARSED_SQL}, {DEVICES_SQL},
e AS (SELECT user_id, device_id, host, date_trunc('month', ts)::DATE AS month_start FROM parsed WHERE user_id IS NOT NULL),
j AS (SELECT e.*, d.device_type, d.browser_type, d.device_id IS NOT NULL AS known
      FROM e LEFT JOIN d ON e.device_id = d.device_id),
l AS (SELECT month_start, 'device_type' AS dimension, user_id, device_type AS value FROM j WHERE known
      UNION ALL SELECT month_start, 'browser_type', user_id, browser_type FROM j WHERE known
      UNION ALL SELECT month_start, 'host', user_id, host FROM j),
u AS (SELECT month_start, dimension, user_id, count(DISTINCT value) AS n FROM l GROUP BY 1, 2, 3)
SELECT month_start, dimension, count(*) AS entities, max(n) AS max_values, max(n) <= 1 AS additive FROM u GROUP BY 1, 2"""

USER_DEVICE_ROLLUPS_SQL = """WITH b AS (SELECT user_id, device_id, count(*) AS hits FROM web_events
                                 WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT 'user' AS grain, user_id AS id, sum(hits) AS total_hits,
       list_transform(list_sort(list(DISTINCT device_id)), lambda x: x::VARCHAR) AS members,
       count(DISTINCT device_id) AS num_members FROM b GROUP BY user_id
UNION ALL
SELECT 'device', device_id, sum(hits), list_transform(list_sort(list(DISTINCT user_id)), lambda x: x::VARCHAR),
       count(DISTINCT user_id) FROM b GROUP BY device_id"""

EVENTS_WITH_DEVICES_SQL = f"""WITH {DEVICES_SQL}
SELECT COALESCE(e.user_id, -1) AS user_id, e.device_id, d.browser_type, d.os_type, d.device_type,
       COALESCE(e.referrer, 'unknown') AS referrer, e.host, e.url, e.event_time
FROM web_events e JOIN d ON e.device_id = d.device_id"""

EVENTS_DEVICES_SKEW_JOIN_SQL = f"""WITH {DEVICES_SQL}
SELECT e.device_id, d.browser_type, d.os_type, count(*) AS hits, count(DISTINCT e.user_id) AS users
FROM web_events e JOIN d ON e.device_id = d.device_id GROUP BY 1, 2, 3"""

USER_HITS_SKEWED_AGGREGATE_SQL = f"""SELECT user_id, count(*) AS hits, avg(length(url)) AS avg_url_length,
       count(DISTINCT ts::DATE) AS active_days, count(DISTINCT host) AS hosts
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM web_events) GROUP BY user_id"""

KEY_SKEW_PROFILE_SQL = """WITH c AS (SELECT user_id, count(*) AS rows FROM web_events GROUP BY 1),
q AS (SELECT quantile_cont(rows, 0.25) AS q1, quantile_cont(rows, 0.75) AS q3 FROM c),
t AS (SELECT count(*) AS total FROM web_events)
SELECT user_id, rows, rows / total AS share, q3 + 1.5 * (q3 - q1) AS fence FROM c, q, t
WHERE rows > q3 + 1.5 * (q3 - q1)"""

USER_DAY_PERCENTILES_SQL = f"""WITH e AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
p AS (SELECT user_id, host, ({EVENT_TS_SQL})::DATE AS day, count(*) AS n FROM e GROUP BY 1, 2, 3),
o AS (SELECT user_id, day, sum(n) AS n FROM p GROUP BY 1, 2)
SELECT host, count(*) AS user_days, quantile_cont(n, 0.1) AS p10, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.99) AS p99 FROM p GROUP BY 1
UNION ALL SELECT 'Overall', count(*), quantile_cont(n, 0.1), quantile_cont(n, 0.5), quantile_cont(n, 0.99) FROM o"""

WINSORIZED_USER_REQUESTS_SQL = """WITH u AS (SELECT user_id, count(*) AS requests FROM web_events
                                      WHERE user_id IS NOT NULL GROUP BY 1),
c AS (SELECT quantile_cont(requests, 0.99) AS cap FROM u)
SELECT user_id, requests, cap, least(requests::DOUBLE, cap) AS capped, requests > cap AS was_capped FROM u, c"""
