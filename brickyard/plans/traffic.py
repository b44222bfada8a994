"""Batch jobs over the raw traffic topic (``traffic_log``) and the IP range table.

``parse_messages`` is the one definition of a good message, shared by the
batch jobs here and the streaming jobs in ``brickyard.streaming``: the value
must be a JSON object and its event_time must parse in the topic's format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.classify import clean_host, url_path
from brickyard.functions.network import ipv4_to_long
from brickyard.functions.text import non_null_map
from brickyard.functions.times import parse_stream_event_time, parse_utc, utc_date, utc_hour_start
from brickyard.operators.aggregates import labelled_grouping_sets
from brickyard.operators.joins import range_lookup
from brickyard.operators.percentiles import exact_percentiles
from brickyard.session import scratch_path, unique_table_name
from brickyard.sources.files import overwrite_partitions, write_clustered, write_partitioned
from brickyard.sources.tables import read_table
from brickyard.plans.web_common import EVENT_TS_SQL, parsed_events

MESSAGE_SCHEMA = ("url string, referrer string, user_agent string, host string, ip string, "
                  "headers string, event_time string")
MESSAGE_FIELDS = ["url", "referrer", "user_agent", "host", "ip", "headers"]
ENRICHED_COLUMNS = ["kafka_partition", "kafka_offset", "event_timestamp", *MESSAGE_FIELDS, "geodata"]


def parse_messages(raw: DataFrame) -> DataFrame:
    """Adds ``msg`` (parsed fields), ``event_timestamp``, ``is_json`` and ``is_good``."""
    parsed = (raw.withColumn("is_json", F.json_object_keys("value").isNotNull())
              .withColumn("msg", F.from_json("value", MESSAGE_SCHEMA))
              .withColumn("event_timestamp", parse_stream_event_time(F.col("msg.event_time"))))
    return parsed.withColumn("is_good", F.col("is_json") & F.col("event_timestamp").isNotNull())


def quarantine_reason() -> F.Column:
    return (F.when(~F.col("is_json"), F.lit("value is not a JSON object"))
            .when(F.col("msg.event_time").isNull(), F.lit("event_time missing"))
            .otherwise(F.lit("event_time not in yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))


def geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def with_geo(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Adds ip_number, country, state, city (NULL when no range holds the address)."""
    numbered = df.withColumn("ip_number", ipv4_to_long(F.col(ip_col)))
    return range_lookup(numbered, "ip_number", ranges.select("ip_start", "ip_end", "country", "state", "city"),
                        "ip_start", "ip_end").drop("ip_start", "ip_end")


def geodata_json() -> F.Column:
    """{"country", "state", "city"} with NULL fields as ""; '{}' when no range matched."""
    return F.when(F.col("country").isNull(), F.lit("{}")).otherwise(F.to_json(F.struct(
        F.coalesce("country", F.lit("")).alias("country"), F.coalesce("state", F.lit("")).alias("state"),
        F.coalesce("city", F.lit("")).alias("city"))))


def enrich(good: DataFrame, ranges: DataFrame) -> DataFrame:
    """Good messages to enriched rows: message fields as text plus geodata."""
    flat = good.select("kafka_partition", "kafka_offset", "event_timestamp",
                       *[F.col(f"msg.{c}").alias(c) for c in MESSAGE_FIELDS])
    return with_geo(flat, ranges).select(*[c for c in ENRICHED_COLUMNS if c != "geodata"],
                                         geodata_json().alias("geodata"))


def traffic_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the ingest job: every good message, enriched."""
    raw = read_table(spark, data_dir, "traffic_log")
    return enrich(parse_messages(raw).where("is_good"), geo_ranges(spark, data_dir))


def geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct client address of the topic resolved through the range table."""
    parsed = parse_messages(read_table(spark, data_dir, "traffic_log"))
    ips = parsed.where(F.col("is_json") & F.col("msg.ip").isNotNull()).select(F.col("msg.ip").alias("ip")).distinct()
    return with_geo(ips, geo_ranges(spark, data_dir)).select(
        "ip", "ip_number", "country", "state", "city", F.col("country").isNotNull().alias("matched"))


def _action(url: F.Column) -> F.Column:
    path = url_path(url)
    return F.when(path == "/signup", "signup").when(path == "/login", "login").otherwise("view")


def website_event_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by action, country and hour at four rollup grains in one pass."""
    raw = read_table(spark, data_dir, "traffic_log").dropDuplicates(["value"])
    good = parse_messages(raw).where("is_good")
    rows = with_geo(good.select(F.col("msg.ip").alias("ip"), F.col("msg.url").alias("url"), "event_timestamp"),
                    geo_ranges(spark, data_dir))
    base = rows.select(_action(F.col("url")).alias("action"),
                       F.coalesce("country", F.lit("Unknown")).alias("country"),
                       utc_hour_start(F.col("event_timestamp")).alias("hour"))
    dims = ["action", "country", "hour"]
    sets = [dims, ["action", "country"], ["action"], []]
    out = labelled_grouping_sets(base, dims, sets, [F.count(F.lit(1)).alias("events")],
                                 rolled_label=None, null_label=None)
    return out.select("aggregation_level", "action", "country", "hour", "events")


_BRAND_RULES = (("Bot", ("bot", "Bot", "python-requests", "curl")), ("Apple", ("iPhone", "iPad", "Macintosh")),
                ("Android", ("Android",)), ("Microsoft", ("Windows",)), ("Linux", ("Linux", "X11")))


def device_brand(user_agent: F.Column) -> F.Column:
    """Coarse device brand from the user agent; first matching rule wins."""
    expr = None
    for brand, needles in _BRAND_RULES:
        cond = None
        for n in needles:
            hit = user_agent.contains(n)
            cond = hit if cond is None else cond | hit
        expr = F.when(cond, brand) if expr is None else expr.when(cond, brand)
    return expr.otherwise("Other")


def website_event_fact(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Website event fact, stored by day: anonymous visitor id, country, brand, action, extra properties.

    A message that is delivered again, even days later, is one event: that of
    its earliest offset.  The visitor id is a 64-bit xxhash of ip and user
    agent, stable across runs.
    """
    out_path = out_path or scratch_path(spark, "website_event_fact")
    good = parse_messages(read_table(spark, data_dir, "traffic_log")).where("is_good")
    firsts = good.groupBy("value").agg(F.min_by(F.struct(*[c for c in good.columns if c != "value"]),
                                                F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")).alias("m")).select("m.*")
    e = enrich(firsts, geo_ranges(spark, data_dir))
    geo = F.from_json("geodata", "country string")
    fact = e.select(
        F.lit(None).cast("bigint").alias("user_id"),
        F.xxhash64("ip", "user_agent").alias("logged_out_user_id"),
        clean_host(F.col("host")).alias("dim_hostname"),
        F.coalesce(F.nullif(geo["country"], F.lit("")), F.lit("Unknown")).alias("dim_country"),
        device_brand(F.coalesce("user_agent", F.lit(""))).alias("dim_device_brand"),
        _action(F.col("url")).alias("dim_action_type"),
        "event_timestamp",
        non_null_map(("url", F.col("url")), ("referrer", F.col("referrer")),
                     ("kafka_partition", F.col("kafka_partition").cast("string")),
                     ("kafka_offset", F.col("kafka_offset").cast("string"))).alias("other_properties"),
        utc_date(F.col("event_timestamp")).alias("ds"))
    write_partitioned(fact, out_path, ["ds"])
    return spark.read.parquet(out_path).select(*fact.columns)


def retention_frame(enriched: DataFrame, as_of: F.Column, anonymize_after_days: int,
                    drop_after_days: int) -> DataFrame:
    """Drop rows older than the drop age; strip ip, user_agent and headers from rows older than the anonymize age."""
    age = F.unix_seconds(as_of) - F.unix_seconds(F.col("event_timestamp"))
    kept = enriched.where(age <= drop_after_days * 86400)
    old = age > anonymize_after_days * 86400
    return kept.withColumns({c: F.when(old, F.lit(None).cast("string")).otherwise(F.col(c))
                             for c in ("ip", "user_agent", "headers")})


def pii_retention(spark: SparkSession, data_dir: str, as_of: str = "2023-06-12 00:00:00",
                  anonymize_after_days: int = 3, drop_after_days: int = 6) -> DataFrame:
    """Apply the retention policy to the enriched traffic table, rewriting only affected days.

    The table is partitioned by event_date.  Partitions holding rows older
    than the anonymize age are rewritten with an INSERT OVERWRITE of just
    those partitions; partitions whose rows are all past the drop age are
    dropped.  Younger partitions are not touched.  The catalog manages the
    table's files, so dropping a partition deletes them.
    """
    ts = parse_utc(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")
    base = scratch_path(spark, "pii_retention")
    schema = unique_table_name("retention")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{base}'")
    table = f"{schema}.traffic_enriched"
    enriched = traffic_enriched(spark, data_dir).withColumn("event_date", utc_date(F.col("event_timestamp")))
    enriched.hint("rebalance", "event_date").write.partitionBy("event_date").saveAsTable(table)
    stored = spark.table(table)
    cutoff = utc_date(F.timestamp_seconds(F.unix_seconds(ts) - anonymize_after_days * 86400))
    affected = stored.where(F.col("event_date") <= cutoff)
    rewritten = retention_frame(affected, ts, anonymize_after_days, drop_after_days).checkpoint()
    expired_days = (affected.groupBy("event_date").agg(F.max("event_timestamp").alias("latest"))
                    .where(F.unix_seconds(ts) - F.unix_seconds("latest") > drop_after_days * 86400)
                    .select("event_date").collect())
    overwrite_partitions(rewritten, table)
    for row in expired_days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{row.event_date}')")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*ENRICHED_COLUMNS)


def traffic_delay_percentiles(spark: SparkSession, data_dir: str, watermark_seconds: int = 15) -> DataFrame:
    """How long messages take to arrive, per day of their event and over all days; redeliveries don't count.

    ``share_over_15s`` is what a stream with a watermark of that length would treat as late.
    """
    good = parse_messages(read_table(spark, data_dir, "traffic_log")).where("is_good")
    first = good.groupBy("value").agg(F.min("kafka_timestamp").alias("arrived"), F.min("event_timestamp").alias("happened"))
    delay = (F.unix_micros("arrived") - F.unix_micros("happened")) / 1e6
    each = first.select(F.explode(F.array(utc_date(F.col("happened")), F.lit(None).cast("date"))).alias("event_date"), delay.alias("delay")).checkpoint()
    late = each.groupBy("event_date").agg(F.max("delay").alias("max_delay"), F.avg((F.col("delay") > watermark_seconds).cast("double")).alias("share_over_15s"))
    exact = exact_percentiles(each, ["event_date"], "delay", (0.5, 0.99))
    return exact.join(late, exact["event_date"].eqNullSafe(late["event_date"])).select(
        exact["event_date"], F.col("rows").alias("messages"), F.col("percentiles")[0].alias("p50"), F.col("percentiles")[1].alias("p99"),
        "max_delay", "share_over_15s")


def traffic_layout_rewrite(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Enriched traffic rewritten partitioned by day and sorted in files by host, url, time."""
    out_path = out_path or scratch_path(spark, "traffic_layout_rewrite")
    e = traffic_enriched(spark, data_dir).withColumn("event_date", utc_date(F.col("event_timestamp")))
    write_clustered(e, out_path, [], ["host", "url", "event_timestamp"], partition_by=["event_date"])
    return spark.read.parquet(out_path).select(*ENRICHED_COLUMNS, "event_date")


def unify_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests and topic messages in one event schema, source fields in a map."""
    web = parsed_events(spark, data_dir).select(
        F.lit("web_events").alias("source"), "user_id", "host", "url", "referrer",
        F.col("event_ts").alias("event_ts"),
        non_null_map(("device_id", F.col("device_id").cast("string"))).alias("extras"))
    good = parse_messages(read_table(spark, data_dir, "traffic_log")).where("is_good")
    stream = good.select(
        F.lit("traffic_log").alias("source"), F.lit(None).cast("bigint").alias("user_id"),
        F.col("msg.host").alias("host"), F.col("msg.url").alias("url"), F.col("msg.referrer").alias("referrer"),
        F.col("event_timestamp").alias("event_ts"),
        non_null_map(("ip", F.col("msg.ip")), ("user_agent", F.col("msg.user_agent")),
                     ("headers", F.col("msg.headers"))).alias("extras"))
    return web.unionByName(stream)


# Reference SQL (DuckDB) for the topic queries.
_IS_OBJECT_SQL = "json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'"
_IP_NUMBER_SQL = r"""CASE WHEN regexp_full_match(ip, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
       AND TRY_CAST(o[1] AS INT) <= 255 AND TRY_CAST(o[2] AS INT) <= 255 AND TRY_CAST(o[3] AS INT) <= 255
       AND TRY_CAST(o[4] AS INT) <= 255
     THEN TRY_CAST(o[1] AS BIGINT) * 16777216 + TRY_CAST(o[2] AS BIGINT) * 65536 + TRY_CAST(o[3] AS BIGINT) * 256
          + TRY_CAST(o[4] AS BIGINT) END"""

GEO_LOOKUP_SQL = f"""WITH ips AS (SELECT DISTINCT json_extract_string(value, '$.ip') AS ip FROM traffic_log
             WHERE {_IS_OBJECT_SQL} AND json_extract_string(value, '$.ip') IS NOT NULL),
n AS (SELECT ip, {_IP_NUMBER_SQL} AS ip_number FROM (SELECT ip, string_split(ip, '.') AS o FROM ips))
SELECT n.ip, n.ip_number, r.country, r.state, r.city, r.country IS NOT NULL AS matched
FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end"""

WEBSITE_EVENT_AGG_SQL = f"""WITH v AS (SELECT DISTINCT value FROM traffic_log),
p AS (SELECT json_extract_string(value, '$.ip') AS ip, json_extract_string(value, '$.url') AS url,
             try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts
      FROM v WHERE {_IS_OBJECT_SQL}),
n AS (SELECT *, {_IP_NUMBER_SQL} AS ip_number FROM (SELECT *, string_split(ip, '.') AS o FROM p WHERE ts IS NOT NULL)),
b AS (SELECT CASE split_part(url, '?', 1) WHEN '/signup' THEN 'signup' WHEN '/login' THEN 'login' ELSE 'view' END AS action,
             COALESCE(r.country, 'Unknown') AS country, date_trunc('hour', ts) AS hour
      FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end)
SELECT CASE WHEN GROUPING(hour) = 0 THEN 'action__country__hour' WHEN GROUPING(country) = 0 THEN 'action__country'
            WHEN GROUPING(action) = 0 THEN 'action' ELSE 'overall' END AS aggregation_level,
       action, country, hour, count(*) AS events
FROM b GROUP BY ROLLUP (action, country, hour)"""

TRAFFIC_INGEST_SQL = f"""WITH p AS (SELECT kafka_partition, kafka_offset, value,
             try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_timestamp,
             json_extract_string(value, '$.ip') AS ip FROM traffic_log WHERE {_IS_OBJECT_SQL}),
n AS (SELECT *, {_IP_NUMBER_SQL} AS ip_number FROM (SELECT *, string_split(ip, '.') AS o FROM p WHERE event_timestamp IS NOT NULL))
SELECT kafka_partition, kafka_offset, event_timestamp, json_extract_string(value, '$.url') AS url,
       json_extract_string(value, '$.referrer') AS referrer, json_extract_string(value, '$.user_agent') AS user_agent,
       json_extract_string(value, '$.host') AS host, n.ip, json_extract_string(value, '$.headers') AS headers,
       CASE WHEN r.country IS NULL THEN '{{}}' ELSE json_object('country', COALESCE(r.country, ''),
            'state', COALESCE(r.state, ''), 'city', COALESCE(r.city, ''))::VARCHAR END AS geodata
FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end"""

UNIFY_EVENT_SOURCES_SQL = f"""WITH w AS (SELECT 'web_events' AS source, user_id, host, url, referrer, {EVENT_TS_SQL} AS event_ts,
             map_from_entries(list_filter([{{'k': 'device_id', 'v': CAST(device_id AS VARCHAR)}}], lambda e: e.v IS NOT NULL))
               AS extras FROM web_events),
t AS (SELECT 'traffic_log' AS source, CAST(NULL AS BIGINT) AS user_id, json_extract_string(value, '$.host') AS host,
             json_extract_string(value, '$.url') AS url, json_extract_string(value, '$.referrer') AS referrer,
             try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_ts,
             map_from_entries(list_filter([{{'k': 'ip', 'v': json_extract_string(value, '$.ip')}},
                                           {{'k': 'user_agent', 'v': json_extract_string(value, '$.user_agent')}},
                                           {{'k': 'headers', 'v': json_extract_string(value, '$.headers')}}],
                                          lambda e: e.v IS NOT NULL)) AS extras
      FROM traffic_log WHERE {_IS_OBJECT_SQL})
SELECT * FROM w WHERE event_ts IS NOT NULL UNION ALL SELECT * FROM t WHERE event_ts IS NOT NULL"""

# Good messages of the topic with their fields, for the streaming queries' reference SQL.
GOOD_MESSAGES_SQL = f"""good AS (SELECT kafka_partition, kafka_offset, json_extract_string(value, '$.ip') AS ip,
             json_extract_string(value, '$.host') AS host, json_extract_string(value, '$.url') AS url,
             json_extract_string(value, '$.referrer') AS referrer, json_extract_string(value, '$.event_time') AS event_time,
             try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts
      FROM traffic_log WHERE {_IS_OBJECT_SQL}
        AND try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)"""
_WINDOW_START_SQL = "to_timestamp(floor(epoch(ts) / 300) * 300)"

TRAFFIC_TUMBLING_COUNTS_SQL = f"""WITH {GOOD_MESSAGES_SQL}
SELECT 'host' AS grain, {_WINDOW_START_SQL} AS window_start, {_WINDOW_START_SQL} + INTERVAL 5 MINUTE AS window_end,
       host, CAST(NULL AS VARCHAR) AS referrer, count(host) AS hits FROM good GROUP BY 2, 3, 4
UNION ALL
SELECT 'host_referrer', {_WINDOW_START_SQL}, {_WINDOW_START_SQL} + INTERVAL 5 MINUTE, host, referrer, count(host)
FROM good GROUP BY 2, 3, 4, 5"""

TRAFFIC_LATE_UPDATES_SQL = f"""WITH {GOOD_MESSAGES_SQL}
SELECT host, {_WINDOW_START_SQL} AS window_start, {_WINDOW_START_SQL} + INTERVAL 5 MINUTE AS window_end,
       count(host) AS hits FROM good GROUP BY 1, 2, 3"""

TRAFFIC_SLIDING_COUNTS_SQL = f"""WITH {GOOD_MESSAGES_SQL},
w AS (SELECT host, {_WINDOW_START_SQL} AS window_start FROM good
      UNION ALL SELECT host, {_WINDOW_START_SQL} - INTERVAL 5 MINUTE FROM good),
c AS (SELECT host, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS hits FROM w GROUP BY 1, 2, 3)
SELECT *, hits = max(hits) OVER (PARTITION BY host) AS is_peak FROM c"""

_SESSIONS_SQL = f"""{GOOD_MESSAGES_SQL},
o AS (SELECT ip, host, ts, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip, host ORDER BY ts)) <= 300
                               THEN 0 ELSE 1 END AS new_session FROM good),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o),
sessions AS (SELECT ip, host, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
             FROM s GROUP BY ip, host, sid)"""

TRAFFIC_SESSIONS_SQL = f"""WITH {_SESSIONS_SQL}
SELECT * FROM sessions"""

TRAFFIC_SESSION_STATS_SQL = f"""WITH {_SESSIONS_SQL}
SELECT host, count(*) AS sessions, avg(num_events) AS avg_events FROM sessions GROUP BY 1"""

TRAFFIC_STREAM_DEDUP_SQL = f"""WITH {GOOD_MESSAGES_SQL}
SELECT min({{'o': kafka_offset, 'p': kafka_partition}}).p AS kafka_partition, min({{'o': kafka_offset, 'p': kafka_partition}}).o AS kafka_offset,
       ip, host, url, any_value(ts) AS event_timestamp
FROM good GROUP BY ip, host, url, event_time"""

PII_RETENTION_SQL = f"""WITH e AS ({TRAFFIC_INGEST_SQL})
SELECT kafka_partition, kafka_offset, event_timestamp, url, referrer,
       CASE WHEN epoch(TIMESTAMP '2023-06-12 00:00:00') - epoch(event_timestamp) > 3 * 86400 THEN NULL ELSE user_agent END AS user_agent,
       host, CASE WHEN epoch(TIMESTAMP '2023-06-12 00:00:00') - epoch(event_timestamp) > 3 * 86400 THEN NULL ELSE ip END AS ip,
       CASE WHEN epoch(TIMESTAMP '2023-06-12 00:00:00') - epoch(event_timestamp) > 3 * 86400 THEN NULL ELSE headers END AS headers,
       geodata
FROM e WHERE epoch(TIMESTAMP '2023-06-12 00:00:00') - epoch(event_timestamp) <= 6 * 86400"""

TRAFFIC_LAYOUT_REWRITE_SQL = f"""WITH e AS ({TRAFFIC_INGEST_SQL})
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM e"""

TRAFFIC_SESSIONS_BY_IP_SQL = f"""WITH {GOOD_MESSAGES_SQL},
o AS (SELECT ip, ts, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) <= 300
                         THEN 0 ELSE 1 END AS new_session FROM good),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT ip, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
FROM s GROUP BY ip, sid"""

TRAFFIC_SESSION_STATS_BY_START_SQL = f"""WITH {_SESSIONS_SQL}
SELECT date_trunc('hour', session_start) AS session_start, host, count(*) AS sessions, avg(num_events) AS avg_events FROM sessions
WHERE host LIKE '%brightlane%' GROUP BY 1, 2"""

TRAFFIC_DELAY_PERCENTILES_SQL = f"""WITH p AS (SELECT value, min(epoch_us(kafka_timestamp)) AS arrived,
             try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts
      FROM traffic_log WHERE {_IS_OBJECT_SQL} GROUP BY value),
d AS (SELECT ts::DATE AS event_date, (arrived - epoch_us(ts)) / 1e6 AS delay FROM p WHERE ts IS NOT NULL)
SELECT event_date, count(*) AS messages, quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.99) AS p99, max(delay) AS max_delay,
       avg(CASE WHEN delay > 15 THEN 1.0 ELSE 0.0 END) AS share_over_15s
FROM d GROUP BY GROUPING SETS ((event_date), ())"""
