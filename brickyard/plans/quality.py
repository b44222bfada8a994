"""Data-quality jobs over the page-request log and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brickyard.functions.classify import clean_host
from brickyard.functions.times import month_start, utc_hour_of_day, week_start_monday
from brickyard.operators.dedup import desc_nulls_last, pick_by
from brickyard.operators.quality import RowCheck, orphan_share, row_checks, surplus_copies, week_over_week
from brickyard.plans.web_analytics import CROSSFILTER_DATASET_SQL, crossfilter_dataset
from brickyard.plans.web_common import EVENT_TS_SQL, PARSED_SQL, parsed_events, raw_events, with_event_time
from brickyard.sources.tables import read_table, schema_of


def web_events_report(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Validation table for page requests: NULLs, NULL rates, copies, parsing, host format, orphans."""
    e = with_event_time(events)
    checks = [
        RowCheck("not_null", "host", F.col("host").isNull(), 0),
        RowCheck("not_null", "url", F.col("url").isNull(), 0),
        RowCheck("not_null", "event_time", F.col("event_time").isNull(), 0),
        RowCheck("null_rate", "user_id", F.col("user_id").isNull(), 0.10, per="share"),
        RowCheck("null_rate", "device_id", F.col("device_id").isNull(), 0.02, per="share"),
        RowCheck("parse", "event_time", F.col("event_ts").isNull(), 0, per="share"),
        RowCheck("rule", "host_format", F.col("host") != clean_host(F.col("host")), 0, per="share"),
    ]
    return (row_checks(e, checks)
            .unionByName(surplus_copies(events))
            .unionByName(orphan_share(events, devices, "device_id", 0.01)))


def web_events_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation table; pass it to ``enforce_blocking`` to stop a load on a blocking failure."""
    return web_events_report(raw_events(spark, data_dir), read_table(spark, data_dir, "devices"))


def volume_checks(spark: SparkSession, data_dir: str, floor: int = 100, tolerance: float = 0.5) -> DataFrame:
    """Weekly requests per host against the week before, within a tolerance band and above a floor."""
    e = parsed_events(spark, data_dir)
    weekly = (e.groupBy(clean_host(F.col("host")).alias("host"), week_start_monday(F.col("event_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("rows")))
    j = week_over_week(weekly, ["host"], "week_start", "rows", "prev_rows")
    change = F.col("rows") / F.col("prev_rows") - 1
    return j.select("host", "week_start", "rows", "prev_rows", change.alias("change"),
                    ((F.col("rows") >= floor) & (F.col("prev_rows").isNull() | (F.abs(change) <= tolerance)))
                    .alias("passed"))


def seasonality_check(spark: SparkSession, data_dir: str, max_diff: float = 0.02) -> DataFrame:
    """Hour-of-day share of March traffic against January and February."""
    e = parsed_events(spark, data_dir).withColumn("m", month_start(F.col("event_date")))
    hist = F.col("m").isin(F.to_date(F.lit("2023-01-01")), F.to_date(F.lit("2023-02-01")))
    cur = F.col("m") == F.to_date(F.lit("2023-03-01"))
    per_hour = (e.groupBy(utc_hour_of_day(F.col("event_ts")).alias("hour"))
                .agg(F.count_if(hist).alias("h"), F.count_if(cur).alias("c")))
    hours = per_hour.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    w = Window.partitionBy()
    j = hours.join(per_hour, "hour", "left").fillna(0, ["h", "c"])
    j = j.select("hour", F.coalesce(F.try_divide(F.col("h"), F.sum("h").over(w)).cast("double"), F.lit(0.0)).alias("history_share"),
                 F.coalesce(F.try_divide(F.col("c"), F.sum("c").over(w)).cast("double"), F.lit(0.0)).alias("current_share"))
    return j.withColumn("diff", F.col("current_share") - F.col("history_share")) \
        .withColumn("passed", F.abs("diff") <= max_diff)


def dimension_growth_check(spark: SparkSession, data_dir: str, max_growth: float = 0.5) -> DataFrame:
    """Distinct devices per month; flags a drop or a jump above ``max_growth``."""
    e = parsed_events(spark, data_dir).where(F.col("device_id").isNotNull())
    monthly = e.groupBy(month_start(F.col("event_date")).alias("month_start")).agg(F.count_distinct("device_id").alias("devices"))
    prev = monthly.select(F.add_months("month_start", 1).alias("month_start"), F.col("devices").alias("prev_devices"))
    j = monthly.join(prev, "month_start", "left")
    growth = F.col("devices") / F.col("prev_devices") - 1
    return j.select("month_start", "devices", "prev_devices", growth.alias("growth"),
                    (F.col("prev_devices").isNull() | ((growth >= 0) & (growth <= max_growth))).alias("passed"))


def rollup_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the cross-filter pre-aggregate, the overall total bounds and sums every level."""
    cf = crossfilter_dataset(spark, data_dir)
    overall = cf.where(F.col("aggregation_level") == "overall").select(F.sum("hits")).scalar()
    per = (cf.where(F.col("aggregation_level") != "overall").groupBy("aggregation_level")
           .agg(F.max("hits").alias("max_slice_hits"), F.sum("hits").alias("sum_hits")))
    return per.select("aggregation_level", overall.alias("overall_hits"), "max_slice_hits", "sum_hits",
                      ((F.col("max_slice_hits") <= overall) & (F.col("sum_hits") == overall)).alias("passed"))


def _same_schema(observed: StructType, expected: StructType) -> bool:
    return [(f.name, f.dataType) for f in observed.fields] == [(f.name, f.dataType) for f in expected.fields]


def upstream_check(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2023-03-31") -> DataFrame:
    """Before loading: the raw table has the agreed schema and rows on every expected day."""
    raw = read_table(spark, data_dir, "web_events", declared=False)
    schema_ok = 1 if _same_schema(raw.schema, schema_of("web_events")) else 0
    # A table that isn't as agreed has no rows that a load could use.
    e = with_event_time(raw if schema_ok else spark.createDataFrame([], schema_of("web_events")))
    per_day = e.where(F.col("event_ts").isNotNull()).groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    day_rows = days.join(per_day, "day", "left").select(
        F.lit("day_rows").alias("check"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.coalesce("n", F.lit(0)).cast("long").alias("observed"))
    schema_row = spark.range(1).select(F.lit("schema").alias("check"), F.lit("schema").alias("subject"),
                                       F.lit(schema_ok).cast("long").alias("observed"))
    return schema_row.unionByName(day_rows).withColumn("passed", F.col("observed") >= 1)


def landing_report(landings: DataFrame, start: str, end: str) -> DataFrame:
    """A row for each dataset and day of [start, end]: when its partition first landed, and whether that was in time.

    Days that never landed are 'missing'; a partition may be loaded again, and
    only its first landing counts.  ``landings`` has a row for each load, without
    landed_at where it failed.  Each dataset may take as many hours after the UTC
    midnight that ends the day as its latest stated sla_hours say.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    stated = F.when(F.col("sla_hours").isNotNull(), F.struct("partition_date", "sla_hours"))
    expected = (landings.groupBy("dataset_id").agg(F.max("dataset").alias("dataset"), F.max(stated)["sla_hours"].alias("sla_hours"))
                .withColumn("partition_date", F.explode(F.sequence(first, last))))
    landed = landings.where(F.col("landed_at").isNotNull()).groupBy("dataset_id", "partition_date").agg(
        F.min("landed_at").alias("landed_at"), F.count_distinct("landed_at").alias("landings"))
    midnight = (F.unix_date("partition_date") + 1).cast("long") * 86400
    hours = (F.unix_micros("landed_at") / 1e6 - midnight) / 3600
    return expected.join(landed, ["dataset_id", "partition_date"], "left").withColumn("hours_after_midnight", hours).select(
        "dataset_id", "dataset", "partition_date", "sla_hours", "landed_at", "hours_after_midnight",
        F.coalesce("landings", F.lit(0)).alias("landings"),
        F.when(F.col("landed_at").isNull(), "missing").when(F.col("hours_after_midnight") > F.col("sla_hours"), "late")
        .otherwise("on time").alias("status"))


def freshness_check(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2023-03-31") -> DataFrame:
    """Which daily partitions landed on time, late or never, by each dataset's own deadline."""
    return landing_report(read_table(spark, data_dir, "partition_landings"), start, end)


def game_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's final score in a game against the points of its players; a side that only one source has stays."""
    best = [F.col("home_team_wins").isNotNull(), F.col("game_date_est"), *desc_nulls_last("pts_home"), *desc_nulls_last("pts_away")]
    games = pick_by(read_table(spark, data_dir, "games"), ["game_id"], best)
    recorded = games.select("game_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("pts_home").alias("recorded_points")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.col("pts_away").alias("recorded_points"))))).where("team_id is not null")
    players = read_table(spark, data_dir, "game_details").groupBy("game_id", "team_id", "player_id").agg(F.max("pts").alias("pts"))
    summed = players.groupBy("game_id", "team_id").agg(F.sum(F.coalesce("pts", F.lit(0.0))).alias("player_points"))
    return recorded.join(summed, ["game_id", "team_id"], "full").withColumn(
        "difference", F.col("recorded_points") - F.col("player_points"))


# Reference SQL (DuckDB) for the checks with a fixed result.

VOLUME_CHECKS_SQL = f"""WITH {PARSED_SQL},
w AS (SELECT lower(trim(host)) AS host, date_trunc('week', ts)::DATE AS week_start, count(*) AS rows FROM parsed GROUP BY 1, 2)
SELECT a.host, a.week_start, a.rows, b.rows AS prev_rows, a.rows / b.rows - 1 AS change,
       a.rows >= 100 AND (b.rows IS NULL OR abs(a.rows / b.rows - 1) <= 0.5) AS passed
FROM w a LEFT JOIN w b ON a.host = b.host AND b.week_start = a.week_start - 7"""

SEASONALITY_CHECK_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT hour(ts) AS h, date_trunc('month', ts)::DATE AS m FROM parsed),
c AS (SELECT h, count(*) FILTER (WHERE m IN (DATE '2023-01-01', DATE '2023-02-01')) AS hist,
             count(*) FILTER (WHERE m = DATE '2023-03-01') AS cur FROM e GROUP BY 1),
j AS (SELECT range AS hour, COALESCE(hist, 0) AS hist, COALESCE(cur, 0) AS cur FROM range(24) LEFT JOIN c ON c.h = range),
s AS (SELECT hour, hist / sum(hist) OVER () AS history_share, cur / sum(cur) OVER () AS current_share FROM j)
SELECT hour::INT AS hour, history_share, current_share, current_share - history_share AS diff,
       abs(current_share - history_share) <= 0.02 AS passed FROM s"""

DIMENSION_GROWTH_CHECK_SQL = f"""WITH {PARSED_SQL},
m AS (SELECT date_trunc('month', ts)::DATE AS month_start, count(DISTINCT device_id) AS devices FROM parsed
      WHERE device_id IS NOT NULL GROUP BY 1)
SELECT a.month_start, a.devices, b.devices AS prev_devices, a.devices / b.devices - 1 AS growth,
       b.devices IS NULL OR (a.devices / b.devices - 1 BETWEEN 0 AND 0.5) AS passed
FROM m a LEFT JOIN m b ON b.month_start = a.month_start - INTERVAL 1 MONTH"""

WEB_EVENTS_QUALITY_REPORT_SQL = f"""WITH e AS (SELECT *, {EVENT_TS_SQL.replace('event_time', 'w.event_time')} AS ts FROM web_events w),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE host IS NULL) AS nh, count(*) FILTER (WHERE url IS NULL) AS nu,
             count(*) FILTER (WHERE event_time IS NULL) AS ne, count(*) FILTER (WHERE user_id IS NULL) AS nuid,
             count(*) FILTER (WHERE device_id IS NULL) AS ndev, count(*) FILTER (WHERE ts IS NULL) AS np,
             count(*) FILTER (WHERE host <> lower(trim(host))) AS nhf FROM e),
dup AS (SELECT COALESCE(sum(c - 1), 0) AS surplus FROM (SELECT count(*) AS c FROM web_events GROUP BY user_id, device_id, referrer, host, url, event_time)),
fk AS (SELECT count(*) FILTER (WHERE d.device_id IS NULL) / count(*) AS share FROM web_events w
       LEFT JOIN (SELECT DISTINCT device_id FROM devices) d ON w.device_id = d.device_id WHERE w.device_id IS NOT NULL),
r AS (SELECT 'not_null' AS "check", 'host' AS subject, nh::DOUBLE AS observed, 0.0 AS threshold FROM t
      UNION ALL SELECT 'not_null', 'url', nu, 0.0 FROM t UNION ALL SELECT 'not_null', 'event_time', ne, 0.0 FROM t
      UNION ALL SELECT 'null_rate', 'user_id', nuid / n, 0.10 FROM t UNION ALL SELECT 'null_rate', 'device_id', ndev / n, 0.02 FROM t
      UNION ALL SELECT 'parse', 'event_time', np / n, 0.0 FROM t UNION ALL SELECT 'rule', 'host_format', nhf / n, 0.0 FROM t
      UNION ALL SELECT 'unique', 'row', surplus, 0.0 FROM dup UNION ALL SELECT 'foreign_key', 'device_id', share, 0.01 FROM fk)
SELECT "check", subject, observed, threshold, observed <= threshold AS passed FROM r"""

ROLLUP_CONSISTENCY_CHECK_SQL = f"""WITH cf AS ({CROSSFILTER_DATASET_SQL}),
o AS (SELECT sum(hits) AS overall FROM cf WHERE aggregation_level = 'overall')
SELECT aggregation_level, overall AS overall_hits, max(hits) AS max_slice_hits, sum(hits) AS sum_hits,
       max(hits) <= overall AND sum(hits) = overall AS passed
FROM cf, o WHERE aggregation_level <> 'overall' GROUP BY aggregation_level, overall"""

UPSTREAM_CHECK_SQL = f"""WITH {PARSED_SQL},
sch AS (SELECT CASE WHEN string_agg(column_name || ' ' || column_type, ', ')
                    = 'user_id BIGINT, device_id BIGINT, referrer VARCHAR, host VARCHAR, url VARCHAR, event_time VARCHAR'
               THEN 1 ELSE 0 END AS ok FROM (DESCRIBE web_events)),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT ts::DATE AS day, count(*) AS c FROM parsed GROUP BY 1)
SELECT 'schema' AS "check", 'schema' AS subject, ok AS observed, ok >= 1 AS passed FROM sch
UNION ALL
SELECT 'day_rows', strftime(days.day, '%Y-%m-%d'), COALESCE(n.c, 0), COALESCE(n.c, 0) >= 1
FROM days LEFT JOIN n ON n.day = days.day"""

FRESHNESS_CHECK_SQL = """WITH d AS (SELECT dataset_id, max(dataset) AS dataset,
                  arg_max(sla_hours, (partition_date, sla_hours)) FILTER (WHERE sla_hours IS NOT NULL) AS sla_hours
           FROM partition_landings GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS partition_date),
l AS (SELECT dataset_id, partition_date, min(landed_at) AS landed_at, count(DISTINCT landed_at) AS landings
      FROM partition_landings WHERE landed_at IS NOT NULL GROUP BY 1, 2),
j AS (SELECT d.*, days.partition_date, l.landed_at, COALESCE(l.landings, 0) AS landings,
             (epoch(l.landed_at) - epoch((days.partition_date + 1)::TIMESTAMP)) / 3600 AS hours_after_midnight
      FROM d CROSS JOIN days LEFT JOIN l ON l.dataset_id = d.dataset_id AND l.partition_date = days.partition_date)
SELECT dataset_id, dataset, partition_date, sla_hours, landed_at, hours_after_midnight, landings,
       CASE WHEN landed_at IS NULL THEN 'missing' WHEN hours_after_midnight > sla_hours THEN 'late' ELSE 'on time' END AS status FROM j"""

GAME_SCORE_RECONCILIATION_SQL = """WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY home_team_wins IS NULL,
                  game_date_est DESC NULLS LAST, pts_home DESC NULLS LAST, pts_away DESC NULLS LAST) = 1),
r AS (SELECT game_id, home_team_id AS team_id, pts_home AS recorded_points FROM g WHERE home_team_id IS NOT NULL
      UNION ALL SELECT game_id, visitor_team_id, pts_away FROM g WHERE visitor_team_id IS NOT NULL),
p AS (SELECT game_id, team_id, sum(COALESCE(pts, 0)) AS player_points
      FROM (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT COALESCE(r.game_id, p.game_id) AS game_id, COALESCE(r.team_id, p.team_id) AS team_id, recorded_points, player_points,
       recorded_points - player_points AS difference
FROM r FULL JOIN p ON p.game_id = r.game_id AND p.team_id = r.team_id"""
