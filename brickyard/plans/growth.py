"""Growth accounting: daily and weekly user states, their counts and retention.

States, with ``g`` the days since the last active day before today:

=========== ==================== ==========================
state       daily                weekly
=========== ==================== ==========================
New         first day seen       first day seen
Retained    active, g = 1        g <= 7, active or not
Resurrected active, g > 1        active, g > 7
Churned     inactive, g = 1      inactive, g = 8
Stale       inactive, g > 1      inactive, g > 8
=========== ==================== ==========================

``growth_backfill`` builds every day in one pass; ``growth_step`` advances
yesterday's state table by one day with a full outer join.  Both produce the
same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import scratch_path
from brickyard.sources.files import has_partition, write_partitioned
from brickyard.plans.web_common import PARSED_SQL, parsed_events

STATE_COLUMNS = ["user_id", "date", "first_active_date", "last_active_date",
                 "daily_active_state", "weekly_active_state", "dates_active"]
STATES = ("New", "Retained", "Resurrected", "Churned", "Stale")
SPAN_START, SPAN_END = "2023-01-01", "2023-03-31"


def daily_state(is_first: Column, active: Column, g: Column) -> Column:
    return (F.when(is_first, "New").when(active & (g == 1), "Retained").when(active, "Resurrected")
            .when(g == 1, "Churned").otherwise("Stale"))


def weekly_state(is_first: Column, active: Column, g: Column) -> Column:
    return (F.when(is_first, "New").when(active & (g > 7), "Resurrected")
            .when(~active & (g == 8), "Churned").when(~active & (g > 8), "Stale").otherwise("Retained"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, day) of known users with a parseable event time."""
    return (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("user_id", F.col("event_date").alias("day")).distinct())


def growth_backfill(activity: DataFrame, start: str, end: str) -> DataFrame:
    """State of every user on every day from first activity to ``end``.

    Each user's active days (at most the days of the period, whatever the
    event volume) are collected once and sorted.  Every active day then
    covers the calendar up to the day before the next active day, so each
    output row knows its last active day without a join, a window or a scan
    of the day list.  One shuffle in total.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    act = activity.where(F.col("day").between(s, e))
    per_user = act.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("_days"))
    runs = per_user.select("user_id", "_days", F.posexplode("_days").alias("_i", "_d"))
    following = F.get(F.col("_days"), F.col("_i") + 1)
    rows = runs.select(
        "user_id", "_days", "_i", "_d", F.col("_days")[0].alias("first_active_date"),
        F.when(F.col("_i") > 0, F.get(F.col("_days"), F.col("_i") - 1)).alias("_prev"),
        F.explode(F.sequence(F.col("_d"), F.coalesce(F.date_sub(following, 1), e))).alias("date"))
    active = F.col("date") == F.col("_d")
    g = F.when(active, F.datediff("_d", "_prev")).otherwise(F.datediff("date", "_d"))
    is_first = F.col("date") == F.col("first_active_date")
    return rows.select("user_id", "date", "first_active_date", F.col("_d").alias("last_active_date"),
                       daily_state(is_first, active, g).alias("daily_active_state"),
                       weekly_state(is_first, active, g).alias("weekly_active_state"),
                       F.slice("_days", 1, F.col("_i") + 1).alias("dates_active"))


def growth_step(previous: DataFrame, activity: DataFrame, today: str) -> DataFrame:
    """Yesterday's state rows plus today's active users give today's state rows."""
    t = F.to_date(F.lit(today))
    prev = previous.where(F.col("date") == F.date_sub(t, 1)).select(
        "user_id", "first_active_date", F.col("last_active_date").alias("_prev_last"),
        F.col("dates_active").alias("_prev_dates"))
    now = activity.where(F.col("day") == t).select("user_id", F.lit(True).alias("_active")).distinct()
    j = prev.join(now, "user_id", "full").withColumn("_active", F.coalesce("_active", F.lit(False)))
    is_first = F.col("_prev_last").isNull()
    g = F.datediff(t, F.col("_prev_last"))
    empty = F.array().cast("array<date>")
    return j.select(
        "user_id", t.alias("date"),
        F.coalesce("first_active_date", t).alias("first_active_date"),
        F.when(F.col("_active"), t).otherwise(F.col("_prev_last")).alias("last_active_date"),
        daily_state(is_first, F.col("_active"), g).alias("daily_active_state"),
        weekly_state(is_first, F.col("_active"), g).alias("weekly_active_state"),
        F.concat(F.coalesce("_prev_dates", empty), F.when(F.col("_active"), F.array(t)).otherwise(empty))
        .alias("dates_active"))


def growth_accounting(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END,
                      out_path: str | None = None) -> DataFrame:
    """Advance the state table at ``out_path`` by the day ``end``.

    The step reads yesterday's partition and writes only today's, so rerunning
    a day leaves the table unchanged.  Without yesterday's partition, all days
    before ``end`` are built first.
    """
    out_path = out_path or scratch_path(spark, "growth_accounting")
    activity = user_activity(spark, data_dir)
    day_before = (dt.date.fromisoformat(end) - dt.timedelta(days=1)).isoformat()
    if not has_partition(spark, out_path, "date", day_before):
        write_partitioned(growth_backfill(activity.persist(), start, day_before), out_path, ["date"])
    yesterday = spark.read.parquet(out_path).where(F.col("date") == F.to_date(F.lit(day_before)))
    write_partitioned(growth_step(yesterday, activity, end), out_path, ["date"])
    activity.unpersist()
    return spark.read.parquet(out_path).select(*STATE_COLUMNS)


def growth_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day in each daily and weekly state."""
    states = growth_backfill(user_activity(spark, data_dir), SPAN_START, SPAN_END)
    long = states.select("date", F.inline(F.array(
        F.struct(F.lit("daily").alias("kind"), F.col("daily_active_state").alias("state")),
        F.struct(F.lit("weekly").alias("kind"), F.col("weekly_active_state").alias("state")))))
    return long.groupBy("date", "kind", "state").agg(F.count(F.lit(1)).alias("users"))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users observed at each age (days since first activity) who are active."""
    states = growth_backfill(user_activity(spark, data_dir), SPAN_START, SPAN_END)
    active = F.col("daily_active_state").isin("New", "Retained", "Resurrected")
    return (states.groupBy(F.datediff("date", "first_active_date").alias("days_since_first_active"))
            .agg(F.count(F.lit(1)).alias("observed"), F.count_if(active).alias("active"))
            .withColumn("retention", F.col("active") / F.col("observed")))


def activity_dimensions(spark: SparkSession, data_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """Is-active, ever-active and days-since attributes per user as of a day."""
    a = F.to_date(F.lit(as_of))
    per_user = (user_activity(spark, data_dir).where(F.col("day") <= a).groupBy("user_id")
                .agg(F.min("day").alias("first_active_date"), F.max("day").alias("last_active_date")))
    return per_user.select(
        "user_id", "first_active_date", "last_active_date",
        (F.col("last_active_date") == a).alias("is_active_today"),
        (F.col("last_active_date") >= F.date_sub(a, 6)).alias("is_active_last_7d"),
        F.lit(True).alias("has_ever_been_active"),
        F.datediff(a, "last_active_date").alias("days_since_last_active"))


# Reference SQL (DuckDB): states from a calendar spine with windows over each user's days.

GROWTH_STATES_CTE_SQL = f"""{PARSED_SQL},
act AS (SELECT DISTINCT user_id, ts::DATE AS day FROM parsed
        WHERE user_id IS NOT NULL AND ts::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
f AS (SELECT user_id, min(day) AS first_day FROM act GROUP BY 1),
sp AS (SELECT user_id, first_day, unnest(generate_series(first_day, DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS date FROM f),
j AS (SELECT sp.*, act.day IS NOT NULL AS active FROM sp LEFT JOIN act ON act.user_id = sp.user_id AND act.day = sp.date),
s AS (SELECT *, date - max(CASE WHEN active THEN date END) OVER (PARTITION BY user_id ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g FROM j),
st AS (SELECT user_id, date, first_day, active,
  CASE WHEN date = first_day THEN 'New' WHEN active AND g = 1 THEN 'Retained' WHEN active THEN 'Resurrected'
       WHEN g = 1 THEN 'Churned' ELSE 'Stale' END AS daily,
  CASE WHEN date = first_day THEN 'New' WHEN active AND g > 7 THEN 'Resurrected' WHEN NOT active AND g = 8 THEN 'Churned'
       WHEN NOT active AND g > 8 THEN 'Stale' ELSE 'Retained' END AS weekly FROM s)"""

GROWTH_STATE_COUNTS_SQL = f"""WITH {GROWTH_STATES_CTE_SQL}
SELECT date, 'daily' AS kind, daily AS state, count(*) AS users FROM st GROUP BY 1, 3
UNION ALL SELECT date, 'weekly', weekly, count(*) FROM st GROUP BY 1, 3"""

RETENTION_CURVE_SQL = f"""WITH {GROWTH_STATES_CTE_SQL}
SELECT date - first_day AS days_since_first_active, count(*) AS observed,
       count(*) FILTER (WHERE daily IN ('New', 'Retained', 'Resurrected')) AS active,
       count(*) FILTER (WHERE daily IN ('New', 'Retained', 'Resurrected')) / count(*) AS retention
FROM st GROUP BY 1"""

GROWTH_ACCOUNTING_SQL = f"""WITH {GROWTH_STATES_CTE_SQL},
full_rows AS (SELECT st.*, max(CASE WHEN active THEN date END) OVER (PARTITION BY user_id ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active_date,
                     list(CASE WHEN active THEN date END) OVER (PARTITION BY user_id ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days FROM st)
SELECT user_id, date, first_day AS first_active_date, last_active_date, daily AS daily_active_state,
       weekly AS weekly_active_state, list_sort(list_filter(days, lambda x: x IS NOT NULL)) AS dates_active FROM full_rows"""

ACTIVITY_DIMENSIONS_SQL = f"""WITH {PARSED_SQL},
a AS (SELECT user_id, min(ts::DATE) AS f, max(ts::DATE) AS l FROM parsed
      WHERE user_id IS NOT NULL AND ts::DATE <= DATE '2023-03-31' GROUP BY 1)
SELECT user_id, f AS first_active_date, l AS last_active_date, l = DATE '2023-03-31' AS is_active_today,
       l >= DATE '2023-03-25' AS is_active_last_7d, true AS has_ever_been_active,
       DATE '2023-03-31' - l AS days_since_last_active FROM a"""
