"""Funnels and user-level metric relationships.

Both funnels are built from aggregates and joins on per-user tables instead
of self-joins of raw events, so a crawler with millions of requests never
multiplies rows and no window holds one user's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.classify import url_path
from brickyard.operators.joins import busy_keys, salted_join
from brickyard.plans.web_common import PARSED_SQL, parsed_events

FUNNEL_STAGES = ("/", "/signup", "/login", "/checkout", "/purchase/confirm")


def _known_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
            .withColumn("path", url_path(F.col("url"))))


def funnel_conversion(spark: SparkSession, data_dir: str, target: str = "/signup",
                      min_hits: int = 500) -> DataFrame:
    """Per page: visits, visitors, and visitors who reach ``target`` later the same day.

    A visitor converts from a page when their latest target time that day is
    after their earliest visit to the page that day.  One aggregate per
    (user, page, day) gives visits, first and last times; its target-page
    rows are joined back on (user, day).
    """
    visits = _known_user_events(spark, data_dir).select("user_id", "path", "event_date", "event_ts").distinct()
    first_visit = (visits.groupBy("user_id", "path", "event_date")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts"),
                        F.max("event_ts").alias("last_ts")))
    last_target = first_visit.where(F.col("path") == target).select(
        "user_id", "event_date", F.col("last_ts").alias("target_ts"))
    j = first_visit.join(last_target, ["user_id", "event_date"], "left")
    converted = F.when(F.col("target_ts") > F.col("first_ts"), F.col("user_id"))
    per_url = (j.groupBy(F.col("path").alias("url"))
               .agg(F.sum("n").alias("hits"), F.count_distinct("user_id").alias("visitors"),
                    F.count_distinct(converted).alias("converted")))
    return (per_url.where(F.col("hits") > min_hits)
            .withColumn("conversion_rate", F.col("converted") / F.col("visitors")))


def ordered_funnel(spark: SparkSession, data_dir: str, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Users reaching each stage at strictly increasing times.

    Stage k's earliest qualifying time per user is the first stage-k event
    after the user's stage k-1 time (greedy earliest match is optimal), so
    each stage is one join of that stage's events to a one-row-per-user table.
    """
    # Materialised once: every stage reads these rows instead of rescanning and reparsing the log.
    events = (_known_user_events(spark, data_dir).where(F.col("path").isin(*stages))
              .select("user_id", "path", "event_ts").checkpoint())
    busy = busy_keys(events, ["user_id"])  # one user, such as a crawler, may have a large share of the events
    reached = []
    prev = None
    for i, url in enumerate(stages, start=1):
        stage_events = events.where(F.col("path") == url)
        if prev is not None:
            stage_events = salted_join(stage_events, prev, ["user_id"], busy=busy).where(F.col("event_ts") > F.col("t"))
        cur = stage_events.groupBy("user_id").agg(F.min("event_ts").alias("t"))
        reached.append(cur.select(F.lit(i).alias("stage")))
        prev = cur
    counts = reached[0]
    for r in reached[1:]:
        counts = counts.unionByName(r)
    counts = counts.groupBy("stage").agg(F.count(F.lit(1)).alias("users"))
    stage_list = events.sparkSession.createDataFrame(list(enumerate(stages, start=1)), "stage int, url string")
    full = stage_list.join(counts, "stage", "left").withColumn("users", F.coalesce("users", F.lit(0)).cast("long"))
    w = Window.partitionBy().orderBy("stage")
    return full.select("stage", "url", "users",
                       F.when(F.col("stage") == 1, F.lit(1.0))
                       .otherwise(F.try_divide(F.col("users"), F.lag("users").over(w)).cast("double"))
                       .alias("step_rate"))


def _average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Average (tie-aware) rank of ``col``, computed over its distinct values.

    Only the table of distinct values and their frequencies is ordered
    globally; it is as large as the value range, not the user count.
    """
    freq = df.groupBy(col).agg(F.count(F.lit(1)).alias("_f"))
    w = Window.partitionBy().orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    ranks = freq.select(col, (F.sum("_f").over(w) - F.col("_f") + (F.col("_f") + 1) / 2.0).alias(out))
    return df.join(ranks, col)


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; NULL if either column has zero variance."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def metric_correlation(spark: SparkSession, data_dir: str, cohort_month: str = "2023-01-01") -> DataFrame:
    """Pearson and Spearman correlation of first-week requests with later active days."""
    m = F.to_date(F.lit(cohort_month))
    events = parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
    per_day = events.groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    firsts = per_day.groupBy("user_id").agg(F.min("event_date").alias("first_day"))
    cohort = firsts.where(F.trunc("first_day", "month") == m)
    age = F.datediff("event_date", "first_day")
    users = (per_day.join(cohort, "user_id")
             .groupBy("user_id")
             .agg(F.sum(F.when(age <= 6, F.col("n")).otherwise(0)).alias("leading"),
                  F.count_if((age >= 7) & (age <= 59)).alias("lagging")))
    ranked = _average_ranks(_average_ranks(users, "leading", "r_lead"), "lagging", "r_lag")
    return ranked.agg(F.lower(F.date_format(m, "MMMM")).alias("cohort"), F.count(F.lit(1)).alias("users"),
                      _correlation("leading", "lagging").alias("pearson"), _correlation("r_lead", "r_lag").alias("spearman"))


# Reference SQL (DuckDB): the funnel in its plain self-join form.

FUNNEL_CONVERSION_SQL = f"""WITH {PARSED_SQL},
v AS (SELECT DISTINCT user_id, split_part(url, '?', 1) AS url, ts::DATE AS day, ts FROM parsed WHERE user_id IS NOT NULL),
conv AS (SELECT DISTINCT a.url, a.user_id FROM v a JOIN v b
         ON a.user_id = b.user_id AND a.day = b.day AND b.url = '/signup' AND b.ts > a.ts),
agg AS (SELECT url, count(*) AS hits, count(DISTINCT user_id) AS visitors FROM v GROUP BY 1)
SELECT agg.url, hits, visitors, count(conv.user_id) AS converted, count(conv.user_id) / visitors AS conversion_rate
FROM agg LEFT JOIN conv ON agg.url = conv.url WHERE hits > 500 GROUP BY 1, 2, 3"""

ORDERED_FUNNEL_SQL = f"""WITH {PARSED_SQL},
e AS (SELECT user_id, split_part(url, '?', 1) AS url, ts FROM parsed WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS t FROM e WHERE url = '/' GROUP BY 1),
s2 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s1 ON e.user_id = s1.user_id AND e.ts > s1.t WHERE e.url = '/signup' GROUP BY 1),
s3 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s2 ON e.user_id = s2.user_id AND e.ts > s2.t WHERE e.url = '/login' GROUP BY 1),
s4 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s3 ON e.user_id = s3.user_id AND e.ts > s3.t WHERE e.url = '/checkout' GROUP BY 1),
s5 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s4 ON e.user_id = s4.user_id AND e.ts > s4.t WHERE e.url = '/purchase/confirm' GROUP BY 1),
c AS (SELECT 1 AS stage, '/' AS url, (SELECT count(*) FROM s1) AS users
      UNION ALL SELECT 2, '/signup', (SELECT count(*) FROM s2) UNION ALL SELECT 3, '/login', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, '/checkout', (SELECT count(*) FROM s4)
      UNION ALL SELECT 5, '/purchase/confirm', (SELECT count(*) FROM s5))
SELECT stage, url, users, CASE WHEN stage = 1 THEN 1.0 ELSE users / lag(users) OVER (ORDER BY stage) END AS step_rate FROM c"""

METRIC_CORRELATION_SQL = f"""WITH {PARSED_SQL},
pd AS (SELECT user_id, ts::DATE AS day, count(*) AS n FROM parsed WHERE user_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT user_id, min(day) AS first_day FROM pd GROUP BY 1),
u AS (SELECT pd.user_id, sum(CASE WHEN day - first_day <= 6 THEN n ELSE 0 END) AS "leading",
             count(*) FILTER (WHERE day - first_day BETWEEN 7 AND 59) AS lagging
      FROM pd JOIN f ON pd.user_id = f.user_id WHERE date_trunc('month', first_day) = DATE '2023-01-01' GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY "leading") + (count(*) OVER (PARTITION BY "leading") - 1) / 2.0 AS r1,
             rank() OVER (ORDER BY lagging) + (count(*) OVER (PARTITION BY lagging) - 1) / 2.0 AS r2 FROM u)
SELECT 'january' AS cohort, count(*) AS users, corr("leading", lagging) AS pearson, corr(r1, r2) AS spearman FROM r"""
