"""Jobs over the daily full exports of the user database.

On some days the export fails.  The latest earlier one then stands for the day.
A small map from each day to the export that it uses does this without copying
a snapshot: other tables are joined to the map first, then to the exports as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.plans.activity import SPAN_END, SPAN_START, user_day_requests
from brickyard.plans.web_common import EVENT_TS_SQL, raw_events
from brickyard.sources.tables import read_table

NO_ACCOUNT, UNKNOWN_PLAN = "no account", "unknown"


def snapshot_sources(exports: DataFrame, day_col: str, start: str, end: str) -> DataFrame:
    """(snapshot_date, source_date, is_filled) of each day that has an export of its own or an earlier one."""
    days = exports.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("snapshot_date"))
    exported = exports.select(F.col(day_col).alias("snapshot_date")).distinct().withColumn("source_date", F.col("snapshot_date"))
    earlier = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)  # over one row for each day
    filled = days.join(exported, "snapshot_date", "full").withColumn("source_date", F.max("source_date").over(earlier))
    return filled.where(F.col("source_date").isNotNull() & F.col("snapshot_date").between(start, end)).select(
        "snapshot_date", "source_date", (F.col("snapshot_date") != F.col("source_date")).alias("is_filled"))


def fill_missing_snapshots(exports: DataFrame, day_col: str, start: str, end: str) -> DataFrame:
    """Every day of [start, end] gets a snapshot: its own, else the latest earlier one."""
    rows = exports.withColumnRenamed(day_col, "source_date")
    return snapshot_sources(exports, day_col, start, end).join(rows, "source_date").select(
        "snapshot_date", "source_date", "is_filled", *[c for c in rows.columns if c != "source_date"])


def fill_missing_user_snapshots(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """The accounts open on each day of the span, from the latest export up to then."""
    return fill_missing_snapshots(read_table(spark, data_dir, "user_exports"), "export_date", start, end)


def daily_users_by_plan(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Requests and active users per day and the plan that each user had on that day."""
    exports = read_table(spark, data_dir, "user_exports")
    sources = snapshot_sources(exports, "export_date", start, end).select(F.col("snapshot_date").alias("day"), "source_date")
    active = user_day_requests(raw_events(spark, data_dir)).where(F.col("day").between(start, end)).join(sources, "day", "left")
    plans = exports.select(F.col("export_date").alias("source_date"), "user_id", "plan")
    return (active.join(plans, ["source_date", "user_id"], "left").groupBy(F.col("day").alias("event_date"), "plan")
            .agg(F.sum("requests").alias("hits"), F.count(F.lit(1)).alias("active_users")))


def plan_movements(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Users per day by the plan they had the day before and the one they have now.

    Exports are dealt by user and each user's are put in order once, so a task
    holds a bounded part of them however densely files pack them.  Days that use
    an older export repeat its counts, with nobody moving.
    """
    exports = read_table(spark, data_dir, "user_exports").where(F.col("export_date") <= F.to_date(F.lit(end)))
    dates = exports.select("export_date").distinct().withColumn("next", F.lead("export_date").over(Window.orderBy("export_date")))
    held = (exports.select("user_id", "export_date", F.coalesce("plan", F.lit(UNKNOWN_PLAN)).alias("plan")).repartition("user_id")
            .groupBy("user_id", "export_date").agg(F.max("plan").alias("plan")).join(F.broadcast(dates), "export_date"))
    in_order = Window.partitionBy("user_id").orderBy("export_date")
    held = held.select("export_date", "next", "plan", F.lag(F.struct("next", "plan")).over(in_order).alias("before"),
                       F.lead("export_date").over(in_order).alias("after"))
    came = F.struct(F.col("export_date").alias("source_date"),
                    F.when(F.col("before.next") == F.col("export_date"), F.col("before.plan")).otherwise(NO_ACCOUNT).alias("from_plan"),
                    F.col("plan").alias("to_plan"))
    left = F.struct(F.col("next").alias("source_date"), F.col("plan").alias("from_plan"), F.lit(NO_ACCOUNT).alias("to_plan"))
    leaves = F.col("next").isNotNull() & ~F.col("next").eqNullSafe(F.col("after"))
    moved = (held.select(F.inline(F.when(leaves, F.array(came, left)).otherwise(F.array(came))))
             .groupBy("source_date", "from_plan", "to_plan").agg(F.count(F.lit(1)).alias("users")))
    days = snapshot_sources(exports, "export_date", start, end).where(F.col("snapshot_date") > F.to_date(F.lit(start)))
    stayed = F.col("is_filled")
    return (days.join(moved, "source_date").where(~stayed | (F.col("to_plan") != NO_ACCOUNT))
            .groupBy("snapshot_date", F.when(stayed, F.col("to_plan")).otherwise(F.col("from_plan")).alias("from_plan"), "to_plan")
            .agg(F.sum("users").alias("users")))


# Reference SQL (DuckDB): a snapshot for each day, copied out in full.
_SNAPSHOTS_SQL = """days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS snapshot_date),
ed AS (SELECT DISTINCT export_date FROM user_exports),
plan AS (SELECT snapshot_date, (SELECT max(export_date) FROM ed WHERE export_date <= snapshot_date) AS source_date FROM days),
s AS (SELECT snapshot_date, source_date, snapshot_date <> source_date AS is_filled, u.user_id, u.plan, u.country, u.signup_date
      FROM plan JOIN user_exports u ON u.export_date = plan.source_date)"""

FILL_MISSING_SNAPSHOTS_SQL = f"WITH {_SNAPSHOTS_SQL} SELECT * FROM s"

DAILY_USERS_BY_PLAN_SQL = f"""WITH {_SNAPSHOTS_SQL},
e AS (SELECT user_id, ts::DATE AS day FROM (SELECT DISTINCT *, {EVENT_TS_SQL} AS ts FROM web_events)
      WHERE user_id IS NOT NULL AND ts >= DATE '2023-01-01' AND ts < DATE '2023-04-01')
SELECT e.day AS event_date, s.plan, count(*) AS hits, count(DISTINCT e.user_id) AS active_users
FROM e LEFT JOIN s ON s.snapshot_date = e.day AND s.user_id = e.user_id GROUP BY 1, 2"""

PLAN_MOVEMENTS_SQL = f"""WITH {_SNAPSHOTS_SQL},
p AS (SELECT snapshot_date, user_id, COALESCE(plan, 'unknown') AS plan FROM s)
SELECT COALESCE(b.snapshot_date, a.snapshot_date + 1) AS snapshot_date, COALESCE(a.plan, 'no account') AS from_plan,
       COALESCE(b.plan, 'no account') AS to_plan, count(*) AS users
FROM p a FULL JOIN p b ON b.user_id = a.user_id AND b.snapshot_date = a.snapshot_date + 1
WHERE COALESCE(b.snapshot_date, a.snapshot_date + 1) BETWEEN DATE '2023-01-02' AND DATE '2023-03-31' GROUP BY 1, 2, 3"""
