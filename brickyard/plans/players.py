"""Player dimension: cumulative snapshots, type 2 history and season metrics.

``players_backfill`` builds every (player, season) snapshot in one pass;
``players_step`` advances last season's snapshot with the new season's rows
through a full outer join.  The two agree row for row.  Windows here are
partitioned by player and span at most the seasons of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.classify import PLAYER_SCORING_THRESHOLDS, classify_threshold
from brickyard.operators.scd import scd2_backfill, scd2_step
from brickyard.operators.spine import period_spine
from brickyard.session import scratch_path
from brickyard.sources.files import has_partition, merge_by_key, save_table, swap_table_location, write_partitioned
from brickyard.sources.tables import read_table
from brickyard.session import unique_table_name

STATIC_COLUMNS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
SEASON_FIELDS = ["season", "pts", "ast", "reb", "weight"]
LAST_SEASON = 2022
SNAPSHOT_COLUMNS = ["player_name", *STATIC_COLUMNS, "seasons", "scoring_class",
                    "years_since_last_active", "is_active", "current_season"]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw player seasons with exact copies collapsed."""
    return read_table(spark, data_dir, "player_seasons").dropDuplicates()


def _season_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in SEASON_FIELDS])


def players_backfill(seasons: DataFrame, end: int = LAST_SEASON) -> DataFrame:
    """One snapshot row per player and season, first season played through ``end``."""
    played = seasons.where(F.col("season") <= end)
    firsts = played.groupBy("player_name").agg(F.min("season").alias("_first"))
    spine = period_spine(firsts, ["player_name"], "_first", F.lit(end), "current_season")
    marks = played.select("player_name", F.col("season").alias("current_season"),
                          _season_struct().alias("_item"), *STATIC_COLUMNS)
    j = spine.join(marks, ["player_name", "current_season"], "left")
    w = Window.partitionBy("player_name").orderBy("current_season").rowsBetween(Window.unboundedPreceding, 0)
    # Static attributes: the earliest non-NULL value among seasons played so far.
    j = j.withColumns({c: F.first(c, ignorenulls=True).over(w) for c in STATIC_COLUMNS})
    j = j.withColumn("seasons", F.sort_array(F.collect_list("_item").over(w)))
    latest = F.element_at("seasons", -1)
    return j.select(
        "player_name", *STATIC_COLUMNS, "seasons",
        classify_threshold(latest["pts"], PLAYER_SCORING_THRESHOLDS).alias("scoring_class"),
        (F.col("current_season") - latest["season"]).alias("years_since_last_active"),
        F.col("_item").isNotNull().alias("is_active"),
        "current_season")


def players_step(previous: DataFrame, seasons: DataFrame, season: int) -> DataFrame:
    """Snapshot of ``season`` from the snapshot of ``season - 1`` and that season's rows."""
    prev = previous.where(F.col("current_season") == season - 1).select(
        "player_name", *[F.col(c).alias(f"_p_{c}") for c in [*STATIC_COLUMNS, "seasons", "scoring_class",
                                                              "years_since_last_active"]])
    cur = seasons.where(F.col("season") == season).select(
        "player_name", *[F.col(c).alias(f"_c_{c}") for c in STATIC_COLUMNS],
        _season_struct().alias("_item"))
    j = prev.join(cur, "player_name", "full")
    active = F.col("_item").isNotNull()
    empty = F.array().cast(prev.schema["_p_seasons"].dataType)
    return j.select(
        "player_name",
        *[F.coalesce(f"_p_{c}", f"_c_{c}").alias(c) for c in STATIC_COLUMNS],
        F.concat(F.coalesce("_p_seasons", empty), F.when(active, F.array("_item")).otherwise(empty)).alias("seasons"),
        F.when(active, classify_threshold(F.col("_item.pts"), PLAYER_SCORING_THRESHOLDS))
        .otherwise(F.col("_p_scoring_class")).alias("scoring_class"),
        F.when(active, F.lit(0)).otherwise(F.col("_p_years_since_last_active") + 1).alias("years_since_last_active"),
        active.alias("is_active"),
        F.lit(season).alias("current_season"))


def players_cumulative(spark: SparkSession, data_dir: str, end: int = LAST_SEASON,
                       out_path: str | None = None) -> DataFrame:
    """Advance the cumulative player table at ``out_path`` by the season ``end``.

    The step reads the stored ``end - 1`` partition and writes only the ``end``
    partition, so rerunning a season leaves the table unchanged.  Without that
    partition, all earlier seasons are built first.
    """
    out_path = out_path or scratch_path(spark, "players_cumulative")
    seasons = player_seasons(spark, data_dir)
    if not has_partition(spark, out_path, "current_season", end - 1):
        write_partitioned(players_backfill(seasons.persist(), end - 1), out_path, ["current_season"])
    prev = spark.read.parquet(out_path).where(F.col("current_season") == end - 1)
    write_partitioned(players_step(prev, seasons, end), out_path, ["current_season"])
    seasons.unpersist()
    return spark.read.parquet(out_path).select(*SNAPSHOT_COLUMNS)


def players_scd2_history(snapshots: DataFrame, as_of: int) -> DataFrame:
    return scd2_backfill(snapshots, ["player_name"], ["scoring_class", "is_active"], "current_season",
                         as_of, "start_season", "end_season", "current_season")


def players_scd2(spark: SparkSession, data_dir: str, as_of: int = LAST_SEASON,
                 out_path: str | None = None) -> DataFrame:
    """Type 2 history of scoring class and activity, written stamped with the as-of season."""
    out_path = out_path or scratch_path(spark, "players_scd2")
    history = players_scd2_history(players_backfill(player_seasons(spark, data_dir), as_of), as_of)
    write_partitioned(history, out_path, ["current_season"])
    return spark.read.parquet(out_path).select("player_name", "scoring_class", "is_active",
                                               "start_season", "end_season", "current_season")


def players_scd2_step(spark: SparkSession, data_dir: str, season: int = LAST_SEASON,
                      out_path: str | None = None) -> DataFrame:
    """Advance the stored history as of ``season - 1`` with the ``season`` snapshot.

    The new history goes to its own partition; the previous one is untouched,
    and built first only where it is missing.
    """
    out_path = out_path or scratch_path(spark, "players_scd2_step")
    seasons = player_seasons(spark, data_dir)
    if not has_partition(spark, out_path, "current_season", season - 1):
        write_partitioned(players_scd2_history(players_backfill(seasons, season - 1), season - 1), out_path, ["current_season"])
    previous = spark.read.parquet(out_path).where(F.col("current_season") == season - 1)
    latest = seasons.where(F.col("season") <= season).groupBy("player_name").agg(F.max(_season_struct()).alias("latest"))
    snapshot = latest.select("player_name", classify_threshold(F.col("latest.pts"), PLAYER_SCORING_THRESHOLDS).alias("scoring_class"),
                             (F.col("latest.season") == season).alias("is_active"), F.lit(season).alias("current_season"))
    advanced = scd2_step(previous, snapshot, ["player_name"], ["scoring_class", "is_active"], season,
                         "start_season", "end_season", "current_season")
    write_partitioned(advanced, out_path, ["current_season"])
    return (spark.read.parquet(out_path).where(F.col("current_season") == season)
            .select("player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"))


def player_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest over first season points of each player."""
    played = player_seasons(spark, data_dir).where(F.col("season") <= LAST_SEASON)
    ends = played.groupBy("player_name").agg(F.min(_season_struct()).alias("first"), F.max(_season_struct()).alias("latest"))
    first, latest = F.col("first.pts"), F.col("latest.pts")
    return (ends.select("player_name", first.alias("first_pts"), latest.alias("latest_pts"),
                    (latest / F.when(first == 0, F.lit(1.0)).otherwise(first)).alias("improvement")))


def player_seasons_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest season history of each player back to one row per played season."""
    played = player_seasons(spark, data_dir).where(F.col("season") <= LAST_SEASON)
    newest = played.groupBy("player_name").agg(F.sort_array(F.collect_list(_season_struct())).alias("seasons"))
    return newest.select("player_name", F.inline("seasons")).select("player_name", *SEASON_FIELDS)


def player_state_transitions(spark: SparkSession, data_dir: str, end: int = LAST_SEASON) -> DataFrame:
    """Season-over-season career state per player."""
    played = player_seasons(spark, data_dir).where(F.col("season") <= end).select("player_name", "season").distinct()
    firsts = played.groupBy("player_name").agg(F.min("season").alias("first_active_season"))
    spine = period_spine(firsts, ["player_name"], "first_active_season", F.lit(end), "season")
    j = spine.join(played.withColumn("_active", F.lit(True)), ["player_name", "season"], "left")
    j = j.withColumn("_active", F.coalesce("_active", F.lit(False)))
    w = Window.partitionBy("player_name").orderBy("season")
    was = F.coalesce(F.lag("_active").over(w), F.lit(False))
    now = F.col("_active")
    state = (F.when(F.col("season") == F.col("first_active_season"), "New")
             .when(now & was, "Continued Playing").when(~now & was, "Retired")
             .when(now, "Returned from Retirement").otherwise("Stayed Retired"))
    return j.select("player_name", "season", "first_active_season",
                    F.max(F.when(now, F.col("season"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .alias("last_active_season"),
                    state.alias("state"))


def player_running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running career points (games times points per game) through the seasons."""
    s = player_seasons(spark, data_dir).select("player_name", "season",
                                               F.coalesce(F.col("gp") * F.col("pts"), F.lit(0.0)).alias("season_points"))
    w = Window.partitionBy("player_name").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("player_name", "season", "season_points",
                    F.sum("season_points").over(w).alias("running_points"),
                    F.count(F.lit(1)).over(w).alias("seasons_played"))


def season_points_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, dense rank and next total per season (a season holds a few hundred players)."""
    s = player_seasons(spark, data_dir).select("season", "player_name",
                                               F.coalesce(F.col("gp") * F.col("pts"), F.lit(0.0)).alias("total"))
    w = Window.partitionBy("season").orderBy(F.desc("total"))
    w_full = Window.partitionBy("season").orderBy(F.desc("total"), F.asc("player_name"))
    return s.select("season", "player_name", "total", F.rank().over(w).alias("rnk"),
                    F.dense_rank().over(w).alias("dense_rnk"), F.lead("total").over(w_full).alias("next_total"))


def player_points_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile bucket of each player season with the bucket's bounds.

    The cut points are one scalar subquery; no global window or join.
    """
    s = player_seasons(spark, data_dir).where(F.col("pts").isNotNull()).select("player_name", "season", "pts")
    stats = s.select(F.struct(F.percentile("pts", [0.2, 0.4, 0.6, 0.8]).alias("q"),
                              F.min("pts").alias("lo"), F.max("pts").alias("hi"))).scalar()
    bounds = F.concat(F.array(stats["lo"]), stats["q"], F.array(stats["hi"]))
    bucket = F.lit(1)
    for i in range(4):
        bucket = bucket + (stats["q"][i] < F.col("pts")).cast("int")
    return s.select("player_name", "season", "pts", bucket.cast("int").alias("bucket")).select(
        "player_name", "season", "pts", "bucket",
        F.element_at(bounds, F.col("bucket")).alias("bucket_low"),
        F.element_at(bounds, F.col("bucket") + 1).alias("bucket_high"))


def player_seasons_upsert(spark: SparkSession, data_dir: str, season: int = 2020) -> DataFrame:
    """Upsert a corrected batch into the player season table by (player_name, season).

    The batch is staged, merged with one full outer join, written to a new
    location, and the catalog table is then pointed at it.
    """
    cols = ["player_name", "season", "pts", "college", "gp"]
    base = scratch_path(spark, "player_seasons_upsert")
    table = unique_table_name("player_seasons")
    target = save_table(read_table(spark, data_dir, "player_seasons").select(*cols), table, f"{base}/v0")
    corrected = target.where(F.col("season") == season).withColumn("pts", F.col("pts") + 1.0) \
        .withColumn("college", F.lit(None).cast("string"))
    has_season = target.where(F.col("season") == season).select("player_name")
    carried = (target.where(F.col("season") == season - 1).join(has_season, "player_name", "left_anti")
               .withColumn("season", F.lit(season)))
    updates = corrected.unionByName(carried.select(*cols))
    updates.write.mode("overwrite").parquet(f"{base}/staged_updates")
    staged = spark.read.parquet(f"{base}/staged_updates")
    merged = merge_by_key(target, staged, ["player_name", "season"], ["pts", "college"])
    merged.write.mode("overwrite").parquet(f"{base}/v1")
    swap_table_location(spark, table, f"{base}/v1")
    return spark.table(table).select(*cols)


# Reference SQL (DuckDB) for the season-level player queries.
SEASON_POINTS_RANK_SQL = """WITH s AS (SELECT season, player_name, COALESCE(gp * pts, 0) AS total FROM (SELECT DISTINCT * FROM player_seasons))
SELECT season, player_name, total, rank() OVER (PARTITION BY season ORDER BY total DESC) AS rnk,
       dense_rank() OVER (PARTITION BY season ORDER BY total DESC) AS dense_rnk,
       lead(total) OVER (PARTITION BY season ORDER BY total DESC, player_name ASC) AS next_total FROM s"""

PLAYER_RUNNING_POINTS_SQL = """WITH s AS (SELECT player_name, season, COALESCE(gp * pts, 0) AS season_points
           FROM (SELECT DISTINCT * FROM player_seasons))
SELECT player_name, season, season_points,
       sum(season_points) OVER (PARTITION BY player_name ORDER BY season ROWS UNBOUNDED PRECEDING) AS running_points,
       count(*) OVER (PARTITION BY player_name ORDER BY season ROWS UNBOUNDED PRECEDING) AS seasons_played FROM s"""

PLAYER_POINTS_BUCKETS_SQL = """WITH s AS (SELECT player_name, season, pts FROM player_seasons WHERE pts IS NOT NULL),
q AS (SELECT quantile_cont(pts, [0.2, 0.4, 0.6, 0.8]) AS b, min(pts) AS lo, max(pts) AS hi FROM s),
x AS (SELECT s.*, q.*, 1 + (b[1] < pts)::INT + (b[2] < pts)::INT + (b[3] < pts)::INT + (b[4] < pts)::INT AS bucket FROM s, q)
SELECT player_name, season, pts, bucket, CASE WHEN bucket = 1 THEN lo ELSE b[bucket - 1] END AS bucket_low,
       CASE WHEN bucket = 5 THEN hi ELSE b[bucket] END AS bucket_high FROM x"""

PLAYER_STATE_TRANSITIONS_SQL = """WITH p AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE season <= 2022),
f AS (SELECT player_name, min(season) AS first_active_season FROM p GROUP BY 1),
sp AS (SELECT player_name, first_active_season, unnest(range(first_active_season, 2023)) AS season FROM f),
j AS (SELECT sp.*, p.season IS NOT NULL AS active FROM sp LEFT JOIN p ON p.player_name = sp.player_name AND p.season = sp.season),
w AS (SELECT *, COALESCE(lag(active) OVER (PARTITION BY player_name ORDER BY season), false) AS was,
             max(CASE WHEN active THEN season END) OVER (PARTITION BY player_name ORDER BY season
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active_season FROM j)
SELECT player_name, season, first_active_season, last_active_season,
       CASE WHEN season = first_active_season THEN 'New' WHEN active AND was THEN 'Continued Playing'
            WHEN NOT active AND was THEN 'Retired' WHEN active THEN 'Returned from Retirement' ELSE 'Stayed Retired' END AS state
FROM w"""

PLAYER_SEASONS_UNNEST_SQL = """SELECT DISTINCT player_name, season, pts, ast, reb, weight FROM player_seasons WHERE season <= 2022"""

_PLAYER_SNAPSHOTS_SQL = """p AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022),
f AS (SELECT player_name, min(season) AS first_season FROM p GROUP BY 1),
sp AS (SELECT player_name, unnest(range(first_season, 2023)) AS current_season FROM f),
j AS (SELECT sp.player_name, sp.current_season, p.season IS NOT NULL AS is_active, p.pts,
             max(p.season) OVER w AS last_season,
             last_value(p.pts IGNORE NULLS) OVER w AS last_pts_any,
             list(p.season) OVER w AS played
      FROM sp LEFT JOIN p ON p.player_name = sp.player_name AND p.season = sp.current_season
      WINDOW w AS (PARTITION BY sp.player_name ORDER BY sp.current_season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lp AS (SELECT j.*, p2.pts AS latest_pts FROM j LEFT JOIN p p2 ON p2.player_name = j.player_name AND p2.season = j.last_season),
snap AS (SELECT player_name, current_season, is_active,
                CASE WHEN latest_pts > 20 THEN 'star' WHEN latest_pts > 15 THEN 'good' WHEN latest_pts > 10 THEN 'average'
                     ELSE 'bad' END AS scoring_class FROM lp)"""

PLAYERS_SCD2_SQL = f"""WITH {_PLAYER_SNAPSHOTS_SQL},
c AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY player_name ORDER BY current_season) = 1 THEN 0
                     WHEN scoring_class IS NOT DISTINCT FROM lag(scoring_class) OVER (PARTITION BY player_name ORDER BY current_season)
                      AND is_active IS NOT DISTINCT FROM lag(is_active) OVER (PARTITION BY player_name ORDER BY current_season)
                     THEN 0 ELSE 1 END AS changed FROM snap),
r AS (SELECT *, sum(changed) OVER (PARTITION BY player_name ORDER BY current_season ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
       min(current_season) AS start_season, max(current_season) AS end_season, 2022 AS current_season
FROM r GROUP BY player_name, run"""

PLAYER_IMPROVEMENT_SQL = """WITH p AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022)
SELECT player_name, arg_min_null(pts, season) AS first_pts, arg_max_null(pts, season) AS latest_pts,
       arg_max_null(pts, season) / CASE WHEN arg_min_null(pts, season) = 0 THEN 1 ELSE arg_min_null(pts, season) END
         AS improvement
FROM p GROUP BY 1"""

PLAYERS_CUMULATIVE_SQL = """WITH p AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022),
f AS (SELECT player_name, min(season) AS first_season FROM p GROUP BY 1),
sp AS (SELECT player_name, unnest(range(first_season, 2023)) AS current_season FROM f),
j AS (SELECT sp.player_name, CAST(sp.current_season AS INT) AS current_season, p.* EXCLUDE (player_name)
      FROM sp LEFT JOIN p ON p.player_name = sp.player_name AND p.season = sp.current_season),
w AS (SELECT player_name, current_season, season IS NOT NULL AS is_active,
               first_value(height IGNORE NULLS) OVER w AS height,
               first_value(college IGNORE NULLS) OVER w AS college,
               first_value(country IGNORE NULLS) OVER w AS country,
               first_value(draft_year IGNORE NULLS) OVER w AS draft_year,
               first_value(draft_round IGNORE NULLS) OVER w AS draft_round,
               first_value(draft_number IGNORE NULLS) OVER w AS draft_number,
               list(CASE WHEN season IS NOT NULL THEN {'season': season, 'pts': pts, 'ast': ast, 'reb': reb,
                                                        'weight': weight} END) OVER w AS raw_seasons,
               max(season) OVER w AS last_season
      FROM j WINDOW w AS (PARTITION BY player_name ORDER BY current_season
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT *, list_filter(raw_seasons, lambda x: x IS NOT NULL) AS seasons FROM w)
SELECT player_name, height, college, country, draft_year, draft_round, draft_number, seasons,
       CASE WHEN seasons[-1].pts > 20 THEN 'star' WHEN seasons[-1].pts > 15 THEN 'good'
            WHEN seasons[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       current_season - last_season AS years_since_last_active, is_active, current_season FROM s"""

PLAYER_SEASONS_UPSERT_SQL = """WITH t AS (SELECT player_name, season, pts, college, gp FROM player_seasons),
u AS (SELECT player_name, season, pts + 1.0 AS pts, CAST(NULL AS VARCHAR) AS college, gp FROM t WHERE season = 2020
      UNION ALL
      SELECT p.player_name, 2020, p.pts, p.college, p.gp FROM t p WHERE p.season = 2019
        AND NOT EXISTS (SELECT 1 FROM t q WHERE q.player_name = p.player_name AND q.season = 2020))
SELECT COALESCE(t.player_name, u.player_name) AS player_name, COALESCE(t.season, u.season) AS season,
       CASE WHEN u.player_name IS NOT NULL THEN u.pts ELSE t.pts END AS pts,
       CASE WHEN u.player_name IS NOT NULL THEN u.college ELSE t.college END AS college,
       CASE WHEN t.player_name IS NOT NULL THEN t.gp ELSE u.gp END AS gp
FROM t FULL OUTER JOIN u ON t.player_name = u.player_name AND t.season = u.season"""
