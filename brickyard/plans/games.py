"""Game facts, graph modelling and season reports over games and appearances.

Appearance rows (``game_details``) repeat about 1% of the time; every job
collapses exact copies first.  Games repeat too and are reduced to one row
per game_id.  Team and game tables are small dimensions, but none of the
joins here relies on that: adaptive execution broadcasts them when their
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.classify import comment_starts_with
from brickyard.functions.text import non_null_map, plain_number
from brickyard.operators.aggregates import labelled_grouping_sets, mark_max, with_group_total
from brickyard.operators.dedup import desc_nulls_last, pick_by
from brickyard.operators.joins import as_of_interval
from brickyard.operators.scd import scd_types_013
from brickyard.operators.windows import longest_run, rolling_sum
from brickyard.plans.players import LAST_SEASON, player_seasons, players_backfill, players_scd2_history
from brickyard.session import scratch_path
from brickyard.sources.files import write_partitioned
from brickyard.sources.tables import read_table

GAME_KEY = ["game_id", "team_id", "player_id"]


def appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_details with exact copies collapsed."""
    return read_table(spark, data_dir, "game_details").dropDuplicates()


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game_id.

    Copies of a game normally agree.  When they do not, the copy with a
    result wins over a postponed one, then the latest date; the remaining
    columns only make the pick deterministic.
    """
    return pick_by(read_table(spark, data_dir, "games"), ["game_id"],
                   [F.col("home_team_wins").isNotNull(), F.col("game_date_est")])


def with_season(details: DataFrame, game_rows: DataFrame) -> DataFrame:
    g = game_rows.select("game_id", "season", "game_date_est", "home_team_id", "visitor_team_id", "home_team_wins")
    return details.join(g, "game_id", "left")


def team_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player points next to the team's points in the game and the player's share."""
    d = (pick_by(appearances(spark, data_dir), GAME_KEY, desc_nulls_last("pts") + desc_nulls_last("plus_minus"))
         .select(*GAME_KEY, F.coalesce("pts", F.lit(0.0)).alias("pts")))
    d = with_group_total(d, ["game_id", "team_id"], F.col("pts"), "team_points")
    return d.select(*GAME_KEY, "pts", "team_points",
                    F.when(F.col("team_points") != 0, F.col("pts") / F.col("team_points")).alias("share"))


def game_details_fact_frame(details: DataFrame, game_rows: DataFrame) -> DataFrame:
    """Deduplicated appearance fact with date, home flag, did-not-play flags and minutes."""
    d = pick_by(details, GAME_KEY, desc_nulls_last("pts") + desc_nulls_last("plus_minus"))
    d = with_season(d, game_rows)
    minutes = F.split_part(F.col("min"), F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.coalesce(F.split_part(F.col("min"), F.lit(":"), F.lit(2)).try_cast("double"), F.lit(0.0))
    return d.select(
        F.col("game_date_est").alias("dim_game_date"), F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"), F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"), F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        comment_starts_with(F.col("comment"), "DNP").alias("dim_did_not_play"),
        comment_starts_with(F.col("comment"), "DND").alias("dim_did_not_dress"),
        comment_starts_with(F.col("comment"), "NWT").alias("dim_not_with_team"),
        F.when(F.col("min").isNotNull(), minutes + seconds / 60).alias("m_minutes"),
        F.col("fgm").alias("m_fgm"), F.col("fga").alias("m_fga"), F.col("pts").alias("m_pts"),
        F.col("reb").alias("m_reb"), F.col("ast").alias("m_ast"), F.col("plus_minus").alias("m_plus_minus"),
        F.col("game_id").alias("dim_game_id"))


def game_details_fact(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the fact partitioned by season, verify its grain, and return it.

    Overwrite is dynamic, so a rerun replaces exactly the seasons it writes.
    """
    out_path = out_path or scratch_path(spark, "game_details_fact")
    fact = game_details_fact_frame(appearances(spark, data_dir), games(spark, data_dir))
    write_partitioned(fact, out_path, ["dim_season"])
    stored = spark.read.parquet(out_path)
    dupes = stored.groupBy("dim_game_id", "dim_team_id", "dim_player_id").count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError("game_details_fact grain (game, team, player) is not unique")
    return stored.select(*fact.columns)


def _latest_name() -> F.Column:
    """Name on the player's row with the largest game_id, NULL if that row has none."""
    return F.max_by("player_name", F.struct("game_id", -F.col("team_id")))


def player_dnp_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances, did-not-play rows and their share per player."""
    d = appearances(spark, data_dir)
    return (d.groupBy("player_id")
            .agg(_latest_name().alias("player_name"), F.count(F.lit(1)).alias("num_rows"),
                 F.count_if(comment_starts_with(F.col("comment"), "DNP")).alias("num_dnp"))
            .withColumn("dnp_rate", F.col("num_dnp") / F.col("num_rows")))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_season(appearances(spark, data_dir), games(spark, data_dir))


def points_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and appearances for every subset of season, team and start position."""
    base = _scored(spark, data_dir)
    cube = (base.cube("season", "team_abbreviation", "start_position")
            .agg(F.sum(F.coalesce("pts", F.lit(0.0))).alias("total_points"), F.count(F.lit(1)).alias("appearances"),
                 F.grouping("season").alias("gs"), F.grouping("team_abbreviation").alias("gt"),
                 F.grouping("start_position").alias("gp")))
    return cube.select("season", "team_abbreviation", "start_position",
                       (F.col("gs") == 1).alias("is_all_season"), (F.col("gt") == 1).alias("is_all_team"),
                       (F.col("gp") == 1).alias("is_all_position"), "total_points", "appearances")


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season, season-and-team and grand-total points in one pass."""
    base = _scored(spark, data_dir)
    r = (base.rollup("season", "team_abbreviation")
         .agg(F.sum(F.coalesce("pts", F.lit(0.0))).alias("total_points"),
              F.grouping("season").alias("gs"), F.grouping("team_abbreviation").alias("gt")))
    return r.select((2 - F.col("gs") - F.col("gt")).cast("int").alias("level"), "season", "team_abbreviation",
                    "total_points")


def _won(team_col: str = "team_id") -> F.Column:
    home = F.col(team_col) == F.col("home_team_id")
    return F.coalesce(F.when(home, F.col("home_team_wins") == 1).otherwise(F.col("home_team_wins") == 0), F.lit(False))


def games_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and games won at (player, team), (player, season) and (team) grains."""
    base = _scored(spark, data_dir).withColumn("season", F.col("season").cast("string"))
    dims = ["player_name", "team_abbreviation", "season"]
    sets = [["player_name", "team_abbreviation"], ["player_name", "season"], ["team_abbreviation"]]
    return labelled_grouping_sets(
        base, dims, sets,
        [F.sum(F.coalesce("pts", F.lit(0.0))).alias("total_points"),
         F.count_distinct(F.when(_won(), F.col("game_id"))).alias("games_won")],
        rolled_label="Overall", null_label="Unknown")


def points_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top scorer per team and per season; ties to the smaller player_id."""
    base = _scored(spark, data_dir)
    names = base.groupBy("player_id").agg(_latest_name().alias("player_name"))

    def leader(scope: str, col: str) -> DataFrame:
        totals = (base.groupBy(col, "player_id").agg(F.sum(F.coalesce("pts", F.lit(0.0))).alias("total_points")))
        best = totals.groupBy(col).agg(F.max(F.struct("total_points", (-F.col("player_id")).alias("neg_id"))).alias("b"))
        return best.select(F.lit(scope).alias("scope"), F.col(col).cast("string").alias("scope_value"),
                           (-F.col("b.neg_id")).alias("player_id"), F.col("b.total_points").alias("total_points"))

    out = leader("team", "team_abbreviation").unionByName(leader("season", "season"))
    return out.join(names, "player_id", "left").select("scope", "scope_value", "player_id", "player_name", "total_points")


def _team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (game, team) for home and visitor, with the true winner flag."""
    g = games(spark, data_dir)
    return g.select("game_id", "game_date_est", "home_team_wins", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("won")))))


def team_most_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins and games per team; the team(s) with most wins marked."""
    tg = _team_games(spark, data_dir)
    per = tg.groupBy("team_id").agg(F.count_if(F.coalesce("won", F.lit(False))).alias("wins"),
                                    F.count_distinct("game_id").alias("games"))
    return mark_max(per, "wins").select("team_id", "wins", "games", "is_top")


def rolling_90_game_wins(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """Most wins a team had over any ``n`` consecutive games, and where that stretch ends."""
    tg = _team_games(spark, data_dir).where(F.col("home_team_wins").isNotNull()) \
        .withColumn("won", F.col("won").cast("long"))
    order = [F.asc_nulls_last("game_date_est"), F.asc("game_id")]
    rolled = rolling_sum(tg, ["team_id"], order, "won", n, "wins")
    rolled = rolled.withColumn("_pos", F.row_number().over(Window.partitionBy("team_id").orderBy(*order)))
    best = rolled.groupBy("team_id").agg(F.max(F.struct("wins", (-F.col("_pos")).alias("p"), "game_id")).alias("b"))
    return best.select("team_id", F.col("b.wins").alias("max_wins_in_90"), F.col("b.game_id").alias("window_end_game_id"))


def longest_scoring_streak(spark: SparkSession, data_dir: str, above: float = 10.0) -> DataFrame:
    """Longest run of consecutive games a player scored more than ``above`` points.

    Each game counts once per player: differing copies of an appearance are
    reduced to one (greatest points first), so the order of games is total.
    """
    one_per_game = pick_by(appearances(spark, data_dir), ["player_id", "game_id"], desc_nulls_last("pts"))
    base = with_season(one_per_game, games(spark, data_dir))
    return longest_run(base, "player_id", [F.asc_nulls_last("game_date_est"), F.asc("game_id")],
                       F.col("pts") > above, "game_id")


def team_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0, 1 and 3 team attributes from the repeated team list."""
    teams = read_table(spark, data_dir, "teams")
    out = scd_types_013(teams, "team_id", ["nickname", "arena", "city"], ["abbreviation"], ["nickname", "arena"],
                        "nickname", ["nickname", "arena", "city"])
    return out.select("team_id", "abbreviation", "nickname_original", "nickname_previous", "nickname_current",
                      "arena_current", "num_versions")


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, team and game vertices with text properties in a map."""
    g = games(spark, data_dir)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).when(F.col("home_team_wins") == 0,
                                                                             F.col("visitor_team_id"))
    game_v = g.select(F.col("game_id").cast("string").alias("identifier"), F.lit("game").alias("type"),
                      non_null_map(("pts_home", plain_number(F.col("pts_home"))),
                                   ("pts_away", plain_number(F.col("pts_away"))),
                                   ("winning_team", winner.cast("string"))).alias("properties"))
    d = read_table(spark, data_dir, "game_details")
    players = d.groupBy("player_id").agg(
        F.max(F.struct("game_id", (-F.col("team_id")).alias("t"), "player_name")).alias("_latest"),
        F.count_distinct("game_id").alias("n"), F.sum(F.coalesce("pts", F.lit(0.0))).alias("p"),
        F.array_sort(F.collect_set("team_id")).alias("teams"))
    player_v = players.select(
        F.col("player_id").cast("string").alias("identifier"), F.lit("player").alias("type"),
        non_null_map(("player_name", F.col("_latest.player_name")), ("number_of_games", F.col("n").cast("string")),
                     ("total_points", plain_number(F.col("p"))),
                     ("teams", F.array_join(F.transform("teams", lambda t: t.cast("string")), ","))).alias("properties"))
    teams = pick_by(read_table(spark, data_dir, "teams"), ["team_id"], [F.col("nickname")])
    team_v = teams.select(
        F.col("team_id").cast("string").alias("identifier"), F.lit("team").alias("type"),
        non_null_map(("abbreviation", F.col("abbreviation")), ("nickname", F.col("nickname")),
                     ("city", F.col("city")), ("arena", F.col("arena")),
                     ("year_founded", F.col("yearfounded").cast("string"))).alias("properties"))
    return game_v.unionByName(player_v).unionByName(team_v)


def plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plays_in edge per (player, game) with the appearance's properties."""
    d = pick_by(appearances(spark, data_dir), ["player_id", "game_id"], desc_nulls_last("pts"))
    return d.select(
        F.col("player_id").cast("string").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        F.col("game_id").cast("string").alias("object_identifier"), F.lit("game").alias("object_type"),
        F.lit("plays_in").alias("edge_type"),
        non_null_map(("start_position", F.col("start_position")), ("pts", plain_number(F.col("pts"))),
                     ("team_id", F.col("team_id").cast("string")),
                     ("team_abbreviation", F.col("team_abbreviation"))).alias("properties"))


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between players who met in a game, by relation.

    Appearances are first reduced to one row per (game, player, team) with
    points, then self-joined on game with ``subject > object``.  A game's
    roster is bounded, so each game contributes a bounded number of pairs;
    the output itself is all such pairs, which is what the query asks for.
    """
    d = (appearances(spark, data_dir).groupBy("game_id", "player_id", "team_id")
         .agg(F.sum(F.coalesce("pts", F.lit(0.0))).alias("pts")))
    a = d.select("game_id", F.col("player_id").alias("s_id"), F.col("team_id").alias("s_team"), F.col("pts").alias("s_pts"))
    b = d.select("game_id", F.col("player_id").alias("o_id"), F.col("team_id").alias("o_team"), F.col("pts").alias("o_pts"))
    pairs = a.join(b, "game_id").where(F.col("s_id") > F.col("o_id"))
    edge = F.when(F.col("s_team") == F.col("o_team"), "shares_team").otherwise("plays_against")
    return (pairs.groupBy(F.col("s_id").alias("subject_identifier"), F.col("o_id").alias("object_identifier"),
                          edge.alias("edge_type"))
            .agg(F.count_distinct("game_id").alias("num_games"), F.sum("s_pts").alias("subject_points"),
                 F.sum("o_pts").alias("object_points"))
            .select("subject_identifier", F.lit("player").alias("subject_type"), "object_identifier",
                    F.lit("player").alias("object_type"), "edge_type", "num_games", "subject_points", "object_points"))


def player_scd_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each appearance with the scoring class valid for the player in that game's season."""
    d = appearances(spark, data_dir).groupBy("game_id", "player_id").agg(F.max("player_name").alias("player_name"))
    facts = d.join(games(spark, data_dir).select("game_id", "season"), "game_id", "left")
    history = players_scd2_history(players_backfill(player_seasons(spark, data_dir)), LAST_SEASON)
    return as_of_interval(facts, history, ["player_name"], "season", "start_season", "end_season",
                          ["scoring_class"]).select("game_id", "player_id", "player_name", "season", "scoring_class")


# Reference SQL (DuckDB) for the game queries.
_DETAILS_SQL = "(SELECT DISTINCT * FROM game_details)"
# Differing copies of an appearance: the same preference as ``pick_by`` (ranking, then the other columns).
_DETAIL_COLUMNS = ("game_id", "team_id", "team_abbreviation", "team_city", "player_id", "player_name", "nickname",
                   "start_position", "comment", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "ftm", "fta", "oreb",
                   "dreb", "reb", "ast", "stl", "blk", "to", "pf", "pts", "plus_minus")


def _desc_sql(cols) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)


_KEY_ORDER_SQL = _desc_sql(["pts", "plus_minus"] + [c for c in _DETAIL_COLUMNS if c not in GAME_KEY])
_PLAYER_GAME_ORDER_SQL = _desc_sql(["pts"] + [c for c in _DETAIL_COLUMNS if c not in ("player_id", "game_id")])
# One copy per game_id, preferring the same copy as ``games``.
_ONE_GAME_SQL = ("(SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY "
                 "(home_team_wins IS NOT NULL) DESC, game_date_est DESC NULLS LAST, game_date_est DESC NULLS LAST, game_status_text DESC NULLS LAST, home_team_id DESC NULLS LAST, visitor_team_id DESC NULLS LAST, season DESC NULLS LAST, team_id_home DESC NULLS LAST, pts_home DESC NULLS LAST, fg_pct_home DESC NULLS LAST, ft_pct_home DESC NULLS LAST, fg3_pct_home DESC NULLS LAST, ast_home DESC NULLS LAST, reb_home DESC NULLS LAST, team_id_away DESC NULLS LAST, pts_away DESC NULLS LAST, fg_pct_away DESC NULLS LAST, ft_pct_away DESC NULLS LAST, fg3_pct_away DESC NULLS LAST, ast_away DESC NULLS LAST, reb_away DESC NULLS LAST, home_team_wins DESC NULLS LAST) = 1)")
_GAME_SEASON_SQL = f"gm AS (SELECT game_id, season, game_date_est, home_team_id, visitor_team_id, home_team_wins FROM {_ONE_GAME_SQL})"

TEAM_POINTS_SHARE_SQL = f"""WITH g AS (SELECT * FROM {_DETAILS_SQL} QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id ORDER BY {_KEY_ORDER_SQL}) = 1),
t AS (SELECT game_id, team_id, player_id, COALESCE(pts, 0) AS pts,
             sum(COALESCE(pts, 0)) OVER (PARTITION BY game_id, team_id) AS team_points FROM g)
SELECT *, CASE WHEN team_points <> 0 THEN pts / team_points END AS share FROM t"""

POINTS_CUBE_SQL = f"""WITH {_GAME_SEASON_SQL}, b AS (SELECT d.*, gm.season FROM {_DETAILS_SQL} d LEFT JOIN gm USING (game_id))
SELECT season, team_abbreviation, start_position, GROUPING(season) = 1 AS is_all_season,
       GROUPING(team_abbreviation) = 1 AS is_all_team, GROUPING(start_position) = 1 AS is_all_position,
       sum(COALESCE(pts, 0)) AS total_points, count(*) AS appearances
FROM b GROUP BY CUBE (season, team_abbreviation, start_position)"""

POINTS_ROLLUP_SQL = f"""WITH {_GAME_SEASON_SQL}, b AS (SELECT d.*, gm.season FROM {_DETAILS_SQL} d LEFT JOIN gm USING (game_id))
SELECT 2 - GROUPING(season) - GROUPING(team_abbreviation) AS level, season, team_abbreviation,
       sum(COALESCE(pts, 0)) AS total_points FROM b GROUP BY ROLLUP (season, team_abbreviation)"""

PLAYER_DNP_RATE_SQL = f"""SELECT player_id, arg_max_null(player_name, (game_id, -team_id)) AS player_name, count(*) AS num_rows,
       count(*) FILTER (WHERE ltrim(comment) LIKE 'DNP%') AS num_dnp,
       count(*) FILTER (WHERE ltrim(comment) LIKE 'DNP%') / count(*) AS dnp_rate FROM {_DETAILS_SQL} GROUP BY 1"""

GAMES_GROUPING_SETS_SQL = f"""WITH {_GAME_SEASON_SQL},
b AS (SELECT COALESCE(d.player_name, 'Unknown') AS player_name, COALESCE(d.team_abbreviation, 'Unknown') AS team_abbreviation,
             COALESCE(CAST(gm.season AS VARCHAR), 'Unknown') AS season, d.pts, d.game_id,
             CASE WHEN d.team_id = gm.home_team_id THEN gm.home_team_wins = 1 ELSE gm.home_team_wins = 0 END AS won
      FROM {_DETAILS_SQL} d LEFT JOIN gm USING (game_id))
SELECT CASE WHEN GROUPING(player_name) = 0 AND GROUPING(team_abbreviation) = 0 THEN 'player_name__team_abbreviation'
            WHEN GROUPING(player_name) = 0 THEN 'player_name__season' ELSE 'team_abbreviation' END AS aggregation_level,
       CASE WHEN GROUPING(player_name) = 1 THEN 'Overall' ELSE player_name END AS player_name,
       CASE WHEN GROUPING(team_abbreviation) = 1 THEN 'Overall' ELSE team_abbreviation END AS team_abbreviation,
       CASE WHEN GROUPING(season) = 1 THEN 'Overall' ELSE season END AS season,
       sum(COALESCE(pts, 0)) AS total_points, count(DISTINCT CASE WHEN won THEN game_id END) AS games_won
FROM b GROUP BY GROUPING SETS ((player_name, team_abbreviation), (player_name, season), (team_abbreviation))"""

POINTS_LEADERS_SQL = f"""WITH {_GAME_SEASON_SQL}, b AS (SELECT d.*, gm.season FROM {_DETAILS_SQL} d LEFT JOIN gm USING (game_id)),
names AS (SELECT player_id, arg_max_null(player_name, (game_id, -team_id)) AS player_name
          FROM b GROUP BY 1),
t AS (SELECT 'team' AS scope, team_abbreviation AS scope_value, player_id, sum(COALESCE(pts, 0)) AS total_points FROM b GROUP BY 2, 3
      UNION ALL SELECT 'season', CAST(season AS VARCHAR), player_id, sum(COALESCE(pts, 0)) FROM b GROUP BY 2, 3)
SELECT scope, scope_value, player_id, player_name, total_points FROM t JOIN names USING (player_id)
QUALIFY row_number() OVER (PARTITION BY scope, scope_value ORDER BY total_points DESC, player_id ASC) = 1"""

_TEAM_GAMES_SQL = """tg AS (SELECT game_id, game_date_est, home_team_id AS team_id, home_team_wins, home_team_wins = 1 AS won FROM g
       UNION ALL SELECT game_id, game_date_est, visitor_team_id, home_team_wins, home_team_wins = 0 FROM g)"""

TEAM_MOST_WINS_SQL = f"""WITH g AS (SELECT game_id, game_date_est, home_team_id, visitor_team_id, home_team_wins FROM {_ONE_GAME_SQL}),
{_TEAM_GAMES_SQL},
w AS (SELECT team_id, count(*) FILTER (WHERE won) AS wins, count(DISTINCT game_id) AS games FROM tg GROUP BY 1)
SELECT team_id, wins, games, wins = max(wins) OVER () AS is_top FROM w"""

ROLLING_90_GAME_WINS_SQL = f"""WITH g AS (SELECT game_id, game_date_est, home_team_id, visitor_team_id, home_team_wins
           FROM {_ONE_GAME_SQL} WHERE home_team_wins IS NOT NULL),
{_TEAM_GAMES_SQL},
r AS (SELECT team_id, game_id, game_date_est, sum(won::INT) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
             ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS wins FROM tg)
SELECT team_id, wins AS max_wins_in_90, game_id AS window_end_game_id FROM r
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY wins DESC, game_date_est, game_id) = 1"""

LONGEST_SCORING_STREAK_SQL = f"""WITH {_GAME_SEASON_SQL},
one AS (SELECT * FROM {_DETAILS_SQL} QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY {_PLAYER_GAME_ORDER_SQL}) = 1),
b AS (SELECT d.player_id, d.game_id, gm.game_date_est, d.pts FROM one d LEFT JOIN gm USING (game_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est NULLS LAST, game_id) AS pos,
             COALESCE(pts > 10, false) AS ok FROM b),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY player_id, ok ORDER BY pos) AS island FROM o),
runs AS (SELECT player_id, island, count(*) AS len, min(pos) AS start_pos, arg_min(game_id, pos) AS first_game_id,
                arg_max(game_id, pos) AS last_game_id FROM i WHERE ok GROUP BY 1, 2)
SELECT player_id, len AS streak_length, first_game_id, last_game_id FROM runs
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY len DESC, start_pos) = 1"""

PLAYER_PAIR_EDGES_SQL = f"""WITH d AS (SELECT game_id, player_id, team_id, sum(COALESCE(pts, 0)) AS pts FROM {_DETAILS_SQL} GROUP BY 1, 2, 3)
SELECT a.player_id AS subject_identifier, 'player' AS subject_type, b.player_id AS object_identifier, 'player' AS object_type,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       count(DISTINCT a.game_id) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id > b.player_id GROUP BY 1, 3, 5"""

TEAM_ATTRIBUTE_HISTORY_SQL = """WITH t AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY nickname NULLS FIRST,
             arena NULLS FIRST, city NULLS FIRST, abbreviation NULLS FIRST) AS rn, count(*) OVER (PARTITION BY team_id) AS n FROM teams),
v AS (SELECT team_id, count(*) AS num_versions FROM (SELECT DISTINCT team_id, nickname, arena, city FROM teams) GROUP BY 1)
SELECT t.team_id, max(CASE WHEN rn = 1 THEN abbreviation END) AS abbreviation,
       max(CASE WHEN rn = 1 THEN nickname END) AS nickname_original,
       max(CASE WHEN rn = n - 1 THEN nickname END) AS nickname_previous,
       max(CASE WHEN rn = n THEN nickname END) AS nickname_current, max(CASE WHEN rn = n THEN arena END) AS arena_current,
       max(v.num_versions) AS num_versions
FROM t JOIN v ON t.team_id = v.team_id GROUP BY t.team_id"""

GAME_DETAILS_FACT_SQL = f"""WITH {_GAME_SEASON_SQL},
g AS (SELECT * FROM {_DETAILS_SQL} QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id ORDER BY {_KEY_ORDER_SQL}) = 1)
SELECT gm.game_date_est AS dim_game_date, gm.season AS dim_season, g.team_id AS dim_team_id, g.player_id AS dim_player_id,
       g.player_name AS dim_player_name, g.start_position AS dim_start_position,
       g.team_id = gm.home_team_id AS dim_is_playing_at_home,
       COALESCE(ltrim(g.comment) LIKE 'DNP%', false) AS dim_did_not_play,
       COALESCE(ltrim(g.comment) LIKE 'DND%', false) AS dim_did_not_dress,
       COALESCE(ltrim(g.comment) LIKE 'NWT%', false) AS dim_not_with_team,
       CASE WHEN g.min IS NOT NULL THEN TRY_CAST(split_part(g.min, ':', 1) AS DOUBLE)
            + COALESCE(TRY_CAST(split_part(g.min, ':', 2) AS DOUBLE), 0) / 60 END AS m_minutes,
       g.fgm AS m_fgm, g.fga AS m_fga, g.pts AS m_pts, g.reb AS m_reb, g.ast AS m_ast, g.plus_minus AS m_plus_minus,
       g.game_id AS dim_game_id
FROM g LEFT JOIN gm ON g.game_id = gm.game_id"""

PLAYS_IN_EDGES_SQL = f"""WITH g AS (SELECT * FROM {_DETAILS_SQL} QUALIFY row_number() OVER (
        PARTITION BY player_id, game_id ORDER BY {_PLAYER_GAME_ORDER_SQL}) = 1)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type, CAST(game_id AS VARCHAR) AS object_identifier,
       'game' AS object_type, 'plays_in' AS edge_type,
       map_from_entries(list_filter([{{'k': 'start_position', 'v': start_position}},
                                     {{'k': 'pts', 'v': regexp_replace(CAST(CAST(pts AS DECIMAL(38, 10)) AS VARCHAR), '\\.?0+$', '')}},
                                     {{'k': 'team_id', 'v': CAST(team_id AS VARCHAR)}},
                                     {{'k': 'team_abbreviation', 'v': team_abbreviation}}], lambda e: e.v IS NOT NULL)) AS properties
FROM g"""

PLAYER_SCD_POINT_IN_TIME_SQL = f"""WITH d AS (SELECT game_id, player_id, max(player_name) AS player_name FROM game_details GROUP BY 1, 2),
gm AS (SELECT game_id, season FROM {_ONE_GAME_SQL}),
p AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE season <= 2022),
f AS (SELECT player_name, min(season) AS first_season FROM p GROUP BY 1),
sp AS (SELECT player_name, unnest(range(first_season, 2023)) AS season FROM f),
cls AS (SELECT sp.player_name, sp.season,
               (SELECT CASE WHEN x.pts > 20 THEN 'star' WHEN x.pts > 15 THEN 'good' WHEN x.pts > 10 THEN 'average' ELSE 'bad' END
                FROM player_seasons x WHERE x.player_name = sp.player_name AND x.season <= sp.season
                ORDER BY x.season DESC LIMIT 1) AS scoring_class FROM sp)
SELECT d.game_id, d.player_id, d.player_name, gm.season, cls.scoring_class
FROM d LEFT JOIN gm ON d.game_id = gm.game_id LEFT JOIN cls ON cls.player_name = d.player_name AND cls.season = gm.season"""

_NUM_SQL = "regexp_replace(CAST(CAST({} AS DECIMAL(38, 10)) AS VARCHAR), '\\.?0+$', '')"
GRAPH_VERTICES_SQL = f"""WITH g AS {_ONE_GAME_SQL},
latest AS (SELECT player_id, player_name FROM game_details QUALIFY row_number() OVER (
           PARTITION BY player_id ORDER BY game_id DESC, team_id ASC, player_name DESC NULLS LAST) = 1),
pl AS (SELECT player_id, count(DISTINCT game_id) AS n, sum(COALESCE(pts, 0)) AS p, list_sort(list(DISTINCT team_id)) AS teams
       FROM game_details GROUP BY 1),
t AS (SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY nickname DESC NULLS LAST,
      abbreviation DESC NULLS LAST, nickname DESC NULLS LAST, city DESC NULLS LAST, arena DESC NULLS LAST,
      yearfounded DESC NULLS LAST) = 1)
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       map_from_entries(list_filter([{{'k': 'pts_home', 'v': {_NUM_SQL.format('pts_home')}}},
                                     {{'k': 'pts_away', 'v': {_NUM_SQL.format('pts_away')}}},
                                     {{'k': 'winning_team', 'v': CAST(CASE WHEN home_team_wins = 1 THEN home_team_id
                                        WHEN home_team_wins = 0 THEN visitor_team_id END AS VARCHAR)}}],
                                    lambda e: e.v IS NOT NULL)) AS properties FROM g
UNION ALL
SELECT CAST(pl.player_id AS VARCHAR), 'player',
       map_from_entries(list_filter([{{'k': 'player_name', 'v': latest.player_name}},
                                     {{'k': 'number_of_games', 'v': CAST(n AS VARCHAR)}},
                                     {{'k': 'total_points', 'v': {_NUM_SQL.format('p')}}},
                                     {{'k': 'teams', 'v': array_to_string(list_transform(teams, lambda x: CAST(x AS VARCHAR)), ',')}}],
                                    lambda e: e.v IS NOT NULL))
FROM pl JOIN latest ON pl.player_id = latest.player_id
UNION ALL
SELECT CAST(team_id AS VARCHAR), 'team',
       map_from_entries(list_filter([{{'k': 'abbreviation', 'v': abbreviation}}, {{'k': 'nickname', 'v': nickname}},
                                     {{'k': 'city', 'v': city}}, {{'k': 'arena', 'v': arena}},
                                     {{'k': 'year_founded', 'v': CAST(yearfounded AS VARCHAR)}}], lambda e: e.v IS NOT NULL))
FROM t"""
