"""Arena-shooter match reports and storage layout.

``match_stats_bucketed`` writes the three match tables bucketed and sorted
on match_id and joins the saved tables: the joins and the per-match
aggregations need no shuffle because every side is already hash-partitioned
on match_id into the same 16 buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.aggregates import global_rank, mark_max
from brickyard.session import scratch_path, unique_table_name
from brickyard.sources.files import layout_report, write_bucketed, write_clustered
from brickyard.sources.tables import read_table

BUCKETS = 16


def match_stats_bucketed(spark: SparkSession, data_dir: str, buckets: int = BUCKETS,
                         base_path: str | None = None) -> DataFrame:
    """One row per player and match with map, playlist, kills, deaths and medals."""
    base_path = base_path or scratch_path(spark, "match_stats_bucketed")
    tables = {}
    for name in ("matches", "match_details", "medal_awards"):
        table = unique_table_name(name)
        tables[name] = write_bucketed(read_table(spark, data_dir, name), table, f"{base_path}/{name}",
                                      ["match_id"], buckets, ["match_id"])
    m = tables["matches"].select("match_id", "mapid", "playlist_id", "completion_date", "is_team_game")
    d = (tables["match_details"].dropDuplicates()
         .groupBy("match_id", "player_gamertag")
         .agg(F.max(F.struct("player_total_kills", "player_total_deaths")).alias("kd")))
    # Medal totals per player are folded into one map per match (a roster is at
    # most sixteen players), so every join below is keyed on match_id alone
    # and the bucketed layout satisfies it without an exchange.
    per_player = (tables["medal_awards"].groupBy("match_id", "player_gamertag")
                  .agg(F.sum("count").alias("medals"), F.count_distinct("medal_id").alias("distinct_medals")))
    medals = per_player.groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "player_gamertag", F.struct("medals", "distinct_medals")))).alias("_medals"))
    joined = d.join(m, "match_id", "inner").join(medals, "match_id", "left")
    mine = F.col("_medals")[F.col("player_gamertag")]
    return joined.select("match_id", "player_gamertag", "mapid", "playlist_id", "completion_date", "is_team_game",
                         F.col("kd.player_total_kills").alias("player_total_kills"),
                         F.col("kd.player_total_deaths").alias("player_total_deaths"),
                         F.coalesce(mine["medals"], F.lit(0)).cast("long").alias("medals"),
                         F.coalesce(mine["distinct_medals"], F.lit(0)).cast("long").alias("distinct_medals"))


def top_kill_average_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players by average kills per match; rank 1 is the single leader."""
    d = read_table(spark, data_dir, "match_details").dropDuplicates()
    per = d.groupBy("player_gamertag").agg(F.count_distinct("match_id").alias("matches"),
                                          F.avg("player_total_kills").alias("avg_kills"))
    return global_rank(per, [F.desc_nulls_last("avg_kills"), F.asc("player_gamertag")], "rank")


def most_played_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per playlist, NULL kept; the most played playlist(s) marked."""
    per = read_table(spark, data_dir, "matches").groupBy("playlist_id").agg(F.count_distinct("match_id").alias("matches"))
    return mark_max(per, "matches").orderBy(F.desc("matches"), F.asc_nulls_last("playlist_id"))


def most_played_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and distinct players per map; the most played map(s) marked."""
    m = read_table(spark, data_dir, "matches").select("match_id", "mapid")
    d = read_table(spark, data_dir, "match_details").select("match_id", "player_gamertag")
    matches = m.groupBy("mapid").agg(F.count_distinct("match_id").alias("matches"))
    players = d.join(m, "match_id").groupBy("mapid").agg(F.count_distinct("player_gamertag").alias("players"))
    per = matches.join(players, matches["mapid"].eqNullSafe(players["mapid"]), "left").select(
        matches["mapid"], "matches", F.coalesce("players", F.lit(0)).cast("long").alias("players"))
    return mark_max(per, "matches")


def top_map_for_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every medal, the map where it is earned most; ties to the smallest mapid.

    Awards are summed per (match, medal) before the join, which removes the
    player dimension from the shuffled rows.
    """
    awards = (read_table(spark, data_dir, "medal_awards").groupBy("match_id", "medal_id")
              .agg(F.sum("count").alias("n")))
    m = read_table(spark, data_dir, "matches").select("match_id", "mapid")
    per_map = awards.join(m, "match_id").groupBy("medal_id", "mapid").agg(F.sum("n").alias("total"))
    best = per_map.groupBy("medal_id").agg(
        F.min(F.struct(F.col("total").isNull().alias("_no_total"), (-F.col("total")).alias("neg"),
                       F.col("mapid").isNull().alias("_null"), F.col("mapid"))).alias("b"),
        F.sum("total").alias("all"))
    return best.select("medal_id", F.col("b.mapid").alias("mapid"), (-F.col("b.neg")).cast("long").alias("total"),
                       ((-F.col("b.neg")) / F.col("all")).alias("share"))


def table_layout_report(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """Stored bytes and files of the same match data under three layouts.

    Details joined to their match are written (a) as they come, (b) sorted
    inside files by low-cardinality columns first, and (c) partitioned by
    playlist and sorted by map.
    """
    base_path = base_path or scratch_path(spark, "table_layout_report")
    m = read_table(spark, data_dir, "matches").select("match_id", "mapid", "playlist_id", "completion_date")
    data = read_table(spark, data_dir, "match_details").join(m, "match_id")
    data.write.mode("overwrite").parquet(f"{base_path}/unsorted")
    write_clustered(data, f"{base_path}/sorted", ["playlist_id"], ["playlist_id", "mapid", "match_id"])
    write_clustered(data, f"{base_path}/by_playlist", [], ["mapid", "match_id"], partition_by=["playlist_id"])
    return layout_report(spark, {"unsorted": f"{base_path}/unsorted", "sorted": f"{base_path}/sorted",
                                 "partitioned_by_playlist": f"{base_path}/by_playlist"})


# Reference SQL (DuckDB) for the match queries.
TOP_KILL_AVERAGE_PLAYER_SQL = """WITH p AS (SELECT player_gamertag, count(DISTINCT match_id) AS matches,
             avg(player_total_kills) AS avg_kills FROM (SELECT DISTINCT * FROM match_details) GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY avg_kills DESC NULLS LAST, player_gamertag) AS rank FROM p"""

MOST_PLAYED_PLAYLIST_SQL = """WITH p AS (SELECT playlist_id, count(DISTINCT match_id) AS matches FROM matches GROUP BY 1)
SELECT playlist_id, matches, matches = max(matches) OVER () AS is_top FROM p"""

MOST_PLAYED_MAP_SQL = """WITH m AS (SELECT mapid, count(DISTINCT match_id) AS matches FROM matches GROUP BY 1),
p AS (SELECT ma.mapid, count(DISTINCT d.player_gamertag) AS players FROM match_details d JOIN matches ma USING (match_id) GROUP BY 1)
SELECT m.mapid, m.matches, COALESCE(p.players, 0) AS players, m.matches = max(m.matches) OVER () AS is_top
FROM m LEFT JOIN p ON m.mapid IS NOT DISTINCT FROM p.mapid"""

TOP_MAP_FOR_MEDAL_SQL = """WITH t AS (SELECT a.medal_id, m.mapid, sum(a.count) AS total FROM medal_awards a JOIN matches m USING (match_id) GROUP BY 1, 2)
SELECT medal_id, mapid, total, total / sum(total) OVER (PARTITION BY medal_id) AS share FROM t
QUALIFY row_number() OVER (PARTITION BY medal_id ORDER BY total DESC NULLS LAST, mapid ASC NULLS LAST) = 1"""

MATCH_STATS_BUCKETED_SQL = """WITH d AS (SELECT match_id, player_gamertag, player_total_kills, player_total_deaths
           FROM (SELECT DISTINCT * FROM match_details) QUALIFY row_number() OVER (PARTITION BY match_id, player_gamertag
           ORDER BY player_total_kills DESC NULLS LAST, player_total_deaths DESC NULLS LAST) = 1),
md AS (SELECT match_id, player_gamertag, sum(count) AS medals, count(DISTINCT medal_id) AS distinct_medals FROM medal_awards GROUP BY 1, 2)
SELECT d.match_id, d.player_gamertag, m.mapid, m.playlist_id, m.completion_date, m.is_team_game, d.player_total_kills,
       d.player_total_deaths, COALESCE(md.medals, 0) AS medals, COALESCE(md.distinct_medals, 0) AS distinct_medals
FROM d JOIN matches m USING (match_id) LEFT JOIN md USING (match_id, player_gamertag)"""
