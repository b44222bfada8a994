"""Readers for the warehouse's raw tables.

Each raw table lives at ``<data_dir>/<name>.parquet``.  Tables with an agreed
schema are read with it declared, so a changed upstream type
fails at the scan instead of deep inside a job; all others take the Parquet
footer's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Agreed schemas of the raw inputs (Spark DDL).
RAW_SCHEMAS = {
    "web_events": "user_id bigint, device_id bigint, referrer string, host string, url string, event_time string",
    "devices": "device_id bigint, browser_type string, browser_version string, os_type string, device_type string",
    "traffic_log": ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
                    "kafka_key string, value string"),
    "ip_ranges": "ip_start bigint, ip_end bigint, country string, state string, city string",
    "player_seasons": (
        "player_name string, age int, height string, weight int, college string, country string, "
        "draft_year string, draft_round string, draft_number string, gp double, pts double, reb double, "
        "ast double, netrtg double, oreb_pct double, dreb_pct double, usg_pct double, ts_pct double, "
        "ast_pct double, season int"),
    "actor_films": ("actor string, actorid string, film string, year int, votes int, rating double, "
                    "filmid string"),
    "teams": ("team_id bigint, abbreviation string, nickname string, city string, arena string, "
              "yearfounded int"),
    "matches": ("match_id string, mapid string, is_team_game boolean, playlist_id string, "
                "game_variant_id string, is_match_over boolean, completion_date timestamp, "
                "match_duration string, game_mode int"),
    "match_details": ("match_id string, player_gamertag string, previous_spartan_rank int, "
                      "spartan_rank int, player_total_kills int, player_total_deaths int, "
                      "player_total_assists int, team_id int, did_win int"),
    "medal_awards": "match_id string, player_gamertag string, medal_id bigint, count int",
    "user_exports": "export_date date, user_id bigint, plan string, country string, signup_date date",
    "partition_landings": ("dataset_id bigint, dataset string, partition_date date, landed_at timestamp, "
                           "sla_hours int, row_count bigint"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])
