"""Brute-force and round-trip checks for jobs without reference SQL."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brickyard.plans import games, players
from brickyard.sources.tables import read_table


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_player_vertices_and_team_vertices_brute_force(spark, tiny):
    v = {(r.type, r.identifier): r.properties for r in games.graph_vertices(spark, tiny).collect()}
    gd = read_table(spark, tiny, "game_details").toPandas()
    for pid, g in gd.groupby("player_id"):
        props = v[("player", str(pid))]
        assert int(props["number_of_games"]) == g.game_id.nunique()
        assert float(props["total_points"]) == pytest.approx(g.pts.fillna(0).sum())
        assert props["teams"] == ",".join(str(t) for t in sorted(g.team_id.unique()))
        latest = g.sort_values(["game_id", "team_id"], ascending=[False, True]).iloc[0]
        assert props.get("player_name") == (None if pd.isna(latest.player_name) else latest.player_name)
    teams = read_table(spark, tiny, "teams").toPandas()
    for tid, g in teams.groupby("team_id"):
        best = g.sort_values("nickname", ascending=False, na_position="last").iloc[0]
        assert v[("team", str(tid))]["nickname"] == best.nickname
    assert sum(1 for t, _ in v if t == "game") == read_table(spark, tiny, "games").select("game_id").distinct().count()


def test_cumulative_players_brute_force(spark, tiny):
    snap = players.players_cumulative(spark, tiny).toPandas()
    src = read_table(spark, tiny, "player_seasons").toPandas().drop_duplicates()
    for name, g in list(src.groupby("player_name"))[:60]:
        rows_ = snap[snap.player_name == name].set_index("current_season")
        first = g.season.min()
        assert sorted(rows_.index) == list(range(first, 2023))
        for season, r in rows_.iterrows():
            played = g[g.season <= season].sort_values("season")
            assert [s["season"] for s in r.seasons] == list(played.season)
            last = played.iloc[-1]
            pts = last.pts
            cls = "bad" if pd.isna(pts) else ("star" if pts > 20 else "good" if pts > 15 else "average" if pts > 10 else "bad")
            assert r.scoring_class == cls and r.years_since_last_active == season - last.season
            assert r.is_active == (season in set(g.season))
