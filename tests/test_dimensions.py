"""Slowly changing and cumulative dimensions: goldens and step-equals-backfill invariants."""

from pyspark.sql import functions as F
from brickyard.plans.players import players_backfill, players_step
from tests.conftest import rows


def _seasons(spark):
    # Made-up player seasons: a gap year, a NULL score, a late starter and a static column filled late.
    return spark.createDataFrame([
        ("Ann", "6-1", None, 2000, 21.0, 1.0, 2.0, 200), ("Ann", "6-1", "State", 2001, 12.0, 1.0, 2.0, 201),
        ("Ann", "6-1", "State", 2003, None, 1.0, 2.0, 202), ("Bo", None, "None", 2002, 16.0, 3.0, 4.0, 180),
        ("Cy", "7-0", None, 2004, 9.0, 0.0, 1.0, 250)],
        "player_name string, height string, college string, season int, pts double, ast double, reb double, weight int"
    ).withColumn("country", F.lit("USA")).withColumn("draft_year", F.lit("2000")) \
     .withColumn("draft_round", F.lit("1")).withColumn("draft_number", F.lit("3"))


def test_player_steps_equal_backfill(spark):
    seasons = _seasons(spark)
    full = players_backfill(seasons, 2004)
    snap = players_backfill(seasons, 2000)
    for season in range(2001, 2005):
        snap = snap.unionByName(players_step(snap, seasons, season)).checkpoint()
    assert rows(snap) == rows(full)
    ann = {r.current_season: r for r in full.where("player_name = 'Ann'").collect()}
    assert ann[2002].is_active is False and ann[2002].years_since_last_active == 1
    assert ann[2003].scoring_class == "bad" and ann[2001].scoring_class == "average"
    assert ann[2000].college is None and ann[2003].college == "State", \
        "static columns take the earliest non-NULL value seen so far"
